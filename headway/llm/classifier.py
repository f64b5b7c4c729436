"""Quality classifier: evidence in a document's text, weighed with what its site is like.

Evidence is a naive Bayes sum. Every distinct word, word shape and coarse measure of a
text (how much of it repeats, is capital or is punctuation) is a hashed feature whose
document counts among good and bad labelled documents give its weight. Features
that do not clearly belong to either kind weigh nothing, so thousands of ordinary
words do not drown one telling word.

Documents belong to a site and, within it, a section. Their documents' probabilities
are averaged by grouped aggregation, and each average is shrunk towards the level
above it: section to site, site to corpus. How many documents a level must have
before it counts as much as the level above is estimated from how much levels differ
beyond chance (empirical Bayes), so sparse sites follow the whole. The section's
shrunk share is the prior with which a document's own evidence is combined.

Labelled documents are all counted, near copies with equal labels once. Counts are exact:
Spark sums them per feature, however many features there are, and keeps the telling ones.
These are sent to all tasks in blocks of `BLOCK_FEATURES`, so their number may grow with the
labels while memory stays bounded. Site levels are joined, not collected. A site with most
of the documents is averaged partially in each task.

Defined results: null and empty texts have only the features of an empty text; null
sites and sections are groups of their own; without labels of both kinds all
evidence is 0 and every document is kept with probability 0.5; repeated documents
count each time; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.flat import BYTE_CODE, flat, mixed, pieces, words
from headway.llm.near_copies import near_copies
from headway.llm.storage import rows_of, small_side, stored

# A feature is a hash of this many bits; the number of its text in a batch takes the others.
FEATURE_BITS = 48
MOST_TEXTS = 1 << (64 - FEATURE_BITS)
TEXT_BYTES = 2 << 20
# Telling features that a task holds at a time, 12 bytes each.
BLOCK_FEATURES = 4_000_000
# A feature weighs something only if
# - at least LEAST_HOLDERS documents hold it, however many are labelled;
# - how its holders divide into good and bad is no chance: a likelihood-ratio statistic of at
#   least LEAST_EVIDENCE, about one in 100,000 for a feature that says nothing;
# - its weight is at least LEAST_WEIGHT. Common words lean slightly towards good text, and there
#   are so many of them in a long document that together they would outweigh anything else.
LEAST_HOLDERS = 6
LEAST_EVIDENCE = 20
LEAST_WEIGHT = 1.5

# Kinds of bytes that a word's shape tells apart: capital, letter, digit, and each sign by itself.
_SHAPE = np.arange(256)
_SHAPE[65:91] = 65
_SHAPE[97:123] = _SHAPE[128:] = 97
_SHAPE[48:58] = 48


def document_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every distinct feature, sorted by document; at most `MOST_TEXTS` documents."""
    texts = flat(column)
    data, n = texts.data, len(texts.starts)
    found = words(texts)
    owner = np.repeat(np.arange(n), found.last - found.first)
    shape = _SHAPE[data]
    changed = np.ones(len(data), bool)
    changed[1:] = shape[1:] != shape[:-1]
    changed[found.starts] = True
    # A shape is the sum of its distinct neighbours' codes by place, up to the word's end.
    run = np.cumsum(changed)
    inside = np.zeros(len(data), bool)
    size = found.ends - found.starts
    inside[np.repeat(found.starts - np.cumsum(size) + size, size) + np.arange(size.sum())] = True
    base = np.zeros(len(data), np.int64)
    base[found.starts] = run[found.starts]
    code = np.where(changed & inside, mixed(BYTE_CODE[shape] + (run - np.maximum.accumulate(base)).astype(np.uint64)), np.uint64(0))
    shapes = mixed(np.add.reduceat(code, found.starts)) if len(found.starts) else code[:0]

    count = np.maximum(found.last - found.first, 1)
    again = np.zeros(len(found.hashes), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    share = lambda per_document, whole: np.floor(np.log2(per_document / whole + 2.0**-8)).astype(np.int64)
    length = np.maximum(texts.ends - texts.starts, 1)
    total = lambda flag: np.diff(np.concatenate([[0], np.cumsum(flag)])[np.stack([texts.starts, texts.ends])], axis=0)[0]
    measures = np.stack(
        [
            share(np.bincount(owner, again, minlength=n), count),
            share(total(shape == 65), length),
            share(total((shape != 65) & (shape != 97) & (shape != 48) & (data > 32)), length),
            np.minimum(np.log2(count).astype(np.int64), 4),
        ]
    )
    coarse = mixed((measures + 1000 * np.arange(1, 5)[:, None]).astype(np.uint64))
    features = np.concatenate([found.hashes, shapes, coarse.ravel()]) >> np.uint64(64 - FEATURE_BITS)
    owners = np.concatenate([owner, owner, np.tile(np.arange(n), 4)]).astype(np.uint64)
    both = np.unique((owners << np.uint64(FEATURE_BITS)) | features)
    return (both >> np.uint64(FEATURE_BITS)).astype(np.int64), (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", TEXT_BYTES):
        for k in range(0, len(batch), MOST_TEXTS):
            yield batch.slice(k, MOST_TEXTS)


def without_copies(labelled: DataFrame) -> DataFrame:
    """`labelled` with one document of each group of near copies that have the same label.

    Copies of one bad document would make each of its words look like a sign of bad text.
    """
    groups = near_copies(labelled.select("id", "text"), key="id").select("id", "component_id")
    members = stored(groups.join(labelled.select("id", "good"), "id"), "labelled-copies")
    first = members.groupBy("component_id", "good").agg(F.min("id").alias("id"))
    return rows_of(labelled, "id", members.join(first.select("id"), "id", "left_anti"), "left_anti")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled documents per feature, good and bad ones, added up within each batch."""
    for batch in _texts(batches):
        owner, features = document_features(batch.column("text"))
        good = batch.column("good").to_numpy(zero_copy_only=False).astype(np.int64)[owner]
        distinct, place = np.unique(features, return_inverse=True)
        counts = [np.bincount(place[good == kind], minlength=len(distinct)) for kind in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (distinct, *counts)], ["feature", "bad", "good"])


def feature_weights(labelled: DataFrame) -> DataFrame:
    """Every telling feature and the log-odds that it adds for a good document.

    `labelled` has text and good (0 or 1). Without documents of both kinds nothing is telling.
    """
    sizes = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
    bad_documents, good_documents = (sizes.get(kind, 0) for kind in (0, 1))
    holders = F.col("bad") + F.col("good")

    def surprise(kind: str, documents: int) -> Column:
        expected = holders * documents / max(bad_documents + good_documents, 1)
        return F.when(F.col(kind) > 0, F.col(kind) * F.log(F.col(kind) / expected)).otherwise(0.0)

    log_odds = F.log((F.col("good") + 0.5) / (good_documents + 1)) - F.log((F.col("bad") + 0.5) / (bad_documents + 1))
    evidence = 2 * (surprise("bad", bad_documents) + surprise("good", good_documents))
    return (
        labelled.mapInArrow(_count, "feature long, bad long, good long")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where((holders >= LEAST_HOLDERS) & (evidence >= LEAST_EVIDENCE) & (F.abs(log_odds) >= LEAST_WEIGHT))
        .where(F.lit(min(bad_documents, good_documents) > 0))
        .select("feature", log_odds.alias("weight"))
    )


def weight_blocks(telling: DataFrame, block_features: int = BLOCK_FEATURES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The telling features in sorted blocks of about `block_features`, with their weights; at least one block."""
    blocks = telling.count() // block_features + 1
    for k in range(blocks):
        part = telling.where(F.pmod("feature", F.lit(blocks)) == k).toArrow().sort_by("feature")
        yield part.column("feature").to_numpy(), part.column("weight").to_numpy().astype(np.float32)


def summed_weights(weights: tuple[np.ndarray, np.ndarray], column: pa.Array) -> np.ndarray:
    """Evidence of each text: the sum of its features' weights, as far as they are in this block."""
    known, weight = weights
    if not len(known):
        return np.zeros(len(column))
    owner, features = document_features(column)
    place = np.minimum(np.searchsorted(known, features), len(known) - 1)
    return np.bincount(owner, np.where(known[place] == features, weight[place], 0), minlength=len(column))


def text_evidence(docs: DataFrame, telling: DataFrame, block_features: int = BLOCK_FEATURES) -> DataFrame:
    """`docs`, which has id, site, section and text, with evidence added.

    Texts are read once for each block of telling features; only between blocks are they stored.
    """
    found = docs.withColumn("evidence", F.lit(0.0))
    for k, weights in enumerate(weight_blocks(telling, block_features)):
        found = _with_block(stored(found, "weighed-texts") if k else found, weights)
    return found


def _with_block(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts(batches):
            evidence = batch.column("evidence").to_numpy() + summed_weights(shared.value, batch.column("text"))
            yield batch.set_column(batch.schema.get_field_index("evidence"), "evidence", pa.array(evidence))

    return docs.mapInArrow(weigh, docs.schema)


def _shrunk(groups: DataFrame, above: Column, name: str) -> DataFrame:
    """Adds the group's mean shrunk towards `above`.

    `groups` has n, mean and spread (the variance of a document's probability). The
    weight of the level above, in documents, is the variance within groups over the
    variance between them that chance does not explain.
    """
    gap = F.pow(F.col("mean") - above, 2)
    strength = groups.agg(
        (F.sum(F.col("n") * F.col("spread")) / F.sum("n")).alias("within"),
        F.greatest(F.avg(gap - F.col("spread") / F.col("n")), F.lit(1e-4)).alias("between"),
    ).select(F.least(F.greatest(F.col("within") / F.col("between"), F.lit(1.0)), F.lit(1e4)).alias("k"))
    k = strength.first()
    k = k["k"] if k and k["k"] is not None else 1.0
    return groups.withColumn(name, (F.col("n") * F.col("mean") + F.lit(k) * above) / (F.col("n") + F.lit(k)))


def classify_quality(
    docs: DataFrame, labels: DataFrame, good: Column, key: str = "doc_id", text: str = "text", site: str = "source", section: str = "lang", least_quality: float = 0.3
) -> DataFrame:
    """Per document: key, evidence, site and section shares, quality (a probability) and kept (at least `least_quality`).

    `labels` has the key; `good` is a condition on its other columns.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    truth = labels.select(F.col(key).alias("id"), good.cast("int").alias("good")).where("good is not null")
    # Texts are not shuffled to find the labelled ones while the labels fit into memory.
    truth = small_side(stored(truth, "labels"), 2_000_000)
    known = without_copies(rows.join(truth, "id").select("id", "text", "good")).select("text", "good")
    telling = stored(feature_weights(known), "telling-features")
    weighed = stored(text_evidence(rows, telling).drop("text"), "evidence")

    base = truth.agg(F.avg("good")).first()[0]
    prior = min(max(float(base), 0.01), 0.99) if not telling.isEmpty() else 0.5
    logit = lambda p: F.log(p / (1 - p))
    chance = lambda share, evidence: 1 / (1 + F.exp(-(logit(share) + evidence)))
    probability = chance(F.lit(prior), F.col("evidence"))
    keys = [F.coalesce("site", F.lit("")).alias("site"), F.col("site").isNull().alias("no_site"), F.coalesce("section", F.lit("")).alias("section"), F.col("section").isNull().alias("no_section")]
    moments = weighed.select(*keys, probability.alias("p")).groupBy("site", "no_site", "section", "no_section").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") * F.col("p")).alias("squares")
    )
    moments = stored(moments, "sections")
    spread = F.greatest(F.col("squares") / F.col("n") - F.pow(F.col("total") / F.col("n"), 2), F.lit(1e-6))
    described = lambda m: m.withColumns({"mean": F.col("total") / F.col("n"), "spread": spread})
    sites = described(moments.groupBy("site", "no_site").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))))
    sites = _shrunk(sites, F.lit(prior), "site_share").select("site", "no_site", "site_share")
    sections = _shrunk(described(moments).join(sites, ["site", "no_site"]), F.col("site_share"), "section_share")
    levels = stored(sections.select("site", "no_site", "section", "no_section", "site_share", "section_share"), "site-levels")
    quality = chance(F.least(F.greatest("section_share", F.lit(0.01)), F.lit(0.99)), F.col("evidence"))
    judged = weighed.select("id", "evidence", *keys).join(small_side(levels), ["site", "no_site", "section", "no_section"])
    return judged.select(F.col("id").alias(key), "evidence", "site_share", "section_share", quality.alias("quality"), (quality >= least_quality).alias("kept"))
