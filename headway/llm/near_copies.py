"""Near-duplicate documents by shared word shingles, linked exactly.

Two documents are linked if the Jaccard similarity of their sets of word shingles
is at least `percent`. Documents joined by a chain of links form a component.

1. Each document's shingle set gives a digest and a MinHash signature. Documents
   with equal digests are one class, of which only the smallest id goes on.
2. Classes are posted under the values of two signature coordinates at a time. Those
   that meet under a posting count the coordinates on which their signatures
   collide, and stay together if the count reaches a threshold.
3. The resulting clusters are small and hold every linked pair. Inside each, full
   shingle sets decide which documents are linked.

Coordinates and threshold follow from `percent`: a pair at exactly the limit fails
to meet, or to reach the threshold, about once in a million. Everything else is exact.

Only links that join two so far separate parts are reported, so a group of n copies
gives about n rows, never n squared. Groups too large for a task are dealt over
pairs of blocks (see `links.in_pairs_of_blocks`).

Defined results: null and blank texts have no shingles, are linked with nothing and
are kept; repeated texts are one component; an empty table gives no rows. Ids must
be unique whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.flat import flat, mixed, pieces, shingle_sets, words
from headway.llm.links import components, in_pairs_of_blocks, whole_groups
from headway.llm.storage import rows_of, small_side, stored

COORDINATES = 128
TEXT_BYTES = 4 << 20
# Largest group handled by one task: documents under a posting, shingles in a cluster.
POSTED_DOCUMENTS = 20_000
CLUSTER_SHINGLES = 2_000_000

_CODES = mixed(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FLIPS, _FACTORS = _CODES[:COORDINATES, None], _CODES[COORDINATES:, None] | np.uint64(1)


def postings_needed(percent: int) -> int:
    """Pairs of coordinates needed for a linked pair to miss all of them once in a million."""
    return min(COORDINATES // 2, ceil(log(1e-6) / log(1 - min(percent / 100, 0.999) ** 2)))


def collisions_needed(percent: int) -> int:
    """Colliding coordinates that a linked pair reaches but for about once in a million."""
    s = percent / 100
    return max(1, int(COORDINATES * s - 5.2 * sqrt(COORDINATES * s * (1 - s))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of all shingles under each of `COORDINATES` hash functions."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 2048):
        np.minimum(low, ((shingles[None, k : k + 2048] ^ _FLIPS) * _FACTORS).min(axis=1), out=low)
    return low


def _sketches(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    used = postings_needed(percent)
    place = mixed(np.arange(1, used + 1, dtype=np.uint64))
    for batch in pieces(batches, "text", TEXT_BYTES):
        sizes, digests, sketches, keys = [], [], [], []
        for shingles in shingle_sets(words(flat(batch.column("text"))), n):
            sizes.append(len(shingles))
            if not len(shingles):
                digests.append(None), sketches.append(None), keys.append([])
                continue
            low = signature(shingles)
            digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
            sketches.append(mixed(low).astype(np.uint8).tobytes())
            keys.append(mixed(mixed(low[0 : 2 * used : 2] + place) + low[1 : 2 * used : 2]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(sketches, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "digest", "sketch", "keys"],
        )


def _links(a: list, b: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a), pa.int64()), pa.array(np.concatenate(b), pa.int64())], ["a", "b"])


def _spanning(n: int, near) -> tuple[list[int], list[int]]:
    """Links that connect the parts of a group of `n`; `near(i)` gives all members linked with i.

    Members of the largest part found so far are asked only once all others have
    been: a link between two parts is seen from either side.
    """
    part, asked, left, right = np.arange(n), np.zeros(n, bool), [], []
    size = np.ones(n, np.int64)
    while True:
        open_ = np.flatnonzero(~asked & (part != size.argmax()))
        if not len(open_):
            return left, right
        i = int(open_[0])
        asked[i] = True
        found = near(i)
        parts, first = np.unique(part[found], return_index=True)
        mine = part[i]
        for p, other in zip(parts.tolist(), found[first].tolist()):
            if part[other] != part[i]:
                left.append(i), right.append(other)
                big, gone = (mine, p) if size[mine] >= size[p] else (p, mine)
                mine = big
                part[part == gone] = big
                size[big], size[gone] = size[big] + size[gone], 0


def _meet(batches: Iterator[pa.RecordBatch], needed: int) -> Iterator[pa.RecordBatch]:
    """Pairs under one posting that collide on enough coordinates, as spanning links."""
    for table in whole_groups(batches, "task"):
        task, ids = table.column("task").to_numpy(), table.column("id").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
        size = np.diff(starts, append=len(task))
        if size.max() < 2:
            continue
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, COORDINATES)
        same = np.flatnonzero(task[1:] == task[:-1])
        near = np.zeros(len(task), bool)
        for k in range(0, len(same), 50_000):
            at = same[k : k + 50_000]
            near[at] = (sketch[at] == sketch[at + 1]).sum(axis=1) >= needed
        at = np.flatnonzero(near)
        left, right = [ids[at]], [ids[at + 1]]
        # Groups not yet connected by neighbours alone; in a group of two nothing else can meet.
        linked = np.add.reduceat(near, starts, dtype=np.int64)
        for s, n in zip(starts[(size > 2) & (linked < size - 1)].tolist(), size[(size > 2) & (linked < size - 1)].tolist()):
            own = sketch[s : s + n]
            a, b = _spanning(n, lambda i: np.flatnonzero((own == own[i]).sum(axis=1) >= needed))
            left.append(ids[s + np.array(a, np.int64)]), right.append(ids[s + np.array(b, np.int64)])
        yield _links(left, right)


def _sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", TEXT_BYTES):
        found = [s.tobytes() for s in shingle_sets(words(flat(batch.column("text"))), n)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("component"), pa.array(found, pa.binary())], ["id", "component", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of each cluster's documents whose full sets are similar enough."""
    for table in whole_groups(batches, "task", 500):
        task, ids = table.column("task").to_numpy(), table.column("id").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
        shingles = table.column("shingles")
        left, right = [ids[:0]], [ids[:0]]
        for s, n in zip(starts.tolist(), np.diff(starts, append=len(task)).tolist()):
            sets = [np.frombuffer(x, np.uint64) for x in shingles.slice(s, n).to_pylist()]
            length = np.array([len(x) for x in sets])
            order = np.argsort(every := np.concatenate(sets), kind="stable")
            owner, every = np.repeat(np.arange(n), length)[order], every[order]

            def near(i: int) -> np.ndarray:
                low, high = np.searchsorted(every, sets[i]), np.searchsorted(every, sets[i], "right")
                count = high - low
                holders = owner[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
                shared = np.bincount(holders, minlength=n)
                return np.flatnonzero(100 * shared >= percent * (length + length[i] - shared))

            a, b = _spanning(n, near)
            left.append(ids[s + np.array(a, np.int64)]), right.append(ids[s + np.array(b, np.int64)])
        yield _links(left, right)


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_shingles, component_id (smallest id reachable) and kept (it is that id)."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = stored(
        texts.mapInArrow(partial(_sketches, n=shingle_words, percent=percent), "id long, n_shingles long, digest binary, sketch binary, keys array<long>"),
        "sketches",
    )
    classes = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min_by(F.struct("id", "sketch", "keys"), "id").alias("d"))
    posted = classes.select("d.id", "d.sketch", F.explode("d.keys").alias("posting")).withColumn("one", F.lit(1))
    dealt = in_pairs_of_blocks(posted, "posting", "id", "one", POSTED_DOCUMENTS).select("task", "id", "sketch")
    met = dealt.repartition("task").sortWithinPartitions("task").mapInArrow(partial(_meet, needed=collisions_needed(percent)), "a long, b long")
    clusters = components(met)

    # Few documents have near copies. While their ids fit into memory, texts are not shuffled to find them.
    clusters = stored(clusters.union(clusters.select(F.col("component").alias("id"), "component").distinct()), "clusters")
    sets = texts.join(small_side(clusters, 2_000_000), "id").mapInArrow(partial(_sets, n=shingle_words), "id long, component long, shingles binary")
    sets = stored(sets.withColumn("n", F.octet_length("shingles") / 8), "shingle-sets")
    dealt = in_pairs_of_blocks(sets, "component", "id", "n", CLUSTER_SHINGLES).select("task", "id", "shingles")
    linked = components(dealt.repartition("task").sortWithinPartitions("task").mapInArrow(partial(_confirm, percent=percent), "a long, b long"))

    # Only classes of several documents need a look-up, so they are usually few enough to send to all tasks.
    first = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = small_side(stored(first.select("digest", "first"), "classes"), 2_000_000)
    found = (
        sketched.select("id", "n_shingles", "digest")
        .join(first, "digest", "left")
        .withColumn("first", F.coalesce("first", "id"))
        .join(small_side(linked.select(F.col("id").alias("first"), "component"), 2_000_000), "first", "left")
        .withColumn("component_id", F.coalesce("component", "first"))
    )
    return found.select(F.col("id").alias(key), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of `docs` without near copies: of each component, the one with the smallest id stays."""
    # Fewer documents go than stay.
    return rows_of(docs, key, near_copies(docs, key=key, **options).where("not kept"), "left_anti")
