"""Credentials in text, told apart by who owns the same value elsewhere in the corpus.

Fixed patterns find assignments, access keys and long hexadecimal strings. A wider
search finds other random-looking tokens. Each value's hash is counted over the
whole corpus by distinct owner and distinct repository: a value that many owners have,
or that one owner has put into many repositories, is a copied example; one that stays
with few of both looks live. Random-looking tokens are reported only if they look live,
while the fixed patterns always are.

Values leave the tasks as hashes only. Counting is by distinct pairs first, so a
value that is copied everywhere is combined in each task before it is shuffled. Values in
very many repositories are few; they are sent to all tasks, so their spans stay in place.

Defined results: null and empty texts have no spans; positions count code points and
ends are exclusive; repeated documents of one owner count as one owner; a null owner
is an owner of its own; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.storage import small_side, stored

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
RANDOM_TOKEN = re.compile(r"[A-Za-z0-9_-]{20,}")
# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
# A value with more distinct owners or repositories than this is a copied example.
LIVE_OWNERS = 2
LIVE_REPOSITORIES = 20
# Spans of values in more repositories than this are not shuffled by value.
FREQUENT_REPOSITORIES = 1000

FOUND = "array<struct<kind:int,start:int,end:int,value:long>>"


def looks_random(token: str) -> bool:
    """Has digits among letters and nearly as many different characters as chance would give."""
    digits = sum(c.isdigit() for c in token)
    if not 0 < digits < len(token):
        return False
    entropy = -sum((n := token.count(c) / len(token)) * log2(n) for c in set(token))
    return entropy >= 3.2


def credential_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(kind, start, end, value) of one text, sorted by start and kind."""
    found = [(0, m.start(), m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 16]
    found += [(2, m.start(), m.end(), m[0]) for m in HEXADECIMAL.finditer(text)]
    fixed = [(a, b) for _, a, b, _ in found]
    for m in RANDOM_TOKEN.finditer(text):
        if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in fixed):
            found.append((3, m.start(), m.end(), m[0]))
    return sorted(found, key=lambda f: (f[1], f[0]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, digests = [], []
        for text in batch.column("text"):
            found = credential_spans(text.as_py() or "")
            base = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b, _ in found if k < 3)
            digests.append(sha256(base.encode()).hexdigest())
            value = lambda v: int.from_bytes(blake2b(v.encode(), digest_size=8).digest(), "big", signed=True)
            spans.append([{"kind": k, "start": a, "end": b, "value": value(v)} for k, a, b, v in found])
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("owner"), batch.column("repository"), pa.array(spans, kind), pa.array(digests, pa.string())],
            ["id", "owner", "repository", "spans", "base_sha256"],
        )


def value_owners(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories of every value. `found` has value, owner and repository."""
    distinct = lambda c, name: found.select("value", c).distinct().groupBy("value").agg(F.count(F.lit(1)).alias(name))
    return distinct("owner", "owners").join(distinct("repository", "repositories"), "value")


def with_live(found: DataFrame, live_owners: int, live_repositories: int, frequent: int = FREQUENT_REPOSITORIES) -> DataFrame:
    """`found` with `live`: whether few owners and few repositories have the value."""
    few = (F.col("owners") <= live_owners) & (F.col("repositories") <= live_repositories)
    judged = stored(value_owners(found).select("value", few.alias("live"), (F.col("repositories") > frequent).alias("frequent")), "values")
    everywhere = small_side(judged.where("frequent").select("value", F.col("live").alias("live_everywhere")))
    marked = found.join(everywhere, "value", "left")
    rest = marked.where("live_everywhere is null").drop("live_everywhere").join(judged.where("not frequent").drop("frequent"), "value")
    return rest.unionByName(marked.where("live_everywhere is not null").withColumnRenamed("live_everywhere", "live"))


def find_credentials(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str = "doc_id",
    live_owners: int = LIVE_OWNERS,
    live_repositories: int = LIVE_REPOSITORIES,
) -> DataFrame:
    """Per document: key, counts per fixed kind, base_sha256, spans, n_live and n_copied.

    `base_sha256` digests the fixed patterns' spans; `spans` lists all reported ones
    as kind:start:end. Keys must be unique.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"), F.col(text).alias("text"))
    scanned = stored(rows.mapInArrow(_scan, f"id {rows.schema['id'].dataType.simpleString()}, owner string, repository string, spans {FOUND}, base_sha256 string"), "credentials")
    found = scanned.where(F.size("spans") > 0).select("id", "owner", "repository", F.inline("spans"))
    judged = with_live(found, live_owners, live_repositories)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    shown = F.struct("start", "kind", F.concat_ws(":", kind, F.col("start"), F.col("end")).alias("span"))
    per_document = judged.where("kind < 3 or live").groupBy("id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(shown)), lambda s: s["span"]), ",").alias("spans"),
        F.sum(F.col("live").cast("long")).alias("n_live"),
        F.sum((~F.col("live")).cast("long")).alias("n_copied"),
    )
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    base = scanned.select("id", *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])), "base_sha256")
    zero = {"spans": F.coalesce("spans", F.lit("")), "n_live": F.coalesce("n_live", F.lit(0)), "n_copied": F.coalesce("n_copied", F.lit(0))}
    return base.join(per_document, "id", "left").withColumns(zero).withColumnRenamed("id", key)
