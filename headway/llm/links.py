"""Groups of linked rows: splitting large groups over tasks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.storage import small_side, stored


def in_pairs_of_blocks(members: DataFrame, group: str, key: str, weight: str, limit: int) -> DataFrame:
    """`members` with a `task` column such that any two members of a group share a task.

    A group whose weights sum to at most `limit` is one task. A larger one is dealt
    into blocks of about that weight by `key`, and each pair of blocks is a task, so
    no task holds more than two blocks however large the group is.
    """
    large = stored(
        members.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.sum(weight) / F.lit(limit)).cast("int").alias("_blocks")).where("_blocks > 1"),
        "large-groups",
    )
    blocks = F.coalesce("_blocks", F.lit(1))
    own = F.pmod(F.xxhash64(F.col(key)), blocks).cast("int")
    return (
        members.join(small_side(large), F.col(group) == F.col("_group"), "left")
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_group", "_blocks", "_own", "_other")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of at least `rows` rows, if there are so many, that never cut a run of equal `column` values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch):
            held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            values = table.column(column).to_numpy()
            cut = int(np.flatnonzero(values != values[-1])[-1]) + 1 if values[0] != values[-1] else 0
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (a, b): id and its component, the smallest id in it.

    The smallest ids themselves have no row. Two steps alternate until nothing
    changes: each row hands its larger neighbours, then its smaller ones, to the
    smallest row it knows. Each step is a partially combined minimum and a join, so
    a row with very many neighbours does not fill one task. Links are rewritten to
    shared storage after each round.
    """
    swapped = lambda e: e.select(F.col("v").alias("u"), F.col("u").alias("v"))
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
        both = edges.union(swapped(edges))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(lowest.select("u", F.col("m").alias("v"))).distinct()
