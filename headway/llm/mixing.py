"""Mixing sources to target weights by repeating or thinning their documents.

Words are totalled per source, every source gets a share of all words in
proportion to its weight, and shares stop at `max_repeats` times what the source
holds; what is left over goes to the other sources by weight. A source's
repetition rate is its target over its size. Each document is taken
floor(rate) times, and once more if its hash falls below the source's draw
threshold, which is the rate's fraction.

Documents that hold a large part of their source are drawn with just the fraction as
threshold, so a source's only document is taken as often as its fraction says over the
choice of seed. With many documents, such a threshold would miss the target by the luck
of which documents fall below it. The threshold of the others is therefore read from the
words actually lying below each hash value (in `HASH_STEPS` steps): with the large
documents drawn, it comes nearest to the wanted words.

Everything is aggregation and one join with a row per source, which is broadcast
only after a count; documents themselves are never shuffled then. A source that
holds most rows is summed partially in every task first.

Defined results: null text has no words; null and empty sources are sources of
their own; an empty table gives an empty result; a source without words has
target 0 and its documents are not taken; equal documents with different ids are
drawn independently; the same seed and rows give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.storage import small_side, stored
from headway.llm.words import word_count

HASH_STEPS = 4096
# A document with more than this part of its source's words is large.
LARGE_PART = 0.05


def hash_step(key: Column, seed: int) -> Column:
    """The document's fixed place among `HASH_STEPS` equal steps, from its key alone."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(HASH_STEPS)).cast("int")


def source_rates(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: its size, target, whole copies and the wanted rest in words.

    `sized` has source, step and size. Shares follow from one pass over the
    sources sorted by how soon they reach their limit: if those before a source
    are at their limits, the rest is split by weight over it and all later ones;
    the largest such share per weight is the level at which nobody exceeds its
    limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1)
    limits = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = F.max("share").over(everything)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        limits.withColumn("share", left / F.sum("weight").over(onward))
        .withColumn("target", F.least(F.col("limit"), level * F.col("weight")))
        .withColumn("whole_copies", F.floor(rate).cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole_copies") * F.col("source_size"))
        .select("source", "source_size", "target", "whole_copies", "rest")
    )


def named(rows: DataFrame) -> DataFrame:
    """Adds the source as a key that a join can match, null included."""
    return rows.withColumns({"name": F.coalesce("source", F.lit("")), "no_name": F.col("source").isNull()})


def is_large() -> Column:
    return F.col("size") > LARGE_PART * F.col("source_size")


def draw_thresholds(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """`rates` with the hash steps below which large and other documents are taken once more."""
    source = ["name", "no_name"]
    up_to = Window.partitionBy(*source).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    fraction = F.when(F.col("source_size") > 0, F.col("rest") / F.col("source_size")).otherwise(0.0)
    rates = named(rates).withColumn("large_threshold", F.round(fraction * HASH_STEPS).cast("int")).drop("source")
    drawn_large = F.when(is_large() & (F.col("step") < F.col("large_threshold")), F.col("size")).otherwise(0)
    steps = (
        named(sized)
        .join(small_side(rates), source)
        .groupBy(*source, "rest", "step")
        .agg(F.sum(F.when(is_large(), 0).otherwise(F.col("size"))).alias("words"), F.sum(drawn_large).alias("large"))
        .withColumn("missing", F.col("rest") - F.sum("large").over(Window.partitionBy(*source)))
        .withColumn("drawn", F.sum("words").over(up_to))
    )
    nearest = F.min(F.struct(F.abs(F.col("drawn") - F.col("missing")).alias("miss"), (F.col("step") + 1).alias("threshold")))
    picked = steps.groupBy(*source).agg(nearest.alias("best"), F.first("missing").alias("missing"))
    threshold = F.when(F.col("best.miss") < F.abs("missing"), F.col("best.threshold")).otherwise(0)
    return rates.join(picked.select(*source, threshold.alias("threshold")), source).drop("rest")


def source_thresholds(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """How often each source is taken whole, and below which hash steps once more."""
    rates = stored(source_rates(sized, weights, max_repeats), "rates")
    return small_side(stored(draw_thresholds(sized, rates), "thresholds"))


def with_copies(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Adds the number of copies to rows with a source, a size and a hash step. Rows without words are never taken."""
    threshold = F.when(is_large(), F.col("large_threshold")).otherwise(F.col("threshold"))
    copies = F.when(F.col("size") > 0, F.col("whole_copies") + (F.col("step") < threshold).cast("int")).otherwise(0)
    return named(rows).join(per_source, ["name", "no_name"]).withColumn("copies", copies)


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document: key, size, source_size, target, copies, taken.

    `weights` are dealt to the sources in code-point order, null last, repeating.
    """
    sized = stored(
        docs.select(
            F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), hash_step(F.col(key), seed).alias("step")
        ),
        "sizes",
    )
    planned = with_copies(sized, source_thresholds(sized, weights, max_repeats))
    return planned.select(F.col("key").alias(key), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The mixed corpus: each row of `docs` as often as the plan takes it, all columns kept.

    Documents only meet the small table of sources, so texts are not shuffled.
    """
    place = [F.col(source).alias("source"), hash_step(F.col(key), seed).alias("step")]
    sized = stored(docs.select(*place, word_count(F.col(text)).alias("size")), "sizes")
    rows = docs.select(*place, word_count(F.col(text)).alias("size"), F.struct("*").alias("row"))
    taken = with_copies(rows, source_thresholds(sized, weights, max_repeats)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
