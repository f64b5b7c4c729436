"""Quality rules whose cutoffs are read from labelled documents with a proven error limit.

Every document gets counts (words, symbols, repeated lines and word windows) and
from them a few signals, each higher for worse text. Cutoffs for all signals form
one ladder of levels from lenient to strict. Each stratum uses the strictest level
for which an exact binomial test on holdout documents, labelled by people, still
shows that at most `max_false_rejection` of its good documents exceed any cutoff.

- Levels are tried in their fixed order and the search stops at the first that
  fails, which needs no correction for the number of levels.
- The allowed error `risk` is divided by the number of strata, so with probability
  1 - risk the limit holds in all of them at once.
- A stratum with too few good labels for any proof rejects nothing beyond the base
  rules.

All work is DataFrame expressions. The text is read once; counts are stored as a
small table, and only that table meets the labels. Cutoffs are one row per stratum.

Defined results: null or blank text has no words and fails the base rules; a null
stratum is a stratum of its own; unlabelled documents and null labels do not count
towards cutoffs; repeated rows are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.storage import small_side, stored
from headway.llm.words import bound, trimmed, word_array

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Signals, each a share from 0 to 1 that grows as text gets worse, with their cutoffs
# at each level from lenient to strict.
LADDER = {
    "symbol_share": (0.5, 0.3, 0.2, 0.1, 0.05, 0.03),
    "shout_share": (0.5, 0.3, 0.2, 0.15, 0.1, 0.07),
    "capital_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4),
    "repeated_line_share": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4),
    "repeated_word_share": (0.2, 0.19, 0.18, 0.17, 0.16, 0.15),
}


def repeated_window_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Words that lie in a window of `window` words found twice or more, first included.

    Windows are compared by a 64-bit hash of their words. Only a text in which two
    windows agree has them sorted.
    """

    def covered(starts: Column) -> Column:
        step = lambda acc, start: F.struct(
            (start + window).alias("end"), (acc["n"] + window - F.greatest(acc["end"] - start, F.lit(0))).alias("n")
        )
        return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda acc: acc["n"])

    def twice(ordered: Column) -> Column:
        def start(item: Column, i: Column) -> Column:
            same = lambda at: F.get(ordered, at)["h"] == item["h"]
            return F.when(F.coalesce(same(i - 1), F.lit(False)) | F.coalesce(same(i + 1), F.lit(False)), item["at"])

        return F.array_sort(F.array_compact(F.transform(ordered, start)))

    def count(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bound(placed, lambda p: covered(twice(p))))

    hashed = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(window)))
    )
    return F.when(F.size(words) > window, bound(hashed(words), count)).otherwise(F.lit(0)).cast("long")


def _characters_in(text: Column, kept: str) -> Column:
    """Number of characters of `text` in the class `kept`."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")


def text_counts(text: Column) -> Column:
    """Counts of one text as a struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: trimmed(line) != "")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    return F.struct(
        bound(word_array(text), of_words).alias("words"),
        bound(lines, of_lines).alias("lines"),
        _characters_in(text, r"#*$%&|<>").alias("n_symbols"),
        _characters_in(text, r"!?").alias("n_shouts"),
        _characters_in(text, r"\p{Lu}").alias("n_capitals"),
    )


def document_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang", with_rows: bool = False) -> DataFrame:
    """One row per document with its counts, signals and `base_failed`, and if wanted the whole document as `row`."""
    whole = [F.struct("*").alias("row")] if with_rows else []
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return (
        docs.select(F.col(key).alias("key"), F.col(stratum).alias("stratum"), text_counts(F.col(text)).alias("c"), *whole)
        .select("key", "stratum", "c.words.*", "c.lines.*", "c.n_symbols", "c.n_shouts", "c.n_capitals", *(["row"] if with_rows else []))
        .withColumns(
            {
                "symbol_share": share("n_symbols", "word_chars"),
                "shout_share": share("n_shouts", "word_chars"),
                "capital_share": share("n_capitals", "word_chars"),
                "repeated_line_share": share("n_dup_lines", "n_lines"),
                "repeated_word_share": share("n_repeat_words", "n_words"),
                "base_failed": (F.col("n_words") < MIN_WORDS)
                | (F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEAT_PERCENT) * F.col("n_words")),
            }
        )
    )


def binomial_tail(trials: Column, hits: Column, rate: float) -> Column:
    """P(X <= hits) for X binomial with `trials` and `rate`, exact up to rounding.

    Terms are built from each other in logarithms, so large samples do not underflow.
    """
    odds = F.log(F.lit(rate / (1 - rate)))
    start = F.struct((trials * F.log(F.lit(1 - rate))).alias("term"), (trials * F.log(F.lit(1 - rate))).alias("total"))

    def add(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log((trials - k + 1) / k) + odds
        top = F.greatest(term, acc["total"])
        return F.struct(term.alias("term"), (top + F.log(F.exp(term - top) + F.exp(acc["total"] - top))).alias("total"))

    counted = F.aggregate(F.sequence(F.lit(1), F.greatest(hits, F.lit(1)).cast("int")), start, add, lambda acc: F.exp(acc["total"]))
    return F.when(hits == 0, F.exp(trials * F.log(F.lit(1 - rate)))).otherwise(counted)


def controlled_cutoffs(good: DataFrame, max_false_rejection: float, risk: float) -> DataFrame:
    """One row per stratum that has a proven level: the level and its cutoffs.

    `good` has the stratum and signals of the good holdout documents.
    """
    levels = range(len(next(iter(LADDER.values()))))
    rejected = [reduce(or_, (F.col(s) > cuts[i] for s, cuts in LADDER.items())) for i in levels]
    totals = good.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("good"), F.array(*(F.sum(r.cast("long")) for r in rejected)).alias("rejected")
    )
    tests = totals.select(
        "stratum", "good", F.count(F.lit(1)).over(Window.partitionBy()).alias("strata"), F.posexplode("rejected").alias("level", "rejected")
    )
    proven = binomial_tail(F.col("good"), F.col("rejected"), max_false_rejection) <= F.lit(risk) / F.col("strata")
    in_order = Window.partitionBy("stratum").orderBy("level")
    strictest = tests.withColumn("all_proven", F.min(proven).over(in_order)).where("all_proven").groupBy("stratum").agg(F.max("level").alias("level"))
    cutoff = lambda cuts: F.element_at(F.array(*map(F.lit, cuts)), F.col("level") + 1)
    return strictest.select("stratum", "level", *(cutoff(cuts).alias(f"{s}_cutoff") for s, cuts in LADDER.items()))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    good: str = "quality",
    max_false_rejection: float = 0.03,
    risk: float = 0.05,
    with_rows: bool = False,
) -> DataFrame:
    """Counts, signals, the stratum's cutoffs, `base_failed` and `kept` for every document.

    `labels` has one row per judged document with `good` 1 or 0. `kept` is false
    for a document that fails the base rules or exceeds a cutoff.
    """
    counts = stored(document_counts(docs, key, text, stratum, with_rows), "text-counts")
    judged = labels.where(F.col(good) == 1).select(F.col(key).alias("key")).distinct()
    # Documents that the base rules reject anyway say nothing about the cutoffs.
    holdout = counts.where(~F.col("base_failed")).join(judged, "key", "left_semi")
    cutoffs = stored(controlled_cutoffs(holdout, max_false_rejection, risk), "cutoffs")
    cutoffs = small_side(cutoffs).withColumnRenamed("stratum", "cutoff_stratum")
    exceeded = F.lit(False)
    for s in LADDER:
        exceeded = exceeded | F.coalesce(F.col(s) > F.col(f"{s}_cutoff"), F.lit(False))
    return (
        counts.join(cutoffs, F.col("stratum").eqNullSafe(F.col("cutoff_stratum")), "left")
        .withColumn("kept", ~(F.col("base_failed") | exceeded))
        .drop("cutoff_stratum")
        .withColumnsRenamed({"key": key, "stratum": stratum})
    )


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that the rules keep, unchanged. Each verdict stays with its row, so texts are never shuffled."""
    return judge_quality(docs, labels, with_rows=True, **options).where("kept").select("row.*")
