"""URL filter: fixed rules first, then a language model of accepted and rejected URLs.

Rules decide by host suffix and path prefix. URLs that no rule decides are scored by
two variable-order Markov models over characters, one trained on accepted and one on
rejected URLs: the difference of the log-likelihoods, divided by the URL's length.
The cutoff is the score that best separates the two kinds among URLs held out from
training.

A model interpolates orders 0 to `ORDER`: each context adds its own counts to the
estimate of the next shorter one, weighted by how many characters have been seen in
it. Counts are exact, one row for each run of characters, however many URLs there are;
weights of runs are computed once per run and joined with the URLs' own runs.

The models see the whole URL after "://", with query and fragment, or the whole text if
it has no "://". Defined results: a null url, or one without "://", has an empty host and
path; an empty text scores 0; without labelled URLs of both kinds every score is 0 and
the cutoff 0, which accepts; repeated URLs count each time and get the same verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.storage import stored
from headway.llm.words import bound

ORDER = 4
HELD_OUT_PART = 5
SCORE_STEPS = 1000
# How much a shorter context weighs, in characters seen, and the chance of a character never seen.
SHORTER_WEIGHT, UNSEEN = 2, 1 / 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path without query and fragment; both empty if there is no "://"."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, bool]]) -> tuple[Column, Column]:
    """The longest fitting rule and whether it allows; both null if none fits.

    A rule is a host, which covers its subdomains, followed by the start of a path.
    """
    found, allows = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule, allow in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found, allows = F.when(fits, rule).otherwise(found), F.when(fits, allow).otherwise(allows)
    return found, allows


def runs(text: Column) -> Column:
    """For each character of `text` the run of `ORDER` characters before it and itself; the start is filled up."""

    def cut(characters: Column) -> Column:
        places = F.sequence(F.lit(ORDER), F.size(characters) - 1)
        return F.transform(places, lambda at: F.concat(*[F.get(characters, at - back) for back in range(ORDER, -1, -1)]))

    filled = F.split(F.concat(F.lit("\x02" * ORDER), text), "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(bound(filled, cut))


def run_weights(counts: DataFrame) -> DataFrame:
    """How much more likely the last character of each run is among accepted URLs than among rejected ones.

    `counts` has a row per `run` with how often it is in URLs of both kinds, `good` and `bad`.
    """
    kinds = ("good", "bad")
    ends = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.substring("run", -n, n)))
    # How often each end of a run occurs, and the characters before its last one, as its context.
    met = counts.select(ends.alias("end"), *kinds).groupBy("end").agg(*[F.sum(k).alias(k) for k in kinds])
    context = F.substring("end", F.lit(1), F.length("end") - 1).alias("context")
    seen = met.groupBy(context).agg(*[F.sum(k).alias(f"{k}_seen") for k in kinds])
    both = met.select("end", context, *kinds).join(seen, "context")
    level = F.struct(F.length("end").alias("order"), *kinds, *[f"{k}_seen" for k in kinds])
    levels = counts.select("run", ends.alias("end")).join(both, "end").groupBy("run").agg(F.sort_array(F.collect_list(level)).alias("levels"))

    def chance(kind: str) -> Column:
        """The shortest context's estimate, refined by each longer one."""
        refined = lambda known, of: (of[kind] + SHORTER_WEIGHT * known) / (of[f"{kind}_seen"] + SHORTER_WEIGHT)
        return F.aggregate("levels", F.lit(UNSEEN), refined)

    return levels.select("run", (F.log(chance("good")) - F.log(chance("bad"))).alias("weight"))


def url_scores(texts: DataFrame) -> DataFrame:
    """Mean weight of each text's characters: above 0, it looks more like an accepted URL than a rejected one.

    `texts` has an `id`, the `url_text`, and as how many accepted (`good`) and rejected (`bad`) URLs it counts.
    """
    places = texts.select("id", "good", "bad", F.explode(runs(F.col("url_text"))).alias("run"))
    weights = run_weights(stored(places.groupBy("run").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "url-runs"))
    return places.join(weights, "run").groupBy("id").agg(F.avg("weight").alias("score"))


def best_cutoff(held_out: DataFrame) -> float:
    """The score step at which the shares of accepted URLs above and rejected URLs below it are largest together."""
    step = F.least(F.greatest(F.round(F.col("score") * 100), F.lit(-SCORE_STEPS)), F.lit(SCORE_STEPS)).cast("int")
    counted = held_out.groupBy(step.alias("step"), "accepted").count().toPandas()
    good, bad = (np.zeros(2 * SCORE_STEPS + 2) for _ in range(2))
    for s, accepted, n in counted.itertuples(index=False):
        (good if accepted else bad)[s + SCORE_STEPS] += n
    if not good.any() or not bad.any():
        return 0.0
    right = (good.sum() - np.cumsum(good) + good) / good.sum() + (np.cumsum(bad) - bad) / bad.sum()
    # Of equally good steps, the one nearest to no difference.
    best = np.flatnonzero(right >= right.max() - 1e-12) - SCORE_STEPS
    return (float(best[np.abs(best).argmin()]) - 0.5) / 100


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, bool]], key: str = "page_id", url: str = "url") -> DataFrame:
    """Per page: key, host, path, rule, verdict (allow or block), score and cutoff.

    `rules` are pairs of a rule like "example.com/en/" and whether it allows.
    """
    host, path = host_and_path(F.col(url))
    parsed = pages.select(F.col(key), F.coalesce(url, F.lit("")).alias("whole"), host.alias("host"), path.alias("path"))
    rule, accepted = longest_rule(F.col("host"), F.col("path"), rules)
    seen = F.regexp_replace("whole", r"(?s)^.*?://", "")
    urls = parsed.select(F.col(key), "host", "path", rule.alias("rule"), accepted.alias("accepted"), seen.alias("url_text"))
    urls = urls.withColumn("id", F.xxhash64("url_text", "rule"))
    in_training = F.pmod("id", F.lit(HELD_OUT_PART)) != 0
    counts = [F.count_if(in_training & (F.col("accepted") == kind)).alias(name) for name, kind in (("good", True), ("bad", False))]
    texts = stored(urls.groupBy("id").agg(F.first("url_text").alias("url_text"), *counts), "url-texts")
    good, bad = texts.agg(F.max("good"), F.max("bad")).first()
    known = url_scores(texts) if good and bad else texts.select("id", F.lit(0.0).alias("score"))
    scored = urls.drop("url_text").join(known, "id", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    scored = stored(scored, "url-scores")
    cutoff = best_cutoff(scored.where(F.col("accepted").isNotNull() & ~in_training))
    verdict = F.when(F.coalesce("accepted", F.col("score") >= cutoff), "allow").otherwise("block")
    return scored.select(key, "host", "path", "rule", verdict.alias("verdict"), "score", F.lit(cutoff).alias("cutoff"))
