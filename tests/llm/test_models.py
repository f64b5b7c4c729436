"""Models on held-out rows: URL filter, language and quality. All pages, texts and insults are invented."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from headway.llm import classifier, languages, urls

RULES = (("com/", True), ("example.com/en/", False), ("www.example.com/en/", True), ("bad.net/", False))


def test_url_rules_and_model(spark):
    chance = random.Random(3)
    word = lambda letters: "".join(chance.choice(letters) for _ in range(9))
    rows = [(i, f"https://{word('abcde')}.com/{word('abcde')}") for i in range(300)]
    rows += [(1000 + i, f"https://x.bad.net/{word('vwxyz')}/{word('vwxyz')}") for i in range(300)]
    rows += [(2000 + i, f"http://{word('abcde')}.org/{word('abcde')}?q=/vwxyz") for i in range(50)]
    rows += [(3000 + i, f"http://{word('vwxyz')}.org/{word('vwxyz')}#top") for i in range(50)]
    odd = ["https://EXAMPLE.com/en/1", "x://www.Example.com/en/", "a://m.www.example.com/en/x", "s://example.com", "notaurl.com/", None, "", "b://notexample.com/en/", "c://com/?x"]
    rows += [(4000 + i, u) for i, u in enumerate(odd)]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert [got[4000 + i].rule for i in range(9)] == ["example.com/en/", "www.example.com/en/", "www.example.com/en/", None, None, None, None, "com/", "com/"]
    assert (got[4000].host, got[4000].path, got[4003].path, got[4005].host) == ("example.com", "/en/1", "", "")
    assert {got[i].verdict for i in range(300)} == {"allow"} and {got[1000 + i].verdict for i in range(300)} == {"block"}
    assert sum(got[2000 + i].verdict == "allow" for i in range(50)) >= 48
    assert sum(got[3000 + i].verdict == "block" for i in range(50)) >= 48
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).collect() == []


def test_url_scores_equal_exact_counts(spark):
    """Scores are those of a plain model that keeps every count, also of URLs that differ only in their query."""
    chance = random.Random(8)
    texts = ["".join(chance.choice("abc/?=é") for _ in range(chance.randint(0, 12))) for _ in range(400)]
    rows = [(i, text, i % 3 % 2, int(i % 3 == 0)) for i, text in enumerate(texts)]
    counts = [Counter(), Counter()]
    for _, text, *weights in rows:
        whole = "\x02" * urls.ORDER + text
        for at in range(urls.ORDER, len(whole)):
            for order in range(urls.ORDER + 1):
                for kind, n in enumerate(weights):
                    counts[kind][whole[at - order : at], whole[at]] += n
                    counts[kind][whole[at - order : at], None] += n

    def log_chance(kind: int, before: str, character: str) -> float:
        likely = 1 / 256
        for order in range(urls.ORDER + 1):
            context = before[len(before) - order :]
            likely = (counts[kind][context, character] + 2 * likely) / (counts[kind][context, None] + 2)
        return math.log(likely)

    got = {r.id: r.score for r in urls.url_scores(spark.createDataFrame(rows, "id long, url_text string, good int, bad int")).collect()}
    assert set(got) == {i for i, text in enumerate(texts) if text}
    for i, text in enumerate(texts):
        whole = "\x02" * urls.ORDER + text
        weights = [log_chance(0, whole[at - urls.ORDER : at], whole[at]) - log_chance(1, whole[at - urls.ORDER : at], whole[at]) for at in range(urls.ORDER, len(whole))]
        assert not weights or math.isclose(got[i], sum(weights) / len(weights), abs_tol=1e-9)


def test_languages(documents, odd_texts):
    chance = random.Random(4)
    parts = {"aa": ["the", "ing", "ion", "of"], "bb": ["ich", "ein", "ung", "ße"], "cc": ["que", "ción", "os", "ll"]}
    text = lambda lang: " ".join("".join(chance.choices(parts[lang], k=chance.randint(1, 4))) for _ in range(chance.randint(3, 60)))
    rows = [(i, text(lang), lang, "s") for i, lang in enumerate(list(parts) * 100)]
    model = languages.fit(documents(rows[:210]))
    got = {r.doc_id: r for r in languages.predict(documents(rows[210:]), model).collect()}
    assert sum(got[r[0]].lang_pred == r[2] for r in rows[210:]) >= 88
    odd = {r.doc_id: r for r in languages.predict(documents([*enumerate(odd_texts), (50, "12 34 !")]), model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {0, 1, 2, 50}
    assert all(0 <= r.score <= 1 for r in odd.values())
    untrained = languages.fit(documents([(1, None), (2, "text")]))
    assert [(r.lang_pred, r.score) for r in languages.predict(documents([(1, "text")]), untrained).collect()] == [("und", 0.0)]


def test_quality_classes(spark, documents, prose, odd_texts):
    """Texts with invented insults are rejected, others kept, also without labels; a bad site lowers its texts."""
    bad = lambda i: prose(i, 40) + [" grotz", " flimp", " snarg"][i % 3]
    rows = [(i, prose(i, 40), "en", f"s{i % 5}") for i in range(400)] + [(1000 + i, bad(1000 + i), "en", f"s{i % 5}") for i in range(120)]
    known = [(i, int(i < 1000)) for i, *_ in rows if i % 4]
    labels = spark.createDataFrame(known, "doc_id long, good int")
    docs = documents(rows + [(5000 + i, t, None, None) for i, t in enumerate(odd_texts)])
    got = {r.doc_id: r for r in classifier.classify_quality(docs, labels, F.col("good") == 1).collect()}
    assert len(got) == len(rows) + len(odd_texts)
    assert all(got[i].kept for i in range(0, 400, 4))
    assert not any(got[1000 + i].kept for i in range(0, 120, 4))
    nothing = spark.createDataFrame([], "doc_id long, good int")
    assert {(r.quality, r.kept) for r in classifier.classify_quality(documents(rows[:5]), nothing, F.col("good") == 1).collect()} == {(0.5, True)}
    assert classifier.classify_quality(documents([]), nothing, F.col("good") == 1).collect() == []


def test_only_copies_with_equal_labels_leave_training(spark, prose):
    """A passage in common does not make texts copies, nor does a copy with the other label count as one."""
    rows = [(i, f"{prose(i, 30)} {prose(999, 30)}", i % 2) for i in range(40)]
    rows += [(100 + i, rows[i][1], rows[i][2]) for i in range(20)] + [(200, rows[0][1], 1)]
    left = classifier.without_copies(spark.createDataFrame(rows, "id long, text string, good int"))
    assert sorted(r.id for r in left.collect()) == [*range(40), 200]


def test_rare_telling_words_weigh_with_many_labels(spark, prose):
    """Nine bad texts with an invented insult are evidence among any number of labelled texts."""
    rows = [(prose(i, 8), 1) for i in range(4000)] + [(f"{prose(5000 + i, 8)} {'grotz' if i < 9 else 'flimp'}", 0) for i in range(200)]
    (weights,) = classifier.weight_blocks(classifier.feature_weights(spark.createDataFrame(rows, "text string, good int")))
    plain, insult = classifier.summed_weights(weights, pa.array([prose(9000, 8), f"{prose(9000, 8)} grotz"]))
    assert insult < plain - 3


def test_evidence_equals_exact_counts(spark, prose):
    """Words weigh by their exact counts, and the same in one block as in many. The insults are invented."""
    insults = [f"grotz{i}q" for i in range(20)]
    rows = [(i, "s", "t", prose(i, 8), 1) for i in range(400)]
    rows += [(1000 + i, "s", "t", f"{prose(1000 + i, 8)} {insults[i % 20]}", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, site string, section string, text string, good int")
    telling = classifier.feature_weights(docs.select("text", "good")).checkpoint()
    known, weight = next(classifier.weight_blocks(telling))
    exact = dict(zip(known.tolist(), weight.tolist()))
    held = [classifier.document_features(pa.array([text]))[1].tolist() for *_, text, _ in rows]
    count = lambda feature, kind: sum(feature in h for h, row in zip(held, rows) if row[4] == kind)
    for feature, found in exact.items():
        assert math.isclose(found, math.log((count(feature, 1) + 0.5) / 401) - math.log((count(feature, 0) + 0.5) / 401), rel_tol=1e-5)
    assert len(exact) >= 20
    whole, parts = ({r.id: r.evidence for r in classifier.text_evidence(docs.drop("good"), telling, n).collect()} for n in (1000, 8))
    for (i, *_), h in zip(rows, held):
        assert math.isclose(whole[i], sum(exact.get(f, 0) for f in h), abs_tol=1e-4) and math.isclose(whole[i], parts[i], abs_tol=1e-4)
