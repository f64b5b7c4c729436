"""Quality rule counts against plain code, and cutoffs against the exact binomial."""

from __future__ import annotations

import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from headway.llm.rules import binomial_tail, judge_quality, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_counts(spark, documents, odd_texts):
    texts = [*odd_texts, "a b c d e a b c d e", "a b c d e f a b c d e", "a a a a a a a", "x\x0by \x85 z\r\n\n*|*\n *|*\n*|*", "p q r s t " * 3]
    got = {r.doc_id: r for r in judge_quality(documents(list(enumerate(texts))), labels(spark, [(0, None), (3, 1)])).collect()}
    for i, text in enumerate(texts):
        r, (n, *rest) = got[i], plain(text)
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == [n, *rest], text
        assert r.base_failed == (n < 10 or 100 * rest[-1] > 20 * n)
        assert r.kept == (not r.base_failed)  # too few labels for any cutoff
    assert judge_quality(documents([]), labels(spark, [])).collect() == []


def test_binomial(spark):
    cases = [(10, 0, 0.1), (10, 3, 0.1), (200, 5, 0.03), (50, 50, 0.5)]
    for n, k, p in cases:
        row = spark.createDataFrame([(n, k)], "n long, k long").select(binomial_tail(F.col("n"), F.col("k"), p).alias("x")).first()
        assert row.x == pytest.approx(sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1)))


def test_cutoffs_need_proof_in_each_stratum(spark, documents, prose):
    """Enough good labels in one language switch its cutoffs on; the other rejects nothing."""
    good = [(i, prose(i, 20), "en" if i < 250 else "de", "s") for i in range(260)]
    bad = [(1000 + i, " ".join(w + "***" for w in prose(i, 20).split()), lang, "s") for i, lang in enumerate(["en"] * 5 + ["de"] * 5)]
    docs, known = documents(good + bad), labels(spark, [(r[0], 1) for r in good])
    kept = {r.doc_id for r in keep_good(docs, known).collect()}
    assert kept == {r[0] for r in good} | {1005, 1006, 1007, 1008, 1009}
