"""Credential spans and their owners. Every credential here is invented for the test."""

from __future__ import annotations

from hashlib import sha256

from headway.llm.credentials import find_credentials, with_live


def test_spans_counts_and_owners(documents, odd_texts):
    key, other = "0123456789abcdef" * 2, "Zx9Lk2Qp7Rt4Vb8Nm1Ws"
    rows = [
        (1, f'é API_key = "{key}" and AKIA{"7" * 12}', "en", "a"),
        (2, "password: short, token=secret=abcdefgh", "en", "a"),
        (3, "AKIA123 0123456789abcdef", "en", "b"),
        (4, f"see {other}", "en", "b"),
        *((10 + i, f"example {key}", "en", f"s{i}") for i in range(4)),
        *((100 + i, t, None, None) for i, t in enumerate(odd_texts)),
    ]
    got = {r.doc_id: r for r in find_credentials(documents(rows)).collect()}
    assert len(got) == len(rows)
    first = "assign:2:45,hex:13:45,access:51:67"
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex, got[1].spans) == (1, 1, 1, first)
    assert got[1].base_sha256 == sha256(first.encode()).hexdigest()
    assert (got[1].n_live, got[1].n_copied) == (1, 2)  # five owners share the long value
    assert got[2].spans == "assign:17:38"
    assert (got[3].spans, got[3].base_sha256) == ("", sha256(b"").hexdigest())
    assert (got[4].spans, got[4].n_assign, got[4].n_live) == ("random:4:24", 0, 1)
    assert all(got[100 + i].spans == "" for i in range(len(odd_texts)))
    assert find_credentials(documents([])).collect() == []


def test_owners_and_repositories_both_decide(spark, documents):
    """One owner's token looks live in a few repositories and is an example in many. All tokens are invented."""
    few, many = "Qw3Er5Ty7Ui9Op1As2Df", "Zx9Lk2Qp7Rt4Vb8Nm1Ws"
    rows = [(i, f"use {few}", "en", "a") for i in range(20)] + [(100 + i, f"use {many}", "en", "a") for i in range(21)]
    got = {r.doc_id: r.spans for r in find_credentials(documents(rows)).collect()}
    assert {got[i] for i in range(20)} == {"random:4:24"} and {got[100 + i] for i in range(21)} == {""}


def test_frequent_values_are_judged_alike(spark):
    found = spark.createDataFrame([(i, f"o{i % (v + 1)}", str(i), v) for v in range(5) for i in range(6 * v + 1)], "id long, owner string, repository string, value long")
    results = [sorted(map(tuple, with_live(found, 2, 10, frequent).select("value", "id", "live").collect())) for frequent in (0, 8, 1000)]
    assert results[0] == results[1] == results[2] and len(results[0]) == found.count()
    assert {v for v, _, live in results[0] if live} == {0, 1}
