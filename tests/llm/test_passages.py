"""Repeated passages against a plain search for every 50-byte string."""

from __future__ import annotations

from hashlib import sha256

from headway.llm import passages
from headway.llm.passages import LENGTH, remove_repeats


def plain(rows):
    first, expected = {}, {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - LENGTH + 1):
            if first.setdefault(raw[i : i + LENGTH], key) < key:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[key] = (len(raw), sum(gone), runs, sha256(kept).hexdigest(), kept)
    return expected


def check(documents, rows):
    found = remove_repeats(documents(rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in found} == plain(rows)
    assert len(found) == len(rows)


def test_shared_parts_of_every_length(documents, prose):
    shared = prose(5, 40)
    rows = [(i, f"{prose(100 + i, 12)}{shared[i : i + 40 + i]}{prose(200 + i, 9)}") for i in range(30)]
    check(documents, [*rows, (-4, shared), (77, shared + shared), (78, "ü" * 49 + shared[:60])])


def test_odd_rows(documents, odd_texts):
    check(documents, list(enumerate(odd_texts)))


def test_empty_table(documents):
    assert remove_repeats(documents([])).collect() == []


def test_frequent_anchors_are_dealt_by_string(documents, prose, odd_texts, monkeypatch):
    """A passage in every document, with other text around it each time, is cut the same in many small buckets."""
    monkeypatch.setattr(passages, "FREQUENT", 20)
    monkeypatch.setattr(passages, "SORTED_STRINGS", 500)
    rows = [(i, f"{prose(100 + i, 12)} {prose(5, 40)} {prose(200 + i, 9)}") for i in range(60)]
    check(documents, [*rows, *((100 + i, t) for i, t in enumerate(odd_texts) if len(t or "") < 50_000)])
