"""Near-copy components against all pairs compared as plain sets."""

from __future__ import annotations

import random

from headway.llm.near_copies import drop_near_copies, near_copies


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain(rows, n):
    sets = {i: shingles(t, n) for i, t in rows}
    parts = {i: {i} for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both) and parts[i] is not parts[j]:
                parts[i] |= parts[j]
                for k in parts[j]:
                    parts[k] = parts[i]
    return {i: (len(sets[i]), min(parts[i])) for i in sets}


def edited(text, changes, seed):
    words, chance = text.split(), random.Random(seed)
    for _ in range(changes):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10**6)}"
    return " ".join(words)


def test_chains_of_edits(documents, prose):
    """Copies with more and more edits: some reach the first text only through others."""
    base = prose(7, 150)
    rows = [(1000 - i, edited(base, i % 12, i)) for i in range(120)]
    rows += [(i, prose(i, 30)) for i in range(30)] + [(2000 + i, prose(i, 30).upper()) for i in range(5)]
    for n in (4, 5):
        got = near_copies(documents(rows), n).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain(rows, n)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_groups_are_split(documents, prose, monkeypatch):
    """Groups over the limits go over pairs of blocks and give the same components."""
    from headway.llm import near_copies as module

    monkeypatch.setattr(module, "POSTED_DOCUMENTS", 10)
    monkeypatch.setattr(module, "CLUSTER_SHINGLES", 1500)
    rows = [(i, edited(prose(7, 150), i % 12, i)) for i in range(60)]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(documents(rows), 4).collect()} == plain(rows, 4)


def test_odd_rows(documents, odd_texts):
    rows = list(enumerate(odd_texts))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(documents(rows)).collect()}
    assert got == {i: (*v, v[1] == i) for i, v in plain(rows, 5).items()}
    kept = drop_near_copies(documents(rows))
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(12) if i != 7]
    assert kept.columns == documents([]).columns
    assert near_copies(documents([])).collect() == []
