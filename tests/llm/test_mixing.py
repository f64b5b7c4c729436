"""Source mixing against shares worked out by a plain loop."""

from __future__ import annotations

import pytest

from headway.llm.mixing import mix, mixing_plan


def shares(sizes, weights, most):
    """Targets by giving out what is left again and again."""
    target, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        open_ = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        total = sum(weights[s] for s in open_)
        given = {s: min(left * weights[s] / total, most * sizes[s] - target[s]) for s in open_}
        for s, g in given.items():
            target[s] += g
        left -= sum(given.values())
    return target


def test_targets_and_draws(documents):
    counts = {"b": 400, "a": 300, "big": 9000, "": 60, None: 5, "z": 40}
    rows, key = [], 0
    for source, n in counts.items():
        for i in range(n):
            rows.append((key, "w " * (i % 7 + 1), "en", source))
            key += 1
    plan = mixing_plan(documents(rows)).collect()
    size = {s: sum(len(r[1].split()) for r in rows if r[3] == s) for s in counts}
    order = sorted(x for x in counts if x is not None) + [None]
    expected = shares(size, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    source = {r[0]: r[3] for r in rows}
    taken = dict.fromkeys(counts, 0)
    for r in plan:
        assert r.target == pytest.approx(expected[source[r.doc_id]])
        assert r.source_size == size[source[r.doc_id]] and r.taken == r.copies * r.size <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert len(plan) == len(rows)
    for s in counts:
        assert taken[s] == pytest.approx(expected[s], abs=max(8, 0.01 * expected[s]))
    assert sorted(plan) == sorted(mixing_plan(documents(rows[::-1])).collect())


def test_rows_are_repeated_whole(documents, odd_texts):
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(odd_texts)]
    copies = {r.doc_id: r.copies for r in mixing_plan(documents(rows)).collect()}
    mixed = mix(documents(rows))
    assert mixed.columns == documents([]).columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(i for i, n in copies.items() for _ in range(n))
    assert mix(documents([])).collect() == []


def test_chance_of_a_single_document(documents):
    """Documents that are all their source has are taken as often as the rate's fraction says."""
    plan = mixing_plan(documents([(i, "w " * 9, "en", f"s{i:03}") for i in range(400)]), weights=(1, 3)).collect()
    # Targets are half of a source's words and one and a half times them.
    for first, least in ((0, 0), (1, 1)):
        copies = [r.copies for r in plan if r.doc_id % 2 == first]
        assert set(copies) == {least, least + 1}
        assert 70 < sum(c == least for c in copies) < 130
