"""Hard negatives against a full comparison, on small invented vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from headway.llm.hard_negatives import GROUP, WINDOWS, hard_negatives, hilbert_keys, needed_blocks, scores, table_rows

SCHEMA = "vec_id long, embedding array<float>, label int, score string, block int"


def expected(rows, anchors, positives=5, negatives=3):
    """Every anchor compared with every row, one at a time."""
    width = max(len(v) for _, v, _ in rows)
    whole = {i: ([int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * (width - len(v)), label) for i, v, label in rows}
    found = []
    for anchor in anchors:
        vector, label = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (v, _) in whole.items() if i != anchor)
        for positive, p in [(-s, i) for s, i in ranked if whole[i][1] == label][:positives]:
            window = [(-s, i) for s, i in ranked if whole[i][1] != label and 50 * positive <= -100 * s <= 95 * positive]
            found += [(anchor, p, n + 1, i, positive, s) for n, (s, i) in enumerate(window[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_a_full_comparison(spark, spread):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + spread * chance.normal(size=6)).tolist(), int(i % 3)) for i in range(300)]
    rows += [(1000 + i, rows[7][1], i % 2) for i in range(40)]  # many copies, so many ties
    rows += [(2000, [1.0, 2.0], 1), (2001, [], 1), (2002, [30_000.0] * 6, 0), (2003, [-30_000.0] * 6, 2)]
    odd = [(3000, None, 1), (3001, [1.0], None), (None, [1.0], 1), (3002, [float("nan")], 1), (3003, [float("inf")], 1), (3004, [None], 1)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + odd], SCHEMA)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, [i for i, _, _ in rows if i % 10 == 0])


def test_nothing_to_find(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(1, [1.0], 1, "x", 1)], SCHEMA)
    assert hard_negatives(alone, F.lit(True)).collect() == []


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_only_blocks_within_reach_are_needed():
    def zone(block, low, high, label=2):
        return {"block": block, "low_label": label, "high_label": label, "low": np.int32(low).tobytes(), "high": np.int32(high).tobytes()}

    group = table_rows(f"{GROUP}, {WINDOWS}", [(9, 1, np.array([5]), np.array([1]), np.array([[10, -10]], np.int32), [0], [100], [200])])
    zones = [zone(1, [0, 0], [9, 9]), zone(2, [5, -9], [20, 0]), zone(3, [21, -9], [30, 0]), zone(4, [5, -9], [20, 0], label=1)]
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("block", "low_label", "high_label")] + [("low", pa.binary()), ("high", pa.binary())]))
    group = group.append_column("zones", pa.array([zones], kind))
    needed = [batch.column("block").to_pylist() for batch in needed_blocks(iter([group]), 1, same_label=False)]
    assert needed == [[2]]


def test_scores_are_exact_for_large_numbers():
    a = np.array([[2**23, 2**23 - 1]], np.int32)
    assert int(scores(a, a)[0, 0]) == 2**46 + (2**23 - 1) ** 2
