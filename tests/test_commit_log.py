"""Jobs that change a position store at the same time, and a log that stays quick to read. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import positions, ts

from headway.functions.columns import week_start
from headway.plans import archive
from headway.plans.archive import archive_expired, full_history
from headway.sources.store import PositionStore


def batch(spark, first: int, n: int = 2):
    rows = [{"id": i, "vehicle_id": "A", "timestamp": ts("2026-12-15 10:00:00") + dt.timedelta(minutes=i)} for i in range(first, first + n)]
    return positions(spark, rows).withColumn("week_start", week_start("timestamp"))


def ids(rows) -> list[int]:
    return sorted(r.id for r in rows.collect())


@pytest.fixture()
def store(spark, scratch):
    store = PositionStore(spark, f"{scratch}/store")
    for i in range(3):
        store.append(batch(spark, 10 * i), f"b{i}")
    return store


def test_merging_while_a_week_is_archived_doubles_nothing(spark, scratch, store, monkeypatch):
    check, merged = archive.verify_week, []

    def merge_first(*args):
        if not merged:
            merged.append(store.compact())
        return check(*args)

    monkeypatch.setattr(archive, "verify_week", merge_first)
    before = ids(store.positions())
    moved = archive_expired(spark, store.root, f"{scratch}/archive", "2027-01-20").collect()
    assert merged == [1] and [(r.rows_archived, r.rows_removed) for r in moved] == [(6, 6)]
    assert store.positions().count() == 0
    assert ids(full_history(spark, store.root, f"{scratch}/archive")) == before


def test_archiving_while_a_week_is_merged_doubles_nothing(spark, scratch, store, monkeypatch):
    before, commit = ids(store.positions()), store.log.commit

    def archive_first(lines, removed=(), batch_key=None):
        archive_expired(spark, store.root, f"{scratch}/archive", "2027-01-20")
        return commit(lines, removed, batch_key)

    monkeypatch.setattr(store.log, "commit", archive_first)
    assert store.compact() == 0
    assert store.positions().count() == 0
    assert ids(full_history(spark, store.root, f"{scratch}/archive")) == before


def test_a_store_of_the_earlier_layout_is_not_taken_for_empty(spark, scratch):
    os.makedirs(f"{scratch}/_commits/batch=b1")
    with pytest.raises(RuntimeError, match="version 0.2"):
        PositionStore(spark, scratch).positions()
