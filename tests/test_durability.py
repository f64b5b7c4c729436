"""Stores and archives keep every row through failed commits, merges and odd timestamps. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from helpers import positions, ts
from pyspark.sql import functions as F

from headway.__main__ import converted
from headway.functions.columns import epoch_to_local, week_start
from headway.operators.positions import stop_integer
from headway.plans.archive import archive_expired, archived_week, export_weeks, full_history, rows_to_archive
from headway.plans.audit import audit_archive
from headway.plans.schedule import refresh_from_archive
from headway.session import shares
from headway.sources.archive import read_archive
from headway.sources.schedule_files import read_schedule, unpack_schedules
from headway.sources.schedule_store import ScheduleStore
from headway.sources.store import PositionStore, append_positions

MONDAY = dt.date(2026, 12, 14)


def batch(spark, first: int, n: int = 2):
    rows = [{"id": i, "vehicle_id": "A", "timestamp": ts("2026-12-15 10:00:00") + dt.timedelta(minutes=i)} for i in range(first, first + n)]
    return positions(spark, rows).withColumn("week_start", week_start("timestamp"))


def test_a_batch_whose_commit_failed_is_stored_on_retry(spark, scratch):
    store = PositionStore(spark, f"{scratch}/store")
    os.makedirs(f"{store.root}/_log/000000000")
    with open(f"{store.root}/_log/writing-1", "w") as f:  # what a failed commit leaves behind
        f.write('{"action": "batch", "batch_key": "b1"}')
    assert store.append(batch(spark, 1), "b1") == 2
    assert store.append(batch(spark, 1), "b1") == 0
    assert store.positions().count() == 2


def test_merging_batches_keeps_rows_and_keys(spark, scratch):
    store = PositionStore(spark, f"{scratch}/store")
    for i in range(4):
        store.append(batch(spark, 10 * i), f"b{i}")
    assert store.compact() == 1
    assert (store.live_folders().count(), sorted(r.id for r in store.positions().collect())) == (1, [0, 1, 10, 11, 20, 21, 30, 31])
    assert store.append(batch(spark, 0), "b0") == 0
    store.append(batch(spark, 90), "late")
    assert store.positions().count() == 10
    assert (store.compact(), store.compact(), store.positions().count()) == (1, 0, 10)


def test_export_merges_with_one_file_per_week(spark, scratch):
    old = batch(spark, 1).drop("week_start")
    old.coalesce(1).write.parquet(f"{scratch}/old")
    (part,) = [f for f in os.listdir(f"{scratch}/old") if f.endswith(".parquet")]
    os.makedirs(f"{scratch}/archive/2026")
    os.rename(f"{scratch}/old/{part}", f"{scratch}/archive/2026/51.parquet")
    for _ in range(2):
        assert [r.rows for r in export_weeks(batch(spark, 2).drop("week_start"), [MONDAY], f"{scratch}/archive").collect()] == [2]
        assert sorted(r.id for r in read_archive(spark, f"{scratch}/archive").collect()) == [1, 2, 3]


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(1796119200,), (1796119200000,), (1796119200000000,), (2**63 - 1,), (None,)], "t long")
    got = [r.x for r in rows.select(epoch_to_local("t", "America/Los_Angeles").alias("x")).collect()]
    assert got == [dt.datetime(2026, 12, 1, 2), None, None, None, None]


def test_a_folder_without_parquet_files_is_no_archive(spark, scratch):
    os.makedirs(f"{scratch}/archive/2026")
    with open(f"{scratch}/archive/2026/notes.txt", "w") as f:
        f.write("nothing here")
    assert audit_archive(spark, f"{scratch}/archive").summary.first().status == "no_files"


def test_integers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("5358",), ("5358\n",), ("-1",), ("1x",)], "s string")
    assert [r.x for r in rows.select(stop_integer("s").alias("x")).collect()] == [5358, None, -1, None]


def zipped(path: str, files: dict[str, str]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return path


def test_archives_with_equal_names_stay_apart(spark, scratch):
    for i in (1, 2):
        zipped(f"{scratch}/zips/{i}/gtfs.zip", {"stops.txt": f'stop_id,stop_name\n{i},"Line\nbreak"\n'})
    staged = [r.staged_path for r in unpack_schedules(spark, f"{scratch}/zips", f"{scratch}/staging").collect()]
    got = [read_schedule(spark, os.path.dirname(p), "stops").select("stop_id", "stop_name").collect() for p in staged]
    assert sorted(tuple(r) for rows in got for r in rows) == [("1", "Line\nbreak"), ("2", "Line\nbreak")]


def test_refresh_from_a_broken_archive_changes_nothing(spark, scratch):
    empty, store = positions(spark, []), f"{scratch}/schedule"
    good = zipped(f"{scratch}/good.zip", {"routes.txt": "route_id,agency_id,route_short_name\nSF:1,SF,1\n"})
    refresh_from_archive(spark, good, f"{scratch}/staging", empty, store)
    pinned = ScheduleStore(spark, store).tables()
    with open(f"{scratch}/broken.zip", "wb") as f:
        f.write(open(good, "rb").read()[:40])
    with pytest.raises(ValueError, match="cannot be unpacked"):
        refresh_from_archive(spark, f"{scratch}/broken.zip", f"{scratch}/staging", empty, store)
    assert [r.route_id for r in ScheduleStore(spark, store).table("routes").collect()] == ["SF:1"]
    newer = zipped(f"{scratch}/newer.zip", {"routes.txt": "route_id,agency_id,route_short_name\nSF:2,SF,2\n"})
    refresh_from_archive(spark, newer, f"{scratch}/staging", empty, store)
    assert [r.route_id for r in pinned["routes"].collect()] == ["SF:1"]


def test_command_line_values_take_the_declared_types():
    from headway import jobs

    assert converted(jobs.match_routes, {"keys": "14"}) == {"keys": ["14"]}
    assert converted(jobs.expired_weeks, {"weeks": "3", "as_of": "2027-01-04"}) == {"weeks": 3, "as_of": "2027-01-04"}


def test_tasks_store_equal_shares_of_a_batch(spark, scratch, many_shares):
    start = dt.datetime(2026, 11, 9)
    rows = positions(spark, [{"vehicle_id": "v", "timestamp": start + dt.timedelta(minutes=i)} for i in range(600)]).coalesce(1)
    assert append_positions(rows, scratch, "one") == 600
    files = PositionStore(spark, scratch).read().groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and max(r["count"] for r in files) < 300


def test_export_deals_rows_before_it_drops_repeats(spark):
    rows = positions(spark, [{"id": 1, "vehicle_id": "v", "timestamp": dt.datetime(2026, 11, 9)}] * 2)
    new = rows_to_archive(rows, rows.where("id = 2").select("id", "timestamp"))
    executed = new._jdf.queryExecution().executedPlan().toString()
    assert executed.rindex("Aggregate") < executed.index("Exchange hashpartitioning")
    assert new.count() == 1


def test_larger_weeks_are_stored_merged_and_archived_in_more_shares(spark, scratch, small_shares):
    start = dt.datetime(2026, 11, 9)
    rows = positions(spark, [{"vehicle_id": "v", "timestamp": start + dt.timedelta(minutes=i)} for i in range(600)]).coalesce(1)
    files = lambda stored: stored.select(F.input_file_name()).distinct().count()
    hot, archive = f"{scratch}/hot", f"{scratch}/archive"
    append_positions(rows, hot, "one")
    assert files(PositionStore(spark, hot).read()) > 20
    append_positions(rows.limit(1), hot, "two")
    assert PositionStore(spark, hot).compact() == 1
    assert files(PositionStore(spark, hot).read()) > 20
    assert archive_expired(spark, hot, archive, dt.date(2027, 1, 4)).first().rows_archived == 600
    assert files(archived_week(spark, archive, start.date())) > 20
    assert sorted(full_history(spark, hot, archive).collect()) == sorted(rows.collect())


def test_shares_of_a_batch_are_not_merged_into_one_task(spark, scratch, few_shares):
    start = dt.datetime(2026, 11, 9)
    rows = positions(spark, [{"vehicle_id": "v", "timestamp": start + dt.timedelta(minutes=i)} for i in range(600)]).coalesce(1)
    append_positions(rows, scratch, "one")
    files = PositionStore(spark, scratch).read().groupBy(F.input_file_name()).count().collect()
    assert len(files) > 5 and sum(r["count"] for r in files) == 600


def test_very_large_tables_get_larger_shares_before_more():
    assert [shares(rows) for rows in (500_000, 500_001, 99_000_000, 219_000_000, 1_000_000_000)] == [[], [2], [199], [200], [501]]
