"""Archive moves and reads, schedule files and versioned refresh, on inputs built in the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import positions, raw_table, ts
from pyspark.sql import functions as F

from headway.functions.columns import week_start
from headway.plans.archive import archive_expired, export_weeks, full_history
from headway.plans.audit import audit_archive
from headway.plans.schedule import refresh_from_tables, refresh_schedule
from headway.schemas import POSITION_COLUMNS
from headway.sources import archive as archive_module
from headway.sources.archive import ARROW_POSITIONS, archive_file_stats, archive_samples, read_archive, read_manifest
from headway.sources.schedule_files import read_schedule
from headway.sources.schedule_store import ScheduleStore
from headway.sources.store import PositionStore


def _rows(df):
    return Counter(tuple(r) for r in df.select(*POSITION_COLUMNS).collect())


def test_archive_twice_with_a_late_row(spark, scratch):
    store = PositionStore(spark, f"{scratch}/hot")
    archive = f"{scratch}/archive"
    days = ["2025-02-18 10:00:00", "2025-02-19 11:00:00", "2025-03-04 10:00:00", "2025-03-11 10:00:00"]
    v = positions(spark, [{"vehicle_id": "A", "timestamp": ts(d)} for d in days])
    store.append(v.withColumn("week_start", week_start("timestamp")), "b1")
    first = archive_expired(spark, store.root, archive, "2025-03-12", 2).collect()
    assert [(r.iso_week, r.rows_archived, r.rows_removed) for r in first] == [(8, 2, 2)]
    assert archive_expired(spark, store.root, archive, "2025-03-12", 2).count() == 0

    late = positions(spark, [{"id": 99, "vehicle_id": "B", "timestamp": ts("2025-02-20 09:00:00")}])
    store.append(late.withColumn("week_start", week_start("timestamp")), "b2")
    second = archive_expired(spark, store.root, archive, "2025-03-12", 2).collect()
    assert [(r.iso_week, r.rows_archived, r.rows_removed) for r in second] == [(8, 3, 1)]
    assert _rows(full_history(spark, store.root, archive)) == _rows(v) + _rows(late)
    assert _rows(read_archive(spark, archive, 2025)) == _rows(v.where(F.col("timestamp") < ts("2025-03-01 00:00:00"))) + _rows(late)


def test_read_archive_of_older_layouts(spark, scratch):
    root = f"{scratch}/vehicle_records"
    os.makedirs(f"{root}/2025")
    # Made-up archive files: an 8-column file with nanosecond times and float ids,
    # a 15-column file, an empty file and a text file.
    early = pa.table({
        "id": pa.array([1.0, 2.0]), "vehicle_id": ["A", "B"], "route_id": ["14", None],
        "lat": [37.5, 37.25], "lon": [-122.5, -122.25], "bearing": [None, 90.0], "speed_mph": [1.0, None],
        "timestamp": pa.array([1_700_000_000_000_000_000, 1_700_000_060_000_000_000], pa.timestamp("ns")),
    })
    pq.write_table(early, f"{root}/2025/9.parquet", version="2.6")
    full = {c: [None] for c in POSITION_COLUMNS} | {
        "id": [3], "vehicle_id": ["C"], "timestamp": [dt.datetime(2025, 3, 4, 10)], "active": [False],
        "stop_id": [7], "direction_id": [1],
    }
    pq.write_table(pa.table(full, schema=ARROW_POSITIONS), f"{root}/2025/10.parquet")
    pq.write_table(early.schema.empty_table(), f"{root}/2025/empty.parquet")
    with open(f"{root}/2025/notes.txt", "w") as f:
        f.write("not data\n")

    got = {r.id: r for r in read_archive(spark, root, 2025).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].timestamp == dt.datetime(2023, 11, 14, 22, 13, 20) and got[1].stop_id is None
    assert got[3].stop_id == 7 and got[3].direction_id == 1
    stats = {r.file_name: (r.rows, r.is_empty, len(r.columns)) for r in archive_file_stats(spark, root, 2025).collect()}
    assert stats == {"2025/9.parquet": (2, False, 8), "2025/10.parquet": (1, False, 15), "2025/empty.parquet": (0, True, 8)}
    samples = sorted((r.file_name, r.row_index, r.id) for r in archive_samples(spark, root, 2025).collect())
    assert samples == [("2025/10.parquet", 0, 3), ("2025/9.parquet", 0, 1), ("2025/9.parquet", 1, 2)]


def test_csv_keeps_values_exactly(spark, scratch):
    # A made-up stops file: BOM, reordered and extra columns, quotes, 'NA', padded ids.
    text = (
        "\ufeffstop_lon,stop_name,zone_id,stop_id,stop_lat\n"
        '"-122.5","Main St ""North""",,"05358","37.75"\n'
        '"-122.4","NA","Z1","18654",\n'
        ',"  Spaced  ",,"7",""\n'
    )
    with open(f"{scratch}/stops.txt", "w", encoding="utf-8") as f:
        f.write(text)
    rows = [tuple(r) for r in read_schedule(spark, scratch, "stops").collect()]
    assert rows == [
        ("05358", 'Main St "North"', "37.75", "-122.5"),
        ("18654", "NA", None, "-122.4"),
        ("7", "  Spaced  ", "", None),
    ]
    assert read_schedule(spark, scratch, "routes") is None


def _schedule(spark, long_name="Main"):
    return {
        "routes": raw_table(spark, ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type"],
                            [("SF:1", "SF", "1", long_name, "3"), ("SF:2", "SF", "2", "x" * 300, "3")]),
        "stops": raw_table(spark, ["stop_id", "stop_name", "stop_lat", "stop_lon"], [("1", "A", "37.5", "-122.5")]),
        "trips": raw_table(spark, ["trip_id", "route_id", "shape_id", "direction_id"], [("SF:t", "SF:1", "SF:s", "0")]),
        "stop_times": raw_table(spark, ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"],
                                [("SF:t", "1", "1", "25:10:00", "25:11:00"), ("SF:t", "9", "2", "8:05:00", None)]),
        "shapes": raw_table(spark, ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"],
                            [("SF:s", "37.5", "-122.5", "1", "0"), ("SF:s", "37.6", "-122.5", "2", "10")]),
    }


def test_refresh_publishes_one_version_and_keeps_it_on_failure(spark, scratch):
    v = positions(spark, [{"vehicle_id": "A", "stop_id": 1, "timestamp": ts("2026-12-01 10:00:00")}])
    root = f"{scratch}/schedule"
    counts = {r.table_name: r.rows for r in refresh_from_tables(spark, _schedule(spark), v, root).collect()}
    assert counts == {"routes": 1, "stops": 1, "trips": 1, "stop_times": 2, "shapes": 1}
    store = ScheduleStore(spark, root)
    before = store.current()
    assert [r.arrival_time for r in store.table("stop_times").orderBy("stop_sequence").collect()] == ["25:10:00", "8:05:00"]
    orphans = spark.read.parquet(store.folder(before["routes"][0], "_reports/orphan_keys")).collect()
    assert [(r.relation, r.key_value) for r in orphans] == [("stop_times.stop_id", "9")]

    broken = _schedule(spark, long_name="New")
    broken["shapes"] = broken["shapes"].withColumn("shape_pt_lat", F.raise_error(F.lit("disk lost")))
    with pytest.raises(Exception):
        refresh_from_tables(spark, broken, v, root)
    assert store.current() == before
    assert store.table("routes").collect()[0].route_long_name == "Main"

    partial = _schedule(spark, long_name="Newer")
    partial["shapes"] = None
    refresh_from_tables(spark, partial, v, root)
    now = store.current()
    assert now["shapes"][1] == before["shapes"][1] and now["routes"][1] != before["routes"][1]
    assert store.table("routes").collect()[0].route_long_name == "Newer"


def test_refresh_reads_schedule_files(spark, scratch):
    folder = f"{scratch}/gtfs"
    os.makedirs(folder)
    files = {
        "routes": "route_id,route_short_name,route_long_name,route_type\nSF:1,1,Main,3\n",
        "stops": "stop_id,stop_name,stop_lat,stop_lon\n1,A,37.5,-122.5\n",
        "trips": "trip_id,route_id,shape_id,direction_id\nSF:t,SF:1,SF:s,0\n",
        "stop_times": "trip_id,stop_id,stop_sequence,arrival_time,departure_time\nSF:t,1,1,10:00:00,10:00:00\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}.txt", "w") as f:
            f.write(text)
    v = positions(spark, [{"vehicle_id": "A", "timestamp": ts("2026-12-01 10:00:00")}])
    counts = {r.table_name: r.rows for r in refresh_schedule(spark, folder, v, f"{scratch}/store").collect()}
    assert counts == {"routes": 1, "stops": 1, "trips": 1, "stop_times": 1}


def test_append_and_replace_entry_points(spark, scratch):
    from headway.operators.quality import validate_rows
    from headway.sources.schedule_store import replace_table
    from headway.sources.store import append_positions

    v = positions(spark, [{"vehicle_id": "A", "timestamp": ts("2026-12-31 23:00:00")}, {"vehicle_id": "B", "timestamp": ts("2027-01-01 01:00:00")}])
    assert append_positions(v, f"{scratch}/hot", "b1") == 2
    assert append_positions(v, f"{scratch}/hot", "b1") == 0
    assert PositionStore(spark, f"{scratch}/hot").weeks() == [dt.date(2026, 12, 28)]

    root = f"{scratch}/schedule"
    stops = raw_table(spark, ["stop_id", "name"], [("1", "A")])
    assert replace_table(stops, root, "stops") == 1
    assert replace_table(stops.union(raw_table(spark, ["stop_id", "name"], [("2", "B")])), root, "stops") == 2
    assert ScheduleStore(spark, root).table("stops").count() == 2

    bad = validate_rows(raw_table(spark, ["stop_id", "stop_name", "stop_lat", "stop_lon"], [(None, "x", "1", "2"), ("7", "y", "n/a", "2")]), "stops")
    assert sorted(r.reason for r in bad.collect()) == ["stop_id is missing", "stop_lat is not numeric"]


def test_unreadable_archive_file_is_reported(spark, scratch):
    root = f"{scratch}/vehicle_records"
    os.makedirs(f"{root}/2025")
    with open(f"{root}/2025/7.parquet", "wb") as f:
        f.write(b"not parquet at all")  # a made-up broken file for the test
    pq.write_table(ARROW_POSITIONS.empty_table(), f"{root}/2025/8.parquet")
    stats = {r.file_name: (r.rows, r.is_empty) for r in archive_file_stats(spark, root, 2025).collect()}
    assert stats == {"2025/7.parquet": (None, None), "2025/8.parquet": (0, True)}
    with pytest.raises(ValueError, match="cannot be read"):
        read_archive(spark, root, 2025)


def test_audit_counts_readable_files_and_lists_broken_ones(spark, scratch):
    root = f"{scratch}/vehicle_records"
    os.makedirs(f"{root}/2025")
    with open(f"{root}/2025/7.parquet", "wb") as f:
        f.write(b"not parquet at all")  # a made-up broken file for the test
    rows = {c: [None] for c in POSITION_COLUMNS} | {"id": [1], "vehicle_id": ["A"], "timestamp": [dt.datetime(2025, 2, 20, 9)], "active": [True]}
    pq.write_table(pa.table(rows, schema=ARROW_POSITIONS), f"{root}/2025/8.parquet")
    with pytest.raises(ValueError, match="7.parquet"):
        audit_archive(spark, root, 2025)
    audit = audit_archive(spark, root, 2025, skip_unreadable=True)
    (s,) = audit.summary.collect()
    assert (s.status, s.files, s.empty_files, s.total_rows) == ("ok", 2, 0, 1)
    assert [r.file_name for r in audit.files.where("rows IS NULL").collect()] == ["2025/7.parquet"]


def test_unpack_reports_broken_archives(spark, scratch):
    import zipfile

    from headway.sources.schedule_files import unpack_schedules

    zips = f"{scratch}/zips"
    os.makedirs(zips)
    with zipfile.ZipFile(f"{zips}/good.zip", "w") as zf:
        zf.writestr("stops.txt", "stop_id,stop_name\n1,A\n")
    with open(f"{zips}/broken.zip", "wb") as f:
        f.write(b"PK\x03\x04 truncated")  # a made-up broken archive for the test
    rows = unpack_schedules(spark, zips, f"{scratch}/staging").collect()
    got = sorted((r.archive.rsplit("/", 1)[-1], r.member, r.error is None) for r in rows)
    assert got == [("broken.zip", None, False), ("good.zip", "stops.txt", True)]
    assert read_schedule(spark, next(r.staged_path for r in rows if r.member).rsplit("/", 1)[0], "stops").collect()[0].stop_name == "A"


def test_an_exported_archive_is_read_without_opening_its_files_first(spark, scratch, monkeypatch):
    archive = f"{scratch}/archive"
    rows = positions(spark, [{"id": i, "vehicle_id": "A", "timestamp": ts(f"2026-12-{7 + i:02d} 10:00:00")} for i in range(14)])
    export_weeks(rows, [dt.date(2026, 12, 7), dt.date(2026, 12, 14)], archive)
    monkeypatch.setattr(archive_module, "file_footers", None)
    monkeypatch.setattr(archive_module, "read_position_files", None)
    assert _rows(read_archive(spark, archive)) == _rows(read_archive(spark, archive, 2026)) == _rows(rows)
    manifest = read_manifest(spark, archive).collect()
    assert sum(r.rows for r in manifest) == 14 and min(r.first_ts for r in manifest) == ts("2026-12-07 10:00:00")
    assert {r.file_name: r.rows for r in archive_file_stats(spark, archive).collect()} == {r.file_name: r.rows for r in manifest}
    assert audit_archive(spark, archive).summary.first().total_rows == 14

    monkeypatch.undo()
    positions(spark, [{"id": 99, "vehicle_id": "B", "timestamp": ts("2026-12-08 10:00:00")}]).write.parquet(f"{archive}/2026/extra")
    assert read_archive(spark, archive).count() == 15  # a file that no export described counts too
