"""Edge cases of the query semantics, on small inputs built in each test."""

from __future__ import annotations

import datetime as dt

from helpers import positions, raw_routes, raw_stops, raw_table, ts

from headway.functions.columns import epoch_to_local, iso_week, iso_year, route_type_name, shortest_decimal, week_start
from headway.operators import aggregates, dimensions
from headway.operators.snapshot import latest_per_vehicle, latest_snapshot
from headway.plans import fleet


def test_snapshot_is_table_wide_latest_second(spark):
    v = positions(spark, [
        {"vehicle_id": "A", "timestamp": ts("2026-12-01 10:00:00")},
        {"vehicle_id": "B", "timestamp": ts("2026-12-01 09:59:59")},
    ])
    assert [r.vehicle_id for r in latest_snapshot(v).collect()] == ["A"]
    assert sorted(r.vehicle_id for r in latest_per_vehicle(v).collect()) == ["A", "B"]


def test_latest_per_vehicle_ties_go_to_highest_id(spark):
    v = positions(spark, [
        {"id": 5, "vehicle_id": "A", "timestamp": ts("2026-12-01 10:00:00"), "route_id": "x"},
        {"id": 9, "vehicle_id": "A", "timestamp": ts("2026-12-01 10:00:00"), "route_id": "y"},
        {"id": 20, "vehicle_id": "A", "timestamp": ts("2026-11-30 10:00:00"), "route_id": "late"},
    ])
    (row,) = latest_per_vehicle(v).collect()
    assert (row.id, row.route_id) == (9, "y")


def test_shared_short_name_repeats_current_rows(spark):
    routes = dimensions.clean_routes(raw_routes(spark, [
        {"route_id": "SF:1", "route_short_name": "1", "route_type": "3"},
        {"route_id": "AC:1", "route_short_name": "1", "route_type": "3"},
    ]))
    stops = dimensions.clean_stops(raw_stops(spark, [{"stop_id": "7", "stop_name": "Main"}]))
    v = positions(spark, [{"vehicle_id": "A", "route_id": "1", "stop_id": 7, "timestamp": ts("2026-12-01 10:00:00")}])
    cur = fleet.current_vehicles(v, routes, stops).collect()
    assert len(cur) == 2 and {r.next_stop_name for r in cur} == {"Main"}
    (det,) = fleet.vehicle_details(v, routes, stops, "A").collect()
    assert det.route_short_name is None
    assert fleet.active_routes(v, routes).count() == 0


def test_integer_stop_never_meets_zero_padded_id(spark):
    stops = dimensions.clean_stops(raw_stops(spark, [{"stop_id": "05358", "stop_name": "Padded"}]))
    v = positions(spark, [{"vehicle_id": "A", "stop_id": 5358, "timestamp": ts("2026-12-01 10:00:00")}])
    (row,) = fleet.positions_with_next_stop(v, stops).collect()
    assert row.next_stop_name is None


def test_local_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(1762072200,), (1762075800,)], "e long")
        got = [r.t for r in df.select(epoch_to_local("e", "America/Los_Angeles").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2025, 11, 2, 1, 30), dt.datetime(2025, 11, 2, 1, 30)]


def test_iso_weeks_at_year_end(spark):
    df = spark.createDataFrame([(ts("2025-12-28 12:00:00"),), (ts("2025-12-29 00:00:00"),), (ts("2025-12-31 23:00:00"),), (ts("2026-12-31 08:00:00"),)], "t timestamp_ntz")
    got = [(r.y, r.w, r.s) for r in df.select(iso_year("t").alias("y"), iso_week("t").alias("w"), week_start("t").alias("s")).collect()]
    assert got == [
        (2025, 52, dt.date(2025, 12, 22)),
        (2026, 1, dt.date(2025, 12, 29)),
        (2026, 1, dt.date(2025, 12, 29)),
        (2026, 53, dt.date(2026, 12, 28)),
    ]


def test_expiry_compares_dates_not_names(spark):
    days = [ts("2025-02-18 10:00:00"), ts("2025-02-25 10:00:00"), ts("2025-03-04 10:00:00"), ts("2025-03-11 10:00:00")]
    v = positions(spark, [{"vehicle_id": "A", "timestamp": d} for d in days])
    got = [(r.iso_year, r.iso_week) for r in aggregates.expired_weeks(v, "2025-03-12", 2).collect()]
    assert got == [(2025, 8)]


def test_binary_name_order_nulls_last(spark):
    stops = dimensions.clean_stops(raw_stops(spark, [
        {"stop_id": "a", "stop_name": "9"}, {"stop_id": "b", "stop_name": "10"}, {"stop_id": "c", "stop_name": None},
    ]))
    assert [r.name for r in fleet.all_stops(stops).collect()] == ["10", "9", None]


def test_route_type_names(spark):
    df = spark.createDataFrame([(5,), (8,), (None,)], "t int")
    assert [r.n for r in df.select(route_type_name("t").alias("n")).collect()] == ["Cable Car", "Unknown", "Unknown"]


def test_repeated_route_id_keeps_smallest_long_name(spark):
    routes = dimensions.load_routes(raw_routes(spark, [
        {"route_id": "R", "route_long_name": None, "route_type": "3"},
        {"route_id": "R", "route_long_name": "b", "route_type": " 4 "},
        {"route_id": "R", "route_long_name": "a", "route_type": "1.5"},
        {"route_id": None, "route_long_name": "z"},
    ])).collect()
    assert [(r.route_id, r.route_long_name, r.route_type) for r in routes] == [("R", "a", None)]


def test_system_stats_on_empty_table(spark):
    (row,) = fleet.system_stats(positions(spark, [])).collect()
    assert (row.total_vehicles, row.total_routes, row.avg_speed, row.last_update) == (0, 0, None, None)


def test_snapshot_size_distribution(spark):
    rows = []
    for k, n in enumerate([1, 2, 4, 10]):
        rows += [{"vehicle_id": str(i), "timestamp": ts("2026-12-01 10:00:00") + dt.timedelta(minutes=k)} for i in range(n)]
    (s,) = aggregates.snapshot_size_stats(positions(spark, rows)).collect()
    assert (s.n, s.mean, round(s.std, 6), s.q25, s.q50, s.q75, s.min, s.max) == (4, 4.25, 4.031129, 1.75, 3.0, 5.5, 1, 10)


def test_observed_route_stops_thresholds_and_update(spark):
    def group(route, n, vehicles):
        return [{"route_id": route, "vehicle_id": str(i % vehicles), "stop_id": 10 - i % 3, "timestamp": ts("2026-12-01 10:00:00")} for i in range(n)]

    v = positions(spark, group("five", 5, 2) + group("one", 6, 1) + group("ok", 6, 2) + [{"route_id": "ok", "vehicle_id": "9"}])
    obs = {r.route_id: r.stops for r in aggregates.observed_route_stops(v).collect()}
    assert obs == {"ok": ["8", "9", "10"]}
    routes = dimensions.load_routes(raw_routes(spark, [{"route_id": r} for r in ("five", "one", "ok")]))
    updated = {r.route_id: r.stops for r in aggregates.update_route_stops(routes, v).collect()}
    assert updated == {"five": None, "one": None, "ok": ["8", "9", "10"]}


def test_shapes_order_single_points_and_null_distance(spark):
    cols = ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"]
    raw = raw_table(spark, cols, [
        ("SF:a", "37.5", "-122.0", "10", None),
        ("SF:a", "37.25", "-122.5", "2", None),
        ("SF:a", "38", "-122.25", "1", None),
        ("SF:a", "38", "-122.25", "1", None),
        ("SF:b", "37.0", "-122.0", "1", "5"),
        ("NB:c", "37.0", "-122.0", "1", "5"),
        ("NB:c", "37.1", "-122.0", "2", "5"),
    ])
    (row,) = dimensions.build_shapes(raw).collect()
    assert row.shape_id == "SF:a" and row.n_points == 3 and row.total_distance is None
    assert row.route_line == "LINESTRING(-122.25 38.0, -122.5 37.25, -122.0 37.5)"


def test_shortest_decimal(spark):
    df = spark.createDataFrame([(38.0,), (0.0001,), (-122.4194,), (37.80238342285156,), (None,)], "x double")
    got = [r.t for r in df.select(shortest_decimal("x").alias("t")).collect()]
    assert got == ["38.0", "0.0001", "-122.4194", "37.80238342285156", None]


def test_load_stops_falls_back_to_all_stops(spark):
    raw = raw_stops(spark, [{"stop_id": "1", "stop_name": "x"}, {"stop_id": "2", "stop_name": "y"}])
    none_seen = positions(spark, [{"vehicle_id": "A", "timestamp": ts("2026-12-01 10:00:00")}])
    one_seen = positions(spark, [{"vehicle_id": "A", "stop_id": 2, "timestamp": ts("2026-12-01 10:00:00")}])
    assert sorted(r.stop_id for r in dimensions.load_stops(raw, none_seen).collect()) == ["1", "2"]
    assert [r.stop_id for r in dimensions.load_stops(raw, one_seen).collect()] == ["2"]


def test_route_stops_counts_only_agency_trips(spark):
    routes = dimensions.clean_routes(raw_routes(spark, [{"route_id": "SF:1", "route_short_name": "1"}, {"route_id": "SFC:1", "route_short_name": "1"}]))
    trips = raw_table(spark, ["trip_id", "route_id"], [("SF:t1", "SF:1"), ("SFC:t2", "SFC:1"), ("NB:t3", "SF:1")])
    stop_times = raw_table(spark, ["trip_id", "stop_id"], [("SF:t1", "s1"), ("SFC:t2", "s2"), ("NB:t3", "s3")])
    stops = dimensions.clean_stops(raw_stops(spark, [{"stop_id": s, "stop_name": s} for s in ("s1", "s2", "s3")]))
    got = [r.stop_id for r in fleet.route_stops(routes, trips, stop_times, stops, "1").collect()]
    assert got == ["s1", "s2"]
    assert [r.stop_id for r in fleet.stops_for_route_list(routes, trips, stop_times, stops, "  ").collect()] == ["s1", "s2", "s3"]


def test_repeated_reports_group_nulls_together(spark):
    base = {"vehicle_id": "A", "timestamp": ts("2026-12-01 10:00:00"), "bearing": None, "lat": 1.5}
    v = positions(spark, [dict(base, id=3), dict(base, id=1), dict(base, id=2, lat=1.25)])
    (row,) = aggregates.repeated_position_reports(v).collect()
    assert (row.first_id, row.copies) == (1, 2)


def test_time_coverage_picks_first_time_column(spark):
    df = spark.createDataFrame([("a", ts("2026-01-01 00:00:00")), ("b", ts("2026-01-01 00:01:30"))], "name string, Event_Time timestamp_ntz")
    (row,) = aggregates.time_coverage(df).collect()
    assert (row.time_column, row.total_rows, row.span_seconds) == ("Event_Time", 2, 90)


def test_route_lookup_prefers_exact_id(spark):
    routes = dimensions.clean_routes(raw_routes(spark, [
        {"route_id": "3", "route_short_name": "X"},
        {"route_id": "AC:3", "route_short_name": "3"},
        {"route_id": "SF:3", "route_short_name": "3"},
        {"route_id": "SF:9", "route_short_name": "9"},
        {"route_id": "AC:9", "route_short_name": "9"},
    ]))
    v = positions(spark, [{"vehicle_id": "A", "route_id": "AC:9", "timestamp": ts("2026-12-01 10:00:00")}])
    got = {r.route_key: (r.route_id, r.active_vehicles) for r in fleet.route_lookup_all_keys(v, routes).collect()}
    assert got["3"] == ("3", 0) and got["9"] == ("AC:9", 1) and got["X"] == ("3", 0)
    (one,) = fleet.route_details(v, routes, "9").collect()
    assert (one.route_id, one.active_vehicles) == ("AC:9", 1)


def test_week_bucket_bounds(spark):
    from headway.functions.columns import week_bucket

    df = spark.createDataFrame([(ts("2027-01-03 23:59:59"),)], "t timestamp_ntz")
    (b,) = [r.b for r in df.select(week_bucket("t").alias("b")).collect()]
    assert (b.iso_year, b.iso_week, b.week_start, b.week_end) == (2026, 53, dt.date(2026, 12, 28), dt.date(2027, 1, 4))


def test_repeated_trip_ties_prefer_set_values(spark):
    raw = raw_table(spark, ["trip_id", "route_id", "shape_id", "direction_id"], [
        ("SF:t", "SF:1", None, "0"),
        ("SF:t", "SF:1", "SF:s", "0"),
        ("SF:t", None, "SF:z", "1"),
        ("SF:t", "SF:1", "SF:s", "0"),
    ])
    (row,) = dimensions.load_trips(raw).collect()
    assert (row.route_id, row.shape_id, row.direction_id) == ("SF:1", "SF:s", 0)


def test_archive_week_from_either_layout(spark):
    from headway.functions.columns import archive_week

    paths = [
        "s3a://b/vehicle_records/iso_year=2026/iso_week=51/part-00003-x.snappy.parquet",
        "file:/data/vehicle_records/2026/9.parquet",
        "file:/data/vehicle_records/2026/notes.txt",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [(r.w.iso_year, r.w.iso_week) for r in df.select(archive_week("p").alias("w")).collect()]
    assert got == [(2026, 51), (2026, 9), (None, None)]


def test_one_key_lookups_of_unknown_keys_give_no_rows(spark):
    routes = dimensions.clean_routes(raw_routes(spark, [{"route_id": "SF:1", "route_short_name": "1"}]))
    stops = dimensions.clean_stops(raw_stops(spark, [{"stop_id": "7", "stop_name": "Main"}]))
    v = positions(spark, [
        {"vehicle_id": "A", "route_id": "1", "stop_id": 7, "timestamp": ts("2026-12-01 10:00:00")},
        {"vehicle_id": "B", "route_id": "SF:1", "stop_id": 7, "timestamp": ts("2026-12-01 10:00:00")},
    ])
    assert fleet.vehicle_details(v, routes, stops, "nope").count() == 0
    assert fleet.route_details(v, routes, "nope").count() == 0
    assert fleet.stop_details(v, stops, "nope").count() == 0
    (one,) = fleet.stop_details(v, stops, "7").collect()
    assert one.vehicles_approaching == 2
    assert fleet.current_vehicles(v, routes, stops, "").count() == 2
    assert [r.vehicle_id for r in fleet.current_vehicles(v, routes, stops, "1").collect()] == ["A"]
    (idle,) = fleet.route_details(positions(spark, [{"vehicle_id": "C", "route_id": "x", "timestamp": ts("2026-12-01 10:00:00")}]), routes, "1").collect()
    assert (idle.route_id, idle.active_vehicles) == ("SF:1", 0)


def test_results_do_not_depend_on_the_session_zone(spark, sf001):
    from collections import Counter

    from compare import spark_rows

    from headway import jobs

    names = ["normalize_positions", "expired_weeks", "positions_per_week", "time_coverage", "latest_snapshot"]
    runs = {}
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            runs[tz] = {n: Counter(spark_rows(getattr(jobs, n)(spark, sf001))) for n in names}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert runs["UTC"] == runs["America/New_York"]
