"""Daily reports, arrival boards and schedule comparisons on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from helpers import positions, raw_table, ts

from headway.operators.arrivals import arrival_board
from headway.operators.schedule_changes import schedule_changes
from headway.plans.service_report import ReportStore

CALLS = ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"]


def test_reporting_a_day_again_replaces_its_rows(spark, scratch):
    store = ReportStore(spark, scratch)
    report = lambda *rows: spark.createDataFrame(
        [(route, dt.date(2026, 12, day), trips, 0.5, 0, None, 0) for route, day, trips in rows],
        "route string, report_date date, trips long, mean_share double, arrivals long, mean_delay double, bunched_pairs long",
    )
    told = lambda: sorted((r.route, r.report_date.day, r.trips) for r in store.read().collect())
    assert told() == [] and store.publish(report()) == 0
    assert store.publish(report(("14", 1, 5), ("J", 1, 6), ("14", 2, 7))) == 2
    assert store.publish(report(("14", 1, 8), ("14", 3, 9))) == 2
    assert told() == [("14", 1, 8), ("14", 2, 7), ("14", 3, 9)]


def test_arrival_board(spark):
    calls = [("SF:t", "1", "1", "23:58:00", None), ("SF:t", "2", " 2", " 24:01:00", None), ("SF:t", "2", "2", "24:01:00", None)]
    calls += [("SF:t", "3", "3", None, None), ("SF:t", "1", "4", "24:05:30", None), ("SF:u", "1", "1", "10:00:00", None)]
    at = ts("2026-12-01 23:59:00")
    rows = [("A", at, "t", 2), ("B", at - dt.timedelta(seconds=301), "t", 2), ("C", at, "u", 9), ("D", at, None, 1), ("E", at, "t", 1)]
    p = positions(spark, [dict(zip(("vehicle_id", "timestamp", "trip_id", "stop_id"), r)) for r in rows])
    got = sorted((r.vehicle_id, r.stop_sequence, r.stop_id, (r.arrives_at - at).total_seconds()) for r in arrival_board(p, raw_table(spark, CALLS, calls)).collect())
    assert got == [("A", 2, "2", 0), ("A", 4, "1", 270), ("E", 1, "1", 0), ("E", 2, "2", 180), ("E", 4, "1", 450)]


def test_schedule_changes(spark):
    trips = lambda *rows: raw_table(spark, ["route_id", "trip_id"], list(rows))
    calls = lambda *rows: raw_table(spark, CALLS, [(*r, None, None) for r in rows])
    old = trips(("a", "1"), ("a", "2"), ("b", "3"), ("c", "4"), (None, "5")), calls(("1", "x", "1"), ("2", "y", "1"), ("3", "x", None), ("4", "z", "1"))
    new = trips(("a", "1"), ("a", "1"), ("b", "3"), ("b", "6"), ("c", "4")), calls(("1", "x", "2"), ("3", "x", None), ("3", "x", None), ("4", "z", "1"), ("6", "w", "1"))
    assert sorted(map(tuple, schedule_changes(*old, *new).collect())) == [("a", 0, 1, 1, 0, 1), ("b", 1, 0, 0, 1, 0)]
    assert sorted(map(tuple, schedule_changes(*new, *old).collect())) == [("a", 1, 0, 1, 1, 0), ("b", 0, 1, 0, 0, 1)]
    assert schedule_changes(*old, *old).collect() == []
