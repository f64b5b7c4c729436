"""Service quality queries on small histories with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import positions, ts

from headway.operators import service


def text_table(spark, rows: list[dict]):
    columns = list(rows[0])
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def at(time: str) -> dt.datetime:
    return ts(f"2026-12-01 {time}")


def test_stale_vehicles(spark):
    p = positions(
        spark,
        [
            {"id": 1, "vehicle_id": "A", "timestamp": at("10:00:00")},
            {"id": 2, "vehicle_id": "B", "timestamp": at("09:55:00"), "stop_id": 7},
            {"id": 3, "vehicle_id": "C", "timestamp": at("09:54:59"), "route_id": "14"},
            # Equal times: the highest id counts. A late row with a high id does not.
            {"id": 4, "vehicle_id": "C", "timestamp": at("09:54:59"), "route_id": "J"},
            {"id": 5, "vehicle_id": "C", "timestamp": at("08:00:00"), "route_id": "9"},
        ],
    )
    (row,) = service.stale_vehicles(p, 300).collect()
    assert (row.vehicle_id, row.last_seen, row.seconds_behind, row.route_id) == ("C", at("09:54:59"), 301.0, "J")
    assert {r.vehicle_id for r in service.stale_vehicles(p, 0).collect()} == {"B", "C"}


def test_speed_profile(spark):
    speeds = [("14", 0.0), ("SF:14", 10.0), ("14", 20.0), ("14", None), ("14", float("nan")), ("", 5.0), (None, 5.0), ("SF:", 5.0)]
    p = positions(spark, [{"id": i, "vehicle_id": "A", "timestamp": at("10:30:00"), "route_id": r, "speed_mph": s} for i, (r, s) in enumerate(speeds)])
    (row,) = service.vehicle_speed_profile(p).collect()
    assert tuple(row) == ("14", 10, 3, 10.0, 0.0, 5.0, 10.0, 15.0, 20.0)


def history(spark):
    rows = [
        # A passes stop 1, stands at stop 2 from 10:02 on, and goes on to 3.
        ("A", "10:00:00", 1, 2, "t1"), ("A", "10:01:00", 1, 2, "t1"), ("A", "10:02:00", 2, 0, "t1"),
        ("A", "10:03:00", 2, 1, "t1"), ("A", "10:04:00", 2, 1, "t1"), ("A", "10:04:30", None, 2, "t1"), ("A", "10:06:00", 3, 2, "t1"),
        # B follows on another trip.
        ("B", "10:11:00", 1, 1, "t2"), ("B", "10:13:30", 2, 1, "t2"),
    ]
    keys = ("vehicle_id", "timestamp", "stop_id", "current_status", "trip_id")
    return positions(spark, [dict(zip(keys, (v, at(t), *rest))) | {"id": i, "route_id": "14"} for i, (v, t, *rest) in enumerate(rows)])


def test_headways(spark):
    got = {(r.stop_id, r.gaps, r.mean_gap, r.q50) for r in service.route_headways(history(spark)).collect()}
    # Stop 1 is reached at 10:01 (last row) and 10:11; stop 2 at 10:03 (first stop there) and 10:13:30.
    assert got == {(1, 1, 600.0, 600.0), (2, 1, 630.0, 630.0)}


def test_segment_travel_times(spark):
    got = {(r.from_stop_id, r.to_stop_id, r.hour, r.passages, r.mean_time, r.q25) for r in service.segment_travel_times(history(spark)).collect()}
    assert got == {(1, 2, 10, 2, 135.0, 127.5), (2, 3, 10, 1, 180.0, 180.0)}


def test_schedule_adherence(spark):
    calls = text_table(
        spark,
        [
            {"trip_id": "SF:t1", "stop_id": "2", "stop_sequence": " 4 ", "arrival_time": " 9:00:00"},
            {"trip_id": "SF:t1", "stop_id": "2", "stop_sequence": "9", "arrival_time": "11:00:00"},
            {"trip_id": "SF:t1", "stop_id": "2", "stop_sequence": "x", "arrival_time": "10:03:00"},
            {"trip_id": "SF:t9", "stop_id": "5", "stop_sequence": "1", "arrival_time": "24:10:00"},
        ],
    )
    rows = [("A", "10:00:00", 2, "t1"), ("A", "10:00:01", 2, "t1"), ("C", "00:05:00", 5, "t9"), ("D", "10:00:00", 2, None)]
    p = positions(spark, [{"id": i, "vehicle_id": v, "timestamp": at(t), "stop_id": s, "trip_id": k, "current_status": 1} for i, (v, t, s, k) in enumerate(rows)])
    got = {(r.vehicle_id, r.stop_sequence, r.due_at, r.arrived_at, r.delay_seconds) for r in service.schedule_adherence(p, calls).collect()}
    assert got == {
        ("A", 4, at("09:00:00"), at("10:00:00"), 3600.0),  # as near to 11:00, so the earlier call
        ("A", 9, at("11:00:00"), at("10:00:01"), -3599.0),
        ("C", 1, at("00:10:00"), at("00:05:00"), -300.0),  # due at 24:10 of the day before
    }


def test_route_deviation(spark):
    trips = text_table(spark, [{"trip_id": "SF:t1", "shape_id": "SF:s"}, {"trip_id": "SF:t1", "shape_id": None}])
    line = [("1", "59.9", "10.001"), ("2", "60.1", "10.001")]
    shapes = text_table(spark, [{"shape_id": "SF:s", "shape_pt_sequence": n, "shape_pt_lat": a, "shape_pt_lon": o} for n, a, o in line])
    p = positions(
        spark,
        [
            {"id": 1, "vehicle_id": "A", "timestamp": at("10:00:00"), "trip_id": "t1", "lat": 60.0, "lon": 10.0},
            {"id": 2, "vehicle_id": "A", "timestamp": at("10:01:00"), "trip_id": "t1", "lat": None, "lon": None},
            {"id": 3, "vehicle_id": "A", "timestamp": at("10:02:00"), "trip_id": "other", "lat": 60.0, "lon": 10.0},
        ],
    )
    (row,) = service.route_deviation(p, trips, shapes).collect()
    assert (row.id, row.shape_id) == (1, "SF:s")
    assert row.distance_m == pytest.approx(55.5975, abs=1e-6)
