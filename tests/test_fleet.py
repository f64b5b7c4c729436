"""Fleet, route and stop queries on one small world whose answers are written out by hand."""

from __future__ import annotations

import pytest

from headway import jobs
from headway.schemas import POSITION_COLUMNS, POSITIONS
from helpers import ts

NOW, BEFORE = ts("2026-12-01 10:00:00"), ts("2026-12-01 09:59:30")


def text(spark, folder, name, columns, rows):
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split()))
    frame.write.parquet(f"{folder}/gtfs_{name}.parquet")


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    """Two routes share the short name 14; two vehicles report now, one reported just before."""
    folder = str(tmp_path_factory.mktemp("world"))
    rows = [
        {"id": 1, "vehicle_id": "1000", "route_id": "14", "timestamp": NOW, "stop_id": 5, "speed_mph": 4.0},
        {"id": 2, "vehicle_id": "1001", "route_id": "SF:J", "timestamp": NOW, "stop_id": 5, "speed_mph": 8.0},
        {"id": 3, "vehicle_id": "1002", "route_id": "SF:J", "timestamp": BEFORE, "stop_id": 6},
        {"id": 4, "vehicle_id": "1000", "route_id": "SF:J", "timestamp": BEFORE, "stop_id": 6},
    ]
    full = [tuple({"active": True, **r}.get(c) for c in POSITION_COLUMNS) for r in rows]
    spark.createDataFrame(full, POSITIONS).write.parquet(f"{folder}/vehicle_positions.parquet")
    text(
        spark, folder, "routes",
        "route_id agency_id route_short_name route_long_name route_desc route_type route_url route_color route_text_color route_sort_order",
        [
            ("SF:14", "SF", "14", "Mission", None, "3", None, "005500", None, "1"),
            ("EB:14", "EB", "14", "Hills", None, "3", None, None, None, "2"),
            ("SF:J", "SF", "J", "Church", None, "0", None, None, None, "3"),
        ],
    )
    text(spark, folder, "stops", "stop_id stop_name stop_lat stop_lon", [("5", "First", "37.1", "-122.1"), ("6", "Second", "37.2", "-122.2"), ("7", "Third", None, None)])
    text(spark, folder, "trips", "route_id trip_id direction_id shape_id", [("SF:14", "SF:a", "0", None), ("SF:J", "SF:b", "0", None), ("EB:14", "EB:c", "0", None)])
    text(
        spark, folder, "stop_times", "trip_id stop_id stop_sequence arrival_time departure_time",
        [("SF:a", "6", "1", None, None), ("SF:a", "5", "2", None, None), ("SF:b", "7", "1", None, None), ("EB:c", "7", "1", None, None), ("SF:a", "5", "9", None, None)],
    )
    return folder


def values(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_current_vehicles(spark, world):
    got = values(jobs.current_vehicles(spark, world), "vehicle_id", "next_stop_name", "route_long_name")
    assert sorted(got, key=str) == [("1000", "First", "Hills"), ("1000", "First", "Mission"), ("1001", "First", None)]
    assert {r[0] for r in values(jobs.current_vehicles_on_route(spark, world), "vehicle_id")} == {"1000"}


def test_vehicle_details(spark, world):
    assert values(jobs.vehicle_details(spark, world), "vehicle_id", "timestamp", "next_stop_lat", "route_long_name") == [("1000", NOW, 37.1, None)]
    got = values(jobs.fleet_vehicle_details(spark, world), "vehicle_id", "next_stop_name", "route_long_name")
    assert sorted(got) == [("1000", "First", None), ("1001", "First", "Church"), ("1002", "Second", "Church")]


def test_routes(spark, world):
    assert values(jobs.active_routes(spark, world), "route_id", "active_vehicles", "route_type_name") == [("SF:J", 1, "Tram/Light Rail")]
    assert sorted(values(jobs.route_details_all(spark, world), "route_id", "active_vehicles")) == [("EB:14", 0), ("SF:14", 0), ("SF:J", 1)]
    assert values(jobs.route_details(spark, world), "route_id", "route_long_name", "active_vehicles") == [("EB:14", "Hills", 0)]


def test_stops(spark, world):
    assert values(jobs.route_stops(spark, world), "stop_id", "name") == [("5", "First"), ("6", "Second")]
    assert values(jobs.stops_for_routes(spark, world), "stop_id") == [("5",), ("6",), ("7",)]
    assert sorted(values(jobs.route_stops_all(spark, world), "route_id", "stop_id")) == [("SF:14", "5"), ("SF:14", "6"), ("SF:J", "7")]
    assert sorted(values(jobs.stop_details_all(spark, world), "stop_id", "vehicles_approaching")) == [("5", 2), ("6", 0), ("7", 0)]
    assert values(jobs.stop_details(spark, world), "stop_id", "vehicles_approaching") == [("5", 2)]


def test_system_stats(spark, world):
    assert values(jobs.system_stats(spark, world), "total_vehicles", "total_routes", "avg_speed", "last_update") == [(2, 2, 6.0, NOW)]
