"""Plan shapes: pushed filters, pruned scans, no Python step or cross product in the user queries."""

from __future__ import annotations

import contextlib
import io

import pytest
from helpers import positions, ts

from headway import jobs
from headway.functions.columns import week_start
from headway.operators.snapshot import latest_snapshot
from headway.sources.store import PositionStore

USER_QUERIES = [
    "current_vehicles",
    "current_vehicles_on_route",
    "vehicle_details",
    "fleet_vehicle_details",
    "active_routes",
    "route_details",
    "route_details_all",
    "route_stops",
    "route_stops_all",
    "stop_details",
    "stop_details_all",
    "stops_for_routes",
    "all_stops",
    "system_stats",
    "route_lookup_all_keys",
    "route_vehicles_per_snapshot",
    "stop_vehicles_per_snapshot",
    "system_stats_per_snapshot",
    "latest_per_vehicle",
    "observed_route_stops",
    "load_stops",
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", USER_QUERIES)
def test_no_python_and_no_cross_product(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name}: {bad}"


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.system_stats(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), EqualTo(timestamp,ScalarSubquery" in p
    assert "ReadSchema: struct<vehicle_id:string,route_id:string,speed_mph:double,timestamp:timestamp_ntz>" in p


def test_dimension_scans_read_only_used_columns(spark, sf001):
    p = plan(jobs.current_vehicles(spark, sf001))
    assert "ReadSchema: struct<route_id:string,route_short_name:string,route_long_name:string,route_type:string,route_color:string>" in p
    assert "route_desc" not in p


def test_snapshot_on_the_store_prunes_weeks(spark, scratch):
    store = PositionStore(spark, scratch)
    v = positions(spark, [
        {"vehicle_id": "A", "timestamp": ts("2026-11-02 10:00:00")},
        {"vehicle_id": "B", "timestamp": ts("2026-12-01 10:00:00")},
    ])
    store.append(v.withColumn("week_start", week_start("timestamp")), "b1")
    snap = latest_snapshot(store.positions())
    assert [r.vehicle_id for r in snap.collect()] == ["B"]
    p = plan(snap)
    assert "PartitionFilters: [isnotnull(week_start" in p and "week_start" in p.split("PartitionFilters:")[1].split("\n")[0]


def test_recent_week_snapshot_matches_full_store(spark, scratch):
    store = PositionStore(spark, scratch)
    v = positions(spark, [
        {"vehicle_id": "A", "timestamp": ts("2026-12-30 10:00:00")},
        {"vehicle_id": "B", "timestamp": ts("2027-01-03 22:00:00")},
        {"vehicle_id": "C", "timestamp": ts("2027-01-03 22:00:00")},
        {"vehicle_id": "D", "timestamp": ts("2026-12-20 08:00:00")},
    ])
    store.append(v.withColumn("week_start", week_start("timestamp")), "b1")
    late = positions(spark, [{"id": 50, "vehicle_id": "E", "timestamp": ts("2026-12-01 09:00:00")}])
    store.append(late.withColumn("week_start", week_start("timestamp")), "b2")
    recent = store.recent(1)
    assert {r.week_start for r in recent.select("week_start").distinct().collect()} == {ts("2026-12-28 00:00:00").date()}
    got = sorted(r.vehicle_id for r in latest_snapshot(recent).collect())
    assert got == sorted(r.vehicle_id for r in latest_snapshot(store.positions()).collect()) == ["B", "C"]


@pytest.mark.parametrize("name", ["with_next_stop", "with_route_by_short_name", "with_route_by_id", "stop_vehicles_per_snapshot"])
def test_history_joins_broadcast_the_checked_dimension(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


@pytest.mark.parametrize(
    "name, partial",
    [
        ("latest_per_vehicle", "partial_max(struct"),
        ("repeated_position_reports", "partial_count"),
        ("rows_per_timestamp", "partial_count"),
        ("observed_route_stops", "partial_collect_set"),
    ],
)
def test_hot_keys_are_combined_before_the_shuffle(spark, sf001, name, partial):
    assert partial in plan(getattr(jobs, name)(spark, sf001))
