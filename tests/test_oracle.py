"""Each query against a plain SQL statement of its result, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from headway import jobs
from headway.operators import aggregates_sql, dimensions_sql, quality_sql, service_sql
from headway.plans import fleet_sql

CASES = {
    "latest_snapshot": (jobs.latest_snapshot, fleet_sql.LATEST_SNAPSHOT, False),
    "latest_per_vehicle": (jobs.latest_per_vehicle, fleet_sql.LATEST_PER_VEHICLE, False),
    "all_stops": (jobs.all_stops, fleet_sql.ALL_STOPS, True),
    "with_next_stop": (jobs.with_next_stop, fleet_sql.WITH_NEXT_STOP, False),
    "with_route_by_short_name": (jobs.with_route_by_short_name, fleet_sql.WITH_ROUTE_BY_SHORT_NAME, False),
    "with_route_by_id": (jobs.with_route_by_id, fleet_sql.WITH_ROUTE_BY_ID, False),
    "match_routes": (jobs.match_routes, fleet_sql.MATCH_ROUTES, False),
    "route_lookup_all_keys": (jobs.route_lookup_all_keys, fleet_sql.ROUTE_LOOKUP_ALL_KEYS, False),
    "route_type_names": (jobs.route_type_names, fleet_sql.ROUTE_TYPE_NAMES, False),
    "route_vehicles_per_snapshot": (jobs.route_vehicles_per_snapshot, fleet_sql.ROUTE_VEHICLES_PER_SNAPSHOT, False),
    "stop_vehicles_per_snapshot": (jobs.stop_vehicles_per_snapshot, fleet_sql.STOP_VEHICLES_PER_SNAPSHOT, False),
    "system_stats_per_snapshot": (jobs.system_stats_per_snapshot, fleet_sql.SYSTEM_STATS_PER_SNAPSHOT, False),
    "rows_per_timestamp": (jobs.rows_per_timestamp, aggregates_sql.ROWS_PER_TIMESTAMP, False),
    "snapshot_size_stats": (jobs.snapshot_size_stats, aggregates_sql.SNAPSHOT_SIZE_STATS, False),
    "time_coverage": (jobs.time_coverage, aggregates_sql.TIME_COVERAGE, False),
    "audit_hot_history": (jobs.audit_hot_history, aggregates_sql.AUDIT_HOT_HISTORY, False),
    "positions_per_week": (jobs.positions_per_week, aggregates_sql.POSITIONS_PER_WEEK, False),
    "expired_weeks": (jobs.expired_weeks, aggregates_sql.EXPIRED_WEEKS, False),
    "repeated_position_reports": (jobs.repeated_position_reports, aggregates_sql.REPEATED_POSITION_REPORTS, False),
    "observed_route_stops": (jobs.observed_route_stops, aggregates_sql.OBSERVED_ROUTE_STOPS, False),
    "load_routes": (jobs.load_routes, dimensions_sql.LOAD_ROUTES, False),
    "load_stops": (jobs.load_stops, dimensions_sql.LOAD_STOPS, False),
    "load_trips": (jobs.load_trips, dimensions_sql.LOAD_TRIPS, False),
    "load_stop_times": (jobs.load_stop_times, dimensions_sql.LOAD_STOP_TIMES, False),
    "build_shapes": (jobs.build_shapes, dimensions_sql.BUILD_SHAPES, False),
    "validate_schedule_rows": (jobs.validate_schedule_rows, quality_sql.VALIDATE_SCHEDULE_ROWS, False),
    "schedule_orphan_keys": (jobs.schedule_orphan_keys, quality_sql.SCHEDULE_ORPHAN_KEYS, False),
    "bunched_vehicles": (jobs.bunched_vehicles, service_sql.BUNCHED_VEHICLES, False),
    "trip_completion": (jobs.trip_completion, service_sql.TRIP_COMPLETION, False),
    "arrival_board": (jobs.arrival_board, service_sql.ARRIVAL_BOARD, False),
    "schedule_duplicate_keys": (jobs.schedule_duplicate_keys, quality_sql.SCHEDULE_DUPLICATE_KEYS, False),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    job, sql, ordered = CASES[name]
    got = spark_rows(job(spark, tables_dir))
    want = duck_rows(duck(tables_dir), sql)
    assert diff(got, want, ordered) == ""
