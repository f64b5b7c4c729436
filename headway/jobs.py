"""Runnable jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` holds `vehicle_positions.parquet`, `feed_payloads.parquet` and the
raw schedule tables `gtfs_*.parquet`. Keys such as a route or vehicle id are
keyword arguments with an example default, so a job runs as is and a caller
can ask for any other key. Jobs that write (ingest, archive, schedule
versions) put their output below `spark.checkpoint.dir` unless given a folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import aggregates, arrivals, dimensions, positions, quality, service, snapshot
from headway.plans import fleet, ingest
from headway.session import work_path
from headway.sources import feed
from headway.sources import tables as T
from headway.sources.store import PositionStore


# The day from which retention counts unless a caller names another. It never follows the data:
# one report dated in the future would expire live weeks.
RETENTION_AS_OF = dt.date(2027, 1, 4)


class Tables:
    """Lazy access to the tables of one folder, with the cleaned schedule dimensions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def positions(self) -> DataFrame:
        return T.read_positions(self.spark, self.root)

    @property
    def payloads(self) -> DataFrame:
        return T.read_payloads(self.spark, self.root)

    def raw(self, name: str) -> DataFrame:
        return T.read_raw_schedule(self.spark, self.root, name)

    def raw_all(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in T.SCHEDULE_TABLES}

    @property
    def routes(self) -> DataFrame:
        return dimensions.clean_routes(self.raw("routes"))

    def routes_with(self, *columns: str) -> DataFrame:
        """Cleaned routes with only the given columns besides route_id."""
        return dimensions.clean_routes(self.raw("routes"), list(columns))

    @property
    def stops(self) -> DataFrame:
        return dimensions.clean_stops(self.raw("stops"))


# ---------------------------------------------------------------- snapshot and vehicles


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions at the table-wide latest timestamp, all columns, repeats kept."""
    return snapshot.latest_snapshot(Tables(spark, tables_dir).positions)


def latest_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored position of every vehicle; ties go to the highest id."""
    return snapshot.latest_per_vehicle(Tables(spark, tables_dir).positions)


def current_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot positions with next-stop name and every route sharing their short name."""
    t = Tables(spark, tables_dir)
    return fleet.current_vehicles(t.positions, t.routes_with("route_short_name", "route_long_name", "route_color", "route_type"), t.stops)


def current_vehicles_on_route(spark: SparkSession, tables_dir: str, route_key: str = "14") -> DataFrame:
    """Current vehicles whose route id (or matched short name) equals `route_key`."""
    t = Tables(spark, tables_dir)
    return fleet.current_vehicles(t.positions, t.routes_with("route_short_name", "route_long_name", "route_color", "route_type"), t.stops, route_key)


def vehicle_details(spark: SparkSession, tables_dir: str, vehicle_id: str = "1000") -> DataFrame:
    """Newest position of one vehicle with stop details and its route joined by id."""
    t = Tables(spark, tables_dir)
    return fleet.vehicle_details(t.positions, t.routes_with("route_short_name", "route_long_name", "route_color", "route_type"), t.stops, vehicle_id)


def fleet_vehicle_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle details for every vehicle at once."""
    t = Tables(spark, tables_dir)
    return fleet.fleet_vehicle_details(t.positions, t.routes_with("route_short_name", "route_long_name", "route_color", "route_type"), t.stops)


def with_next_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored position with its next stop's name and coordinates."""
    t = Tables(spark, tables_dir)
    return fleet.positions_with_next_stop(t.positions, t.stops)


def with_route_by_short_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored position joined to all routes whose short name equals its route id."""
    t = Tables(spark, tables_dir)
    return fleet.positions_with_route(t.positions, t.routes_with("route_short_name", "route_long_name", "route_color", "route_type"), "route_short_name")


def with_route_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored position joined to the route whose id equals its route id."""
    t = Tables(spark, tables_dir)
    return fleet.positions_with_route(t.positions, t.routes_with("route_short_name", "route_long_name", "route_color", "route_type"), "route_id")


# ---------------------------------------------------------------- routes


def active_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes with a vehicle in the snapshot, their distinct vehicles and type name, by short name."""
    t = Tables(spark, tables_dir)
    return fleet.active_routes(t.positions, t.routes_with("route_short_name", "route_long_name", "route_type", "route_color", "route_text_color"))


def route_details(spark: SparkSession, tables_dir: str, key: str = "14") -> DataFrame:
    """One route by id or short name with its distinct snapshot vehicles (may be zero)."""
    t = Tables(spark, tables_dir)
    return fleet.route_details(t.positions, t.routes_with("route_short_name", "route_long_name", "route_type", "route_color", "route_text_color", "route_desc"), key)


def route_details_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every route with its distinct snapshot vehicles, zero for idle routes."""
    t = Tables(spark, tables_dir)
    return fleet.route_details_all(t.positions, t.routes_with("route_short_name", "route_long_name", "route_type", "route_color", "route_text_color", "route_desc"))


def route_lookup_all_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every route id and short name resolved to the route a one-key lookup chooses."""
    t = Tables(spark, tables_dir)
    return fleet.route_lookup_all_keys(t.positions, t.routes_with("route_short_name"))


def match_routes(spark: SparkSession, tables_dir: str, keys: tuple[str, ...] = ("14", "SF:J", "1")) -> DataFrame:
    """Routes whose id or short name equals any of `keys`."""
    return fleet.matching_routes(
        Tables(spark, tables_dir).routes_with("agency_id", "route_short_name", "route_long_name", "route_type"), keys
    )


def route_type_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name of every route's route type."""
    return fleet.route_type_names(Tables(spark, tables_dir).routes_with("route_type"))


# ---------------------------------------------------------------- stops


def all_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop, served or not, by name."""
    return fleet.all_stops(Tables(spark, tables_dir).stops)


def route_stops(spark: SparkSession, tables_dir: str, key: str = "14") -> DataFrame:
    """Distinct scheduled stops of all routes matching `key`, by name."""
    t = Tables(spark, tables_dir)
    return fleet.route_stops(t.routes_with("route_short_name"), t.raw("trips"), t.raw("stop_times"), t.stops, key)


def route_stops_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per route and distinct scheduled stop it serves."""
    t = Tables(spark, tables_dir)
    return fleet.route_stops_all(t.routes_with("route_short_name"), t.raw("trips"), t.raw("stop_times"), t.stops)


def stops_for_routes(spark: SparkSession, tables_dir: str, route_list: str = "14, SF:J") -> DataFrame:
    """Distinct stops served by any route in a comma-separated list; empty gives all stops."""
    t = Tables(spark, tables_dir)
    return fleet.stops_for_route_list(t.routes_with("route_short_name"), t.raw("trips"), t.raw("stop_times"), t.stops, route_list)


def stop_details(spark: SparkSession, tables_dir: str, stop_id: str | None = None) -> DataFrame:
    """One stop's details; without `stop_id`, the stop with the smallest id."""
    t = Tables(spark, tables_dir)
    if stop_id is not None:
        return fleet.stop_details(t.positions, t.stops, stop_id)
    stops = t.stops
    first = stops.agg(F.min("stop_id")).scalar()
    one = stops.where(F.col("stop_id") == first)
    return fleet.stop_details_all(t.positions, one)


def stop_details_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stop with the distinct snapshot vehicles approaching it."""
    t = Tables(spark, tables_dir)
    return fleet.stop_details_all(t.positions, t.stops)


# ---------------------------------------------------------------- system and history


def system_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: distinct vehicles and routes, mean speed and time of the snapshot."""
    return fleet.system_stats(Tables(spark, tables_dir).positions)


def system_stats_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The system summary at every stored timestamp."""
    return fleet.system_stats_per_snapshot(Tables(spark, tables_dir).positions)


def route_vehicles_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles per route at every stored timestamp."""
    t = Tables(spark, tables_dir)
    return fleet.route_vehicles_per_snapshot(t.positions, t.routes_with())


def stop_vehicles_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct approaching vehicles per stop at every stored timestamp."""
    t = Tables(spark, tables_dir)
    return fleet.stop_vehicles_per_snapshot(t.positions, t.stops)


def rows_per_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows at each distinct timestamp (snapshot sizes)."""
    return snapshot.rows_per_timestamp(Tables(spark, tables_dir).positions)


def snapshot_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of snapshot sizes."""
    return aggregates.snapshot_size_stats(Tables(spark, tables_dir).positions)


def time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rows, first and last time and the span of the positions."""
    return aggregates.time_coverage(Tables(spark, tables_dir).positions)


def audit_hot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the stored positions: totals, coverage and snapshot sizes."""
    from headway.plans.audit import audit_positions

    return audit_positions(Tables(spark, tables_dir).positions)


def positions_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per ISO week with the week's bounds."""
    return aggregates.positions_per_week(Tables(spark, tables_dir).positions)


def expired_weeks(
    spark: SparkSession, tables_dir: str, as_of: dt.date | str = RETENTION_AS_OF, weeks: int = 2
) -> DataFrame:
    """ISO weeks old enough to move to the archive (retention in weeks before `as_of`)."""
    return aggregates.expired_weeks(Tables(spark, tables_dir).positions, as_of, weeks)


def repeated_position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of positions equal in every column but id."""
    return aggregates.repeated_position_reports(Tables(spark, tables_dir).positions)


def observed_route_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stops seen per route, for routes with enough rows and vehicles."""
    return aggregates.observed_route_stops(Tables(spark, tables_dir).positions)


# ---------------------------------------------------------------- schedule loads and checks


def load_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of all agencies, typed and de-duplicated, with an empty stops list."""
    return dimensions.load_routes(Tables(spark, tables_dir).raw("routes"))


def load_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops seen in stored positions, or all stops when none is seen."""
    t = Tables(spark, tables_dir)
    return dimensions.load_stops(t.raw("stops"), t.positions)


def load_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The realtime agency's trips by trip id prefix."""
    return dimensions.load_trips(Tables(spark, tables_dir).raw("trips"))


def load_stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The realtime agency's stop times by trip id prefix, times kept as text."""
    return dimensions.load_stop_times(Tables(spark, tables_dir).raw("stop_times"))


def build_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line geometry per schedule shape with its recorded distance."""
    return dimensions.build_shapes(Tables(spark, tables_dir).raw("shapes"))


def validate_schedule_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw schedule rows breaking a stored-table rule, with the reasons."""
    return quality.validate_schedule_rows(Tables(spark, tables_dir).raw_all())


def schedule_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key violations among the loaded schedule tables."""
    t = Tables(spark, tables_dir)
    return quality.orphan_keys(
        dimensions.load_routes(t.raw("routes")),
        dimensions.load_stops(t.raw("stops"), t.positions),
        dimensions.load_trips(t.raw("trips")),
        dimensions.load_stop_times(t.raw("stop_times")),
    )


def schedule_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by more than one row in the raw schedule and the positions."""
    t = Tables(spark, tables_dir)
    return quality.duplicate_keys(t.raw_all(), t.positions)


# ---------------------------------------------------------------- service quality


def stale_vehicles(spark: SparkSession, tables_dir: str, threshold_seconds: float = 300) -> DataFrame:
    """Vehicles not heard of for longer than the threshold, which the current snapshot leaves out."""
    return service.stale_vehicles(Tables(spark, tables_dir).positions, threshold_seconds)


def vehicle_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported speeds per route and hour of day, to spot slow segments of service."""
    return service.vehicle_speed_profile(Tables(spark, tables_dir).positions)


def route_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between successive vehicles per route and stop: the regularity a rider sees."""
    return service.route_headways(Tables(spark, tables_dir).positions)


def segment_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel times between successive stops per route and hour, to find where vehicles lose time."""
    return service.segment_travel_times(Tables(spark, tables_dir).positions)


def schedule_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early or late each vehicle reached each scheduled stop: the basis of punctuality reports."""
    t = Tables(spark, tables_dir)
    return service.schedule_adherence(t.positions, t.raw("stop_times"))


def route_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each position from its trip's planned line, to find detours and bad fixes."""
    t = Tables(spark, tables_dir)
    return service.route_deviation(t.positions, t.raw("trips"), t.raw("shapes"))


def bunched_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of vehicles of one route reaching a stop within a minute: the start of most irregular service."""
    return service.bunched_vehicles(Tables(spark, tables_dir).positions)


def trip_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each trip's scheduled stops that a vehicle was seen at per day, to find cut-short trips."""
    t = Tables(spark, tables_dir)
    return service.trip_completion(t.positions, t.raw("stop_times"))


def arrival_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stop, the vehicles on their way to it and when each will get there."""
    t = Tables(spark, tables_dir)
    return arrivals.arrival_board(t.positions, t.raw("stop_times"))


def daily_service_report(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Publishes trips run, completion, punctuality and bunching per route and day; returns all published reports."""
    from headway.plans.service_report import ReportStore, daily_service

    t = Tables(spark, tables_dir)
    store = ReportStore(spark, store_root or work_path(spark, "service-reports"))
    store.publish(daily_service(t.positions, t.raw("trips"), t.raw("stop_times")))
    return store.read()


# ---------------------------------------------------------------- realtime feed


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed feed file: status, header time and entity counts."""
    return feed.feed_file_summary(feed.decode_files(Tables(spark, tables_dir).payloads))


def decode_feed_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed entity, plus an error row per undecodable file."""
    return feed.feed_entities(feed.decode_feed(Tables(spark, tables_dir).payloads))


def normalize_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded vehicle position flattened with the null and default rules."""
    return positions.normalize_positions(feed.decode_feed(Tables(spark, tables_dir).payloads))


def validate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each normalized position judged against the stored table's rules."""
    validated = ingest.validated_positions(Tables(spark, tables_dir).payloads)
    return validated.select("path", "entity_index", "stop_int", "accepted", "reject_reason")


STORED_COLUMNS = [
    "path",
    "entity_index",
    "id",
    "vehicle_id",
    "route_id",
    "lat",
    "lon",
    "bearing",
    "speed_mph",
    "timestamp",
    "active",
    "trip_id",
    "direction_id",
    "current_stop_sequence",
    "current_status",
    "stop_id",
    "occupancy",
    "week_start",
]


def ingest_feed_batch(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, batch_key: str = "backfill"
) -> DataFrame:
    """Ingests every landed file of the table folder into a position store; returns the stored rows."""
    store = PositionStore(spark, store_root or work_path(spark, "positions"))
    ingest.ingest_payloads(Tables(spark, tables_dir).payloads, store, batch_key)
    return store.read().select(*STORED_COLUMNS)


# ---------------------------------------------------------------- archive and schedule versions


def export_weeks(
    spark: SparkSession, tables_dir: str, archive_root: str | None = None, as_of: dt.date | str = RETENTION_AS_OF, weeks: int = 2
) -> DataFrame:
    """Exports the expired weeks of the stored positions to an archive; rows per week."""
    from headway.plans.archive import export_weeks as export

    positions = Tables(spark, tables_dir).positions
    expired = [r.week_start for r in aggregates.expired_weeks(positions, as_of, weeks).collect()]
    return export(positions, expired, archive_root or work_path(spark, "archive"))


def update_route_stops(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Loads routes, sets their observed stops and publishes them as a new routes version."""
    from headway.plans.schedule import publish_route_stops

    t = Tables(spark, tables_dir)
    routes = dimensions.load_routes(t.raw("routes"))
    published = publish_route_stops(spark, routes, t.positions, store_root or work_path(spark, "schedule"))
    return published.select("route_id", "stops")
