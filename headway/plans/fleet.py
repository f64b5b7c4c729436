"""User-level queries over positions and the schedule: vehicles, routes, stops, stats.

Each function takes DataFrames and returns a lazy DataFrame. `routes` and
`stops` are the cleaned dimensions of `headway.operators.dimensions`
(`clean_routes`, `clean_stops`); `trips_raw` and `stop_times_raw` are the raw
schedule text tables. The one-key forms answer for a single id; the `_all`
forms answer for every key in one job, which is how they should run on a
large history.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import route_type_name, stop_key
from headway.operators.aggregates import fleet_summary, vehicles_per_route, vehicles_per_stop
from headway.operators.dimensions import DEFAULT_AGENCY_PREFIX
from headway.operators.joins import (
    bounded_broadcast,
    match_routes,
    route_stop_pairs,
    served_stop_ids,
    with_next_stop,
    with_route,
)
from headway.operators.snapshot import latest_per_vehicle, latest_snapshot

VEHICLE_COLUMNS = [
    "timestamp",
    "vehicle_id",
    "route_id",
    "lat",
    "lon",
    "bearing",
    "speed_mph",
    "active",
    "trip_id",
    "occupancy",
]
ROUTE_DETAIL_COLUMNS = ["route_short_name", "route_long_name", "route_color", "route_type"]


def _by_name(df: DataFrame) -> DataFrame:
    """Binary order of names ('10' before '9'), NULLs last, then by stop id."""
    return df.orderBy(F.col("name").asc_nulls_last(), F.col("stop_id").asc())


# ---------------------------------------------------------------- vehicles


def current_vehicles(positions: DataFrame, routes: DataFrame, stops: DataFrame, route_key: str | None = None) -> DataFrame:
    """Snapshot positions with next-stop name and every route sharing their short name.

    With `route_key`, only vehicles whose route_id equals it; since routes are
    joined on short name = route_id, a short-name match implies the same route_id,
    so the filter is applied to the snapshot before both joins.
    """
    snap = latest_snapshot(positions)
    if route_key:
        snap = snap.where(F.col("route_id") == F.lit(route_key))
    joined = with_route(with_next_stop(snap, stops, coordinates=False), routes, "route_short_name")
    return joined.select(
        *VEHICLE_COLUMNS, F.col("stop_id").alias("next_stop_id"), "next_stop_name", *ROUTE_DETAIL_COLUMNS
    )


def _vehicle_details(newest: DataFrame, routes: DataFrame, stops: DataFrame) -> DataFrame:
    joined = with_route(with_next_stop(newest, stops, coordinates=True), routes, "route_id")
    return joined.select(
        *VEHICLE_COLUMNS,
        F.col("stop_id").alias("next_stop_id"),
        "next_stop_name",
        "next_stop_lat",
        "next_stop_lon",
        *ROUTE_DETAIL_COLUMNS,
    )


def _detail_input(positions: DataFrame) -> DataFrame:
    """Only the columns vehicle details use (id breaks timestamp ties), so the scan is pruned."""
    return positions.select("id", *VEHICLE_COLUMNS, "stop_id")


def vehicle_details(positions: DataFrame, routes: DataFrame, stops: DataFrame, vehicle_id: str) -> DataFrame:
    """Newest row of one vehicle anywhere in history, with stop details and its route by id."""
    return _vehicle_details(latest_per_vehicle(_detail_input(positions), vehicle_id), routes, stops)


def fleet_vehicle_details(positions: DataFrame, routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Vehicle details of every vehicle in one job."""
    return _vehicle_details(latest_per_vehicle(_detail_input(positions)), routes, stops)


# ---------------------------------------------------------------- routes


def _route_output(df: DataFrame, with_desc: bool) -> DataFrame:
    cols = ["route_id", "route_short_name", "route_long_name"]
    cols += ["route_desc"] if with_desc else []
    cols += ["route_type", "route_color", "route_text_color", "active_vehicles"]
    return df.select(*cols, route_type_name("route_type").alias("route_type_name"))


def active_routes(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes with a vehicle in the snapshot, by short name then id.

    Counts are aggregated first and then joined, so only routes with vehicles
    reach the join (the outer join of the API reduces to an inner one).
    """
    counts = vehicles_per_route(latest_snapshot(positions))
    out = routes.join(counts, "route_id")
    return _route_output(out, with_desc=False).orderBy(
        F.col("route_short_name").asc_nulls_last(), F.col("route_id").asc()
    )


def route_details_all(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Every route with its distinct snapshot vehicles, zero for idle routes."""
    counts = vehicles_per_route(latest_snapshot(positions))
    out = routes.join(counts, "route_id", "left").withColumn(
        "active_vehicles", F.coalesce(F.col("active_vehicles"), F.lit(0).cast("bigint"))
    )
    return _route_output(out, with_desc=True)


def route_details(positions: DataFrame, routes: DataFrame, key: str) -> DataFrame:
    """One route by id or short name: an exact id wins, else the smallest route_id."""
    chosen = (
        match_routes(routes, [key])
        .orderBy((F.col("route_id") != F.lit(key)).asc(), F.col("route_id").asc())
        .limit(1)
    )
    # The chosen route is only known at run time, so count over every candidate id.
    candidates = match_routes(routes, [key]).select("route_id")
    snap = latest_snapshot(positions).join(candidates, "route_id", "left_semi")
    counts = vehicles_per_route(snap)
    out = chosen.join(counts, "route_id", "left").withColumn(
        "active_vehicles", F.coalesce(F.col("active_vehicles"), F.lit(0).cast("bigint"))
    )
    return _route_output(out, with_desc=True)


def route_lookup_all_keys(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Every id and short name resolved to the route a one-key lookup chooses.

    A key equal to some route_id resolves to that route; a key that is only a
    short name resolves to the smallest route_id carrying it.
    """
    by_id = routes.select(F.col("route_id").alias("route_key"), "route_id")
    by_name = (
        routes.where(F.col("route_short_name").isNotNull())
        .groupBy(F.col("route_short_name").alias("route_key"))
        .agg(F.min("route_id").alias("route_id"))
        .join(by_id.select("route_key"), "route_key", "left_anti")
    )
    chosen = by_id.unionByName(by_name)
    counts = vehicles_per_route(latest_snapshot(positions))
    return (
        chosen.join(routes.select("route_id", "route_short_name"), "route_id")
        .join(counts, "route_id", "left")
        .select(
            "route_key",
            "route_id",
            "route_short_name",
            F.coalesce(F.col("active_vehicles"), F.lit(0).cast("bigint")).alias("active_vehicles"),
        )
    )


def route_type_names(routes: DataFrame) -> DataFrame:
    return routes.select("route_id", "route_type", route_type_name("route_type").alias("route_type_name"))


def matching_routes(routes: DataFrame, keys: Iterable[str]) -> DataFrame:
    return match_routes(routes, keys).select(
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_type"
    )


# ---------------------------------------------------------------- stops


def all_stops(stops: DataFrame) -> DataFrame:
    """Every stop, served or not, by name."""
    return _by_name(stops.select("stop_id", "name", "lat", "lon"))


def stops_for_routes(
    routes: DataFrame,
    trips_raw: DataFrame,
    stop_times_raw: DataFrame,
    stops: DataFrame,
    keys: Iterable[str],
    prefix: str = DEFAULT_AGENCY_PREFIX,
) -> DataFrame:
    """Distinct scheduled stops of all routes matching any key, by name."""
    matched = match_routes(routes, keys).select("route_id")
    served = served_stop_ids(matched, trips_raw, stop_times_raw, prefix)
    return _by_name(stops.join(served, "stop_id", "left_semi").select("stop_id", "name", "lat", "lon"))


def route_stops(
    routes: DataFrame,
    trips_raw: DataFrame,
    stop_times_raw: DataFrame,
    stops: DataFrame,
    key: str,
    prefix: str = DEFAULT_AGENCY_PREFIX,
) -> DataFrame:
    """Distinct scheduled stops of every route whose id or short name is `key`."""
    return stops_for_routes(routes, trips_raw, stop_times_raw, stops, [key], prefix)


def stops_for_route_list(
    routes: DataFrame,
    trips_raw: DataFrame,
    stop_times_raw: DataFrame,
    stops: DataFrame,
    route_list: str,
    prefix: str = DEFAULT_AGENCY_PREFIX,
) -> DataFrame:
    """Stops for a comma-separated list of route keys; an empty list gives all stops."""
    if not route_list or not route_list.strip():
        return all_stops(stops)
    keys = [k.strip() for k in route_list.split(",")]
    return stops_for_routes(routes, trips_raw, stop_times_raw, stops, keys, prefix)


def route_stops_all(
    routes: DataFrame,
    trips_raw: DataFrame,
    stop_times_raw: DataFrame,
    stops: DataFrame,
    prefix: str = DEFAULT_AGENCY_PREFIX,
) -> DataFrame:
    """One row per route and distinct stop it serves, for all routes at once."""
    pairs = route_stop_pairs(trips_raw, stop_times_raw, prefix).join(routes.select("route_id"), "route_id", "left_semi")
    return pairs.join(stops, "stop_id").select("route_id", "stop_id", "name", "lat", "lon")


def stop_details_all(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Every stop with the distinct snapshot vehicles whose next stop it is."""
    counts = vehicles_per_stop(latest_snapshot(positions))
    return stops.join(counts, "stop_id", "left").select(
        "stop_id",
        "name",
        "lat",
        "lon",
        F.coalesce(F.col("vehicles_approaching"), F.lit(0).cast("bigint")).alias("vehicles_approaching"),
    )


def stop_details(positions: DataFrame, stops: DataFrame, stop_id: str) -> DataFrame:
    """One stop with its distinct approaching vehicles in the snapshot (may be zero)."""
    one = stops.where(F.col("stop_id") == F.lit(stop_id))
    snap = latest_snapshot(positions).where(stop_key("stop_id") == F.lit(stop_id))
    return one.join(vehicles_per_stop(snap), "stop_id", "left").select(
        "stop_id",
        "name",
        "lat",
        "lon",
        F.coalesce(F.col("vehicles_approaching"), F.lit(0).cast("bigint")).alias("vehicles_approaching"),
    )


# ---------------------------------------------------------------- system


def system_stats(positions: DataFrame) -> DataFrame:
    """Always one row: distinct vehicles and routes, mean speed and the snapshot time."""
    return fleet_summary(latest_snapshot(positions))


# ---------------------------------------------------------------- history replays


def route_vehicles_per_snapshot(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Active vehicles per route at every stored timestamp."""
    counts = vehicles_per_route(positions, by_time=True)
    return counts.join(bounded_broadcast(routes.select("route_id")), "route_id", "left_semi").select(
        "timestamp", "route_id", "active_vehicles"
    )


def stop_vehicles_per_snapshot(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Approaching vehicles per stop at every stored timestamp."""
    counts = vehicles_per_stop(positions, by_time=True)
    return counts.join(bounded_broadcast(stops.select("stop_id")), "stop_id", "left_semi").select(
        "timestamp", "stop_id", "vehicles_approaching"
    )


def system_stats_per_snapshot(positions: DataFrame) -> DataFrame:
    return fleet_summary(positions, by_time=True).select("timestamp", "total_vehicles", "total_routes", "avg_speed")


# ---------------------------------------------------------------- position joins


def positions_with_next_stop(positions: DataFrame, stops: DataFrame) -> DataFrame:
    """Every stored position with its next stop; the stops are broadcast after a size check."""
    return with_next_stop(positions, bounded_broadcast(stops)).select("id", "stop_id", "next_stop_name", "next_stop_lat", "next_stop_lon")


def positions_with_route(positions: DataFrame, routes: DataFrame, key: str = "route_short_name") -> DataFrame:
    """Every stored position with its route(s); the routes are broadcast after a size check."""
    out = with_route(positions, bounded_broadcast(routes), key)
    cols = ["id", "route_id"] + (["matched_route_id"] if key == "route_short_name" else [])
    return out.select(*cols, *ROUTE_DETAIL_COLUMNS)
