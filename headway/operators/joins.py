"""Joins of positions to the schedule dimensions, and the route-to-stop chain.

Dimension joins against a snapshot are left to the planner: the snapshot is
small and Spark broadcasts whichever side its estimate says is small. Joins
against the whole history call `bounded_broadcast` first, which broadcasts the
dimension only after counting that it has at most a fixed number of rows; a
larger dimension stays a shuffled join, where adaptive execution splits a hot
route key. No join broadcasts a side whose size is not checked.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import stop_key
from headway.operators.dimensions import DEFAULT_AGENCY_PREFIX, agency_rows


# Largest dimension, in rows, that is broadcast to every task (a regional
# schedule has tens of thousands of stops and a few thousand routes).
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The dimension marked for broadcast if it has at most `max_rows` rows, else unchanged.

    The check reads at most `max_rows + 1` rows of the dimension, never the
    fact table it will be joined to.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def with_next_stop(positions: DataFrame, stops: DataFrame, coordinates: bool = True) -> DataFrame:
    """Adds the next stop's name (and position) by the integer stop id read as text."""
    cols = [F.col("stop_id").alias("_stop_key"), F.col("name").alias("next_stop_name")]
    if coordinates:
        cols += [F.col("lat").alias("next_stop_lat"), F.col("lon").alias("next_stop_lon")]
    s = stops.select(*cols)
    return positions.join(s, stop_key(positions["stop_id"]) == s["_stop_key"], "left").drop("_stop_key")


def with_route(positions: DataFrame, routes: DataFrame, key: str = "route_short_name") -> DataFrame:
    """Adds route details where `key` of the route equals the position's route_id.

    Joined on the short name a position repeats once per route sharing that
    name; joined on `route_id` it never repeats. `matched_route_id` is the
    route's own id.
    """
    if key == "route_short_name":
        # An empty short name names no route, so '' never matches.
        routes = routes.where(F.col(key) != "")
    r = routes.select(
        F.col(key).alias("_route_key"),
        F.col("route_id").alias("matched_route_id"),
        "route_short_name",
        "route_long_name",
        "route_color",
        "route_type",
    )
    return positions.join(r, positions["route_id"] == r["_route_key"], "left").drop("_route_key")


def match_routes(routes: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Routes whose id or short name equals any key exactly."""
    keys = list(keys)
    return routes.where(F.col("route_id").isin(keys) | F.col("route_short_name").isin(keys))


def agency_trips(trips_raw: DataFrame, prefix: str = DEFAULT_AGENCY_PREFIX) -> DataFrame:
    return agency_rows(trips_raw, prefix).select("trip_id", "route_id")


def agency_stop_times(stop_times_raw: DataFrame, prefix: str = DEFAULT_AGENCY_PREFIX) -> DataFrame:
    return agency_rows(stop_times_raw, prefix).select("trip_id", "stop_id")


def served_stop_ids(
    route_ids: DataFrame, trips_raw: DataFrame, stop_times_raw: DataFrame, prefix: str = DEFAULT_AGENCY_PREFIX
) -> DataFrame:
    """Stop ids served by any of the given routes, via trips and stop times.

    Written as semi joins starting from the matched routes, so only their trips
    and stop times survive each step and no row is repeated.
    """
    trip_ids = agency_trips(trips_raw, prefix).join(route_ids.select("route_id"), "route_id", "left_semi")
    return agency_stop_times(stop_times_raw, prefix).join(trip_ids.select("trip_id"), "trip_id", "left_semi").select("stop_id")


def route_stop_pairs(
    trips_raw: DataFrame, stop_times_raw: DataFrame, prefix: str = DEFAULT_AGENCY_PREFIX
) -> DataFrame:
    """Distinct (route_id, stop_id) pairs of the schedule, aggregated after the trip join."""
    return (
        agency_trips(trips_raw, prefix)
        .join(agency_stop_times(stop_times_raw, prefix), "trip_id")
        .select("route_id", "stop_id")
        .distinct()
    )
