"""What changes for riders between two versions of a schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL = ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"]


def in_versions(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of both versions, with whether each is in the old and in the new one."""
    rows = old.select(*columns, F.lit(True).alias("old"), F.lit(False).alias("new")).unionAll(
        new.select(*columns, F.lit(False).alias("old"), F.lit(True).alias("new"))
    )
    return rows.groupBy(*columns).agg(F.bool_or("old").alias("old"), F.bool_or("new").alias("new"))


def schedule_changes(old_trips: DataFrame, old_stop_times: DataFrame, new_trips: DataFrame, new_stop_times: DataFrame) -> DataFrame:
    """Per route that differs: trips and stops added and removed, and trips that run differently.

    Takes raw schedule tables and compares their text exactly, NULLs as equal. A route has
    the stops that its trips of the same version call at. Repeated lines change nothing.
    """
    trips = in_versions(old_trips, new_trips, ["route_id", "trip_id"]).where("route_id is not null and trip_id is not null")
    calls = in_versions(old_stop_times, new_stop_times, CALL).where("trip_id is not null")
    served = lambda version: F.collect_set(F.when(F.col(version), F.col("stop_id"))).alias(f"{version}_stops")
    by_trip = calls.groupBy("trip_id").agg(F.bool_or(F.col("old") != F.col("new")).alias("differs"), served("old"), served("new"))
    running = trips.join(by_trip, "trip_id", "left")

    only = lambda here, there: F.col(here) & ~F.col(there)
    count = lambda condition, name: F.count_if(condition).alias(name)
    trip_counts = running.groupBy("route_id").agg(
        count(only("new", "old"), "trips_added"), count(only("old", "new"), "trips_removed"), count(F.col("old") & F.col("new") & F.col("differs"), "trips_changed")
    )
    stops = lambda version: running.where(version).select("route_id", F.explode(f"{version}_stops").alias("stop_id"))
    both = in_versions(stops("old"), stops("new"), ["route_id", "stop_id"])
    stop_counts = both.groupBy("route_id").agg(count(only("new", "old"), "stops_added"), count(only("old", "new"), "stops_removed"))

    names = ["trips_added", "trips_removed", "trips_changed", "stops_added", "stops_removed"]
    found = trip_counts.join(stop_counts, "route_id", "left").select("route_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])
    return found.where(" or ".join(f"{c} > 0" for c in names))
