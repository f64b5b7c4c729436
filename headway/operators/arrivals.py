"""The arrival board: when vehicles on their way will reach the stops ahead of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import parse_int, stop_key
from headway.operators.dimensions import DEFAULT_AGENCY_PREFIX, agency_rows
from headway.operators.joins import bounded_broadcast
from headway.operators.service import seconds_after_midnight, seconds_between
from headway.operators.snapshot import latest_per_vehicle


def trip_calls(stop_times_raw: DataFrame, prefix: str) -> DataFrame:
    """Distinct timetable calls of each trip as one array, in order of stop sequence and time."""
    call = F.struct(parse_int("stop_sequence").alias("stop_sequence"), seconds_after_midnight("arrival_time").alias("due"), "stop_id")
    whole = "call.stop_sequence is not null and call.due is not null and call.stop_id is not null"
    calls = agency_rows(stop_times_raw, prefix).select(F.col("trip_id").alias("call_trip"), call.alias("call")).where(whole)
    return calls.groupBy("call_trip").agg(F.sort_array(F.collect_set("call")).alias("calls"))


def arrival_board(
    positions: DataFrame, stop_times_raw: DataFrame, fresh_seconds: float = 300, prefix: str = f"{DEFAULT_AGENCY_PREFIX}:"
) -> DataFrame:
    """Every stop that a vehicle has ahead on its trip, with the expected time of arrival.

    A vehicle is expected at its next stop at the time of its newest position, and at
    later ones after the scheduled running time from there. Vehicles silent for more than
    `fresh_seconds` before the newest position of all, and those whose next stop is not on
    their trip, are left out. If a trip calls at the next stop twice, the first call counts.
    """
    newest_time = positions.agg(F.max("timestamp")).scalar()
    newest = latest_per_vehicle(positions.select("vehicle_id", "timestamp", "id", "route_id", "trip_id", "stop_id"))
    under_way = newest.where(seconds_between("timestamp", newest_time) <= fresh_seconds).withColumn("stop", stop_key("stop_id"))
    calls = trip_calls(stop_times_raw, prefix)
    met = bounded_broadcast(under_way).join(calls, F.concat(F.lit(prefix), "trip_id") == F.col("call_trip"))
    # Calls are sorted, so the first one at the stop has the lowest sequence and the earliest time.
    next_call = F.get(F.filter("calls", lambda call: call["stop_id"] == F.col("stop")), 0)
    ahead = met.withColumn("next", next_call).where("next is not null").withColumn("call", F.explode("calls"))
    return ahead.where("call.stop_sequence >= next.stop_sequence").select(
        "call.stop_id",
        F.timestamp_add("SECOND", F.col("call.due") - F.col("next.due"), F.col("timestamp")).alias("arrives_at"),
        "vehicle_id",
        "route_id",
        "trip_id",
        "call.stop_sequence",
    )
