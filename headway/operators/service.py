"""Service quality from stored positions: stale vehicles, speeds, headways, travel times, punctuality, detours.

Visits to stops are found in each vehicle's own history, ordered by time, so work is
spread by vehicle. Everything after that is grouped by route and stop. Times are
wall-clock times; a clock change shows as a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.columns import parse_int, stop_key
from headway.operators.dimensions import DEFAULT_AGENCY_PREFIX, build_shapes
from headway.operators.joins import bounded_broadcast
from headway.operators.snapshot import latest_per_vehicle

STOPPED = 1
EARTH_METRES_PER_DEGREE = 111195


def route_name(route_id: str | Column) -> Column:
    """Route as riders know it: without the agency's 'SF:' in front; NULL for no route."""
    c = F.col(route_id) if isinstance(route_id, str) else route_id
    return F.nullif(F.regexp_replace(c, "^SF:", ""), F.lit(""))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end)
    return micros / F.lit(1e6)


def spread_of(value: str, name: str) -> list[Column]:
    """Mean, smallest, quartiles (linearly interpolated) and largest of a column."""
    quartiles = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [
        F.avg(value).alias(f"mean_{name}"),
        F.min(value).alias(f"min_{name}"),
        *(F.get(quartiles, i).alias(f"q{q}") for i, q in enumerate((25, 50, 75))),
        F.max(value).alias(f"max_{name}"),
    ]


def stale_vehicles(positions: DataFrame, threshold_seconds: float = 300) -> DataFrame:
    """Vehicles whose newest report lies more than the threshold before the table-wide latest time."""
    columns = ["id", "vehicle_id", "timestamp", "route_id", "lat", "lon", "stop_id", "active"]
    latest = positions.agg(F.max("timestamp")).scalar()
    newest = latest_per_vehicle(positions.select(*columns)).withColumn("seconds_behind", seconds_between("timestamp", latest))
    return newest.where(F.col("seconds_behind") > threshold_seconds).select(
        "vehicle_id", F.col("timestamp").alias("last_seen"), "seconds_behind", "route_id", "lat", "lon", "stop_id", "active"
    )


def vehicle_speed_profile(positions: DataFrame) -> DataFrame:
    """Per route and hour of day, how reported speeds are distributed."""
    finite = ~F.isnan("speed_mph") & (F.abs("speed_mph") < float("inf"))
    reports = positions.where(finite).select(route_name("route_id").alias("route"), F.hour("timestamp").alias("hour"), "speed_mph")
    return reports.where(F.col("route").isNotNull()).groupBy("route", "hour").agg(F.count(F.lit(1)).alias("reports"), *spread_of("speed_mph", "speed"))


def stop_visits(positions: DataFrame, by_trip: bool = False) -> DataFrame:
    """One row per visit of a vehicle to a stop, numbered in order per vehicle, with the time it reached the stop.

    A visit is an unbroken run of reports naming the same next stop and route (and
    trip, with `by_trip`). The stop is reached at the first report with the vehicle
    stopped there, else at the last one.
    """
    in_order = Window.partitionBy("vehicle_id").orderBy("timestamp", "id")
    same = ["stop_id", "route", *(["trip_id"] if by_trip else [])]
    reports = positions.where(F.col("stop_id").isNotNull()).select(
        "vehicle_id", "timestamp", "id", "stop_id", "current_status", "trip_id", route_name("route_id").alias("route")
    )
    begins = F.row_number().over(in_order) == 1
    for c in same:
        begins = begins | ~F.col(c).eqNullSafe(F.lag(c).over(in_order))
    numbered = reports.withColumn("begins", begins.cast("long")).withColumn("visit", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    stopped = F.min(F.when(F.col("current_status") == STOPPED, F.col("timestamp")))
    return numbered.groupBy("vehicle_id", "visit", *same).agg(F.coalesce(stopped, F.max("timestamp")).alias("reached_at"))


def route_headways(positions: DataFrame) -> DataFrame:
    """Per route and stop, the seconds between successive vehicles reaching the stop."""
    at_stop = Window.partitionBy("route", "stop_id").orderBy("reached_at")
    visits = stop_visits(positions).where(F.col("route").isNotNull())
    gaps = visits.withColumn("gap", seconds_between(F.lag("reached_at").over(at_stop), "reached_at")).where(F.col("gap").isNotNull())
    return gaps.groupBy("route", "stop_id").agg(F.count(F.lit(1)).alias("gaps"), *spread_of("gap", "gap"))


def segment_travel_times(positions: DataFrame) -> DataFrame:
    """Per route, pair of successive stops and hour of day, the seconds vehicles took from one to the next."""
    in_order = Window.partitionBy("vehicle_id").orderBy("visit")
    before = {f"from_{c}": F.lag(c).over(in_order) for c in ("stop_id", "route", "trip_id", "reached_at")}
    passages = stop_visits(positions, by_trip=True).withColumns(before).where(
        (F.col("route") == F.col("from_route")) & (F.col("trip_id") == F.col("from_trip_id")) & (F.col("trip_id") != "")
    )
    timed = passages.select(
        "route", "from_stop_id", F.col("stop_id").alias("to_stop_id"), F.hour("from_reached_at").alias("hour"), seconds_between("from_reached_at", "reached_at").alias("time")
    )
    found = timed.groupBy("route", "from_stop_id", "to_stop_id", "hour").agg(F.count(F.lit(1)).alias("passages"), *spread_of("time", "time"))
    return found.drop("min_time", "max_time")


def seconds_after_midnight(time: str) -> Column:
    """Seconds of a schedule time like 8:05:00 or 25:10:00; NULL for anything else."""
    part = lambda i: F.regexp_extract(F.trim(time), r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z", i).try_cast("int")
    return part(1) * 3600 + part(2) * 60 + part(3)


def scheduled_calls(stop_times_raw: DataFrame) -> DataFrame:
    """Distinct timetable calls per trip and stop, as an array of seconds after midnight and stop sequence."""
    calls = stop_times_raw.select(
        F.col("trip_id").alias("call_trip"),
        F.col("stop_id").alias("call_stop"),
        seconds_after_midnight("arrival_time").alias("after_midnight"),
        parse_int("stop_sequence").alias("stop_sequence"),
    ).where("after_midnight is not null and stop_sequence is not null")
    return calls.groupBy("call_trip", "call_stop").agg(F.collect_set(F.struct("after_midnight", "stop_sequence")).alias("calls"))


def schedule_adherence(positions: DataFrame, stop_times_raw: DataFrame, prefix: str = f"{DEFAULT_AGENCY_PREFIX}:") -> DataFrame:
    """How early or late each vehicle reached each scheduled stop.

    A report of a vehicle stopped at a stop meets the call of its trip there that was
    due nearest in time, on whichever date.
    """
    reports = positions.where(F.col("current_status") == STOPPED).select(
        "vehicle_id", "timestamp", F.concat(F.lit(prefix), "trip_id").alias("trip_id"), stop_key("stop_id").alias("stop_id")
    )
    calls = bounded_broadcast(scheduled_calls(stop_times_raw))
    met = reports.distinct().join(calls, (F.col("trip_id") == F.col("call_trip")) & (F.col("stop_id") == F.col("call_stop")))
    midnight = F.date_trunc("day", "timestamp").cast("timestamp_ntz")
    clock = F.timestamp_diff("MICROSECOND", midnight, F.col("timestamp"))

    def due(call: Column) -> Column:
        """The call on the last date on which it was due by then, or on the next date if that is nearer."""
        late = clock - call["after_midnight"] * F.lit(1_000_000).cast("long")
        day = F.lit(86_400_000_000).cast("long")
        days = F.floor(late / day)
        rest = late - days * day
        next_day = (rest * 2 > day).cast("long")
        seconds = (days + next_day) * 86_400 + call["after_midnight"]
        return F.struct(F.least(rest, day - rest).alias("away"), seconds.alias("seconds"), call["stop_sequence"].alias("stop_sequence"))

    nearest = met.withColumn("call", F.array_min(F.transform("calls", due)))
    due_at = F.timestamp_add("SECOND", F.col("call.seconds"), midnight)
    arrived = nearest.select("vehicle_id", "trip_id", "stop_id", F.col("call.stop_sequence").alias("stop_sequence"), due_at.alias("due_at"), "timestamp")
    return (
        arrived.groupBy("vehicle_id", "trip_id", "stop_id", "stop_sequence", "due_at")
        .agg(F.min("timestamp").alias("arrived_at"))
        .withColumn("delay_seconds", seconds_between("due_at", "arrived_at"))
    )


def route_deviation(positions: DataFrame, trips_raw: DataFrame, shapes_raw: DataFrame, prefix: str = f"{DEFAULT_AGENCY_PREFIX}:") -> DataFrame:
    """Metres from each stored position to the nearest point of its trip's planned line.

    Distances are measured in a plane around the position, which is exact enough over
    the size of a city.
    """
    shapes = trips_raw.where(F.col("shape_id").isNotNull()).groupBy(F.col("trip_id").alias("call_trip")).agg(F.min("shape_id").alias("shape_id"))
    ends = lambda i: F.struct(*(F.get("points", i + k)[c].alias(f"{c}{k}") for k in (0, 1) for c in ("lon", "lat")))
    segments = F.transform(F.sequence(F.lit(0), F.size("points") - 2), ends).alias("segments")
    lines = shapes.join(build_shapes(shapes_raw).select("shape_id", segments), "shape_id")
    finite = lambda c: ~F.isnan(c) & (F.abs(c) < float("inf"))
    placed = positions.where(finite("lat") & finite("lon")).select("id", "vehicle_id", "trip_id", "lat", "lon")
    met = placed.join(bounded_broadcast(lines, 100_000), F.concat(F.lit(prefix), "trip_id") == F.col("call_trip"))
    own = ["id", "vehicle_id", "trip_id", "shape_id"]
    # One row per segment is made and reduced again inside the task that read the position.
    parts = met.select(*own, "lat", "lon", F.cos(F.radians("lat")).alias("narrowing"), F.inline("segments"))
    east = lambda k: (F.col(f"lon{k}") - F.col("lon")) * F.col("narrowing") * EARTH_METRES_PER_DEGREE
    north = lambda k: (F.col(f"lat{k}") - F.col("lat")) * EARTH_METRES_PER_DEGREE
    flat = parts.select(*own, east(0).alias("x"), north(0).alias("y"), (east(1) - east(0)).alias("dx"), (north(1) - north(0)).alias("dy"))
    length = F.expr("dx * dx + dy * dy")
    along = F.when(length > 0, F.least(F.greatest(F.expr("-(x * dx + y * dy)") / length, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    away = flat.withColumn("along", along).withColumn("squared", F.expr("pow(x + along * dx, 2) + pow(y + along * dy, 2)"))
    return away.groupBy(*own).agg(F.sqrt(F.min("squared")).alias("distance_m"))


def bunched_vehicles(positions: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Pairs of vehicles of one route that reached a stop at most `within_seconds` apart.

    Arrivals meet only those in the same or the next stretch of that many seconds, so a
    busy stop costs in proportion to its arrivals.
    """
    arrivals = stop_visits(positions).where(F.col("route").isNotNull()).select("route", "stop_id", "vehicle_id", "reached_at").distinct()
    stretch = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("reached_at")) / within_seconds)
    first = arrivals.select("route", "stop_id", F.col("vehicle_id").alias("first_vehicle_id"), F.col("reached_at").alias("first_at"), stretch.alias("stretch"))
    second = arrivals.select(
        "route", "stop_id", F.col("vehicle_id").alias("second_vehicle_id"), F.col("reached_at").alias("second_at"), F.explode(F.array(stretch, stretch - 1)).alias("stretch")
    )
    gap = seconds_between("first_at", "second_at")
    in_order = (F.col("first_at") < F.col("second_at")) | ((F.col("first_at") == F.col("second_at")) & (F.col("first_vehicle_id") < F.col("second_vehicle_id")))
    pairs = first.join(second, ["route", "stop_id", "stretch"]).withColumn("gap_seconds", gap)
    close = pairs.where(in_order & (F.col("first_vehicle_id") != F.col("second_vehicle_id")) & (F.col("gap_seconds") <= within_seconds))
    return close.select("route", "stop_id", "first_vehicle_id", "second_vehicle_id", "first_at", "second_at", "gap_seconds")


def trip_completion(positions: DataFrame, stop_times_raw: DataFrame, prefix: str = f"{DEFAULT_AGENCY_PREFIX}:") -> DataFrame:
    """Per trip and service date, how many of its scheduled stops a vehicle was seen at.

    A vehicle was at a stop if it stopped there, or went on to name another stop of the
    trip. A trip that starts late in the evening keeps its date after midnight.
    """
    trips = (
        stop_times_raw.where(F.col("stop_id").isNotNull())
        .groupBy(F.col("trip_id").alias("trip_id"))
        .agg(F.collect_set("stop_id").alias("stops"))
        .join(stop_times_raw.groupBy("trip_id").agg(F.min(seconds_after_midnight("arrival_time")).alias("starts")), "trip_id")
    )
    reports = positions.where(F.col("trip_id").isNotNull()).select(
        F.concat(F.lit(prefix), "trip_id").alias("trip_id"), "vehicle_id", "timestamp", "current_status", stop_key("stop_id").alias("stop")
    )
    # The nearest start lies within half a day; exactly half a day counts for the earlier date.
    shifted = F.timestamp_add("SECOND", 43_200 - F.col("starts"), F.col("timestamp")) - F.expr("INTERVAL 1 MICROSECOND")
    met = reports.join(bounded_broadcast(trips), "trip_id").select(
        "trip_id",
        F.coalesce(shifted, F.col("timestamp")).cast("date").alias("service_date"),
        F.size("stops").cast("long").alias("scheduled_stops"),
        "vehicle_id",
        F.when(F.array_contains("stops", F.col("stop")), F.col("stop")).alias("stop"),
        "timestamp",
        "current_status",
    )
    whole = ["trip_id", "service_date", "scheduled_stops"]
    named = met.groupBy(*whole, "vehicle_id", "stop").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.coalesce(F.bool_or(F.col("current_status") == STOPPED), F.lit(False)).alias("stopped")
    )
    calls = F.collect_list(F.when(F.col("stop").isNotNull(), F.struct("stop", "first", "last", "stopped")))
    went_on = lambda call: F.exists("calls", lambda other: (other["stop"] != call["stop"]) & (other["last"] > call["first"]))
    seen = F.transform(F.filter("calls", lambda call: call["stopped"] | went_on(call)), lambda call: call["stop"])
    by_vehicle = named.groupBy(*whole, "vehicle_id").agg(calls.alias("calls")).select(*whole, seen.alias("seen"))
    by_trip = by_vehicle.groupBy(*whole).agg(F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).cast("long").alias("seen_stops"))
    return by_trip.select(*whole, "seen_stops", (F.col("seen_stops") / F.col("scheduled_stops")).alias("share"))
