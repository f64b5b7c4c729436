"""Grouped and global aggregates over the position history.

Every aggregate here has a map-side partial step, so hot keys (one route or
one timestamp holding a large share of rows) are combined before the shuffle.
Distinct counts are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import iso_week, iso_year, stop_key, week_start
from headway.operators.snapshot import rows_per_timestamp
from headway.schemas import POSITION_COLUMNS


def vehicles_per_route(positions: DataFrame, by_time: bool = False) -> DataFrame:
    """Distinct vehicles per route_id (and per timestamp when `by_time`)."""
    keys = ["timestamp", "route_id"] if by_time else ["route_id"]
    return positions.groupBy(*keys).agg(F.count_distinct("vehicle_id").alias("active_vehicles"))


def vehicles_per_stop(positions: DataFrame, by_time: bool = False) -> DataFrame:
    """Distinct vehicles per next stop, keyed by the stop id as schedule text."""
    keyed = positions.where(F.col("stop_id").isNotNull()).withColumn("stop_id", stop_key("stop_id"))
    keys = ["timestamp", "stop_id"] if by_time else ["stop_id"]
    return keyed.groupBy(*keys).agg(F.count_distinct("vehicle_id").alias("vehicles_approaching"))


def fleet_summary(positions: DataFrame, by_time: bool = False) -> DataFrame:
    """Distinct vehicles, distinct non-NULL routes and mean speed (repeats weigh each time)."""
    speed = F.avg("speed_mph").alias("avg_speed")
    if by_time:
        # One moment holds at most the fleet, so its vehicles and routes fit into sets, which
        # spares the repeated rows that several distinct counts need.
        sets = [F.size(F.collect_set(c)).cast("long").alias(n) for c, n in (("vehicle_id", "total_vehicles"), ("route_id", "total_routes"))]
        return positions.groupBy("timestamp").agg(*sets, speed)
    return positions.agg(
        F.count_distinct("vehicle_id").alias("total_vehicles"),
        F.count_distinct("route_id").alias("total_routes"),
        speed,
        F.max("timestamp").alias("last_update"),
    )


def observed_route_stops(positions: DataFrame, min_rows: int = 5, min_vehicles: int = 1) -> DataFrame:
    """Distinct stops seen per route, for routes with more than `min_rows` rows and
    more than `min_vehicles` vehicles (counted after dropping rows without a stop).

    NULL route_id is a group of its own. Stops are sorted as numbers and written as text.
    """
    grouped = (
        positions.where(F.col("stop_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_distinct("vehicle_id").alias("_v"),
            F.array_sort(F.collect_set("stop_id")).alias("_s"),
        )
    )
    return grouped.where((F.col("_n") > min_rows) & (F.col("_v") > min_vehicles)).select(
        "route_id", F.transform("_s", lambda s: s.cast("string")).alias("stops")
    )


def update_route_stops(routes: DataFrame, positions: DataFrame) -> DataFrame:
    """Sets each route's `stops` from the stops observed for its route_id.

    Routes without an observed group keep their previous list; the NULL route
    group never matches.
    """
    observed = observed_route_stops(positions).where(F.col("route_id").isNotNull()).withColumnRenamed("stops", "_obs")
    return (
        routes.join(observed, "route_id", "left")
        .withColumn("stops", F.coalesce(F.col("_obs"), F.col("stops")))
        .select(*routes.columns)
    )


def snapshot_size_stats(positions: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of rows per timestamp."""
    sizes = rows_per_timestamp(positions, ts_col)
    q = F.percentile(F.col("rows"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return sizes.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rows").alias("mean"),
        F.stddev_samp("rows").alias("std"),
        F.min("rows").alias("min"),
        q.alias("_q"),
        F.max("rows").alias("max"),
    ).select(
        "n",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def time_column(df: DataFrame) -> str:
    """The first column, in table order, whose name contains 'time' in any case."""
    for name in df.columns:
        if "time" in name.lower():
            return name
    raise ValueError("no column name contains 'time'")


def time_coverage(df: DataFrame, ts_col: str | None = None) -> DataFrame:
    """Total rows, first and last time and the span in whole seconds."""
    name = ts_col or time_column(df)
    ts = F.col(name).cast("timestamp_ntz")
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    ).select(
        F.lit(name).alias("time_column"),
        "total_rows",
        "first_ts",
        "last_ts",
        F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts")).alias("span_seconds"),
    )


def history_summary(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """One pass over a positions table: totals, time coverage and the spread of snapshot sizes.

    Rows are first counted per timestamp (NULL included, so totals stay exact),
    then the per-timestamp counts are summarized; the second step reads one row
    per distinct timestamp, not the table.
    """
    per_ts = df.groupBy(F.col(ts_col).alias("_t")).agg(F.count(F.lit(1)).alias("_rows"))
    real = F.col("_t").isNotNull()
    s = per_ts.agg(
        F.sum("_rows").alias("total_rows"),
        F.min("_t").alias("first_ts"),
        F.max("_t").alias("last_ts"),
        F.count("_t").alias("unique_timestamps"),
        F.avg(F.when(real, F.col("_rows"))).alias("mean_rows_per_timestamp"),
        F.min(F.when(real, F.col("_rows"))).alias("min_rows_per_timestamp"),
        F.max(F.when(real, F.col("_rows"))).alias("max_rows_per_timestamp"),
    )
    return s.select(
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("first_ts").cast("timestamp_ntz").alias("first_ts"),
        F.col("last_ts").cast("timestamp_ntz").alias("last_ts"),
        F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts")).alias("span_seconds"),
        "unique_timestamps",
        "mean_rows_per_timestamp",
        "min_rows_per_timestamp",
        "max_rows_per_timestamp",
    )


def with_week(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Adds ISO year, ISO week (Monday start) and the week's Monday."""
    return df.withColumns(
        {"iso_year": iso_year(ts_col), "iso_week": iso_week(ts_col), "week_start": week_start(ts_col)}
    )


def positions_per_week(positions: DataFrame) -> DataFrame:
    """Rows per ISO week with the week's half-open bounds [week_start, week_end)."""
    return (
        with_week(positions.select("timestamp"))
        .where(F.col("week_start").isNotNull())
        .groupBy("iso_year", "iso_week", "week_start")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("iso_year", "iso_week", "week_start", F.date_add("week_start", 7).alias("week_end"), "rows")
    )


def retention_cutoff(as_of: dt.date | str | Column, weeks: int = 2) -> Column:
    """Monday of the ISO week holding `as_of`, minus 7 x `weeks` days."""
    day = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")
    return F.date_sub(F.trunc(day, "week"), 7 * weeks)


def expired_weeks(positions: DataFrame, as_of: dt.date | str | Column, weeks: int = 2) -> DataFrame:
    """ISO weeks holding stored rows whose Monday is before the retention cutoff.

    Weeks compare as dates, so week 10 is never taken for earlier than week 9.
    """
    ws = week_start("timestamp")
    # The cutoff is a Monday, so a plain time comparison picks the same weeks and reaches the scan.
    return (
        positions.where(F.col("timestamp") < retention_cutoff(as_of, weeks).cast("timestamp_ntz"))
        .select(iso_year("timestamp").alias("iso_year"), iso_week("timestamp").alias("iso_week"), ws.alias("week_start"))
        .distinct()
    )


def repeated_position_reports(positions: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but id (NULLs equal), with their size and smallest id."""
    rest = [c for c in POSITION_COLUMNS if c != "id"]
    return (
        positions.groupBy(*rest)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_id", "copies", *rest)
    )
