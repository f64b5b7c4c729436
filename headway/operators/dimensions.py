"""Schedule dimensions: typed, de-duplicated routes, stops, trips, stop times and shapes.

Raw schedule tables arrive as text. Each loader types the columns it keeps and
resolves repeated keys deterministically. De-duplication is a `groupBy` with
`min(struct(...))`, which aggregates partially on the map side, so a key that
repeats millions of times never lands in a single sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import (
    parse_double,
    parse_int,
    shortest_decimal,
    smallest_first,
)

# Trip ids of the agency that publishes the realtime feed start with this text.
DEFAULT_AGENCY_PREFIX = "SF"


def with_columns(raw: DataFrame, names: list[str]) -> DataFrame:
    """Adds any missing optional text column as NULL, so a schedule file may omit it."""
    missing = {c: F.lit(None).cast("string") for c in names if c not in raw.columns}
    return raw.withColumns(missing) if missing else raw


def keep_first(df: DataFrame, keys: list[str], order: list[str | Column], values: list[str]) -> DataFrame:
    """One row per key: the row smallest by `order`, ties broken by `values`, NULLs last throughout."""
    packed = F.struct(smallest_first(*order, *values).alias("o"), F.struct(*values).alias("r"))
    return df.groupBy(*keys).agg(F.min(packed).alias("_m")).select(*keys, *[F.col(f"_m.r.{v}").alias(v) for v in values])


ROUTE_COLUMNS = [
    "agency_id",
    "route_short_name",
    "route_long_name",
    "route_desc",
    "route_type",
    "route_url",
    "route_color",
    "route_text_color",
    "route_sort_order",
]


def clean_routes(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Routes keyed by route_id: text as stored, route_type and route_sort_order as integers.

    A repeated route_id keeps its row with the smallest route_long_name, NULL
    last. `columns` limits the kept columns (route_id is always kept), so a
    query reads only the schedule columns it uses.
    """
    keep = [c for c in ROUTE_COLUMNS if columns is None or c in columns]
    typed_cols = {
        "route_type": parse_int("route_type").alias("route_type"),
        "route_sort_order": parse_int("route_sort_order").alias("route_sort_order"),
    }
    raw = with_columns(raw, ["route_id", *ROUTE_COLUMNS])
    typed = raw.where(F.col("route_id").isNotNull()).select(
        "route_id", *[typed_cols.get(c, F.col(c)) for c in dict.fromkeys(["route_long_name", *keep])]
    )
    out = keep_first(typed, ["route_id"], ["route_long_name"], [c for c in typed.columns if c != "route_id"])
    return out.select("route_id", *keep)


def load_routes(raw: DataFrame) -> DataFrame:
    """Routes of all agencies as stored, with the `stops` list unset."""
    return clean_routes(raw).withColumn("stops", F.lit(None).cast("array<string>"))


def clean_stops(raw: DataFrame) -> DataFrame:
    """Stops keyed by stop_id with name and coordinates; a repeated id keeps its smallest name."""
    raw = with_columns(raw, ["stop_id", "stop_name", "stop_lat", "stop_lon"])
    typed = raw.where(F.col("stop_id").isNotNull()).select(
        "stop_id",
        F.col("stop_name").alias("name"),
        parse_double("stop_lat").alias("lat"),
        parse_double("stop_lon").alias("lon"),
    )
    return keep_first(typed, ["stop_id"], ["name"], ["name", "lat", "lon"])


def seen_stop_ids(positions: DataFrame) -> DataFrame:
    """Distinct stop ids named by stored positions, as schedule-id text."""
    return (
        positions.where(F.col("stop_id").isNotNull())
        .select(F.col("stop_id").cast("string").alias("stop_id"))
        .distinct()
    )


def load_stops(raw: DataFrame, positions: DataFrame) -> DataFrame:
    """Stops seen in stored positions, or every stop when no position names a stop."""
    stops = clean_stops(raw)
    seen = seen_stop_ids(positions)
    any_seen = positions.where(F.col("stop_id").isNotNull()).select(F.lit(True).alias("x")).limit(1).scalar()
    return stops.join(seen, "stop_id", "left_semi").unionByName(stops.where(any_seen.isNull()))


def agency_rows(df: DataFrame, prefix: str, column: str = "trip_id") -> DataFrame:
    """Rows whose id starts with the agency prefix, case-sensitive and untrimmed."""
    return df.where(F.col(column).startswith(prefix))


def load_trips(raw: DataFrame, prefix: str = DEFAULT_AGENCY_PREFIX) -> DataFrame:
    """The realtime agency's trips; a trip_id with differing rows keeps its smallest route_id."""
    raw = with_columns(raw, ["trip_id", "route_id", "shape_id", "direction_id"])
    typed = agency_rows(raw, prefix).select(
        "trip_id", "route_id", "shape_id", parse_int("direction_id").alias("direction_id")
    )
    return keep_first(typed, ["trip_id"], ["route_id"], ["route_id", "shape_id", "direction_id"])


def load_stop_times(raw: DataFrame, prefix: str = DEFAULT_AGENCY_PREFIX) -> DataFrame:
    """The realtime agency's stop times with integer sequences; times stay text.

    A (trip_id, stop_sequence) with differing rows keeps its smallest stop_id.
    """
    raw = with_columns(raw, ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"])
    typed = (
        agency_rows(raw, prefix)
        .select(
            "trip_id",
            "stop_id",
            parse_int("stop_sequence").alias("stop_sequence"),
            "arrival_time",
            "departure_time",
        )
        .where(F.col("stop_sequence").isNotNull())
    )
    out = keep_first(
        typed, ["trip_id", "stop_sequence"], ["stop_id"], ["stop_id", "arrival_time", "departure_time"]
    )
    return out.select("trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time")


def build_shapes(raw: DataFrame, prefix: str = DEFAULT_AGENCY_PREFIX, min_points: int = 2) -> DataFrame:
    """One line per shape from its points in sequence order, with the recorded distance.

    Points whose coordinates or sequence do not parse are dropped and an exactly
    repeated line counts once. `total_distance` is the largest recorded
    shape_dist_traveled, not a computed length. Shapes with fewer than
    `min_points` points are not valid lines and are left out.
    """
    raw = with_columns(raw, ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"])
    pts = (
        agency_rows(raw, prefix, "shape_id")
        .select(
            "shape_id",
            parse_int("shape_pt_sequence").alias("seq"),
            parse_double("shape_pt_lon").alias("lon"),
            parse_double("shape_pt_lat").alias("lat"),
            parse_double("shape_dist_traveled").alias("dist"),
            F.struct("shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled").alias("line"),
        )
        .where(F.col("seq").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
        .withColumn("text", F.concat(shortest_decimal("lon"), F.lit(" "), shortest_decimal("lat")))
    )
    grouped = pts.groupBy("shape_id").agg(
        F.array_sort(F.collect_set(F.struct("seq", "lon", "lat", "line", "text"))).alias("pts"),
        F.max("dist").alias("total_distance"),
    )
    return grouped.where(F.size("pts") >= min_points).select(
        "shape_id",
        F.concat(
            F.lit("LINESTRING("), F.array_join(F.transform("pts", lambda p: p["text"]), ", "), F.lit(")")
        ).alias("route_line"),
        F.transform("pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("points"),
        "total_distance",
        F.size("pts").cast("int").alias("n_points"),
    )
