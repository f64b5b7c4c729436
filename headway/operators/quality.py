"""Table rules turned into reports: row rules, foreign keys and repeated keys.

A relational store would abort a whole load on the first violation; here each
rule is an expression, and violations become rows of a report so the good
rows still load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import is_bad_double, is_bad_int, key_text, timestamp_text

# Length limits, in characters, of the stored schedule columns.
LENGTH_LIMITS = {
    "route_id": 50,
    "agency_id": 50,
    "route_short_name": 50,
    "trip_id": 50,
    "shape_id": 50,
    "stop_id": 50,
    "route_long_name": 255,
    "route_url": 255,
    "stop_name": 255,
    "route_color": 10,
    "route_text_color": 10,
    "arrival_time": 8,
    "departure_time": 8,
}
INTEGER_COLUMNS = {"route_type", "route_sort_order", "direction_id", "stop_sequence", "shape_pt_sequence"}
# Columns that hold numbers.
NUMERIC_COLUMNS = {
    "stops": {"stop_lat", "stop_lon"},
    "stop_times": {"shape_dist_traveled"},
    "shapes": {"shape_pt_lat", "shape_pt_lon", "shape_dist_traveled"},
}
SCHEDULE_KEYS = {
    "routes": ["route_id"],
    "stops": ["stop_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "shapes": ["shape_id", "shape_pt_sequence"],
}
# The source tables' names for each schedule file.
SOURCE_TABLES = {name: f"gtfs_{name}" for name in SCHEDULE_KEYS}


def _rules(table: str, columns: list[str]) -> list[tuple[Column, str]]:
    rules: list[tuple[Column, str]] = []
    for k in SCHEDULE_KEYS[table]:
        rules.append((F.col(k).isNull(), f"{k} is missing"))
    for c in columns:
        if c in LENGTH_LIMITS:
            rules.append((F.length(c) > LENGTH_LIMITS[c], f"{c} longer than {LENGTH_LIMITS[c]}"))
        if c in INTEGER_COLUMNS:
            rules.append((is_bad_int(c), f"{c} is not an integer"))
        if c in NUMERIC_COLUMNS.get(table, ()):
            rules.append((is_bad_double(c), f"{c} is not numeric"))
    return rules


def rule_violations(raw: DataFrame, table: str) -> DataFrame:
    """Rows of one raw schedule table breaking a rule, with every broken rule listed."""
    rules = _rules(table, raw.columns)
    reason = F.concat_ws("; ", *[F.when(cond, F.lit(msg)) for cond, msg in rules])
    return (
        raw.select(
            F.lit(SOURCE_TABLES[table]).alias("table_name"),
            key_text(*SCHEDULE_KEYS[table]).alias("row_key"),
            reason.alias("reason"),
        )
        .where(F.col("reason") != "")
    )


def validate_schedule_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of all given raw schedule tables, as (table_name, row_key, reason)."""
    parts = [rule_violations(df, name) for name, df in raw_tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    parents = parent.select(F.col(parent_col).alias("_k")).where(F.col("_k").isNotNull())
    return (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_k"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
        .join(parents, "_k", "left_anti")
        .select(F.lit(relation).alias("relation"), F.col("_k").alias("key_value"), "child_rows")
    )


def orphan_keys(routes: DataFrame, stops: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Foreign-key violations among loaded tables; a NULL child key passes.

    Children are counted per key before the anti join, so each side of the
    join has one row per distinct key.
    """
    return (
        _orphans(trips, "route_id", routes, "route_id", "trips.route_id")
        .unionByName(_orphans(stop_times, "trip_id", trips, "trip_id", "stop_times.trip_id"))
        .unionByName(_orphans(stop_times, "stop_id", stops, "stop_id", "stop_times.stop_id"))
    )


def repeated_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row; rows with a NULL key part are skipped."""
    parts = [timestamp_text(k) if dict(df.dtypes)[k].startswith("timestamp") else F.col(k).cast("string") for k in keys]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (
        df.where(not_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), F.concat_ws("|", *parts).alias("key_value"), "rows")
    )


def duplicate_keys(raw_tables: dict[str, DataFrame], positions: DataFrame | None = None) -> DataFrame:
    """Repeated keys in raw schedule tables and, if given, in stored positions (id, timestamp)."""
    parts = [repeated_keys(df, SOURCE_TABLES[name], SCHEDULE_KEYS[name]) for name, df in raw_tables.items()]
    if positions is not None:
        parts.append(repeated_keys(positions, "vehicle_positions", ["id", "timestamp"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_rows(df: DataFrame, table: str) -> DataFrame:
    """Rule check of one table: 'positions' (normalized feed rows) gains `accepted` and
    `reject_reason`; a raw schedule table gives its violating rows with reasons."""
    if table == "positions":
        from headway.operators.positions import validate_positions

        return validate_positions(df)
    if table not in SCHEDULE_KEYS:
        raise ValueError(f"no rules for table {table!r}")
    return rule_violations(df, table)
