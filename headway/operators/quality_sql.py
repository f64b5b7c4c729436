"""Plain SQL statements of the quality reports over the raw schedule tables and stored positions."""

from __future__ import annotations

from headway.operators.dimensions_sql import LOAD_ROUTES, LOAD_STOP_TIMES, LOAD_STOPS, LOAD_TRIPS

# The rules as the stored tables state them, written out apart from the code that applies them.
SCHEDULE_KEYS = {
    "routes": ["route_id"],
    "stops": ["stop_id"],
    "trips": ["trip_id"],
    "stop_times": ["trip_id", "stop_sequence"],
    "shapes": ["shape_id", "shape_pt_sequence"],
}
LENGTH_LIMITS = {
    **dict.fromkeys(["route_id", "agency_id", "route_short_name", "trip_id", "shape_id", "stop_id"], 50),
    **dict.fromkeys(["route_long_name", "route_url", "stop_name"], 255),
    **dict.fromkeys(["route_color", "route_text_color"], 10),
    **dict.fromkeys(["arrival_time", "departure_time"], 8),
}
INTEGER_COLUMNS = ["route_type", "route_sort_order", "direction_id", "stop_sequence", "shape_pt_sequence"]
NUMERIC_COLUMNS = ["stop_lat", "stop_lon", "shape_pt_lat", "shape_pt_lon", "shape_dist_traveled"]

# Column order of the raw schedule tables as published.
RAW_COLUMNS = {
    "routes": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type",
               "route_url", "route_color", "route_text_color", "route_sort_order", "continuous_pickup",
               "continuous_drop_off"],
    "stops": ["stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon", "zone_id", "location_type",
              "parent_station", "wheelchair_boarding"],
    "trips": ["route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "block_id", "shape_id"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
                   "shape_dist_traveled", "timepoint"],
    "shapes": ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"],
}


def _violations(table: str) -> str:
    checks = [f"CASE WHEN {k} IS NULL THEN '{k} is missing' END" for k in SCHEDULE_KEYS[table]]
    for c in RAW_COLUMNS[table]:
        if c in LENGTH_LIMITS:
            checks.append(f"CASE WHEN length({c}) > {LENGTH_LIMITS[c]} THEN '{c} longer than {LENGTH_LIMITS[c]}' END")
        if c in INTEGER_COLUMNS:
            checks.append(
                f"CASE WHEN {c} IS NOT NULL AND NOT regexp_matches(trim({c}), '^[+-]?[0-9]+$') "
                f"OR (regexp_matches(trim({c}), '^[+-]?[0-9]+$') AND TRY_CAST(trim({c}) AS INTEGER) IS NULL) "
                f"THEN '{c} is not an integer' END"
            )
        if c in NUMERIC_COLUMNS:
            checks.append(f"CASE WHEN {c} IS NOT NULL AND TRY_CAST(trim({c}) AS DOUBLE) IS NULL THEN '{c} is not numeric' END")
    key = " || '|' || ".join(f"COALESCE({k}, '')" for k in SCHEDULE_KEYS[table])
    return f"""
SELECT * FROM (
  SELECT 'gtfs_{table}' AS table_name, {key} AS row_key, concat_ws('; ', {', '.join(checks)}) AS reason
  FROM gtfs_{table}) WHERE reason <> ''"""


VALIDATE_SCHEDULE_ROWS = "\nUNION ALL\n".join(_violations(t) for t in SCHEDULE_KEYS)


def _repeats(table: str, keys: list[str], text: list[str]) -> str:
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key = " || '|' || ".join(text)
    return f"""
SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS rows
FROM {table} WHERE {not_null} GROUP BY {', '.join(keys)} HAVING count(*) > 1"""


SCHEDULE_DUPLICATE_KEYS = "\nUNION ALL\n".join(
    [_repeats(f"gtfs_{t}", k, k) for t, k in SCHEDULE_KEYS.items()]
    + [
        _repeats(
            "vehicle_positions",
            ["id", "timestamp"],
            ["CAST(id AS VARCHAR)", "strftime(timestamp, '%Y-%m-%d %H:%M:%S')"],
        )
    ]
)

SCHEDULE_ORPHAN_KEYS = f"""
WITH r AS ({LOAD_ROUTES}), s AS ({LOAD_STOPS}), t AS ({LOAD_TRIPS}), st AS ({LOAD_STOP_TIMES})
SELECT 'trips.route_id' AS relation, route_id AS key_value, count(*) AS child_rows FROM t
WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM r) GROUP BY route_id
UNION ALL
SELECT 'stop_times.trip_id', trip_id, count(*) FROM st
WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM t) GROUP BY trip_id
UNION ALL
SELECT 'stop_times.stop_id', stop_id, count(*) FROM st
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM s) GROUP BY stop_id"""
