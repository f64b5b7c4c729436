"""Declared schemas of every table the engine reads or writes.

Tables are never read with schema inference: stored tables are read with the
types below, and schedule files are read as text and typed by the loaders.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored vehicle positions, one row per vehicle report taken from a feed poll.
POSITION_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("vehicle_id", T.StringType()),
    ("route_id", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("bearing", T.DoubleType()),
    ("speed_mph", T.DoubleType()),
    ("timestamp", T.TimestampNTZType()),
    ("active", T.BooleanType()),
    ("trip_id", T.StringType()),
    ("direction_id", T.ShortType()),
    ("current_stop_sequence", T.IntegerType()),
    ("current_status", T.ShortType()),
    ("stop_id", T.IntegerType()),
    ("occupancy", T.ShortType()),
]
POSITIONS = T.StructType([T.StructField(n, t, True) for n, t in POSITION_FIELDS])
POSITION_COLUMNS = [n for n, _ in POSITION_FIELDS]
# The first eight columns, the layout of the oldest archived weeks.
EARLY_POSITION_COLUMNS = POSITION_COLUMNS[:8]

# A landed-file listing, as the binary file source returns it.
PAYLOADS = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modification_time", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("route_id", T.StringType(), True),
        T.StructField("agency_id", T.StringType(), True),
        T.StructField("route_short_name", T.StringType(), True),
        T.StructField("route_long_name", T.StringType(), True),
        T.StructField("route_desc", T.StringType(), True),
        T.StructField("route_type", T.IntegerType(), True),
        T.StructField("route_url", T.StringType(), True),
        T.StructField("route_color", T.StringType(), True),
        T.StructField("route_text_color", T.StringType(), True),
        T.StructField("route_sort_order", T.IntegerType(), True),
        T.StructField("stops", T.ArrayType(T.StringType()), True),
    ]
)

STOPS = T.StructType(
    [
        T.StructField("stop_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType(), True),
        T.StructField("route_id", T.StringType(), True),
        T.StructField("shape_id", T.StringType(), True),
        T.StructField("direction_id", T.IntegerType(), True),
    ]
)

STOP_TIMES = T.StructType(
    [
        T.StructField("trip_id", T.StringType(), True),
        T.StructField("stop_id", T.StringType(), True),
        T.StructField("stop_sequence", T.IntegerType(), True),
        T.StructField("arrival_time", T.StringType(), True),
        T.StructField("departure_time", T.StringType(), True),
    ]
)

POINT = T.StructType(
    [T.StructField("lon", T.DoubleType(), True), T.StructField("lat", T.DoubleType(), True)]
)

SHAPES = T.StructType(
    [
        T.StructField("shape_id", T.StringType(), True),
        T.StructField("route_line", T.StringType(), True),
        T.StructField("points", T.ArrayType(POINT), True),
        T.StructField("total_distance", T.DoubleType(), True),
        T.StructField("n_points", T.IntegerType(), True),
    ]
)

# Columns each schedule file must provide, by file name without extension.
SCHEDULE_FILE_COLUMNS: dict[str, list[str]] = {
    "routes": [
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_desc",
        "route_type",
        "route_url",
        "route_color",
        "route_text_color",
        "route_sort_order",
    ],
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "trips": ["trip_id", "route_id", "shape_id", "direction_id"],
    "stop_times": ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"],
    "shapes": [
        "shape_id",
        "shape_pt_lat",
        "shape_pt_lon",
        "shape_pt_sequence",
        "shape_dist_traveled",
    ],
}

