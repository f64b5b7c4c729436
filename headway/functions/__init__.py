"""Column-level functions: parsing, keys, time zones and ISO weeks."""

from headway.functions.columns import (
    ROUTE_TYPE_NAMES,
    archive_week,
    epoch_to_local,
    is_bad_double,
    is_bad_int,
    iso_week,
    iso_year,
    key_text,
    parse_double,
    parse_int,
    route_type_name,
    shortest_decimal,
    smallest_first,
    stop_key,
    timestamp_text,
    week_bucket,
    week_start,
)

__all__ = [
    "ROUTE_TYPE_NAMES",
    "archive_week",
    "epoch_to_local",
    "is_bad_double",
    "is_bad_int",
    "iso_week",
    "iso_year",
    "key_text",
    "parse_double",
    "parse_int",
    "route_type_name",
    "shortest_decimal",
    "smallest_first",
    "stop_key",
    "timestamp_text",
    "week_bucket",
    "week_start",
]
