"""Column expressions shared by every job.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; the one exception is `shortest_decimal`, a vectorized Arrow
UDF used only to print schedule geometry.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# GTFS route_type codes and their display names, as the transit API shows them.
ROUTE_TYPE_NAMES = {
    0: "Tram/Light Rail",
    1: "Subway/Metro",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    5: "Cable Car",
    6: "Gondola",
    7: "Funicular",
}
UNKNOWN_ROUTE_TYPE = "Unknown"

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_type_name(code: str | Column) -> Column:
    """Display name of a route type code; any other code, NULL included, is Unknown."""
    names = F.create_map(*[x for k, v in ROUTE_TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(names, col_(code).cast("int")), F.lit(UNKNOWN_ROUTE_TYPE))


def parse_int(text: str | Column) -> Column:
    """Integer from text of ASCII digits with an optional sign and surrounding spaces, else NULL."""
    t = F.trim(col_(text))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def is_bad_int(text: str | Column) -> Column:
    """True when the text is set but is not an integer as `parse_int` reads it."""
    return col_(text).isNotNull() & parse_int(text).isNull()


def parse_double(text: str | Column) -> Column:
    """Double from text with surrounding spaces, else NULL."""
    return F.trim(col_(text)).try_cast("double")


def is_bad_double(text: str | Column) -> Column:
    return col_(text).isNotNull() & parse_double(text).isNull()


def stop_key(stop_id: str | Column) -> Column:
    """The text form under which an integer stop id meets a schedule stop id.

    An integer never meets a zero-padded schedule id: 5358 is '5358', not '05358'.
    """
    return col_(stop_id).cast("string")


def epoch_to_local(epoch_seconds: str | Column, tz: str) -> Column:
    """Epoch seconds as wall-clock time in `tz`, independent of the session time zone.

    NULL outside years 1 to 9999 (less a day at either end, for the zone), as for a
    time given in milliseconds by mistake.
    """
    seconds = F.when(col_(epoch_seconds).between(-62135510400, 253402214399), col_(epoch_seconds))
    utc_wall = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def week_start(ts: str | Column) -> Column:
    """Monday of the ISO week holding the timestamp, as a date."""
    return F.trunc(F.to_date(col_(ts)), "week")


def iso_year(ts: str | Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), F.to_date(col_(ts))).cast("int")


def iso_week(ts: str | Column) -> Column:
    return F.weekofyear(F.to_date(col_(ts))).cast("int")


def week_bucket(ts: str | Column) -> Column:
    """ISO year, ISO week and the week's half-open bounds [week_start, week_end) as a struct."""
    start = week_start(ts)
    return F.struct(
        iso_year(ts).alias("iso_year"),
        iso_week(ts).alias("iso_week"),
        start.alias("week_start"),
        F.date_add(start, 7).alias("week_end"),
    )


def archive_week(path: str | Column) -> Column:
    """ISO year and week named by an archive file path, in either layout.

    `.../iso_year=2026/iso_week=51/part-0.parquet` and `.../2026/51.parquet`
    both give (2026, 51); any other path gives NULLs.
    """
    p = col_(path)
    hive = r"iso_year=(\d{4})/iso_week=(\d{1,2})/[^/]*$"
    flat = r"/(\d{4})/(\d{1,2})\.parquet$"
    year = F.coalesce(
        F.nullif(F.regexp_extract(p, hive, 1), F.lit("")), F.nullif(F.regexp_extract(p, flat, 1), F.lit(""))
    )
    week = F.coalesce(
        F.nullif(F.regexp_extract(p, hive, 2), F.lit("")), F.nullif(F.regexp_extract(p, flat, 2), F.lit(""))
    )
    return F.struct(year.cast("int").alias("iso_year"), week.cast("int").alias("iso_week"))


def key_text(*parts: str | Column) -> Column:
    """Key parts as text joined by '|', NULL written as ''."""
    return F.concat_ws("|", *[F.coalesce(col_(p).cast("string"), F.lit("")) for p in parts])


def timestamp_text(ts: str | Column) -> Column:
    return F.date_format(col_(ts), "yyyy-MM-dd HH:mm:ss")


def smallest_first(*cols: str | Column) -> Column:
    """Sort key struct putting NULLs last for each column, for min-by selection."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(col_(c).isNull().alias(f"n{i}"))
        fields.append(col_(c).alias(f"v{i}"))
    return F.struct(*fields)


@F.pandas_udf(T.StringType())
def shortest_decimal(x: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back as the same double, never in exponent form.

    38.0 prints as '38.0' and 0.0001 as '0.0001'.
    """
    out = np.empty(len(x), dtype=object)
    for i, v in enumerate(x.to_numpy(dtype="float64", na_value=np.nan)):
        out[i] = None if np.isnan(v) else np.format_float_positional(v, unique=True, trim="0")
    return pd.Series(out, index=x.index, dtype=object)
