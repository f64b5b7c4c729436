"""Small input builders for unit tests. All rows they build are made up for the tests."""

from __future__ import annotations

import datetime as dt

from headway.schemas import POSITION_COLUMNS, POSITIONS


def positions(spark, rows: list[dict]):
    """A positions DataFrame from partial rows; missing columns are NULL, `active` defaults to False."""
    full = []
    for i, r in enumerate(rows):
        row = {c: None for c in POSITION_COLUMNS}
        row.update({"id": i + 1, "active": False})
        row.update(r)
        full.append(tuple(row[c] for c in POSITION_COLUMNS))
    return spark.createDataFrame(full, POSITIONS)


def raw_routes(spark, rows: list[dict]):
    cols = [
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type",
        "route_url", "route_color", "route_text_color", "route_sort_order",
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))


def raw_stops(spark, rows: list[dict]):
    cols = ["stop_id", "stop_name", "stop_lat", "stop_lon"]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ", ".join(f"{c} string" for c in cols))


def raw_table(spark, cols: list[str], rows: list[tuple]):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
