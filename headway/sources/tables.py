"""Readers for a folder of Parquet tables, one `<name>.parquet` per table.

The folder holds the stored positions (`vehicle_positions`), the landed feed
listing (`feed_payloads`) and the raw schedule files already read as text
(`gtfs_routes`, `gtfs_stops`, `gtfs_trips`, `gtfs_stop_times`, `gtfs_shapes`).
Every reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import PAYLOADS, POSITION_COLUMNS, POSITIONS

SCHEDULE_TABLES = ("routes", "stops", "trips", "stop_times", "shapes")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stored positions with the declared 15 columns and types."""
    df = spark.read.schema(POSITIONS).parquet(table_path(root, "vehicle_positions"))
    return df.select(*POSITION_COLUMNS)


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed-file listing: path, modification_time, length, content."""
    df = spark.read.parquet(table_path(root, "feed_payloads"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PAYLOADS.fields])


def read_raw_schedule(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw schedule table (`routes`, `stops`, ...) with every column as text."""
    if name not in SCHEDULE_TABLES:
        raise ValueError(f"unknown schedule table {name!r}")
    return read_table(spark, root, f"gtfs_{name}")
