"""A versioned store of the five schedule tables, published together.

    versions/v=<version>/<table>/part-*.parquet
    versions/v=<version>/_reports/<report>/part-*.parquet
    _published/v=<version>/part-*.json     table_name -> folder, rows

A refresh writes every table of a new version first and publishes it last by
writing one small record; readers take the newest published record of each
table, so they see the old or the new version, never a mix or an empty
table. A table a refresh did not load points at its previous folder, so it
carries forward. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.sources.files import exists

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("folder", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
    ]
)


def new_version() -> str:
    """Sortable version name: UTC time, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class ScheduleStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def published(self) -> DataFrame:
        if not exists(self.spark, f"{self.root}/_published"):
            return self.spark.createDataFrame([], PUBLISHED_SCHEMA)
        return self.spark.read.schema(PUBLISHED_SCHEMA).json(f"{self.root}/_published").select(*PUBLISHED_SCHEMA.names)

    def current(self) -> dict[str, tuple[str, str, int]]:
        """Newest published (version, folder, rows) of each table."""
        newest = self.published().groupBy("table_name").agg(F.max(F.struct("version", "folder", "rows")).alias("r"))
        return {r.table_name: (r.r.version, r.r.folder, r.r.rows) for r in newest.collect()}

    def table(self, name: str) -> DataFrame | None:
        cur = self.current().get(name)
        return None if cur is None else self.spark.read.parquet(cur[1])

    def tables(self) -> dict[str, DataFrame]:
        """All published tables as of one moment: a refresh published meanwhile changes none of them."""
        return {name: self.spark.read.parquet(folder) for name, (_, folder, _) in self.current().items()}

    def folder(self, version: str, name: str) -> str:
        return f"{self.root}/versions/v={version}/{name}"

    def write(self, version: str, name: str, df: DataFrame) -> tuple[str, int]:
        """Writes one table of an unpublished version; returns its folder and row count."""
        path = self.folder(version, name)
        written = Observation(f"rows_{name}")
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return path, written.get["rows"]

    def write_split(self, version: str, name: str, df: DataFrame, held: Column) -> tuple[str, int, int]:
        """Writes a table and its held-back rows in one pass over `df`.

        Rows where `held` is true go to `<table>/held=true`, the rest to
        `<table>/held=false`, which is the table's folder. Returns that folder,
        the rows kept and the rows held back.
        """
        base = self.folder(version, name)
        seen = Observation(f"split_{name}")
        flagged = df.withColumn("held", F.coalesce(held, F.lit(False)))
        flagged = flagged.observe(
            seen, F.count_if(~F.col("held")).alias("kept"), F.count_if(F.col("held")).alias("held_back")
        )
        flagged.write.mode("errorifexists").partitionBy("held").parquet(base)
        kept, held_back = seen.get["kept"], seen.get["held_back"]
        folder = f"{base}/held=false"
        if kept == 0:
            df.limit(0).write.mode("errorifexists").parquet(folder)
        return folder, kept, held_back

    def publish(self, version: str, tables: dict[str, tuple[str, int]]) -> None:
        """Publishes written tables (name -> (folder, rows)); tables not given carry forward."""
        records = [(version, name, folder, rows) for name, (folder, rows) in tables.items()]
        for name, (_, folder, rows) in self.current().items():
            if name not in tables:
                records.append((version, name, folder, rows))
        self.spark.createDataFrame(records, PUBLISHED_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_published/v={version}"
        )


def replace_table(df: DataFrame, store_root: str, name: str) -> int:
    """Replaces all rows of one schedule table by publishing a new version of it.

    Readers switch from the old rows to the new ones at once; the other tables
    carry forward unchanged. Returns the rows published.
    """
    store = ScheduleStore(df.sparkSession, store_root)
    version = new_version()
    folder, rows = store.write(version, name, df)
    store.publish(version, {name: (folder, rows)})
    return rows
