"""The hot position store: Parquet partitioned by ISO week, published batch by batch.

Layout below the store root:

    data/week_start=<Monday>/batch=<batch_key>.<attempt>/part-*.parquet
    _log/...                                    which of these folders are live
    _rejects/batch=<batch_key>.<attempt>/...    rows that failed validation

A batch's rows become visible only with its commit in the log (see `commit_log`), so a
failed or repeated write never shows partial or doubled data: a batch whose key is already
committed is skipped, which makes replays idempotent. Rows leave the hot store when the
archive job, having verified its copy, commits the removal of their folders; the store never
deletes or overwrites files, so readers always see a whole version. Folders of removed or
uncommitted attempts can be reclaimed by a storage lifecycle rule outside this library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.schemas import POSITION_COLUMNS, POSITIONS
from headway.session import shares
from headway.sources.commit_log import CommitLog, ConflictError
from headway.sources.files import exists

LINEAGE = [
    T.StructField("path", T.StringType(), True),
    T.StructField("entity_index", T.IntegerType(), True),
]
STORE_ROW = T.StructType(LINEAGE + list(POSITIONS.fields))
STORE_SCHEMA = T.StructType(
    list(STORE_ROW.fields)
    + [T.StructField("week_start", T.DateType(), True), T.StructField("batch", T.StringType(), True)]
)


def _safe_key(batch_key: str) -> str:
    if not batch_key or any(not (ch.isalnum() or ch in "-_") for ch in batch_key):
        raise ValueError(f"batch key must be letters, digits, '-' or '_': {batch_key!r}")
    return batch_key


class PositionStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data = f"{self.root}/data"
        self.log = CommitLog(spark, self.root)

    # ------------------------------------------------------------ metadata

    def live_folders(self) -> DataFrame:
        """(batch_key, attempt, week_start, rows) of every committed, not removed folder."""
        return self.log.live(self.log.entries()[1])

    def is_committed(self, batch_key: str) -> bool:
        return self.log.knows(_safe_key(batch_key))

    def weeks(self) -> list:
        """Distinct week_start of the live folders, from store metadata only."""
        return sorted(r.week_start for r in self.live_folders().select("week_start").distinct().collect())

    def recent(self, weeks: int = 1) -> DataFrame:
        """Live rows of the newest `weeks` weeks only; the folder choice uses metadata, not data."""
        live = self.live_folders()
        newest = self.weeks()[-weeks:]
        return self.positions(live.where(F.col("week_start").isin(newest)).collect() if newest else [])

    # ------------------------------------------------------------ read

    def read(self, folders: list | None = None) -> DataFrame:
        """Live stored rows (or those of the given folders): position columns, lineage, week_start, batch.

        Only the live folders are listed and read, so weeks moved to the
        archive cost nothing. The folder list is store metadata (one entry per
        batch and week), never row data.
        """
        if folders is None:
            folders = self.live_folders().select("batch_key", "attempt", "week_start").collect()
        if len(folders) == 0:
            return self.spark.createDataFrame([], STORE_SCHEMA)
        paths = [f"{self.data}/week_start={r.week_start.isoformat()}/batch={r.batch_key}.{r.attempt}" for r in folders]
        return self.spark.read.schema(STORE_SCHEMA).option("basePath", self.data).parquet(*paths)

    def positions(self, folders: list | None = None) -> DataFrame:
        """Live rows as the 15 position columns plus the week_start partition."""
        return self.read(folders).select(*POSITION_COLUMNS, "week_start")

    # ------------------------------------------------------------ write

    def append(self, rows: DataFrame, batch_key: str, rejects: DataFrame | None = None) -> int:
        """Stores one batch under `batch_key` and returns the number of rows stored.

        `rows` needs the 15 position columns and `week_start`; lineage columns are
        optional. `rejects`, if given, is written beside the attempt and becomes
        visible with it. A key that is already committed stores nothing and
        returns 0.
        Tasks write ranges of equal size, more of them for a larger batch, so none sorts more
        than its share however the input is split. `rows` is counted for that. Files are sorted by time and route, so Parquet statistics skip
        row groups for time and route filters.
        """
        key = _safe_key(batch_key)
        if self.is_committed(key):
            return 0
        # The leading letter keeps `batch=<key>.<attempt>` folder names text when
        # partition values are inferred (a key like "7" with an all-digit attempt
        # would otherwise read back as a number).
        attempt = "a" + uuid.uuid4().hex[:11]
        cols = [F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in STORE_ROW.fields]
        out = rows.select(*cols, F.col("week_start").cast("date"), F.lit(f"{key}.{attempt}").alias("batch"))
        if rejects is not None:
            rejects.write.mode("errorifexists").parquet(f"{self.root}/_rejects/batch={key}.{attempt}")
        order = ["week_start", "timestamp", "route_id"]
        (
            out.repartitionByRange(*shares(rows.count()), *order)
            .sortWithinPartitions(*order)
            .write.mode("append")
            .partitionBy("week_start", "batch")
            .parquet(self.data)
        )
        written = (
            self.spark.read.schema(STORE_SCHEMA)
            .option("basePath", self.data)
            .parquet(f"{self.data}/week_start=*/batch={key}.{attempt}")
            .groupBy("week_start")
            .count()
            .collect()
        ) if exists(self.spark, f"{self.data}/week_start=*/batch={key}.{attempt}") else []
        added = [("add", key, attempt, r["week_start"], r["count"]) for r in written]
        # Another writer may have stored the same batch meanwhile; then these files stay invisible.
        new = self.log.commit([("batch", key, attempt, None, None), *added], batch_key=key)
        return sum(line[4] for line in added) if new else 0

    def compact(self, max_folders: int = 1) -> int:
        """Merges the batches of every week that has more than `max_folders`; returns the weeks merged.

        The merged copy and the folders it replaces are named in one commit, so readers
        switch from the old files to the new ones at once. Batches that arrive meanwhile
        are untouched, and merged batch keys stay known. A copy with another number of
        rows than the originals is never committed, nor one of a week that another job
        merged or archived meanwhile. The old files stay until the storage's own
        lifecycle rules remove them.
        """
        live = self.live_folders().collect()
        merged = 0
        for week in sorted({r.week_start for r in live}):
            old = [r for r in live if r.week_start == week]
            if len(old) <= max_folders:
                continue
            key, attempt = f"merged-{uuid.uuid4().hex[:12]}", "a" + uuid.uuid4().hex[:11]
            folder = f"{self.data}/week_start={week.isoformat()}/batch={key}.{attempt}"
            rows, expected = self.read(old).select(*STORE_ROW.names), sum(r.rows for r in old)
            dealt = rows.repartitionByRange(*shares(expected), "timestamp")
            dealt.sortWithinPartitions("timestamp", "route_id").write.parquet(folder)
            copied = self.spark.read.schema(STORE_ROW).parquet(folder).count()
            if copied != expected:
                raise RuntimeError(f"merging week {week} copied {copied} of {expected} rows; the week is unchanged")
            try:
                self.log.commit([("add", key, attempt, week, copied)], removed=old)
                merged += 1
            except ConflictError:
                continue
        return merged

    def rejects(self) -> DataFrame | None:
        """Rejected rows of committed attempts, with their `batch` folder name."""
        if not exists(self.spark, f"{self.root}/_rejects"):
            return None
        df = self.spark.read.parquet(f"{self.root}/_rejects")
        batches = self.log.entries()[1].where("action = 'batch'")
        committed = batches.select(F.concat_ws(".", "batch_key", "attempt").alias("batch"))
        return df.join(committed, "batch", "left_semi")

    def remove_folders(self, folders: list) -> None:
        """Takes the given folders out of the hot store; raises ConflictError if one of them is no longer live."""
        self.log.commit([], removed=folders)


def append_positions(positions: DataFrame, store_root: str, batch_key: str) -> int:
    """Appends stored-layout positions to the store under `batch_key`; returns rows stored.

    `week_start` is derived from each row's timestamp when absent, so a late
    row lands in its own week. An empty batch stores nothing and returns 0.
    """
    from headway.functions.columns import week_start

    if "week_start" not in positions.columns:
        positions = positions.withColumn("week_start", week_start("timestamp"))
    return PositionStore(positions.sparkSession, store_root).append(positions, batch_key)
