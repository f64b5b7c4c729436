"""Session settings and shared work folders.

`build_session` gives the settings every job here is tuned for: adaptive query
execution with skew-join splitting and partition coalescing, Arrow transfer
for the few Python steps, and UTC as the session zone so no result depends on
the machine's zone.

Jobs that must persist intermediate tables write them below the folder the
cluster names in `spark.checkpoint.dir`, which must be shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# The most position rows that one task should sort, about 130 MB in memory, unless a table is very large.
SHARE_ROWS = 500_000
# Spark deals rows straight to so many shares (`spark.shuffle.sort.bypassMergeThreshold`). For more, each task
# first holds all the rows of its scan split in memory, about 740 MB for 100 MB of Parquet.
DIRECT_SHARES = 200
# The most rows of a share in any table. Sorting them takes less than holding a scan split does.
LARGE_SHARE_ROWS = 2_000_000

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Ingest checkpoints each decoded batch once; let Spark drop those files
    # when the batch is no longer referenced, so a long-running stream does
    # not grow the checkpoint folder without bound.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Partition sizing for a cluster with `total_cores` executor cores.

    Scan splits of 256 MB keep per-task memory bounded at any table size;
    three shuffle partitions per core leave room for adaptive execution to
    coalesce small ones and split skewed ones (a route or a second can hold a
    large share of rows).
    """
    return {
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    }


def build_session(
    master: str | None = None, app_name: str = "headway", conf: dict | None = None, total_cores: int | None = None
) -> SparkSession:
    """A session with the engine's defaults, plus partition sizing when `total_cores` is given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = cluster_conf(total_cores) if total_cores else {}
    for k, v in {**DEFAULT_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shares(rows: int) -> list[int]:
    """First argument of `repartition` or `repartitionByRange` for so many position rows, if it needs one.

    Without a number, Spark makes `spark.sql.shuffle.partitions` of them at most and merges small ones up to
    its advisory size, so what a task gets depends on the session and grows with the table. Only rows
    that one task may sort alone are left to Spark. Larger tables get larger shares before they get more than
    `DIRECT_SHARES`, up to `LARGE_SHARE_ROWS` each.
    """
    if rows <= SHARE_ROWS:
        return []
    return [max(min(rows // SHARE_ROWS + 1, DIRECT_SHARES), rows // LARGE_SHARE_ROWS + 1)]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for work tables"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/headway-{name}-{uuid.uuid4().hex[:12]}"
