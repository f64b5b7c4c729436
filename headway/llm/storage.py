"""Intermediate tables on storage that every executor shares.

A step whose result is read more than once, or whose input is costly to rebuild
after an executor is lost, is written once as Parquet below the folder that the
cluster names in `spark.checkpoint.dir` and read back from there.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.session import work_path


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name on shared storage.

    A local session without `spark.checkpoint.dir` gets a temporary folder; on a
    cluster the missing setting is an error, since executors do not share disks.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder on storage that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="headway-checkpoints-"))
    return work_path(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df`, computed once into shared storage and read back from it."""
    spark = df.sparkSession
    folder = shared_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """`df` marked for broadcast if it has at most `rows` rows, else unchanged for a shuffled join.

    Meant for stored tables of a few narrow columns, which are cheap to count.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def rows_of(docs: DataFrame, key: str, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of `docs` whose key is among those of `chosen` (or is not, with `how` left_anti).

    Texts are not shuffled while the chosen keys fit into memory.
    """
    keys = small_side(stored(chosen.select(F.col(key).alias("_key")), "chosen"), 2_000_000)
    return docs.join(keys, docs[key] == F.col("_key"), how)
