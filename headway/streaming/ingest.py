"""Continuous ingest of landed feed files with Structured Streaming.

Each micro-batch runs the batch ingest under the key `<stream_id>-<batch id>`.
The checkpoint records which files each micro-batch read; after a failure or
a stop, the restarted query replays an unfinished micro-batch with the same
files and the same key, and the store skips keys it has already committed,
so every landed file is stored exactly once. A micro-batch that fails stops
the query with the error, and the restart retries it; nothing is skipped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from headway.operators.positions import DEFAULT_FEED_TZ
from headway.plans.ingest import ingest_payloads
from headway.schemas import PAYLOADS

# Columns of the binary file source; a file stream needs them stated up front.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)
from headway.sources.feed import as_payloads
from headway.sources.store import PositionStore


def landed_files(spark: SparkSession, landing: str, fmt: str = "binaryFile", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming listing of landed files.

    `binaryFile` reads raw feed files. `parquet` reads files that already hold
    listing rows (path, modification_time, length, content), as a relay
    service or a replay of an old listing writes them.
    """
    reader = spark.readStream.format(fmt).option("recursiveFileLookup", "true")
    reader = reader.schema(BINARY_FILE_SCHEMA if fmt == "binaryFile" else PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_payloads(reader.load(landing))


def ingest_stream(
    spark: SparkSession,
    landing: str,
    store_root: str,
    checkpoint: str,
    fmt: str = "binaryFile",
    interval: str = "60 seconds",
    available_now: bool = False,
    stream_id: str | None = None,
    max_files_per_trigger: int | None = None,
    tz: str = DEFAULT_FEED_TZ,
) -> StreamingQuery:
    """Starts the ingest stream; one micro-batch every `interval` (or all available now)."""
    sid = stream_id or "s" + hashlib.sha1(checkpoint.encode()).hexdigest()[:10]
    store = PositionStore(spark, store_root)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_payloads(batch, store, f"{sid}-{batch_id:010d}", tz)

    writer = (
        landed_files(spark, landing, fmt, max_files_per_trigger)
        .writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"feed_ingest_{sid}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
