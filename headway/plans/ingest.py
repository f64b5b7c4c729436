"""Batch ingest: landed feed files to validated, stored positions.

    listing -> decode (Arrow, protobuf) -> normalize -> validate -> rejects table
                                                               -> position store (weekly partitions)

The decoded batch is written once to the store; the row count is read back
from the written files, so the decode never runs twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from headway.operators.positions import (
    DEFAULT_FEED_TZ,
    normalize_positions,
    rejected_rows,
    stored_rows,
    validate_positions,
    with_ids,
)
from headway.sources.feed import decode_feed, read_feed
from headway.sources.store import PositionStore


@dataclass
class IngestResult:
    batch_key: str
    stored: int


def validated_positions(payloads: DataFrame, tz: str = DEFAULT_FEED_TZ) -> DataFrame:
    return validate_positions(normalize_positions(decode_feed(payloads), tz))


def ingest_payloads(payloads: DataFrame, store: PositionStore, batch_key: str, tz: str = DEFAULT_FEED_TZ) -> IngestResult:
    """Stores the accepted positions of one batch of landed files and its rejects.

    A batch key that is already committed stores nothing, so rerunning a batch
    (a retried micro-batch, a repeated backfill) is idempotent. A file landed
    twice under two names is two inputs and is stored twice.
    """
    if store.is_committed(batch_key):
        return IngestResult(batch_key, 0)
    validated = validated_positions(payloads, tz)
    # Persist the decoded batch once as a work table so the rejects and the
    # stored rows do not each decode the payloads again.
    checkpointed = validated.checkpoint(eager=True)
    rows = with_ids(stored_rows(checkpointed), store.log.lease())
    n = store.append(rows, batch_key, rejects=rejected_rows(checkpointed))
    return IngestResult(batch_key, n)


def ingest_batch(spark: SparkSession, landing: str, store_root: str, batch_key: str, tz: str = DEFAULT_FEED_TZ) -> IngestResult:
    """Ingests every feed file landed under `landing` as one batch (also for backfills)."""
    return ingest_payloads(read_feed(spark, landing), PositionStore(spark, store_root), batch_key, tz)
