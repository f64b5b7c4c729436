"""Audits of a positions table: file health, totals, time coverage, snapshot sizes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.aggregates import history_summary, snapshot_size_stats
from headway.sources.archive import (
    archive_samples,
    described_files,
    file_stats,
    list_archive_files,
    read_position_files,
    read_whole_archive,
)

SUMMARY_COLUMNS = [
    "total_rows",
    "first_ts",
    "last_ts",
    "span_seconds",
    "unique_timestamps",
    "mean_rows_per_timestamp",
    "min_rows_per_timestamp",
    "max_rows_per_timestamp",
]


def audit_positions(positions: DataFrame) -> DataFrame:
    """One row: 'all_empty' for an empty table, else 'ok' with totals and snapshot sizes."""
    s = history_summary(positions)
    ok = F.col("total_rows") > 0
    return s.select(
        F.when(ok, F.lit("ok")).otherwise(F.lit("all_empty")).alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in SUMMARY_COLUMNS],
    )


AUDIT_COLUMNS = "status string, files bigint, empty_files bigint, " + ", ".join(
    f"{c} {t}"
    for c, t in [
        ("total_rows", "bigint"),
        ("first_ts", "timestamp_ntz"),
        ("last_ts", "timestamp_ntz"),
        ("span_seconds", "bigint"),
        ("unique_timestamps", "bigint"),
        ("mean_rows_per_timestamp", "double"),
        ("min_rows_per_timestamp", "bigint"),
        ("max_rows_per_timestamp", "bigint"),
    ]
)


@dataclass
class ArchiveAudit:
    """The parts of an archive audit; `summary` is the one-row result."""

    summary: DataFrame
    files: DataFrame | None
    samples: DataFrame | None
    snapshot_sizes: DataFrame | None


def audit_archive(spark: SparkSession, root: str, year: int | None = None, skip_unreadable: bool = False) -> ArchiveAudit:
    """Audits the archive (or one ISO year): file health, totals, coverage, snapshot sizes.

    Status is 'no_files' without `.parquet` files, 'all_empty' when every file
    has zero rows, else 'ok'; the statistics are NULL unless 'ok'. File counts
    and content statistics are separate aggregates joined as scalar subqueries.
    Files that cannot be read fail the audit by name, unless `skip_unreadable` asks to
    leave their rows out; `files` then shows them without a row count.
    """
    listing = list_archive_files(spark, root, year)
    if listing is None:
        row = [("no_files", 0, 0) + (None,) * 8]
        return ArchiveAudit(spark.createDataFrame(row, AUDIT_COLUMNS), None, None, None)
    described, all_known = described_files(spark, root, listing)
    if all_known:
        content = read_whole_archive(spark, root, year)
    else:
        # Footers are read once; every part of the audit uses the table of what they said.
        described = described.checkpoint()
        content = read_position_files(spark, described, skip_unreadable=skip_unreadable)
    s = history_summary(content)
    files = described.agg(F.count(F.lit(1))).scalar()
    empty = described.agg(F.count(F.when(F.col("rows") == 0, 1))).scalar()
    ok = F.col("total_rows") > 0
    summary = s.select(
        F.when(ok, F.lit("ok")).otherwise(F.lit("all_empty")).alias("status"),
        files.alias("files"),
        empty.alias("empty_files"),
        *[F.when(ok, F.col(c)).alias(c) for c in SUMMARY_COLUMNS],
    )
    return ArchiveAudit(
        summary,
        file_stats(described, root),
        archive_samples(spark, root, year),
        snapshot_size_stats(content),
    )
