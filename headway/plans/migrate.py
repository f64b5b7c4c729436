"""Taking over an archive whose files are not keyed by ISO week.

Older exports filed positions by seven-day spans counted from 1 January, so readers that
look for an ISO week find only part of it, or another week. The rows are filed anew in a
second archive; the old files stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.columns import iso_week, iso_year, week_start
from headway.schemas import POSITION_COLUMNS
from headway.sources.archive import LEGACY_TASK_ROWS, file_footers, list_archive_files, read_older_files, read_whole_archive
from headway.sources.files import exists

MIGRATED = "iso_year int, iso_week int, week_start date, rows long, old_files long"


def migrate_archive(spark: SparkSession, old_root: str, new_root: str) -> DataFrame:
    """Files every row of the old archive under its ISO week in a new one, and compares their row counts.

    Returns one row per week: its rows in the new archive, and how many old files held
    them. Repeated rows are kept. A second run writes nothing and returns the same. If a
    run ended half-way, choose another new folder.
    """
    listing = list_archive_files(spark, old_root)
    if listing is None:
        return spark.createDataFrame([], MIGRATED)
    total = file_footers(listing).agg(F.sum("rows")).first()[0] or 0
    old = read_older_files(listing, total // LEGACY_TASK_ROWS + 1)
    week = [iso_year("timestamp").alias("iso_year"), iso_week("timestamp").alias("iso_week")]
    if not exists(spark, f"{new_root}/_SUCCESS"):
        filed = old.select(*POSITION_COLUMNS, *week).sortWithinPartitions("iso_year", "iso_week", "timestamp", "route_id")
        filed.write.partitionBy("iso_year", "iso_week").option("compression", "snappy").parquet(new_root)
    key = ["iso_year", "iso_week", "week_start"]
    by_week = lambda rows: rows.groupBy(*week, week_start("timestamp").alias("week_start"))
    before = by_week(old).agg(F.count(F.lit(1)).alias("old_rows"), F.count_distinct("path").alias("old_files"))
    after = by_week(read_whole_archive(spark, new_root)).agg(F.count(F.lit(1)).alias("rows"))
    compared = before.join(after, key, "left").select(*key, "rows", "old_files", "old_rows").collect()
    # Later exports may have added rows to the new archive.
    short = [r for r in compared if r.week_start and (r.rows or 0) < r.old_rows]
    if short:
        raise RuntimeError(f"{len(short)} weeks have fewer rows in the new archive, first {short[0]}")
    return spark.createDataFrame([tuple(r)[:5] for r in compared if r.week_start], MIGRATED)
