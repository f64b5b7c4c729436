"""Moving expired weeks from the hot position store to the archive.

    expired weeks -> export (merge on id, timestamp) -> verify counts -> removal records

A week is exported by appending only the rows the archive does not hold yet,
so a rerun, or a late row for a week already archived, never doubles a row.
The hot store forgets a week only after the archive's count for it is
verified, and it forgets only the batch folders that were exported, so a row
landing in that week later stays hot until the next run. If another job merged those
folders meanwhile, nothing is removed and the export runs again from the merged ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import POSITION_COLUMNS
from headway.session import shares
from headway.sources.archive import describe_export, read_files_at
from headway.sources.commit_log import ConflictError
from headway.sources.files import exists
from headway.sources.store import PositionStore

T = TypeVar("T")
WEEKS_AT_ONCE = 4
# Other jobs may merge the folders of an expired week while it is moved; each try starts from what is live.
MOVE_ATTEMPTS = 5
WEEK_RESULT = "iso_year int, iso_week int, week_start date, rows bigint"
ARCHIVE_RESULT = "iso_year int, iso_week int, week_start date, rows_archived bigint, rows_removed bigint"


def week_folder(archive_root: str, week: dt.date) -> str:
    """Where a week's files go: `<iso year>/<iso week>` below the archive root."""
    year, number, _ = week.isocalendar()
    return f"{archive_root.rstrip('/')}/{year}/{number}"


def archived_week(spark: SparkSession, archive_root: str, week: dt.date) -> DataFrame:
    """Archived rows of one week, from every layout an archive may hold it in.

    Only that week's files are listed and read, so the cost does not grow with the
    size of the whole archive.
    """
    year, number, _ = week.isocalendar()
    folder = week_folder(archive_root, week)
    places = [folder, f"{folder}.parquet", f"{archive_root.rstrip('/')}/iso_year={year}/iso_week={number}"]
    return read_files_at(spark, [p for p in places if exists(spark, p)])


def retention_cutoff_date(as_of: dt.date | str, weeks: int = 2) -> dt.date:
    """Monday of the ISO week holding `as_of`, minus 7 x `weeks` days."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return day - dt.timedelta(days=day.weekday() + 7 * weeks)


def export_weeks(positions: DataFrame, weeks: list[dt.date], archive_root: str) -> DataFrame:
    """Writes every column of the given weeks to the archive, merging on (id, timestamp).

    Returns one row per week with the number of positions rows in it, repeats
    counted. Rows already archived are not written again; the archive is only
    appended to, never rewritten. Each week is a job of its own that reads only its
    time range and writes files of consecutive times.
    """
    spark = positions.sparkSession

    def export(week: dt.date) -> tuple | None:
        rows = week_rows(positions, week)
        count = rows.count()
        if not count:
            return None
        archived = archived_week(spark, archive_root, week).select("id", "timestamp")
        number = shares(count)
        (
            rows_to_archive(rows, archived, *number).select(*POSITION_COLUMNS)
            .repartitionByRange(*number, "timestamp")
            .sortWithinPartitions("timestamp", "route_id")
            .write.mode("append")
            .option("compression", "snappy")
            .parquet(week_folder(archive_root, week))
        )
        return (*week.isocalendar()[:2], week, count)

    exported = [r for r in side_by_side(export, sorted(weeks)) if r]
    for year, number, _, _ in exported:
        describe_export(spark, archive_root, f"{year}/{number}")
    return spark.createDataFrame(exported, WEEK_RESULT)


def rows_to_archive(rows: DataFrame, archived: DataFrame, *number: int) -> DataFrame:
    """One row per (id, timestamp) that is not archived yet.

    Rows are dealt by key before repeats are dropped. Dropping them first would sort each
    task's whole input, and few rows repeat a key. `number` is that of the partitions, if given.
    """
    key = ["id", "timestamp"]
    return rows.repartition(*number, *key).dropDuplicates(key).join(archived, key, "left_anti")


def side_by_side(job: Callable[[dt.date], T], weeks: Iterable[dt.date]) -> list[T]:
    """Runs one Spark job per week, a few at a time, so that small weeks do not wait for each other."""
    with ThreadPoolExecutor(WEEKS_AT_ONCE) as pool:
        return list(pool.map(job, weeks))


def week_rows(positions: DataFrame, week: dt.date) -> DataFrame:
    """Rows of one week, chosen by a time range that the Parquet scan can use."""
    start, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (week, week + dt.timedelta(days=7)))
    return positions.where((F.col("timestamp") >= start) & (F.col("timestamp") < end)).select(*POSITION_COLUMNS)


def verify_week(archived: DataFrame, hot_rows: DataFrame, *number: int) -> tuple[int, int, int]:
    """Archived rows of a week, hot keys found among them, and hot keys. `number` is that of the partitions, if given."""
    key = ["id", "timestamp"]
    a = archived.select(*key, F.lit(True).alias("_a")).repartition(*number, *key)
    h = hot_rows.select(*key).repartition(*number, *key).distinct().withColumn("_h", F.lit(True))
    found = a.join(h, key, "full_outer").agg(F.count("_a"), F.count_if(F.col("_a") & F.col("_h")), F.count("_h"))
    return tuple(found.first())


def archive_expired(
    spark: SparkSession, store_root: str, archive_root: str, as_of: dt.date | str, weeks: int = 2
) -> DataFrame:
    """Exports each expired hot week, verifies it, then removes it from the hot store.

    Returns one row per week moved: rows now archived for it and rows taken
    from the hot store. A second run finds nothing expired and returns no rows.
    """
    for _ in range(MOVE_ATTEMPTS - 1):
        try:
            return _move_expired(spark, store_root, archive_root, as_of, weeks)
        except ConflictError:
            continue
    return _move_expired(spark, store_root, archive_root, as_of, weeks)


def _move_expired(spark: SparkSession, store_root: str, archive_root: str, as_of: dt.date | str, weeks: int) -> DataFrame:
    store = PositionStore(spark, store_root)
    cutoff = retention_cutoff_date(as_of, weeks)
    # Weeks come from the store's log; no row is read to find them. The set of folders is
    # fixed here: exactly these are exported, verified and removed, so a batch committed
    # meanwhile stays hot for the next run.
    folders = store.live_folders().where(F.col("week_start") < F.lit(cutoff)).collect()
    if not folders:
        return spark.createDataFrame([], ARCHIVE_RESULT)
    week_starts = sorted({f.week_start for f in folders})
    hot = store.positions(folders)
    exported = {r.week_start: r for r in export_weeks(hot, week_starts, archive_root).collect()}
    number = lambda week: shares(exported[week].rows)
    checks = side_by_side(lambda w: verify_week(archived_week(spark, archive_root, w), week_rows(hot, w), *number(w)), exported)
    result = []
    for (week, moved), (archived, covered, expected) in zip(exported.items(), checks):
        if covered != expected:
            raise RuntimeError(f"archive check failed for week {week}: {covered} of {expected} rows archived")
        # Commit records know how many rows the removed folders hold.
        result.append((moved.iso_year, moved.iso_week, week, archived, sum(f.rows for f in folders if f.week_start == week)))
    store.remove_folders(folders)
    return spark.createDataFrame(result, ARCHIVE_RESULT)


def full_history(spark: SparkSession, store_root: str, archive_root: str) -> DataFrame:
    """Hot rows and every archived row as one table of the 15 position columns."""
    from headway.sources.archive import read_archive

    hot = PositionStore(spark, store_root).positions().select(*POSITION_COLUMNS)
    return hot.unionByName(read_archive(spark, archive_root))
