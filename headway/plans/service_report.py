"""The operator's daily report: trips run, their completion, punctuality and bunching per route and day.

Reports are kept in a store with one folder per day and run. Reporting a day again
replaces its rows: one commit adds the new folders and takes the day's earlier ones out,
so readers see the old rows or the new ones. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.dimensions import load_trips
from headway.operators.joins import bounded_broadcast
from headway.operators.service import bunched_vehicles, schedule_adherence, trip_completion
from headway.sources.commit_log import CommitLog, ConflictError, Folder
from headway.sources.files import exists
from headway.sources.schedule_store import new_version

REPORT = "route string, trips long, mean_share double, arrivals long, mean_delay double, bunched_pairs long, report_date date"
COLUMNS = ["route", "report_date", "trips", "mean_share", "arrivals", "mean_delay", "bunched_pairs"]


def daily_service(positions: DataFrame, trips_raw: DataFrame, stop_times_raw: DataFrame) -> DataFrame:
    """One row per route and date with any trip run, arrival at a stop or pair of bunched vehicles."""
    routes = load_trips(trips_raw).select("trip_id", F.regexp_replace("route_id", "^SF:", "").alias("route"))
    routes = bounded_broadcast(routes.where("route != ''"))
    day = lambda column: F.to_date(column).alias("report_date")
    ran = trip_completion(positions, stop_times_raw).select("trip_id", day("service_date"), "share")
    arrived = schedule_adherence(positions, stop_times_raw).select("trip_id", day("arrived_at"), "delay_seconds")
    bunched = bunched_vehicles(positions).select("route", day("first_at"))
    by_day = ["route", "report_date"]
    number = F.count(F.lit(1))
    parts = [
        ran.join(routes, "trip_id").groupBy(*by_day).agg(number.alias("trips"), F.avg("share").alias("mean_share")),
        arrived.join(routes, "trip_id").groupBy(*by_day).agg(number.alias("arrivals"), F.avg("delay_seconds").alias("mean_delay")),
        bunched.groupBy(*by_day).agg(number.alias("bunched_pairs")),
    ]
    whole = parts[0].join(parts[1], by_day, "full_outer").join(parts[2], by_day, "full_outer")
    return whole.select(*[F.coalesce(c, F.lit(0)).alias(c) if c in ("trips", "arrivals", "bunched_pairs") else F.col(c) for c in COLUMNS])


class ReportStore:
    """Published daily reports below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data = f"{root.rstrip('/')}/data"
        self.log = CommitLog(spark, root.rstrip("/"))

    def _folders(self) -> dict[dt.date, list[Folder]]:
        """Live folders of each day, oldest first. The log's date column holds the day that a folder reports on."""
        days: dict[dt.date, list[Folder]] = {}
        for r in self.log.live(self.log.entries()[1]).orderBy("attempt").collect():
            days.setdefault(r.week_start, []).append(Folder(r.batch_key, r.attempt, r.week_start, r.rows))
        return days

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(REPORT).option("basePath", self.data).parquet(*paths).select(*COLUMNS)

    def publish(self, report: DataFrame) -> int:
        """Stores the report in place of earlier rows of its days; returns the number of days."""
        run = new_version()
        report.withColumn("run", F.lit(run)).repartition("report_date").write.mode("append").partitionBy("run", "report_date").parquet(self.data)
        if not exists(self.spark, f"{self.data}/run={run}"):
            return 0
        days = {r["report_date"]: r["count"] for r in self._read([f"{self.data}/run={run}"]).groupBy("report_date").count().collect()}
        while True:
            earlier = [folder for day, folders in self._folders().items() if day in days for folder in folders]
            try:
                self.log.commit([("add", "report", run, day, rows) for day, rows in days.items()], removed=earlier)
                return len(days)
            except ConflictError:
                # Another job has just reported one of these days; its rows are replaced as well.
                continue

    def read(self) -> DataFrame:
        """The newest report of every day."""
        newest = [folders[-1] for folders in self._folders().values()]
        if not newest:
            return self.spark.createDataFrame([], REPORT).select(*COLUMNS)
        return self._read([f"{self.data}/run={folder.attempt}/report_date={folder.week_start}" for folder in newest])
