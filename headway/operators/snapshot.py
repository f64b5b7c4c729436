"""Current-state views of the position history.

"Current" is the table-wide latest timestamp: a vehicle that reported even a
second earlier than the newest report is not in the snapshot. The newest row
per vehicle is the other reading of "current" and is computed for the whole
fleet at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def latest_snapshot(positions: DataFrame) -> DataFrame:
    """Rows at the table-wide latest timestamp, repeats kept; empty input gives no rows.

    The maximum is an uncorrelated scalar subquery that runs once and is pushed
    into the scan as a filter. On a store partitioned by `week_start` the newest
    week is found first, so both the maximum and the snapshot read one week only.
    """
    recent = positions
    if "week_start" in positions.columns:
        last_week = positions.agg(F.max("week_start")).scalar()
        recent = positions.where(F.col("week_start") == last_week)
    last_ts = recent.agg(F.max("timestamp")).scalar()
    return recent.where(F.col("timestamp") == last_ts)


def latest_per_vehicle(positions: DataFrame, vehicle_id: str | None = None) -> DataFrame:
    """Newest row of each vehicle (or of one vehicle), ties going to the highest id.

    A grouped `max` over a (timestamp, id, ...) struct keeps one candidate per
    vehicle in each map task before the shuffle, so a vehicle with a huge
    history costs no more than one with a short one. The struct holds text, so
    Spark runs it as a sort-based aggregate: each task sorts only its own split
    by vehicle, and one row per vehicle and task crosses the shuffle.
    The result keeps the input's columns, so a caller that selects only the
    columns it needs first also prunes the scan.
    """
    df = positions if vehicle_id is None else positions.where(F.col("vehicle_id") == F.lit(vehicle_id))
    rest = [c for c in df.columns if c not in ("timestamp", "id", "vehicle_id")]
    newest = df.groupBy("vehicle_id").agg(F.max(F.struct("timestamp", "id", *rest)).alias("_r"))
    return newest.select(*[F.col("vehicle_id") if c == "vehicle_id" else F.col(f"_r.{c}").alias(c) for c in df.columns])


def rows_per_timestamp(positions: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Rows stored at each distinct non-NULL timestamp: the size of each snapshot."""
    return (
        positions.where(F.col(ts_col).isNotNull())
        .groupBy(ts_col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
