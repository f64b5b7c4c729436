"""Decoded vehicle messages to stored positions: null rules, validation, ids and weeks.

Everything here is a Spark expression over the decoded rows, shared by batch
and streaming ingest.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.columns import epoch_to_local, week_start

# Time zone of the realtime agency's wall clock.
DEFAULT_FEED_TZ = "America/Los_Angeles"
MAX_ID_LENGTH = 50
# An id is a batch number followed by so many bits for the row: 10^8 batches of up to 6 x 10^10 rows.
BATCH_ROW_BITS = 36

NORMALIZED_COLUMNS = [
    "path",
    "entity_index",
    "vehicle_id",
    "route_id",
    "lat",
    "lon",
    "bearing",
    "speed_mph",
    "timestamp",
    "active",
    "trip_id",
    "direction_id",
    "current_stop_sequence",
    "current_status",
    "stop_id",
    "occupancy",
]


def normalize_positions(decoded: DataFrame, tz: str = DEFAULT_FEED_TZ) -> DataFrame:
    """Flattens every vehicle entity of a valid file into the stored position fields.

    A missing trip message gives NULL trip_id, route_id and direction_id; a trip
    message without them gives '', '' and 0. A missing vehicle descriptor gives
    a NULL vehicle_id, one without an id gives ''. A missing position gives
    NULL coordinates; bearing and speed are NULL unless set (never the
    protobuf default). `speed_mph` carries the feed's speed unconverted
    (metres per second). Timestamps are wall-clock time in `tz`.
    """
    v = decoded.where(F.col("has_vehicle"))
    trip = F.col("has_trip")
    pos = F.col("has_position")
    trip_id = F.when(trip, F.coalesce(F.col("trip_id"), F.lit("")))
    return v.select(
        "path",
        "entity_index",
        F.when(F.col("has_descriptor"), F.coalesce(F.col("vehicle_id"), F.lit(""))).alias("vehicle_id"),
        F.when(trip, F.coalesce(F.col("route_id"), F.lit(""))).alias("route_id"),
        F.when(pos, F.col("latitude")).alias("lat"),
        F.when(pos, F.col("longitude")).alias("lon"),
        F.when(pos, F.col("bearing")).alias("bearing"),
        F.when(pos, F.col("speed")).alias("speed_mph"),
        epoch_to_local("vehicle_timestamp", tz).alias("timestamp"),
        F.coalesce(F.length(trip_id) > 0, F.lit(False)).alias("active"),
        trip_id.alias("trip_id"),
        F.when(trip, F.coalesce(F.col("direction_id"), F.lit(0))).try_cast("smallint").alias("direction_id"),
        F.col("current_stop_sequence").try_cast("int").alias("current_stop_sequence"),
        F.col("current_status").try_cast("smallint").alias("current_status"),
        "stop_id",
        F.col("occupancy_status").try_cast("smallint").alias("occupancy"),
    )


def stop_integer(stop_id):
    """Integer stop id from text of ASCII digits with an optional leading '-', in 32-bit range."""
    c = F.col(stop_id) if isinstance(stop_id, str) else stop_id
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("int"))


def validate_positions(normalized: DataFrame) -> DataFrame:
    """Adds `stop_int`, `accepted` and the first failed rule as `reject_reason`."""
    stop_int = stop_integer("stop_id")
    too_long = [(F.length(c) > MAX_ID_LENGTH, f"{c} longer than {MAX_ID_LENGTH}") for c in ("vehicle_id", "route_id", "trip_id")]
    rules = [
        (F.col("vehicle_id").isNull(), "vehicle_id is missing"),
        (F.col("timestamp").isNull(), "timestamp is missing"),
        (F.col("stop_id").isNotNull() & stop_int.isNull(), "stop_id is not an integer"),
        *too_long,
    ]
    reason = None
    for cond, msg in reversed(rules):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(msg)) if reason is None else F.when(
            F.coalesce(cond, F.lit(False)), F.lit(msg)
        ).otherwise(reason)
    return normalized.withColumns(
        {"stop_int": stop_int, "reject_reason": reason}
    ).withColumn("accepted", F.col("reject_reason").isNull())


def with_ids(rows: DataFrame, number: int) -> DataFrame:
    """Replaces `id` by ids that no other batch has, given a batch number that no other batch has.

    Each partition takes the range after the ranges of those before it. `rows` must come
    from storage, so that every job sees the same partitions.
    """
    partition = F.spark_partition_id()
    counts = {r.partition: r["count"] for r in rows.groupBy(partition.alias("partition")).count().collect()}
    starts = list(accumulate((counts.get(n, 0) for n in range(max(counts, default=0))), initial=0))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return rows.withColumn("id", F.lit(number << BATCH_ROW_BITS) + F.element_at(F.lit(starts), partition + 1) + place)


def stored_rows(validated: DataFrame) -> DataFrame:
    """Accepted rows in the stored layout: the 15 position columns, week_start and lineage; `id` is still to be given."""
    ok = validated.where(F.col("accepted"))
    return ok.select(
        "path",
        "entity_index",
        F.lit(None).cast("long").alias("id"),
        "vehicle_id",
        "route_id",
        "lat",
        "lon",
        "bearing",
        "speed_mph",
        "timestamp",
        "active",
        "trip_id",
        "direction_id",
        "current_stop_sequence",
        "current_status",
        F.col("stop_int").alias("stop_id"),
        "occupancy",
        week_start("timestamp").alias("week_start"),
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(~F.col("accepted")).select(*NORMALIZED_COLUMNS, "reject_reason")
