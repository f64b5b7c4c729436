"""Finding landed feed files whose positions never reached the store, and storing them.

    landed files -> decode, validate -> entity numbers per file
    stored rows ----------------------> entity numbers per file -> missing numbers -> store

Both sides are first reduced to one set of entity numbers per file, so files that are
complete cost no more than a small row each; full rows are only looked up for what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.positions import DEFAULT_FEED_TZ, stored_rows, with_ids
from headway.plans.ingest import validated_positions
from headway.sources.store import PositionStore


def entities_per_file(rows: DataFrame) -> DataFrame:
    return rows.where("path is not null").groupBy("path").agg(F.collect_set("entity_index").alias("entities"))


def reconcile(payloads: DataFrame, store: PositionStore, tz: str = DEFAULT_FEED_TZ) -> DataFrame:
    """Stores every accepted position of the landed files that the store lacks.

    Returns one row per landed file: its vehicle positions, how many of them are accepted
    and rejected, and how many the store held before and after. Stored rows stay as they
    are, and a second run stores nothing. Leave out files that an ingest job may still be
    storing, or both would store them.
    """
    validated = validated_positions(payloads, tz).checkpoint(eager=True)
    landed = validated.groupBy("path").agg(
        F.count(F.lit(1)).alias("vehicle_rows"),
        F.count_if("accepted").alias("accepted"),
        F.collect_set(F.when(F.col("accepted"), F.col("entity_index"))).alias("wanted"),
    )
    stored = entities_per_file(store.read())
    none = F.array().cast("array<int>")
    files = (
        payloads.select("path")
        .join(landed, "path", "left")
        .join(stored, "path", "left")
        .select(
            "path",
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("vehicle_rows", "accepted")],
            F.size(F.coalesce("entities", none)).cast("long").alias("stored_before"),
            F.array_except(F.coalesce("wanted", none), F.coalesce("entities", none)).alias("missing"),
        )
        .checkpoint(eager=True)
    )
    lost = files.select("path", F.explode("missing").alias("entity_index"))
    if not lost.isEmpty():
        rows = stored_rows(validated).join(lost, ["path", "entity_index"], "left_semi").checkpoint(eager=True)
        number = store.log.lease()
        store.append(with_ids(rows, number), f"reconcile-{number}")
    after = entities_per_file(store.read()).select("path", F.size("entities").cast("long").alias("stored_after"))
    return files.join(after, "path", "left").select(
        "path",
        "vehicle_rows",
        "accepted",
        (F.col("vehicle_rows") - F.col("accepted")).alias("rejected"),
        "stored_before",
        F.coalesce("stored_after", F.lit(0).cast("long")).alias("stored_after"),
    )
