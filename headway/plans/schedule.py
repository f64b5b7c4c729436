"""Schedule refresh: load, check and publish the five schedule tables as one version.

    schedule files (text) -> loaders -> new version (over-long rows held back) -> publish
                          -> reports: row rules, orphan keys, repeated keys

Each table is an independent Spark job; nothing is published until all of
them are written, and a failure leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import aggregates, dimensions, quality
from headway.operators.dimensions import DEFAULT_AGENCY_PREFIX
from headway.sources.schedule_files import read_schedule, unpack_schedules
from headway.sources.schedule_store import ScheduleStore, new_version
from headway.sources.tables import SCHEDULE_TABLES

# Length limits of the published tables' text columns, by table.
PUBLISHED_LIMITS = {
    "routes": {
        "route_id": 50,
        "agency_id": 50,
        "route_short_name": 50,
        "route_long_name": 255,
        "route_url": 255,
        "route_color": 10,
        "route_text_color": 10,
    },
    "stops": {"stop_id": 50, "name": 255},
    "trips": {"trip_id": 50, "route_id": 50, "shape_id": 50},
    "stop_times": {"trip_id": 50, "stop_id": 50, "arrival_time": 8, "departure_time": 8},
    "shapes": {"shape_id": 50},
}


def too_long(table: str) -> Column:
    checks = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in PUBLISHED_LIMITS[table].items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def load_tables(raw: dict[str, DataFrame | None], positions: DataFrame, prefix: str = DEFAULT_AGENCY_PREFIX) -> dict[str, DataFrame]:
    """The loaded form of each schedule table present in `raw`."""
    loaders = {
        "routes": lambda r: dimensions.load_routes(r),
        "stops": lambda r: dimensions.load_stops(r, positions),
        "trips": lambda r: dimensions.load_trips(r, prefix),
        "stop_times": lambda r: dimensions.load_stop_times(r, prefix),
        "shapes": lambda r: dimensions.build_shapes(r, prefix),
    }
    return {name: loaders[name](df) for name, df in raw.items() if df is not None}


def refresh_from_tables(
    spark: SparkSession,
    raw: dict[str, DataFrame | None],
    positions: DataFrame,
    store_root: str,
    prefix: str = DEFAULT_AGENCY_PREFIX,
) -> DataFrame:
    """Loads, checks and publishes the given raw tables; returns rows published per table."""
    store = ScheduleStore(spark, store_root)
    version = new_version()
    present = {k: v for k, v in raw.items() if v is not None}
    loaded = load_tables(present, positions, prefix)

    published, written = {}, {}
    for name, df in loaded.items():
        # One pass per table: rows breaking a length limit are held back beside it.
        folder, kept, _ = store.write_split(version, name, df, too_long(name))
        published[name] = (folder, kept)
        # Both parts are read back, so reports do not load the tables a second time.
        written[name] = spark.read.schema(df.schema).parquet(folder.rsplit("/", 1)[0])
    loaded = written

    reports = {"row_rules": quality.validate_schedule_rows(present), "duplicate_keys": quality.duplicate_keys(present)}
    if all(k in loaded for k in ("routes", "stops", "trips", "stop_times")):
        reports["orphan_keys"] = quality.orphan_keys(loaded["routes"], loaded["stops"], loaded["trips"], loaded["stop_times"])
    for name, report in reports.items():
        report.write.mode("errorifexists").parquet(store.folder(version, f"_reports/{name}"))

    store.publish(version, published)
    return spark.createDataFrame([(n, rows) for n, (_, rows) in published.items()], "table_name string, rows bigint")


def refresh_schedule(
    spark: SparkSession, feed_dir: str, positions: DataFrame, store_root: str, prefix: str = DEFAULT_AGENCY_PREFIX
) -> DataFrame:
    """Reads the five schedule files of `feed_dir` by header and publishes them as a new version.

    A missing file carries its table's previous version forward.
    """
    raw = {name: read_schedule(spark, feed_dir, name) for name in SCHEDULE_TABLES}
    return refresh_from_tables(spark, raw, positions, store_root, prefix)


def refresh_from_archive(
    spark: SparkSession, archive: str, staging: str, positions: DataFrame, store_root: str, prefix: str = DEFAULT_AGENCY_PREFIX
) -> DataFrame:
    """Unpacks one schedule ZIP below `staging` and publishes what it holds as a new version.

    An archive that cannot be unpacked, or holds schedule files in several folders, raises
    an error before anything is loaded, so the published tables stay as they are.
    """
    manifest = unpack_schedules(spark, archive, staging).collect()
    broken = [r.error for r in manifest if r.error is not None]
    if broken or not manifest:
        raise ValueError(f"{archive} cannot be unpacked: {broken[0] if broken else 'no files in it'}")
    files = [r.staged_path.rsplit("/", 1) for r in manifest]
    folders = {folder for folder, file in files if file.removesuffix(".txt") in SCHEDULE_TABLES}
    if len(folders) != 1:
        raise ValueError(f"{archive} holds schedule files in {len(folders)} folders, not in one")
    return refresh_schedule(spark, folders.pop(), positions, store_root, prefix)


def refresh_from_archives(
    spark: SparkSession, archives: list[str], staging: str, positions: DataFrame, store_root: str, prefix: str = DEFAULT_AGENCY_PREFIX
) -> DataFrame:
    """Refreshes from several schedule ZIPs in order, each as one version; one that cannot be used changes nothing.

    Returns a row per archive and table: whether the table was loaded from that archive,
    and how many rows readers find in it afterwards.
    """
    store, results = ScheduleStore(spark, store_root), []
    for archive in archives:
        try:
            loaded = {r.table_name for r in refresh_from_archive(spark, archive, staging, positions, store_root, prefix).collect()}
        except ValueError:
            loaded = set()
        published = store.current()
        name = archive.rstrip("/").rsplit("/", 1)[-1].removesuffix(".zip")
        for table in SCHEDULE_TABLES:
            results.append((name, table, table in loaded, published[table][2] if table in published else 0))
    return spark.createDataFrame(results, "archive string, table_name string, refreshed boolean, rows bigint")


def publish_route_stops(spark: SparkSession, routes: DataFrame, positions: DataFrame, store_root: str) -> DataFrame:
    """Opt-in step: sets each route's stops from observed positions and publishes the new routes table."""
    store = ScheduleStore(spark, store_root)
    version = new_version()
    store.publish(version, {"routes": store.write(version, "routes", aggregates.update_route_stops(routes, positions))})
    return store.table("routes")
