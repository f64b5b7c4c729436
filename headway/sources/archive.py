"""The position archive: Parquet files keyed by ISO year and week.

This library writes the archive as `<Y>/<W>/part-*.parquet`; older archives hold
one file per week as `<Y>/<W>.parquet`, or folders `iso_year=<Y>/iso_week=<W>`.
Readers accept all of them, take only `.parquet` objects and skip any other file.

Every export also describes its files in a manifest, `_manifest/part-*.parquet`: rows,
columns and time range. An archive that the manifest covers is read as one folder and
audited from the manifest, without opening a file to see what it holds.

Files written under older table layouts may lack the later columns, store
`id` as a double or keep timestamps at nanosecond precision, which Spark's
Parquet reader does not map to `timestamp_ntz`. Files that the manifest does not
know are therefore grouped by their footer schema: files already in the declared types
are read by Spark's vectorized reader, the rest are read per row group with Arrow in
`mapInArrow` and cast to the declared types. Footers are read in a
distributed job, one small read per file, never the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.schemas import POSITION_COLUMNS, POSITIONS
from headway.sources.files import exists
from headway.sources.files import open_parquet as _open

# Arrow types of the declared position columns, as Spark writes them.
ARROW_POSITIONS = pa.schema(
    [
        ("id", pa.int64()),
        ("vehicle_id", pa.string()),
        ("route_id", pa.string()),
        ("lat", pa.float64()),
        ("lon", pa.float64()),
        ("bearing", pa.float64()),
        ("speed_mph", pa.float64()),
        ("timestamp", pa.timestamp("us")),
        ("active", pa.bool_()),
        ("trip_id", pa.string()),
        ("direction_id", pa.int16()),
        ("current_stop_sequence", pa.int32()),
        ("current_status", pa.int16()),
        ("stop_id", pa.int32()),
        ("occupancy", pa.int16()),
    ]
)

# Rows of older-layout files that one task reads, row group by row group.
LEGACY_TASK_ROWS = 500_000

FOOTER_DDL = "path string, length bigint, rows bigint, columns array<string>, native boolean, error string"
MANIFEST_DDL = "file_name string, length bigint, rows bigint, columns array<string>, first_ts timestamp_ntz, last_ts timestamp_ntz"


def _is_native(schema: pa.Schema) -> bool:
    """True when every declared column present in the file already has its declared type."""
    for field in schema:
        if field.name in ARROW_POSITIONS.names:
            want = ARROW_POSITIONS.field(field.name).type
            if not field.type.equals(want):
                return False
    return True


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rb in batches:
        rows = []
        for path, length in zip(rb.column("path").to_pylist(), rb.column("length").to_pylist()):
            try:
                f = _open(path)
                schema = f.schema_arrow
                rows.append((path, length, f.metadata.num_rows, list(schema.names), _is_native(schema), None))
            except Exception as exc:
                # An unreadable file is reported, not fatal: the audit must list it.
                rows.append((path, length, None, None, None, f"unreadable Parquet footer: {exc}"))
        kinds = pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.bool_(), pa.string()
        names = [column.split()[0] for column in FOOTER_DDL.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)


def year_prefix(root: str, year: int | None) -> str:
    return root.rstrip("/") if year is None else f"{root.rstrip('/')}/{year}"


def archive_prefixes(spark: SparkSession, root: str, year: int | None) -> list[str]:
    """Folders that hold the archive, or one year of it in either layout."""
    prefixes = [year_prefix(root, year)] + ([] if year is None else [f"{root.rstrip('/')}/iso_year={year}"])
    return [prefix for prefix in prefixes if exists(spark, prefix)]


def _listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )


def read_files_at(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All rows of the Parquet files at or below the given paths, whatever layout they were written in."""
    return read_position_files(spark, file_footers(_listing(spark, paths))) if paths else spark.createDataFrame([], POSITIONS)


def list_archive_files(spark: SparkSession, root: str, year: int | None = None) -> DataFrame | None:
    """Listing of `.parquet` objects under the archive root or one year's prefix (either layout).

    Only metadata is read: the binary source reads no content unless asked.
    Returns None when the prefix holds no `.parquet` file.
    """
    prefixes = archive_prefixes(spark, root, year)
    if not prefixes:
        return None
    out = _listing(spark, prefixes)
    # A folder may hold other files only.
    return None if out.isEmpty() else out


def file_footers(listing: DataFrame) -> DataFrame:
    """Row count, column names and declared-type check of each listed file, from its footer."""
    return listing.select("path", "length").mapInArrow(_footers, FOOTER_DDL)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """What exports noted about the files they wrote."""
    path = f"{root.rstrip('/')}/_manifest"
    return spark.read.schema(MANIFEST_DDL).parquet(path) if exists(spark, path) else spark.createDataFrame([], MANIFEST_DDL)


def describe_export(spark: SparkSession, root: str, folder: str) -> None:
    """Adds the files in `folder`, given below the archive root and written with the declared types, to the manifest."""
    root = root.rstrip("/")
    written = (
        spark.read.schema(POSITIONS)
        .parquet(f"{root}/{folder}")
        .groupBy(F.concat(F.lit(f"{folder}/"), F.col("_metadata.file_name")).alias("file_name"), F.col("_metadata.file_size").alias("length"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
        .withColumn("columns", F.lit(POSITION_COLUMNS))
    )
    new = written.join(read_manifest(spark, root), "file_name", "left_anti")
    new.select(*[column.split()[0] for column in MANIFEST_DDL.split(", ")]).coalesce(1).write.mode("append").parquet(f"{root}/_manifest")


def described_files(spark: SparkSession, root: str, listing: DataFrame) -> tuple[DataFrame, bool]:
    """Listed files as `file_footers` gives them, and whether the manifest knows all of them.

    Only files that it does not know are opened. A file of another length is another file.
    """
    listed = listing.select("path", "length", relative_name(F.col("path"), root).alias("file_name"))
    manifest = read_manifest(spark, root)
    unknown = listed.join(manifest, ["file_name", "length"], "left_anti")
    native, no_error = F.lit(True).alias("native"), F.lit(None).cast("string").alias("error")
    known = listed.join(manifest, ["file_name", "length"]).select("path", "length", "rows", "columns", native, no_error)
    if unknown.isEmpty():
        return known, True
    return known.unionAll(file_footers(unknown)), False


def _row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rb in batches:
        found = [(path, group) for path in rb.column("path").to_pylist() for group in range(_open(path).metadata.num_row_groups)]
        paths, groups = pa.array([path for path, _ in found], pa.string()), pa.array([group for _, group in found], pa.int32())
        yield pa.RecordBatch.from_arrays([paths, groups], ["path", "row_group"])


def _declared(column: pa.Array, kind: pa.DataType) -> pa.Array:
    """A column of an older file in its declared type. Whole numbers may be stored as doubles, with NaN for NULL."""
    import pyarrow.compute as pc

    if pa.types.is_timestamp(column.type) and column.type.tz is not None:
        column = pc.cast(column, pa.timestamp(column.type.unit))
    if pa.types.is_floating(column.type) and pa.types.is_integer(kind):
        column = pc.if_else(pc.is_nan(column), pa.scalar(None, column.type), column)
    return pc.cast(column, kind, safe=False)


def _read_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = ARROW_POSITIONS.append(pa.field("path", pa.string()))
    for rb in batches:
        for path, group in zip(rb.column("path").to_pylist(), rb.column("row_group").to_pylist()):
            for batch in _open(path).iter_batches(batch_size=65536, row_groups=[group]):
                known = batch.schema.names
                cols = [_declared(batch.column(f.name), f.type) if f.name in known else pa.nulls(len(batch), f.type) for f in ARROW_POSITIONS]
                yield pa.RecordBatch.from_arrays([*cols, pa.array([path] * len(batch), pa.string())], schema=schema)


def read_older_files(files: DataFrame, tasks: int) -> DataFrame:
    """Rows of files in any older layout, in the declared types, with the `path` of their file.

    Row groups are dealt to tasks one by one, so a large file is read by many.
    """
    groups = files.select("path").mapInArrow(_row_groups, "path string, row_group int").repartition(tasks)
    return groups.mapInArrow(_read_groups, T.StructType([*POSITIONS.fields, T.StructField("path", T.StringType())]))


def read_position_files(spark: SparkSession, footers: DataFrame, skip_unreadable: bool = False) -> DataFrame:
    """All rows of the given files as the 15 declared position columns, repeats kept.

    `footers` is the output of `file_footers`; only its (small) path and type
    check columns are brought to the driver to split the read in two. A file
    whose footer cannot be read fails the read, unless `skip_unreadable` (for
    audits, which report such files separately).
    """
    files = footers.select("path", "native", "error", "rows").collect()
    broken = [r.path for r in files if r.error is not None]
    files = [r for r in files if r.error is None]
    if broken and not skip_unreadable:
        raise ValueError(f"{len(broken)} archive file(s) cannot be read: {', '.join(sorted(broken)[:20])}")
    native = [r.path for r in files if r.native]
    legacy = [r.path for r in files if not r.native]
    legacy_rows = sum(r.rows for r in files if not r.native)
    frames = []
    if native:
        frames.append(spark.read.schema(POSITIONS).parquet(*native).select(*POSITION_COLUMNS))
    if legacy:
        paths = spark.createDataFrame([(p,) for p in legacy], "path string")
        frames.append(read_older_files(paths, legacy_rows // LEGACY_TASK_ROWS + 1).drop("path"))
    if not frames:
        return spark.createDataFrame([], POSITIONS)
    return union_positions(frames)


def union_positions(frames: list[DataFrame]) -> DataFrame:
    """Stacks position frames by column name: declared types, missing columns NULL, repeats kept."""
    typed = []
    for f in frames:
        cols = [
            F.col(c).cast(t) if c in f.columns else F.lit(None).cast(t).alias(c)
            for c, t in ((fld.name, fld.dataType) for fld in POSITIONS.fields)
        ]
        typed.append(f.select(*cols))
    out = typed[0]
    for f in typed[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_archive(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Rows of every `.parquet` object under the archive root (or one ISO year's prefix)."""
    listing = list_archive_files(spark, root, year)
    if listing is None:
        return spark.createDataFrame([], POSITIONS)
    files, all_known = described_files(spark, root, listing)
    return read_whole_archive(spark, root, year) if all_known else read_position_files(spark, files)


def read_whole_archive(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Rows of an archive whose files all have the declared types; Spark lists the folder itself."""
    reader = spark.read.schema(POSITIONS).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return reader.parquet(*archive_prefixes(spark, root, year)).select(*POSITION_COLUMNS)


def _path_part(uri: str) -> str:
    """The path of a file URI without scheme and authority."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        rest = uri.split("://", 1)[1]
        return "/" + (rest.split("/", 1)[1] if "/" in rest else "")
    return uri


def relative_name(path_col, root: str):
    """File path below the archive root, e.g. '2026/44.parquet'."""
    import re

    tail = _path_part(root.rstrip("/"))
    return F.regexp_extract(path_col, "^.*?" + re.escape(tail) + "/(.*)$", 1)


FILE_STATS_DDL = "file_name string, size_kb double, rows bigint, columns array<string>, is_empty boolean"


def file_stats(files: DataFrame, root: str) -> DataFrame:
    """Described files with their name below the root, size in KB and an empty flag."""
    return files.select(
        relative_name(F.col("path"), root).alias("file_name"),
        (F.col("length") / 1024.0).alias("size_kb"),
        "rows",
        "columns",
        (F.col("rows") == 0).alias("is_empty"),
    )


def archive_file_stats(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Per `.parquet` file: name below the root, size in KB, rows, column names, empty flag."""
    listing = list_archive_files(spark, root, year)
    if listing is None:
        return spark.createDataFrame([], FILE_STATS_DDL)
    return file_stats(described_files(spark, root, listing)[0], root)


def _samples(n: int):
    def read_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        for rb in batches:
            for path in rb.column("path").to_pylist():
                f = _open(path)
                if f.metadata.num_rows == 0:
                    continue
                batch = next(f.iter_batches(batch_size=n))
                batch = batch.slice(0, n)
                cols = [pa.array([path] * len(batch), pa.string()), pa.array(range(len(batch)), pa.int32())]
                for field in ARROW_POSITIONS:
                    if field.name in batch.schema.names:
                        arr = batch.column(field.name)
                        if pa.types.is_timestamp(arr.type) and arr.type.tz is not None:
                            arr = pc.cast(arr, pa.timestamp(arr.type.unit))
                        cols.append(pc.cast(arr, field.type, safe=False))
                    else:
                        cols.append(pa.nulls(len(batch), field.type))
                names = ["path", "row_index", *ARROW_POSITIONS.names]
                yield pa.RecordBatch.from_arrays(cols, names=names)

    return read_first


def archive_samples(spark: SparkSession, root: str, year: int | None = None, n: int = 2) -> DataFrame:
    """The first `n` rows of each archive file in file order (reads one batch per file)."""
    listing = list_archive_files(spark, root, year)
    ddl = "path string, row_index int, " + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in POSITIONS.fields)
    if listing is None:
        return spark.createDataFrame([], ddl).withColumnRenamed("path", "file_name")
    out = listing.select("path").mapInArrow(_samples(n), ddl)
    return out.select(relative_name(F.col("path"), root).alias("file_name"), "row_index", *POSITION_COLUMNS)
