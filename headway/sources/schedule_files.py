"""Schedule (GTFS) files: unpacking ZIP archives and reading CSV files by header.

Every value is read as text, exactly as written: no type inference (which
would strip leading zeros or read 'NA' as NULL). Columns are picked by name, so
column order and extra columns do not matter, and a missing optional column
reads as NULL.
"""

from __future__ import annotations

import hashlib
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from headway.schemas import SCHEDULE_FILE_COLUMNS
from headway.sources.csv_blocks import read_csv
from headway.sources.files import exists, qualified


def read_schedule(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """One schedule file (`routes`, `stops`, `trips`, `stop_times`, `shapes`) as text columns.

    Returns None when the file is missing.
    """
    path = f"{folder.rstrip('/')}/{name}.txt"
    return read_csv(spark, path, SCHEDULE_FILE_COLUMNS[name]) if exists(spark, path) else None


MANIFEST_DDL = "archive string, member string, bytes bigint, staged_path string, error string"


def staged_name(archive: str) -> str:
    """Folder name for an archive's files: its own name and a mark of its full path, as names can repeat."""
    name = archive.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
    return f"{name}-{hashlib.sha1(archive.encode()).hexdigest()[:8]}"


def member_path(name: str) -> str:
    """Where an archive's member goes below the archive's folder; names that lead out of it are refused."""
    parts = [part for part in name.replace("\\", "/").split("/") if part not in ("", ".")]
    if not parts or ".." in parts:
        raise ValueError(f"archive member has an unsafe name: {name!r}")
    return "/".join(parts)


def _unpacker(staging: str):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from headway.sources.files import arrow_fs

        for rb in batches:
            out = {k: [] for k in ("archive", "member", "bytes", "staged_path", "error")}
            for path in rb.column("path").to_pylist():
                stem = staged_name(path)
                try:
                    source, p = arrow_fs(path)
                    # The archive is read in place: a ZIP's directory is at its end.
                    with source.open_input_file(p) as packed, zipfile.ZipFile(packed) as zf:
                        for info in zf.infolist():
                            if info.is_dir():
                                continue
                            member = member_path(info.filename)
                            target = f"{staging.rstrip('/')}/{stem}/{member}"
                            filesystem, p = arrow_fs(target)
                            filesystem.create_dir(p.rsplit("/", 1)[0], recursive=True)
                            with zf.open(info) as src, filesystem.open_output_stream(p) as dst:
                                n = 0
                                while chunk := src.read(1 << 20):
                                    dst.write(chunk)
                                    n += len(chunk)
                            for k, v in (("archive", path), ("member", member), ("bytes", n), ("staged_path", target), ("error", None)):
                                out[k].append(v)
                except Exception as exc:
                    # A broken archive becomes an error row of the manifest, never a failed task.
                    for k, v in (("archive", path), ("member", None), ("bytes", None), ("staged_path", None), ("error", str(exc))):
                        out[k].append(v)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [("archive", pa.string()), ("member", pa.string()), ("bytes", pa.int64()),
                     ("staged_path", pa.string()), ("error", pa.string())]
                ),
            )

    return unpack


def unpack_schedules(spark: SparkSession, archives: str, staging: str) -> DataFrame:
    """Extracts every `.zip` under `archives` into `staging/<archive name>-<mark of its path>/`, in parallel by archive.

    Returns a manifest with one row per extracted file, or one error row per
    unreadable archive. A ZIP cannot be split, so parallelism is across archives.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(archives)
        .select("path")
    )
    # Only paths are shuffled (one archive per task where possible); each task
    # reads its archives itself, so ZIP bytes never pass through a shuffle.
    return listing.repartition("path").mapInArrow(_unpacker(qualified(spark, staging)), MANIFEST_DDL)
