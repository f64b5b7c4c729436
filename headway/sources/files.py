"""File access from inside Spark tasks, for the few steps that read or write files in Python."""

from __future__ import annotations


def arrow_fs(path: str):
    """Arrow file system and plain path for a Spark file URI (file:/, hdfs://, s3a://)."""
    from pyarrow import fs

    uri = path
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        uri = "s3://" + uri.split("://", 1)[1]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def qualified(spark, path: str) -> str:
    """`path` with its file system named, as Spark resolves it, for use inside tasks."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    return target.getFileSystem(configuration).makeQualified(target).toString()


def open_parquet(path: str):
    import pyarrow.parquet as pq

    filesystem, p = arrow_fs(path)
    return pq.ParquetFile(filesystem.open_input_file(p))


def read_bytes(path: str) -> bytes:
    filesystem, p = arrow_fs(path)
    with filesystem.open_input_stream(p) as f:
        return f.read()


def exists(spark, path: str) -> bool:
    """True when `path`, which may be a pattern, names at least one file or folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return found is not None and len(found) > 0
