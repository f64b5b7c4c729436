"""Landed GTFS-Realtime feed files: listing, distributed protobuf decode, file summary.

The decode is the only step of ingest that runs Python: protobuf bytes are
parsed in `mapInArrow`, one Arrow batch of files at a time, into one row per
feed entity with every optional field's presence kept. All null and default
rules are then applied as Spark expressions (`headway.operators.positions`).

The message classes are built at run time from a descriptor of the subset of
the public GTFS-Realtime (proto2) schema that ingest needs, so no generated
bindings are required. Unknown fields are allowed; required fields are
checked, so a payload that lacks one counts as corrupt.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import PAYLOADS

_PACKAGE = "transit_realtime"
_MESSAGE_CLASS = None

# Decoded feed, one row per entity (or one row per file with no entity rows).
DECODED_FIELDS = [
    ("path", pa.string(), "string"),
    ("length", pa.int64(), "bigint"),
    ("status", pa.string(), "string"),
    ("header_epoch", pa.int64(), "bigint"),
    ("entity_count", pa.int32(), "int"),
    ("vehicle_entities", pa.int32(), "int"),
    ("entity_index", pa.int32(), "int"),
    ("entity_id", pa.string(), "string"),
    ("is_deleted", pa.bool_(), "boolean"),
    ("has_vehicle", pa.bool_(), "boolean"),
    ("has_trip_update", pa.bool_(), "boolean"),
    ("has_alert", pa.bool_(), "boolean"),
    ("vehicle_timestamp", pa.int64(), "bigint"),
    ("error", pa.string(), "string"),
    ("has_trip", pa.bool_(), "boolean"),
    ("trip_id", pa.string(), "string"),
    ("route_id", pa.string(), "string"),
    ("direction_id", pa.int64(), "bigint"),
    ("has_position", pa.bool_(), "boolean"),
    ("latitude", pa.float64(), "double"),
    ("longitude", pa.float64(), "double"),
    ("bearing", pa.float64(), "double"),
    ("speed", pa.float64(), "double"),
    ("current_stop_sequence", pa.int64(), "bigint"),
    ("current_status", pa.int32(), "int"),
    ("stop_id", pa.string(), "string"),
    ("has_descriptor", pa.bool_(), "boolean"),
    ("vehicle_id", pa.string(), "string"),
    ("occupancy_status", pa.int32(), "int"),
]
DECODED_ARROW = pa.schema([(n, t) for n, t, _ in DECODED_FIELDS])
DECODED_DDL = ", ".join(f"`{n}` {d}" for n, _, d in DECODED_FIELDS)

# Vehicle stop status and occupancy status codes of the GTFS-Realtime schema.
VEHICLE_STOP_STATUS = ["INCOMING_AT", "STOPPED_AT", "IN_TRANSIT_TO"]
OCCUPANCY_STATUS = [
    "EMPTY",
    "MANY_SEATS_AVAILABLE",
    "FEW_SEATS_AVAILABLE",
    "STANDING_ROOM_ONLY",
    "CRUSHED_STANDING_ROOM_ONLY",
    "FULL",
    "NOT_ACCEPTING_PASSENGERS",
    "NO_DATA_AVAILABLE",
    "NOT_BOARDABLE",
]


def feed_message_class():
    """The FeedMessage class of a run-time descriptor of the GTFS-Realtime subset."""
    global _MESSAGE_CLASS
    if _MESSAGE_CLASS is not None:
        return _MESSAGE_CLASS
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    FD = descriptor_pb2.FieldDescriptorProto
    opt, req, rep = FD.LABEL_OPTIONAL, FD.LABEL_REQUIRED, FD.LABEL_REPEATED
    fdp = descriptor_pb2.FileDescriptorProto(name="gtfs_realtime_subset.proto", package=_PACKAGE, syntax="proto2")

    def message(name, fields, enums=()):
        m = fdp.message_type.add(name=name)
        for ename, values in enums:
            e = m.enum_type.add(name=ename)
            for i, v in enumerate(values):
                e.value.add(name=v, number=i)
        for fname, number, ftype, label, tname in fields:
            f = m.field.add(name=fname, number=number, type=ftype, label=label)
            if tname:
                f.type_name = f".{_PACKAGE}.{tname}"

    message("FeedHeader", [
        ("gtfs_realtime_version", 1, FD.TYPE_STRING, req, None),
        ("timestamp", 3, FD.TYPE_UINT64, opt, None),
    ])
    message("TripDescriptor", [
        ("trip_id", 1, FD.TYPE_STRING, opt, None),
        ("route_id", 5, FD.TYPE_STRING, opt, None),
        ("direction_id", 6, FD.TYPE_UINT32, opt, None),
    ])
    message("Position", [
        ("latitude", 1, FD.TYPE_FLOAT, req, None),
        ("longitude", 2, FD.TYPE_FLOAT, req, None),
        ("bearing", 3, FD.TYPE_FLOAT, opt, None),
        ("speed", 5, FD.TYPE_FLOAT, opt, None),
    ])
    message("VehicleDescriptor", [("id", 1, FD.TYPE_STRING, opt, None)])
    message(
        "VehiclePosition",
        [
            ("trip", 1, FD.TYPE_MESSAGE, opt, "TripDescriptor"),
            ("position", 2, FD.TYPE_MESSAGE, opt, "Position"),
            ("current_stop_sequence", 3, FD.TYPE_UINT32, opt, None),
            ("current_status", 4, FD.TYPE_ENUM, opt, "VehiclePosition.VehicleStopStatus"),
            ("timestamp", 5, FD.TYPE_UINT64, opt, None),
            ("stop_id", 7, FD.TYPE_STRING, opt, None),
            ("vehicle", 8, FD.TYPE_MESSAGE, opt, "VehicleDescriptor"),
            ("occupancy_status", 9, FD.TYPE_ENUM, opt, "VehiclePosition.OccupancyStatus"),
        ],
        enums=[("VehicleStopStatus", VEHICLE_STOP_STATUS), ("OccupancyStatus", OCCUPANCY_STATUS)],
    )
    message("TripUpdate", [("trip", 1, FD.TYPE_MESSAGE, req, "TripDescriptor")])
    message("Translation", [
        ("text", 1, FD.TYPE_STRING, req, None),
        ("language", 2, FD.TYPE_STRING, opt, None),
    ])
    message("TranslatedString", [("translation", 1, FD.TYPE_MESSAGE, rep, "Translation")])
    message("Alert", [
        ("header_text", 10, FD.TYPE_MESSAGE, opt, "TranslatedString"),
        ("description_text", 11, FD.TYPE_MESSAGE, opt, "TranslatedString"),
    ])
    message("FeedEntity", [
        ("id", 1, FD.TYPE_STRING, req, None),
        ("is_deleted", 2, FD.TYPE_BOOL, opt, None),
        ("trip_update", 3, FD.TYPE_MESSAGE, opt, "TripUpdate"),
        ("vehicle", 4, FD.TYPE_MESSAGE, opt, "VehiclePosition"),
        ("alert", 5, FD.TYPE_MESSAGE, opt, "Alert"),
    ])
    message("FeedMessage", [
        ("header", 1, FD.TYPE_MESSAGE, req, "FeedHeader"),
        ("entity", 2, FD.TYPE_MESSAGE, rep, "FeedEntity"),
    ])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    _MESSAGE_CLASS = message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{_PACKAGE}.FeedMessage"))
    return _MESSAGE_CLASS


def _opt(msg, name):
    return getattr(msg, name) if msg.HasField(name) else None


def _epoch(msg, name):
    """A time in seconds; a value too large for a signed number is no time."""
    value = _opt(msg, name)
    return value if value is None or value < 1 << 63 else None


def _text(msg, name):
    """A string field's value; proto2 does not check UTF-8, so invalid text arrives as bytes."""
    value = getattr(msg, name) if msg.HasField(name) else None
    if isinstance(value, bytes):
        raise ValueError(f"field {name} is not UTF-8 text")
    return value


def decode_payload(cls, path: str, length: int | None, content: bytes | None) -> list[dict]:
    """Rows of one landed file: one per entity, or a single file-level row.

    Any failure to read the file, including text that is not valid UTF-8,
    turns the whole file into one 'corrupt' row; it never fails the task.
    """
    base = {"path": path, "length": length}
    if not content:
        return [{**base, "status": "empty", "error": "empty payload"}]
    try:
        return _entity_rows(cls, base, content)
    except Exception as exc:
        return [{**base, "status": "corrupt", "error": f"not a feed message: {exc}"}]


def _entity_rows(cls, base: dict, content: bytes) -> list[dict]:
    msg = cls()
    msg.ParseFromString(content)
    if not msg.IsInitialized():
        missing = ", ".join(msg.FindInitializationErrors()[:3])
        return [{**base, "status": "corrupt", "error": f"missing required fields: {missing}"}]
    entities = msg.entity
    base = {
        **base,
        "status": "ok",
        "header_epoch": _epoch(msg.header, "timestamp"),
        "entity_count": len(entities),
        "vehicle_entities": sum(1 for e in entities if e.HasField("vehicle")),
    }
    if not entities:
        return [base]
    rows = []
    for i, e in enumerate(entities):
        row = {
            **base,
            "entity_index": i,
            "entity_id": _text(e, "id"),
            "is_deleted": _opt(e, "is_deleted"),
            "has_vehicle": e.HasField("vehicle"),
            "has_trip_update": e.HasField("trip_update"),
            "has_alert": e.HasField("alert"),
        }
        if e.HasField("vehicle"):
            v = e.vehicle
            row["vehicle_timestamp"] = _epoch(v, "timestamp")
            row["has_trip"] = v.HasField("trip")
            if row["has_trip"]:
                row.update(
                    trip_id=_text(v.trip, "trip_id"),
                    route_id=_text(v.trip, "route_id"),
                    direction_id=_opt(v.trip, "direction_id"),
                )
            row["has_position"] = v.HasField("position")
            if row["has_position"]:
                p = v.position
                row.update(
                    latitude=p.latitude,
                    longitude=p.longitude,
                    bearing=_opt(p, "bearing"),
                    speed=_opt(p, "speed"),
                )
            row["current_stop_sequence"] = _opt(v, "current_stop_sequence")
            row["current_status"] = _opt(v, "current_status")
            row["stop_id"] = _text(v, "stop_id")
            row["has_descriptor"] = v.HasField("vehicle")
            if row["has_descriptor"]:
                row["vehicle_id"] = _text(v.vehicle, "id")
            row["occupancy_status"] = _opt(v, "occupancy_status")
        rows.append(row)
    return rows


def _decode_batches(
    batches: Iterator[pa.RecordBatch], rows_per_batch: int = 8192, files_only: bool = False
) -> Iterator[pa.RecordBatch]:
    cls = feed_message_class()
    names = DECODED_ARROW.names
    buf: list[dict] = []

    def flush():
        cols = {n: [r.get(n) for r in buf] for n in names}
        return pa.RecordBatch.from_pydict(cols, schema=DECODED_ARROW)

    for rb in batches:
        paths = rb.column("path").to_pylist()
        lengths = rb.column("length").to_pylist()
        contents = rb.column("content").to_pylist()
        for path, length, content in zip(paths, lengths, contents):
            rows = decode_payload(cls, path, length, content)
            buf.extend(rows[:1] if files_only else rows)
            if len(buf) >= rows_per_batch:
                yield flush()
                buf = []
    if buf:
        yield flush()


def read_feed(spark: SparkSession, landing: str, recursive: bool = True) -> DataFrame:
    """Landed feed files as a binary listing: path, modification_time, length, content."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(landing)
    )
    return as_payloads(df)


def as_payloads(df: DataFrame) -> DataFrame:
    """A binary-file listing with the payload column names and types."""
    if "modificationTime" in df.columns:
        df = df.withColumnRenamed("modificationTime", "modification_time")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PAYLOADS.fields])


def decode_feed(payloads: DataFrame) -> DataFrame:
    """One row per entity of every valid file, plus one file-level row for every other file.

    File-level columns (status, header time, entity counts) repeat on each
    entity row. A valid file without entities gives a single row with NULL
    `entity_index` and NULL `error`. Input batches are bounded in bytes by
    `spark.sql.execution.arrow.maxBytesPerBatch` and output batches hold at
    most 8192 rows, so large feed files never pile up in one worker.
    """
    return payloads.select("path", "length", "content").mapInArrow(_decode_batches, DECODED_DDL)


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _decode_batches(batches, files_only=True)


def decode_files(payloads: DataFrame) -> DataFrame:
    """One decoded row per landed file (its first row), for file-level summaries.

    Files are parsed and checked exactly as in `decode_feed`, but entity rows
    never leave the Python worker.
    """
    return payloads.select("path", "length", "content").mapInArrow(_decode_files, DECODED_DDL)


def feed_file_summary(decoded: DataFrame) -> DataFrame:
    """One row per landed file: status, header time and entity counts (NULL unless 'ok').

    Each file's first row carries its file-level fields, so no shuffle is needed.
    """
    ok = F.col("status") == "ok"
    first = decoded.where(F.col("entity_index").isNull() | (F.col("entity_index") == 0))
    return first.select(
        "path",
        "length",
        "status",
        F.when(ok & F.col("header_epoch").between(0, 253402214399), F.timestamp_seconds("header_epoch")).alias("header_timestamp"),
        F.when(ok, F.col("entity_count")).alias("entity_count"),
        F.when(ok, F.col("vehicle_entities")).alias("vehicle_entities"),
    )


def feed_entities(decoded: DataFrame) -> DataFrame:
    """Entity rows of valid files and one error row per undecodable file."""
    keep = F.col("entity_index").isNotNull() | F.col("error").isNotNull()
    return decoded.where(keep).select(
        "path",
        "entity_index",
        "entity_id",
        "is_deleted",
        "has_vehicle",
        "has_trip_update",
        "has_alert",
        "vehicle_timestamp",
        "error",
    )
