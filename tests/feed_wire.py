"""A plain-Python reading of landed feed files, written straight from the wire format.

It shares no code with the library's decoder: it walks protobuf wire records
by hand, applies the required-field and null rules as stated for the feed
queries, and yields the rows each query should return. Free-text error and
reject columns are reduced to whether they are set.
"""

from __future__ import annotations

import datetime as dt
import struct
from zoneinfo import ZoneInfo

import duckdb

LA = ZoneInfo("America/Los_Angeles")


class Corrupt(Exception):
    pass


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = value = 0
    while True:
        if i >= len(buf) or shift > 63:
            raise Corrupt("varint")
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return value & 0xFFFFFFFFFFFFFFFF, i


def records(buf: bytes, end_group: int | None = None, start: int = 0):
    """(field, wire_type, value, next_index) records; groups are skipped whole."""
    i = start
    out = []
    while i < len(buf):
        key, i = _varint(buf, i)
        field, wt = key >> 3, key & 7
        if field == 0:
            raise Corrupt("field 0")
        if wt == 0:
            v, i = _varint(buf, i)
        elif wt == 1:
            if i + 8 > len(buf):
                raise Corrupt("fixed64")
            v, i = buf[i : i + 8], i + 8
        elif wt == 2:
            n, i = _varint(buf, i)
            if i + n > len(buf):
                raise Corrupt("length")
            v, i = buf[i : i + n], i + n
        elif wt == 5:
            if i + 4 > len(buf):
                raise Corrupt("fixed32")
            v, i = buf[i : i + 4], i + 4
        elif wt == 3:
            _, i = records(buf, end_group=field, start=i)
            continue
        elif wt == 4:
            if end_group != field:
                raise Corrupt("end group")
            return out, i
        else:
            raise Corrupt("wire type")
        out.append((field, wt, v))
    if end_group is not None:
        raise Corrupt("open group")
    return out, i


def message(buf: bytes) -> dict[int, list]:
    recs, _ = records(buf)
    fields: dict[int, list] = {}
    for f, wt, v in recs:
        fields.setdefault(f, []).append((wt, v))
    return fields


def last(fields, f, wt):
    vals = [v for w, v in fields.get(f, []) if w == wt]
    return vals[-1] if vals else None


def merged(fields, f):
    """A singular embedded message: all occurrences merged, or None when absent."""
    parts = [v for w, v in fields.get(f, []) if w == 2]
    return message(b"".join(parts)) if parts else None


def text(fields, f):
    v = last(fields, f, 2)
    return None if v is None else v.decode("utf-8")


def u32(fields, f):
    v = last(fields, f, 0)
    return None if v is None else v & 0xFFFFFFFF


def enum(fields, f, n):
    vals = [v for w, v in fields.get(f, []) if w == 0 and v < n]
    return vals[-1] if vals else None


def f32(fields, f):
    v = last(fields, f, 5)
    return None if v is None else struct.unpack("<f", v)[0]


def check_required(entity) -> None:
    if last(entity, 1, 2) is None:
        raise Corrupt("entity id")
    vp = merged(entity, 4)
    if vp is not None:
        pos = merged(vp, 2)
        if pos is not None and (last(pos, 1, 5) is None or last(pos, 2, 5) is None):
            raise Corrupt("position")
        for f in (1, 8):
            merged(vp, f)
    tu = merged(entity, 3)
    if tu is not None and merged(tu, 1) is None:
        raise Corrupt("trip update trip")
    al = merged(entity, 5)
    if al is not None:
        for f in (10, 11):
            ts = merged(al, f)
            if ts is not None:
                for w, v in ts.get(1, []):
                    if last(message(v), 1, 2) is None:
                        raise Corrupt("translation text")


def read_file(content: bytes):
    """(status, header_epoch, entities) of one payload."""
    if not content:
        return "empty", None, []
    try:
        feed = message(content)
        header = merged(feed, 1)
        if header is None or last(header, 1, 2) is None:
            raise Corrupt("header")
        entities = [message(v) for w, v in feed.get(2, []) if w == 2]
        for i, e in enumerate(entities):
            check_required(e)
            text(e, 1)
            if merged(e, 4) is not None:
                vehicle_row("", i, e)
        return "ok", last(header, 3, 0), entities
    except (Corrupt, UnicodeDecodeError):
        return "corrupt", None, []


def vehicle_row(path, idx, e):
    vp = merged(e, 4)
    trip = merged(vp, 1)
    pos = merged(vp, 2)
    desc = merged(vp, 8)
    ts = last(vp, 5, 0)
    trip_id = None if trip is None else (text(trip, 1) or "")
    route_id = None if trip is None else (text(trip, 5) or "")
    direction = None if trip is None else (u32(trip, 6) or 0)
    local = None if ts is None else dt.datetime.fromtimestamp(ts, LA).replace(tzinfo=None)
    return (
        path,
        idx,
        None if desc is None else (text(desc, 1) or ""),
        route_id,
        None if pos is None else f32(pos, 1),
        None if pos is None else f32(pos, 2),
        None if pos is None else f32(pos, 3),
        None if pos is None else f32(pos, 5),
        local,
        bool(trip_id),
        trip_id,
        direction,
        u32(vp, 3),
        enum(vp, 4, 3),
        text(vp, 7),
        enum(vp, 9, 9),
    )


def _stop_int(stop_id):
    if stop_id is None:
        return None
    s = stop_id[1:] if stop_id.startswith("-") else stop_id
    if not s or not all("0" <= ch <= "9" for ch in s):
        return None
    n = int(stop_id)
    return n if -(2**31) <= n < 2**31 else None


def expected_rows(tables_dir: str, query: str):
    payloads = duckdb.sql(f"SELECT path, length, content FROM read_parquet('{tables_dir}/feed_payloads.parquet')").fetchall()
    for path, length, content in payloads:
        status, header, entities = read_file(bytes(content) if content is not None else b"")
        if query == "feed_file_summary":
            ok = status == "ok"
            yield (
                path,
                length,
                status,
                dt.datetime.fromtimestamp(header, dt.timezone.utc).replace(tzinfo=None) if ok and header is not None else None,
                len(entities) if ok else None,
                sum(1 for e in entities if merged(e, 4) is not None) if ok else None,
            )
            continue
        if query == "decode_feed_entities":
            if status != "ok":
                yield (path, None, None, None, None, None, None, None, True)
            for i, e in enumerate(entities):
                vp = merged(e, 4)
                deleted = last(e, 2, 0)
                yield (
                    path,
                    i,
                    text(e, 1),
                    None if deleted is None else bool(deleted),
                    vp is not None,
                    merged(e, 3) is not None,
                    merged(e, 5) is not None,
                    None if vp is None else last(vp, 5, 0),
                    False,
                )
            continue
        for i, e in enumerate(entities):
            if merged(e, 4) is None:
                continue
            row = vehicle_row(path, i, e)
            if query == "normalize_positions":
                yield row
                continue
            vehicle_id, route_id, ts, trip_id, stop_id = row[2], row[3], row[8], row[10], row[14]
            stop_int = _stop_int(stop_id)
            bad = (
                vehicle_id is None
                or ts is None
                or (stop_id is not None and stop_int is None)
                or any(v is not None and len(v) > 50 for v in (vehicle_id, route_id, trip_id))
            )
            yield (path, i, stop_int, not bad, bad)
