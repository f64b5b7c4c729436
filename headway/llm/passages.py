"""Repeated passages, found by sorting suffixes only as deep as a passage is long.

A byte is removed if some string of `LENGTH` bytes that covers it also starts in a
document with a smaller id. Suffixes are sorted by most-significant-digit passes and
only through their first `LENGTH` bytes; suffixes still equal then are exactly the
repeated strings.

- First digit: every string of `LENGTH` bytes has an anchor, the `ANCHOR` bytes in it
  with the smallest hash. Equal strings have equal anchors at equal places, so Spark
  deals suffixes to tasks by anchor. Neighbouring suffixes mostly share an anchor and
  travel as one record of text around it.
- Later digits: inside a task, suffixes are ordered by the anchor's bytes, then by a
  longer part around it, then by all `LENGTH` bytes. Each pass keeps only groups that
  still hold two documents.

Digits are ordered by 64-bit hashes of their bytes. Two different strings in a task
(a few million) then pass for equal about once in a million tasks.

Records that repeat inside one task's piece of text are settled there, so a passage
that most documents share is sent once per piece, not once per document.

Where such a passage begins or ends, each document has a record of its own, all with one
anchor. Records are therefore counted first. Those of frequent anchors are taken apart
into their strings, which are dealt by the hash of all `LENGTH` bytes, and of each string
a piece sends only the document with its smallest id.

Defined results: null text counts as empty; texts shorter than `LENGTH` keep all their
bytes; a repeat inside one document only is kept; repeated documents lose
everything but their first copy; an empty table gives no rows. Ids must be unique whole
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.flat import BYTE_CODE, flat, mixed, pieces

LENGTH = 50
ANCHOR = 12
# Places an anchor can have in a string; a record holds the text that all of them can reach.
PLACES = LENGTH - ANCHOR + 1
WIDTH = PLACES - 1 + LENGTH
TEXT_BYTES = 3 << 20
# Text per bucket of suffixes to sort, and per group of documents to cut.
SORTED_TEXT = 8 << 20
CUT_TEXT = 12 << 20
# Anchors are counted in this many cells per bucket. A cell has some 25,000 records; one with
# more than FREQUENT is dealt by strings, of which a bucket gets about SORTED_STRINGS.
CELLS = 16
FREQUENT = 100_000
SORTED_STRINGS = 2_000_000

_POWER = np.cumprod(np.full(WIDTH + 1, 0xD6E8FEB86659FD93, np.uint64), dtype=np.uint64)
_INVERSE = np.array([pow(int(p), -1, 1 << 64) for p in _POWER], np.uint64)


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of one length as compressed bytes, each split into planes of equal significance."""
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).tobytes() for a in arrays]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpacked(data: bytes, n: int, *types: type) -> list[np.ndarray]:
    raw, at, arrays = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8), 0, []
    for t in types:
        size = np.dtype(t).itemsize
        arrays.append(np.ascontiguousarray(raw[at : at + n * size].reshape(size, n).T).view(t).ravel())
        at += n * size
    return arrays


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; `data` must reach 7 bytes further."""
    return np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))


def anchored_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with the same anchor: first suffix, number of suffixes, anchor place, anchor hash."""
    left = np.repeat(ends, ends - starts) - np.arange(len(data))
    valid = left >= LENGTH
    reach = np.concatenate([data, np.zeros(LENGTH + 16, np.uint8)])
    eight = _eights(reach)
    tail = eight[ANCHOR - 8 : ANCHOR - 8 + len(data) + PLACES]
    hashes = mixed(eight[: len(data) + PLACES] * np.uint64(0x9E3779B97F4A7C15) + (tail >> np.uint64(8 * (16 - ANCHOR))))
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < PLACES:
        step = min(span, PLACES - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    anchor = (lowest[: len(data)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
    first = np.flatnonzero(edge[:-1] & valid)
    last = np.flatnonzero(edge[1:] & valid)
    return first, last - first + 1, anchor[first], hashes[anchor[first]]


def _reached(count: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which bytes of a record its suffixes reach; `place` is the anchor's place in the first of them."""
    column = np.arange(WIDTH, dtype=np.uint8)
    low = (PLACES - 1 - place).astype(np.uint8)[:, None]
    return (column >= low) & (column < low + (count + LENGTH - 1).astype(np.uint8)[:, None])


def _records(data: np.ndarray, reached: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Text around each anchor, with 0 where the run's suffixes do not reach."""
    around = np.concatenate([np.zeros(PLACES - 1, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    records = np.lib.stride_tricks.sliding_window_view(around, WIDTH)[anchor]
    records *= reached
    return records


def _tally(batches: Iterator[pa.RecordBatch], cells: int) -> Iterator[pa.RecordBatch]:
    """Records of one task per cell of anchors."""
    total = np.zeros(cells, np.int64)
    for batch in pieces(batches, "text", TEXT_BYTES):
        texts = flat(batch.column("text"))
        if len(texts.data):
            hashes = anchored_runs(*texts)[3]
            total += np.bincount((hashes % np.uint64(cells)).astype(np.int64), minlength=cells)
    met = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met], pa.int64())], ["cell", "n"])


def _repeated_strings(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which strings also start in a document with a smaller id."""
    order = np.argsort(key)
    group = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0])) if len(key) else np.zeros(0, np.int64)
    repeated = np.zeros(len(key), bool)
    if len(key):
        lowest = np.minimum.reduceat(doc[order], group)
        repeated[order] = doc[order] > np.repeat(lowest, np.diff(group, append=len(key)))
    return repeated


def _string_spans(doc: np.ndarray, start: np.ndarray, targets: int) -> Iterator[pa.RecordBatch]:
    """Spans of strings, joined where one starts right after another."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order].astype(np.int64)
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (np.diff(start) > 1)
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    if len(doc):
        yield from _span_rows(doc[first], start[first], start[last] + LENGTH, targets)


def _deal_strings(
    records: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, place: np.ndarray, buckets: int, string_buckets: int, targets: int
) -> Iterator[pa.RecordBatch]:
    """The strings of records by their hashes, in buckets after those of records, and the spans settled among them."""
    column = np.arange(PLACES)
    low = (PLACES - 1 - place)[:, None]
    live = (column >= low) & (column < low + count[:, None])
    key = _string_hashes(records, live)
    at, doc = (start[:, None] + column - low)[live], np.broadcast_to(doc[:, None], live.shape)[live]
    repeated = _repeated_strings(key, doc)
    yield from _string_spans(doc[repeated], at[repeated], targets)
    key, doc, at = key[~repeated], doc[~repeated], at[~repeated]
    bucket = (key % np.uint64(string_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1)).tolist() + [len(order)]
    parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
    yield _rows([(buckets + int(bucket[o[0]]), len(o), _packed(doc[o], at[o].astype(np.int32), key[o]), None) for o in parts], settled=False)


def _deal(batches: Iterator[pa.RecordBatch], buckets: int, targets: int, frequent: np.ndarray, string_buckets: int) -> Iterator[pa.RecordBatch]:
    """Records by anchor, and the spans already settled inside a piece."""
    for batch in pieces(batches, "text", TEXT_BYTES):
        data, starts, ends = flat(batch.column("text"))
        if not len(data):
            continue
        ids = batch.column("id").to_numpy()
        first, count, anchor, hashes = anchored_runs(data, starts, ends)
        if not len(first):
            continue
        owner = np.searchsorted(starts, first, "right") - 1
        place = anchor - first
        reached = _reached(count, place)
        records = _records(data, reached, anchor)
        factors = mixed(np.arange(1, WIDTH // 8 + 1, dtype=np.uint64)) | np.uint64(1)
        same = hashes + (count + 64 * place).astype(np.uint64)
        for k, f in enumerate(factors):
            same = mixed(same + np.ascontiguousarray(records[:, 8 * k : 8 * k + 8]).view("<u8").ravel() * f)
        doc = ids[owner]
        order = np.lexsort((doc, same))
        group = np.flatnonzero(np.concatenate([[True], np.diff(same[order]) != 0]))
        lowest = np.empty(len(order), np.int64)
        lowest[order] = np.repeat(doc[order][group], np.diff(group, append=len(order)))
        start = first - starts[owner]

        settled = np.flatnonzero(doc > lowest)
        yield from _span_rows(doc[settled], start[settled], start[settled] + count[settled] + LENGTH - 1, targets)
        open_ = np.flatnonzero(doc == lowest)
        by_string = np.isin((hashes[open_] % np.uint64(buckets * CELLS)).astype(np.int64), frequent)
        if by_string.any():
            o = open_[by_string]
            yield from _deal_strings(records[o], doc[o], start[o], count[o], place[o], buckets, string_buckets, targets)
            open_ = open_[~by_string]
            if not len(open_):
                continue
        bucket = (hashes[open_] % np.uint64(buckets)).astype(np.int64)
        open_, bucket = open_[o := np.argsort(bucket, kind="stable")], bucket[o]
        cuts = np.flatnonzero(np.concatenate([[True], np.diff(bucket) != 0])).tolist() + [len(bucket)]
        blobs = []
        for a, b in zip(cuts, cuts[1:]):
            part = open_[a:b]
            places = _packed(doc[part], start[part].astype(np.int32), count[part].astype(np.uint8), place[part].astype(np.uint8))
            blobs.append((int(bucket[a]), b - a, places, zstandard.ZstdCompressor(level=3).compress(records[part][reached[part]].tobytes())))
        yield _rows(blobs, settled=False)


def _rows(blobs: list[tuple[int, int, bytes, bytes | None]], settled: bool) -> pa.RecordBatch:
    bucket, n, places, records = zip(*blobs) if blobs else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array([settled] * len(n), pa.bool_()), pa.array(bucket, pa.int32()), pa.array(n, pa.int32()), pa.array(places, pa.binary()), pa.array(records, pa.binary())],
        ["settled", "bucket", "n", "places", "records"],
    )


def _target(doc: np.ndarray, targets: int) -> np.ndarray:
    """The task that cuts each document; ids in regular steps spread evenly too."""
    return (mixed(doc.astype(np.int64).view(np.uint64)) % np.uint64(targets)).astype(np.int64)


def _span_rows(doc: np.ndarray, start: np.ndarray, end: np.ndarray, targets: int) -> Iterator[pa.RecordBatch]:
    """Spans packed by the task that will cut their documents."""
    target = _target(doc, targets)
    order = np.lexsort((start, doc, target))
    cuts = np.flatnonzero(np.concatenate([[True], np.diff(target[order]) != 0])).tolist() + [len(order)] if len(order) else []
    pack = lambda o: _packed(doc[o], start[o].astype(np.int32), end[o].astype(np.int32))
    yield _rows([(int(target[order[a]]), b - a, pack(order[a:b]), None) for a, b in zip(cuts, cuts[1:])], settled=True)


def _shared(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows have a key that another document has too."""
    order = np.argsort(key)
    ordered = doc[order]
    group = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
    several = np.minimum.reduceat(ordered, group) != np.maximum.reduceat(ordered, group)
    result = np.empty(len(key), bool)
    result[order] = np.repeat(several, np.diff(group, append=len(key)))
    return result


def _prefixes(records: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any part of a record follows."""
    sums = np.zeros((len(records), WIDTH + 1), np.uint64)
    np.cumsum(BYTE_CODE[records] * _POWER[:WIDTH], axis=1, out=sums[:, 1:])
    return sums


def _string_hashes(records: np.ndarray, live: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the `LENGTH` bytes from each live column on, of all records or the given ones."""
    rows = np.arange(len(records)) if rows is None else rows
    key, done = np.empty(live.sum(), np.uint64), 0
    for k in range(0, len(rows), 4096):
        sums = _prefixes(records[rows[k : k + 4096]])
        whole = mixed((sums[:, LENGTH:] - sums[:, :PLACES]) * _INVERSE[:PLACES])
        found = whole[live[k : k + 4096]]
        key[done : done + len(found)] = found
        done += len(found)
    return key


def repeated_suffixes(records: np.ndarray, doc: np.ndarray, count: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes of which records also start in a document with a smaller id.

    Returns the numbers of the records that have any, and for each of them a flag per
    suffix, in text order. `place` is the anchor's place in a record's first suffix.
    """
    part = lambda sums, a, b: mixed((sums[:, b] - sums[:, a]) * _INVERSE[a])
    middle, rows = PLACES // 2, np.arange(len(doc))
    keep = rows[_shared(_hashes_of(records, PLACES - 1, PLACES - 1 + ANCHOR), doc)]
    # A suffix whose anchor lies in its first half holds the text after the anchor, any other the text before it.
    after = before = np.zeros(0, bool)
    if len(keep):
        after = _shared(_hashes_of(records[keep], PLACES - 1, WIDTH - middle), doc[keep])
        before = _shared(_hashes_of(records[keep], PLACES - 1 - middle, PLACES - 1 + ANCHOR), doc[keep])
    either = after | before
    keep, after, before = keep[either], after[either], before[either]
    if not len(keep):
        return keep, np.zeros((0, PLACES), bool)
    # Suffix k of a record starts at column PLACES - 1 - place + k.
    column = np.arange(PLACES)
    offset = PLACES - 1 - column
    low = (PLACES - 1 - place[keep].astype(np.int64))[:, None]
    live = (column >= low) & (column < low + count[keep][:, None]) & np.where(offset <= middle, after[:, None], before[:, None])
    owner = np.broadcast_to(doc[keep][:, None], live.shape)[live]
    repeated = _repeated_strings(_string_hashes(records, live, keep), owner)
    flags = np.zeros(live.shape, bool)
    flags[live] = repeated
    some = flags.any(axis=1)
    return keep[some], flags[some]


def _hashes_of(records: np.ndarray, a: int, b: int) -> np.ndarray:
    total = np.zeros(len(records), np.uint64)
    for k in range(a, b):
        total += BYTE_CODE[records[:, k]] * _POWER[k]
    return mixed(total)


def _sort(batches: Iterator[pa.RecordBatch], targets: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings from all records of each bucket."""

    def spans(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        if held[0][2] is None:
            strings = [_unpacked(p, n, np.int64, np.int32, np.uint64) for n, p, _ in held]
            doc, start, key = (np.concatenate(x) for x in zip(*strings))
            repeated = _repeated_strings(key, doc)
            yield from _string_spans(doc[repeated], start[repeated], targets)
            return
        places = [_unpacked(p, n, np.int64, np.int32, np.uint8, np.uint8) for n, p, _ in held]
        doc, start, count, place = (np.concatenate(x) for x in zip(*places))
        records, done = np.zeros((len(doc), WIDTH), np.uint8), 0
        for n, _, packed in held:
            part = slice(done, done := done + n)
            records[part][_reached(count[part], place[part])] = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
        which, flags = repeated_suffixes(records, doc, count.astype(np.int64), place)
        edge = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        high = np.nonzero(edge == -1)[1]
        base = start[which][row] - (PLACES - 1 - place[which][row].astype(np.int64))
        yield from _span_rows(doc[which][row], base + low, base + high + LENGTH - 1, targets)

    bucket, held = None, []
    for batch in batches:
        for b, n, places, records in zip(*(batch.column(c).to_pylist() for c in ("bucket", "n", "places", "records"))):
            if b != bucket and held:
                yield from spans(held)
                held = []
            bucket = b
            held.append((n, places, records))
    if held:
        yield from spans(held)


def _pack_texts(batches: Iterator[pa.RecordBatch], targets: int) -> Iterator[pa.RecordBatch]:
    """Texts compressed together by the task that will cut them, which takes less room than rows."""
    for batch in pieces(batches, "text", TEXT_BYTES):
        data, starts, ends = flat(batch.column("text"))
        ids, raw = batch.column("id").to_numpy(), data.tobytes()
        target = _target(ids, targets)
        order = np.argsort(target, kind="stable")
        cuts = np.flatnonzero(np.diff(target[order], prepend=-1)).tolist() + [len(order)]
        packed = []
        for a, b in zip(cuts, cuts[1:]):
            part = order[a:b]
            texts = b"".join(raw[s:e] for s, e in zip(starts[part].tolist(), ends[part].tolist()))
            packed.append((int(target[part[0]]), b - a, _packed(ids[part], (ends - starts)[part]), zstandard.ZstdCompressor(level=3).compress(texts)))
        yield _rows(packed, settled=False).select(["bucket", "n", "places", "records"])


def _cut(texts: pa.Table, spans: pa.Table, kept_text: bool) -> pa.Table:
    """Documents of one target without the bytes in their spans."""
    found = [_unpacked(p, n, np.int64, np.int32, np.int32) for n, p in zip(spans.column("n").to_pylist(), spans.column("places").to_pylist())]
    doc, start, end = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    rows = []
    for n, places, packed in zip(*(texts.column(c) for c in ("n", "places", "records"))):
        ids, length = _unpacked(places.as_py(), n.as_py(), np.int64, np.int64)
        data, ends = zstandard.ZstdDecompressor().decompress(packed.as_py()), np.cumsum(length)
        low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
        for i, s, e, a, b in zip(*(x.tolist() for x in (ids, ends - length, ends, low, high))):
            rows.append((i, *_without_spans(data[s:e], start[a:b], end[a:b], kept_text)))
    columns = zip(*rows) if rows else [()] * 6
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _without_spans(raw: bytes, start: np.ndarray, end: np.ndarray, kept_text: bool) -> tuple[int, int, int, str, bytes | None]:
    """Length, removed bytes, removed runs and the rest of one text. Spans are sorted by start."""
    gone, runs, kept, at = 0, 0, [], 0
    if len(start):
        reach = np.maximum.accumulate(end)
        fresh = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
        stops = reach[np.append(fresh[1:] - 1, len(start) - 1)]
        for s, e in zip(start[fresh].tolist(), stops.tolist()):
            kept.append(raw[at:s])
            gone, runs, at = gone + e - s, runs + 1, e
    kept = b"".join([*kept, raw[at:]])
    return len(raw), gone, runs, sha256(kept).hexdigest(), kept if kept_text else None


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", kept_text: bool = True) -> DataFrame:
    """Per document: key, n_bytes, n_removed, n_spans, kept_sha256 and, if wanted, the kept bytes.

    Kept bytes may not be valid UTF-8, since a repeat can start inside a character.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, targets = size // SORTED_TEXT + 1, size // CUT_TEXT + 1
    packed = "settled boolean, bucket int, n int, places binary, records binary"
    tallied = texts.mapInArrow(partial(_tally, cells=buckets * CELLS), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    frequent = tallied.where(F.col("n") > FREQUENT).toArrow()
    string_buckets = int(frequent.column("n").to_numpy().sum()) * PLACES // 2 // SORTED_STRINGS + 1
    deal = partial(_deal, buckets=buckets, targets=targets, frequent=frequent.column("cell").to_numpy(), string_buckets=string_buckets)
    dealt = texts.mapInArrow(deal, packed)
    # Settled spans pass through the same exchange, so texts are read and dealt once.
    by_task = dealt.repartition("settled", "bucket").sortWithinPartitions("settled", "bucket")
    spans = by_task.mapInArrow(partial(_settle, targets=targets), packed).select("bucket", "n", "places")
    cut = lambda texts, spans: _cut(texts, spans, kept_text)
    result = (
        texts.mapInArrow(partial(_pack_texts, targets=targets), "bucket int, n int, places binary, records binary")
        .groupBy("bucket")
        .cogroup(spans.groupBy("bucket"))
        .applyInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
        .withColumnRenamed("id", key)
    )
    return result if kept_text else result.drop("kept")


def _settle(batches: Iterator[pa.RecordBatch], targets: int) -> Iterator[pa.RecordBatch]:
    """Sorts open records and hands settled spans on."""

    def open_only() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = batch.column("settled")
            if flags.true_count < len(batch):
                yield batch.filter(pc.invert(flags))
            if flags.true_count:
                settled.append(batch.filter(flags))

    settled: list[pa.RecordBatch] = []
    for spans in _sort(open_only(), targets):
        yield spans
        while settled:
            yield settled.pop()
    yield from settled
