"""Hard negatives: rows of another label that score just below an anchor's true matches.

For each anchor the best rows of its own label are its positives. A positive's hard
negatives are the best rows of other labels whose score lies in a window below the
positive's score. Scores are inner products of whole numbers, so results are exact.

Candidates are stored in blocks of neighbours along a Hilbert curve, one Parquet row per
block, with the least and greatest value of each dimension beside them. From these zone
maps alone, interval arithmetic bounds every score that a block can give to an anchor. Only
blocks that may hold a positive, or a score inside a window, are then read. How many that
are depends on the data: vectors in clusters need few, evenly spread ones nearly all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.storage import stored

# Whole numbers per unit of a component, and the component size up to which scores fit 64 bits.
SCALE, LARGEST = 256, 2.0**15
# Candidates in a block, anchors in a group, and anchors compared with a block at a time.
BLOCK_ROWS, GROUP_ROWS, TILE_ROWS = 4096, 8192, 2048
# Zone maps compared at a time, and anchors sent to all tasks at a time.
ZONES_PER_PAGE, ANCHORS_PER_WAVE = 4096, 200_000
AXES, AXIS_BITS = 8, 7
NO_LIMIT = 1 << 62

ZONE = "block long, low_label long, high_label long, low binary, high binary"
BLOCK = f"{ZONE}, size int, ids binary, labels binary, vectors binary, anchors binary"
GROUP = "group long, group_size int, group_ids binary, group_labels binary, group_vectors binary"
# A window is a range of scores wanted for an anchor; its number divided by `per_anchor` is the anchor's place in the group.
WINDOWS = "windows array<long>, lowest array<long>, highest array<long>"
FOUND = "group long, window long, anchor_id long, id long, score long"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of `cells`, a point with coordinates of `bits` bits, along the Hilbert curve."""
    axes = [column.copy() for column in cells.astype(np.uint64).T]
    for level in range(bits - 1, 0, -1):
        below = np.uint64((1 << level) - 1)
        for axis in axes:
            upper = (axis >> np.uint64(level)) & np.uint64(1) == 1
            swap = np.where(upper, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> np.uint64(level)) & np.uint64(1) == 1, np.uint64((1 << level) - 1), np.uint64(0))
    key = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << np.uint64(1) | ((axis ^ flip) >> np.uint64(level)) & np.uint64(1)
    return key.astype(np.int64)


def matrix(vectors: pa.Array) -> np.ndarray:
    """List column as a matrix; missing last components of shorter vectors are 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    whole = np.zeros((len(vectors), int(lengths.max(initial=1)) or 1), np.int32)
    whole[np.arange(whole.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return whole


def curve_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's place on the curve, by its direction folded into a few axes with fixed random signs."""
    signs = np.random.default_rng(1).choice([-1.0, 1.0], (1 << 14, AXES))
    for batch in batches:
        rows = matrix(batch.column("vector")).astype(float)
        folded = rows @ np.resize(signs, (rows.shape[1], AXES)) / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)
        cells = np.clip((folded + 4) * (1 << AXIS_BITS) / 8, 0, (1 << AXIS_BITS) - 1)
        yield batch.append_column("place", pa.array(hilbert_keys(cells, AXIS_BITS)))


def table_rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows as a batch; arrays become binary values or lists, as the schema says."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [part.split() for part in schema.split(", ")]
    columns = [
        pa.array([v.tobytes() if kind == "binary" else v for v in values], kinds[kind]) for (_, kind), values in zip(fields, zip(*rows))
    ]
    return pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])


def numbered(count: int) -> int:
    """A number for the task's `count`-th output row, unique among all tasks."""
    return (TaskContext.get().partitionId() << 32) + count


def packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows as blocks with their zone maps."""

    def block(table: pa.Table) -> pa.RecordBatch:
        vectors = matrix(table.column("vector").combine_chunks())
        ids, labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        anchors = np.flatnonzero(table.column("is_anchor").to_numpy()).astype(np.int32)
        zone = numbered(count), labels.min(), labels.max(), vectors.min(0), vectors.max(0)
        return table_rows(BLOCK, [(*zone, len(ids), ids, labels, vectors, anchors)])

    count, held = 0, []
    for batch in batches:
        held.append(batch)
        while sum(map(len, held)) >= BLOCK_ROWS:
            table = pa.Table.from_batches(held)
            yield block(table.slice(0, BLOCK_ROWS))
            held, count = table.slice(BLOCK_ROWS).to_batches(), count + 1
    if sum(map(len, held)):
        yield block(pa.Table.from_batches(held))


class Rows(NamedTuple):
    """Vectors of a block or group with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def read(row: dict, prefix: str = "") -> Rows:
        ids, labels = (np.frombuffer(row[prefix + name], np.int64) for name in ("ids", "labels"))
        return Rows(ids, labels, np.frombuffer(row[prefix + "vectors"], np.int32).reshape(len(ids), -1))

    def take(self, chosen: np.ndarray) -> Rows:
        return Rows(self.ids[chosen], self.labels[chosen], self.vectors[chosen])


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (a, b))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, in the smallest number type that holds every partial sum."""
    a, b = same_width(a, b)
    largest = np.prod([np.sqrt((m.astype(float) ** 2).sum(1).max(initial=0)) for m in (a, b)])
    kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def anchor_groups(batches: Iterator[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """Anchors in groups. Each wants the rows that score at least as high as its `keep`-th match in its own block."""

    def group(held: list[tuple[Rows, np.ndarray]]) -> pa.RecordBatch:
        ids, labels = (np.concatenate([getattr(rows, name) for rows, _ in held]) for name in ("ids", "labels"))
        vectors = reduce(lambda a, b: np.concatenate(same_width(a, b)), [rows.vectors for rows, _ in held])
        lowest = np.concatenate([low for _, low in held])
        row = numbered(count), len(ids), ids, labels, vectors, np.arange(len(ids)), lowest, np.full(len(ids), NO_LIMIT)
        return table_rows(f"{GROUP}, {WINDOWS}", [row])

    count, held = 0, []
    for batch in batches:
        for row in batch.to_pylist():
            block = Rows.read(row)
            anchors = block.take(np.frombuffer(row["anchors"], np.int32))
            fits = (anchors.labels[:, None] == block.labels) & (anchors.ids[:, None] != block.ids)
            near = np.where(fits, scores(anchors.vectors, block.vectors), -float(NO_LIMIT))
            lowest = np.partition(near, -keep, 1)[:, -keep] if near.shape[1] >= keep else np.full(len(near), -float(NO_LIMIT))
            if sum(len(rows.ids) for rows, _ in held) + len(anchors.ids) > GROUP_ROWS:
                yield group(held)
                held, count = [], count + 1
            held.append((anchors, lowest.astype(np.int64)))
    if held:
        yield group(held)


def needed_blocks(batches: Iterator[pa.RecordBatch], per_anchor: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """For each group the blocks whose bounds reach one of its windows."""
    for batch in batches:
        for row in batch.to_pylist():
            group = Rows.read(row, "group_")
            owner, lowest, highest = (np.array(row[name], np.int64) for name in ("windows", "lowest", "highest"))
            owner //= per_anchor
            labels = group.labels[owner]
            needed = []
            for zone in row["zones"]:
                bounds = np.frombuffer(zone["low"] + zone["high"], np.int32).reshape(2, -1).astype(float)
                vectors, (low, high) = same_width(group.vectors, bounds)
                middle, reach = vectors @ ((high + low) / 2), np.abs(vectors) @ ((high - low) / 2)
                # Bounds of very large vectors are rounded; a few blocks too many do no harm.
                reach += 1 + np.abs(middle) * 1e-9
                fits = (zone["low_label"] <= labels) & (labels <= zone["high_label"])
                if not same_label:
                    fits = (zone["low_label"] != labels) | (labels != zone["high_label"])
                if (fits & ((middle + reach)[owner] >= lowest) & ((middle - reach)[owner] <= highest)).any():
                    needed.append((row["group"], zone["block"]))
            if needed:
                yield table_rows("group long, block long", needed)


class Best:
    """The best `keep` rows found so far for each window of a group."""

    def __init__(self, row: dict, per_anchor: int, same_label: bool, keep: int):
        self.group, self.number = Rows.read(row, "group_"), row["group"]
        self.same_label, self.keep = same_label, keep
        self.windows, self.lowest, self.highest = (np.array(row[name], np.int64) for name in ("windows", "lowest", "highest"))
        owner = self.windows // per_anchor
        self.first = np.searchsorted(owner, np.arange(len(self.group.ids) + 1))
        self.owner, self.most = owner, int(np.diff(self.first).max(initial=0))
        self.window = self.id = self.score = np.zeros(0, np.int64)

    def add(self, block: Rows) -> None:
        """Takes in a block whose rows are sorted by label, vector and id."""
        # Of equal rows only the smallest ids can be among the best; one of them may be the anchor.
        gap = self.keep + 1
        copy = np.zeros(len(block.ids), bool)
        copy[gap:] = (block.labels[gap:] == block.labels[:-gap]) & (block.vectors[gap:] == block.vectors[:-gap]).all(1)
        block = block.take(~copy)
        wanted = np.full(len(self.group.ids), NO_LIMIT)
        np.minimum.at(wanted, self.owner, self.lowest)
        window, ids, found = [self.window], [self.id], [self.score]
        for at in range(0, len(self.group.ids), TILE_ROWS):
            tile = scores(self.group.vectors[at : at + TILE_ROWS], block.vectors)
            anchor, row = np.nonzero(tile >= wanted[at : at + TILE_ROWS, None].astype(tile.dtype))
            score = tile[anchor, row].astype(np.int64)
            anchor += at
            fits = (self.group.labels[anchor] == block.labels[row]) == self.same_label
            fits &= self.group.ids[anchor] != block.ids[row]
            anchor, row, score = anchor[fits], row[fits], score[fits]
            for n in range(self.most):
                place = np.minimum(self.first[anchor] + n, len(self.windows) - 1)
                inside = (self.owner[place] == anchor) & (self.lowest[place] <= score) & (score <= self.highest[place])
                inside &= self.first[anchor] + n < len(self.windows)
                window.append(place[inside])
                ids.append(block.ids[row[inside]])
                found.append(score[inside])
        window, ids, found = (np.concatenate(parts) for parts in (window, ids, found))
        order = np.lexsort((ids, -found, window))
        window, ids, found = window[order], ids[order], found[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        last = rank == self.keep - 1
        self.lowest[window[last]] = found[last]
        self.window, self.id, self.score = (part[rank < self.keep] for part in (window, ids, found))

    def rows(self) -> pa.RecordBatch:
        anchors = self.group.ids[self.owner[self.window]]
        columns = np.full(len(anchors), self.number), self.windows[self.window], anchors, self.id, self.score
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[part.split()[0] for part in FOUND.split(", ")])


def best_in_blocks(batches: Iterator[pa.RecordBatch], per_anchor: int, same_label: bool, keep: int) -> Iterator[pa.RecordBatch]:
    """The task's best rows for each window, from pairs of a group and a block that it needs."""
    open_groups: dict[int, Best] = {}
    for batch in batches:
        for at in range(len(batch)):
            number = batch.column("group")[at].as_py()
            if number not in open_groups:
                if len(open_groups) >= 32:
                    yield open_groups.pop(next(iter(open_groups))).rows()
                open_groups[number] = Best(batch.slice(at, 1).to_pylist()[0], per_anchor, same_label, keep)
            open_groups[number].add(Rows.read({name: batch.column(name)[at].as_py() for name in ("ids", "labels", "vectors")}))
    for best in open_groups.values():
        yield best.rows()


def search(blocks: DataFrame, groups: DataFrame, per_anchor: int, same_label: bool, keep: int) -> DataFrame:
    """The best `keep` rows in each window of `groups`, with their `rank`, reading only blocks that can matter."""
    pages = -(-blocks.count() // ZONES_PER_PAGE) or 1
    page = F.pmod(F.hash("block"), F.lit(pages)).alias("page")
    zones = blocks.groupBy(page).agg(F.collect_list(F.struct(*[part.split()[0] for part in ZONE.split(", ")])).alias("zones"))
    paged = groups.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page")
    needed = stored(paged.mapInArrow(lambda b: needed_blocks(b, per_anchor, same_label), "group long, block long"), "needed-blocks")

    waves = -(-(groups.agg(F.sum("group_size")).first()[0] or 0) // ANCHORS_PER_WAVE) or 1
    rows = blocks.select("block", "ids", "labels", "vectors").join(needed, "block")
    found = []
    for wave in range(waves):
        some = F.broadcast(groups.where(F.pmod(F.hash("group"), F.lit(waves)) == wave))
        found.append(rows.join(some, "group").mapInArrow(lambda b: best_in_blocks(b, per_anchor, same_label, keep), FOUND))
    best_first = Window.partitionBy("group", "window").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(best_first))
    return stored(ranked.where(F.col("rank") <= keep), "best-rows")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Up to `negatives` hard negatives for each anchor and each of its `positives` best matches.

    A negative has another label and scores between the two percentages of `window` of the
    positive's score. Higher scores come first, then smaller ids. Components are rounded
    down to 1/256. Rows with a null id, label or vector take no part, nor do those with a
    component that is null, not finite or beyond 32,768. Missing last components of
    shorter vectors count as 0. Ids and labels are whole numbers and ids are unique; a row
    given twice is two candidates that are never each other's match. Other columns are
    ignored, and without any pair the result is empty.
    """
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    usable = vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & sound).select(
        F.col(id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("int")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    schema = "id long, label long, vector array<int>, is_anchor boolean, place long"
    placed = usable.mapInArrow(curve_place, schema).repartitionByRange("label", "place", "id")
    blocks = stored(placed.sortWithinPartitions("label", "place", "vector", "id").mapInArrow(packed_blocks, BLOCK), "vector-blocks")
    holding = blocks.where(F.length("anchors") > 0)
    groups = stored(holding.mapInArrow(lambda b: anchor_groups(b, positives), f"{GROUP}, {WINDOWS}"), "anchor-groups")

    matches = search(blocks, groups, 1, True, positives)
    low, high = (F.col("score") * percent for percent in window)
    hundred = F.lit(100)
    wanted = matches.select(
        "group",
        F.struct(
            (F.col("window") * positives + F.col("rank") - 1).alias("windows"),
            F.call_function("div", low + F.pmod(-low, hundred), hundred).alias("lowest"),
            F.call_function("div", high - F.pmod(high, hundred), hundred).alias("highest"),
        ).alias("wanted"),
    )
    wanted = wanted.groupBy("group").agg(F.sort_array(F.collect_list("wanted")).alias("wanted")).select("group", "wanted.windows", "wanted.lowest", "wanted.highest")
    near_misses = search(blocks, groups.drop("windows", "lowest", "highest").join(wanted, "group"), positives, False, negatives)
    matches = matches.select(
        "group",
        (F.col("window") * positives + F.col("rank") - 1).alias("window"),
        F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    return near_misses.join(matches, ["group", "window"]).select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
