"""Benchmark items that leaked into documents, whole or edited.

Seeds are pairs of words that follow each other in an item, directly or with one word in
between. Wherever a rare seed occurs in a document, the item and the text around the place
are aligned word by word (Smith-Waterman), which scores copies with replaced, missing or
added words. A pair is reported from a similarity of `least` on: alignment score over the
item's length, 1 for an exact copy.

No such pair is missed. Each word of an alignment scores 1, and where two words in a row
are no seed, at least two changes lie between them, which cost 1. So an item of n words
needs `least * n - 1` seeds in the text, and one fewer of its most frequent seeds can be
left out. What many items have in common is therefore hardly ever looked up. Places with
too few of the item's words to reach `least` in any alignment are passed over unaligned.

Benchmarks are small next to a corpus. They are sent to all tasks in blocks of at most
`BLOCK_BYTES` of text; a larger benchmark takes more passes, not more memory.
Documents are only scanned and never shuffled, so a hot item or source does not matter.

Defined results: null and blank documents have no leaks; items of fewer than `SHORTEST`
words cannot be found; repeated items are reported one by one; letters A-Z match in
either case; an empty benchmark or table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.flat import Words, flat, mixed, pieces, words
from headway.llm.storage import rows_of

SHORTEST = 3
BLOCK_BYTES = 16 << 20
TEXT_BYTES = 4 << 20
# Seed places, and words of items at them, that are looked at together.
PLACES = 1 << 20
_FILTER = 1 << 20


class Items(NamedTuple):
    """Word hashes of all items with their bounds, and the sorted seeds with item and place of each."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    last: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _pairs(hashes: np.ndarray, distance: int) -> np.ndarray:
    """One hash for each word and the one so many places after it, whatever the distance."""
    return mixed(hashes[:-distance] * np.uint64(3) + mixed(hashes[distance:]))


def _items(table: pa.Table, least: float) -> Items:
    found = words(flat(table.column("text").combine_chunks()))
    size = found.last - found.first
    item = np.repeat(np.arange(len(table)), size)
    place = np.arange(len(item)) - found.first[item]
    seeds, starts = [], []
    for distance in (1, 2):
        inside = np.flatnonzero((place + distance < size[item]) & (size[item] >= SHORTEST))
        seeds.append(_pairs(found.hashes, distance)[inside] if len(inside) else found.hashes[:0])
        starts.append(inside)
    seed, start = np.concatenate(seeds), np.concatenate(starts)
    _, kind, count = np.unique(seed, return_inverse=True, return_counts=True)
    common = np.zeros(len(item), np.int64)
    np.add.at(common, start, count[kind])
    # Places of each item from its rarest on; the last word starts no seed.
    order = np.lexsort((common, place == size[item] - 1, item))
    needed = np.maximum(np.ceil(least * size - 1), 1).astype(np.int64)
    rare = np.zeros(len(item), bool)
    rare[order] = place < (size - needed)[item]
    chosen = rare[start]
    seed, start = seed[chosen], start[chosen]
    order = np.argsort(seed, kind="stable")
    return Items(table.column("id").to_pylist(), found.hashes, found.first, found.last, seed[order], item[start[order]], place[start[order]])


def _seed_places(found: Words, seeds: np.ndarray, coarse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words where a seed starts, in order, and the number of the seed's first row in `seeds`."""
    places, rows = [], []
    for distance in (1, 2):
        pairs = _pairs(found.hashes, distance)
        maybe = np.flatnonzero(coarse[(pairs % np.uint64(_FILTER)).astype(np.int64)])
        low = np.searchsorted(seeds, pairs[maybe])
        hit = (low < len(seeds)) & (seeds[np.minimum(low, len(seeds) - 1)] == pairs[maybe])
        place, low = maybe[hit], low[hit]
        inside = place + distance < found.last[np.searchsorted(found.last, place, "right")]
        places.append(place[inside])
        rows.append(low[inside])
    place, low = np.concatenate(places), np.concatenate(rows)
    order = np.argsort(place, kind="stable")
    return place[order], low[order]


def _coarse(seeds: np.ndarray) -> np.ndarray:
    table = np.zeros(_FILTER, bool)
    table[(seeds % np.uint64(_FILTER)).astype(np.int64)] = True
    return table


def aligned(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences, as a share of the item, and where it ends in the text.

    A match scores 1; a replaced, missing or added word costs a half.
    """
    ramp = 0.5 * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        next_ = np.maximum(row - 0.5, 0)
        next_[1:] = np.maximum(next_[1:], row[:-1] + np.where(text == word, 1.0, -0.5))
        row = np.maximum.accumulate(next_ + ramp) - ramp
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best / len(item), end


class _Places(NamedTuple):
    """Parts of a batch's texts where an item may lie: document, item, first and last word."""

    doc: np.ndarray
    item: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _around_seeds(found: Words, items: Items, place: np.ndarray, low: np.ndarray, least: float) -> _Places:
    """The text that alignments through the given seeds can reach, joined where seeds of one item are near."""
    count = np.searchsorted(items.seeds, items.seeds[low], "right") - low
    seed = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    place = np.repeat(place, count)
    doc, item, start = np.searchsorted(found.last, place, "right"), items.item[seed], place - items.place[seed]
    order = np.lexsort((start, item, doc))
    doc, item, start = doc[order], item[order], start[order]
    size = (items.last - items.first)[item]
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (np.diff(start) > size[1:])
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    doc, item, size = doc[first], item[first], size[first]
    # Each added word costs a half, so an alignment that reaches `least` has no more than these.
    added = np.ceil(2 * (1 - least) * size).astype(np.int64)
    return _Places(doc, item, np.maximum(start[first] - added, found.first[doc]), np.minimum(start[last] + size + added, found.last[doc]))


def _with_enough_words(found: Words, items: Items, places: _Places, least: float) -> _Places:
    """Those places whose text has at least the share `least` of the item's words."""
    vocabulary, of_item = np.unique(items.words, return_inverse=True)
    number = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[number] == found.hashes)
    total = len(found.hashes) + 1
    met = np.sort(number[known] * total + known)
    size = (items.last - items.first)[places.item]
    enough = np.zeros(len(size), bool)
    block = np.cumsum(size) // PLACES
    cuts = np.flatnonzero(np.diff(block, prepend=-1)).tolist() + [len(size)]
    for a, b in zip(cuts, cuts[1:]):
        n = size[a:b]
        first = np.cumsum(n) - n
        word = of_item[np.repeat(items.first[places.item[a:b]] - first, n) + np.arange(n.sum())] * total
        next_ = np.searchsorted(met, word + np.repeat(places.low[a:b], n))
        inside = (next_ < len(met)) & (met[np.minimum(next_, len(met) - 1)] < word + np.repeat(places.high[a:b], n))
        enough[a:b] = np.add.reduceat(inside, first, dtype=np.int64) >= least * n
    return _Places(*(x[enough] for x in places))


def text_leaks(found: Words, items: Items, coarse: np.ndarray, least: float) -> Iterator[tuple[int, int, float, int]]:
    """Document number, item number, similarity and last word of each item found in a batch of texts."""
    place, low = _seed_places(found, items.seeds, coarse)
    count = np.searchsorted(items.seeds, items.seeds[low], "right") - low
    doc = np.searchsorted(found.last, place, "right")
    # Whole documents at a time, so that each pair is judged once.
    block = (np.cumsum(count) // PLACES)[np.searchsorted(doc, doc)]
    cuts = np.flatnonzero(np.diff(block, prepend=-1)).tolist() + [len(block)]
    for a, b in zip(cuts, cuts[1:]):
        best: dict[tuple[int, int], tuple[float, int]] = {}
        places = _with_enough_words(found, items, _around_seeds(found, items, place[a:b], low[a:b], least), least)
        for d, i, first, last in zip(*(x.tolist() for x in places)):
            score, end = aligned(items.words[items.first[i] : items.last[i]], found.hashes[first:last])
            if score >= least and score > best.get((d, i), (0.0, 0))[0]:
                best[d, i] = score, first + end - 1 - int(found.first[d])
        for (d, i), (score, end) in best.items():
            yield d, i, score, end


def _block_leaks(docs: DataFrame, items: Items, least: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        coarse = _coarse(items.seeds)
        for batch in pieces(batches, "text", TEXT_BYTES):
            ids = batch.column("id")
            rows = [(ids[d].as_py(), items.ids[i], score, end) for d, i, score, end in text_leaks(words(flat(batch.column("text"))), items, coarse, least)]
            columns = list(zip(*rows)) or [()] * 4
            kinds = (batch.schema.field("id").type, id_type, pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "item", "similarity", "last_word"])

    id_type = pa.array(items.ids).type if items.ids else pa.int64()
    item_kind = "string" if pa.types.is_string(id_type) else "long"
    return docs.mapInArrow(search, f"id {docs.schema['id'].dataType.simpleString()}, item {item_kind}, similarity double, last_word long")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.5, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """One row per document and item in it: key, item, similarity and last_word (its place in the document)."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(item).alias("id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for k in range(blocks):
        block = _items(items.where(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == k).toArrow(), least)
        if len(block.seeds):
            found.append(_block_leaks(rows, block, least))
    if not found:
        found = [rows.limit(0).select("id", F.lit(0).cast("long").alias("item"), F.lit(0.0).alias("similarity"), F.lit(0).cast("long").alias("last_word"))]
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"id": key, "item": item})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of `docs` in which no benchmark item was found."""
    return rows_of(docs, key, find_leaks(docs, benchmark, key=key, **options).select(key).distinct(), "left_anti")
