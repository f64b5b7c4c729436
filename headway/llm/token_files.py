"""Token ids of a corpus in compressed, searchable files.

Documents are encoded whole, each followed by an end id, and laid out in ascending id
order over shards of about `SHARD_TOKENS` ids. A shard is one row of a Parquet file:
the ids as a wavelet matrix, which gives single ids, counts and places of an id without
unpacking, beside the shard's document ids and lengths. Documents never cross shards;
a longer one has a shard of its own.

Spark deals documents to files by ranges of ids, so files are in order and of even size,
and commits files only when all are complete. Where a shard starts in the whole corpus
follows from the totals of the files before it.

Defined results: null and empty texts are just the end id; rows with the same id follow
each other, so a corpus with repeated documents keeps them all; an empty table gives no
shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.flat import pieces
from headway.llm.storage import small_side, stored
from headway.llm.tokens import encoder
from headway.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 20
TEXT_BYTES = 3 << 20
SHARD = "shard int, n_tokens long, bits int, doc_ids array<long>, lengths array<int>, matrix binary"


def _shards(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_path)
    bits = max(encode.tokenizer.get_vocab_size() - 1, end_id).bit_length()
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    made = 0

    def shard(ids: np.ndarray, docs: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
        nonlocal made
        made += 1
        lists = [pa.array([x], pa.list_(t)) for x, t in ((docs, pa.int64()), (lengths.astype(np.int32), pa.int32()))]
        matrix = WaveletMatrix.build(ids, bits).data
        return pa.RecordBatch.from_arrays(
            [pa.array([made], pa.int32()), pa.array([len(ids)], pa.int64()), pa.array([bits], pa.int32()), *lists, pa.array([matrix], pa.binary())],
            ["shard", "n_tokens", "bits", "doc_ids", "lengths", "matrix"],
        )

    for batch in pieces(batches, "text", TEXT_BYTES):
        ids, lengths = encode.encode(batch.column("text"))
        ends = np.cumsum(lengths)
        held.append((np.insert(ids, ends, end_id), batch.column("id").to_numpy(), lengths + 1))
        if sum(len(h[0]) for h in held) >= shard_tokens:
            yield shard(*(np.concatenate(x) for x in zip(*held)))
            held = []
    if held:
        yield shard(*(np.concatenate(x) for x in zip(*held)))


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text", files: int | None = None, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Writes the corpus to new files in `folder`. `tokenizer_path` must be readable by every executor."""
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    ranges = rows.repartitionByRange(files, "id") if files else rows.repartitionByRange("id")
    shards = ranges.sortWithinPartitions("id").mapInArrow(partial(_shards, tokenizer_path=tokenizer_path, end_id=end_id, shard_tokens=shard_tokens), SHARD)
    shards.withColumn("file", F.spark_partition_id()).write.option("compression", "zstd").parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n, bits, docs, lengths, matrix, start in zip(*(batch.column(c) for c in ("n_tokens", "bits", "doc_ids", "lengths", "matrix", "start"))):
            ids = WaveletMatrix(matrix.as_py(), n.as_py(), bits.as_py()).numbers()
            length = lengths.values.to_numpy().astype(np.int64)
            ends = np.cumsum(length)
            raw, starts = memoryview(ids.astype("<u4").tobytes()), ends - length
            sums = [crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            found = [docs.values, pa.array(starts + start.as_py(), pa.int64()), pa.array(length, pa.int64()), pa.array(sums, pa.int64())]
            if with_ids:
                found.append(pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(found, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(found)])


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Per document, from the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and, if wanted, ids."""
    shards = spark.read.schema(f"{SHARD}, file int").parquet(folder)
    before = lambda w: F.coalesce(F.sum("n_tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slim = shards.select("file", "shard", "n_tokens")
    # One row per file is ordered as a whole, shards only within their file.
    files = slim.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")).select("file", before(Window.orderBy("file")).alias("file_start"))
    places = slim.select("file", "shard", before(Window.partitionBy("file").orderBy("shard")).alias("in_file")).join(files, "file")
    places = stored(places.select("file", "shard", (F.col("file_start") + F.col("in_file")).alias("start")), "shard-places")
    # A few numbers per shard go to the shards, not the shards to them.
    placed = shards.join(small_side(places, 1_000_000), ["file", "shard"])
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.mapInArrow(partial(_documents, with_ids=with_ids), columns)
