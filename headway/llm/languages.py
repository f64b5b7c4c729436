"""Language of a text from averaged subword embeddings.

Every run of `GRAMS` bytes, with A-Z lower-cased and blanks as one mark, is a subword
hashed to one of `CELLS` embeddings. A text is the mean of its embeddings, and a
linear softmax over it gives the languages. Embeddings and softmax are trained
together by stochastic gradient descent on the driver, from a sample of at most
`SAMPLE` labelled texts taken in hash order; the sample travels as counts per cell,
so its size is bounded too. Nothing else is sampled: prediction reads whole texts.

Since the softmax is linear, each cell's embedding can be multiplied by it once.
Prediction then only sums a small table over the text.

Part of the sample is kept from training to fit a temperature, which makes scores
match how often they are right, and the score below which a prediction is rejected.

Defined results: a text that is null or has no letter is `und` with score 0; without
labelled texts every text is; ties go to the language first in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.flat import BLANK, LOWER, flat, pieces
from headway.llm.storage import stored

GRAMS = (2, 3, 4)
CELLS = 1 << 12
SAMPLE = 2000
DIMENSIONS = 16
TEXT_BYTES = 2 << 20
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    """For each cell and language, what a subword adds to the language's mean."""
    least_score: float


def subword_cells(column: pa.Array) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
    """Text starts and lengths, and for each gram size the cell at every byte.

    At the last bytes of a text, subwords end with it.
    """
    data, starts, ends = flat(column)
    code = np.where(BLANK[data], 32, LOWER[data]).astype(np.uint32)
    left = np.repeat(ends, ends - starts) - np.arange(len(data))

    def cells() -> Iterator[np.ndarray]:
        gram = code + np.uint32(1)
        for k in range(1, max(GRAMS)):
            following = np.zeros(len(code), np.uint32)
            following[:-k] = code[k:] + np.uint32(1)
            following[left <= k] = 0
            gram = gram * np.uint32(0x01000193) + following
            if k + 1 in GRAMS:
                yield ((gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(20)

    return starts, ends - starts, cells()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subword counts of each text as shares of the text, in half precision."""
    for batch in pieces(batches, "text", TEXT_BYTES):
        starts, length, cells = subword_cells(batch.column("text"))
        total = np.zeros((len(batch), CELLS), np.float32)
        for grams in cells:
            for i, (a, n) in enumerate(zip(starts.tolist(), length.tolist())):
                total[i] += np.bincount(grams[a : a + n], minlength=CELLS)
        total /= np.maximum(total.sum(axis=1, keepdims=True), 1)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([x.astype(np.float16).tobytes() for x in total], pa.binary())], ["lang", "profile"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(profiles: np.ndarray, labels: np.ndarray, n: int, epochs: int = 15, rate: float = 8.0, seed: int = 5) -> np.ndarray:
    """Weights per cell and language from the texts' subword shares."""
    chance = np.random.default_rng(seed)
    embeddings = chance.normal(0, 0.5, (CELLS, DIMENSIONS)).astype(np.float32)
    output = np.zeros((DIMENSIONS, n), np.float32)
    wanted = np.eye(n, dtype=np.float32)[labels]
    for epoch in range(epochs):
        order = chance.permutation(len(labels))
        step = rate * (1 - epoch / epochs)
        for k in range(0, len(order), 32):
            rows = order[k : k + 32]
            x = profiles[rows]
            mean = x @ embeddings
            error = (_softmax(mean @ output) - wanted[rows]) / len(rows)
            back = error @ output.T
            output -= step * (mean.T @ error)
            embeddings -= 20 * step * (x.T @ back)
    return embeddings @ output


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """A model from rows with text and a non-null language."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    # Keys are chosen first, so that texts of other documents are never gathered.
    chosen = stored(usable.select(F.col(key).alias("_key"), F.xxhash64(F.col(key)).alias("_at")).orderBy("_at").limit(SAMPLE).select("_key"), "language-sample")
    sample = usable.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = sample.mapInArrow(_profiles, "lang string, profile binary").toArrow()
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    if not languages:
        return Model([], np.zeros((CELLS, 0), np.float32), 1.0)
    profiles = np.frombuffer(b"".join(rows.column("profile").to_pylist()), np.float16).reshape(-1, CELLS).astype(np.float32)
    labels = np.array([languages.index(x) for x in names])
    held = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.ones(len(labels), bool)
    weights = train(profiles[~held], labels[~held], len(languages)) if not held.all() else train(profiles, labels, len(languages))
    logits, truth = profiles[held] @ weights, labels[held]
    loss = lambda t: -np.log(_softmax(logits * t)[np.arange(len(truth)), truth] + 1e-9).mean()
    weights *= min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0), key=loss)
    scores = _softmax(profiles[held] @ weights)
    right = scores.argmax(axis=1) == truth
    # The lowest score from which on at least 99 % of held-out predictions are right; 0 if all together are.
    order = np.argsort(-scores.max(axis=1))
    good = np.flatnonzero(np.cumsum(right[order]) >= 0.99 * np.arange(1, len(right) + 1))
    least = 1.0 if not len(good) else 0.0 if good[-1] == len(right) - 1 else float(scores.max(axis=1)[order][good[-1]])
    return Model(languages, weights.astype(np.float32), least)


def predict(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, lang_pred, score and rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, _ = shared.value
        for batch in pieces(batches, "text", TEXT_BYTES):
            starts, length, cells = subword_cells(batch.column("text"))
            total, filled = np.zeros((len(batch), len(languages))), length > 0
            for grams in cells if filled.any() else ():
                for j in range(len(languages)):
                    total[filled, j] += np.add.reduceat(weights[:, j].astype(np.float64)[grams], starts[filled])
            share = _softmax(total / np.maximum(length * len(GRAMS), 1)[:, None])
            names = np.array(languages, object)[share.argmax(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("lettered"), pa.array(names, pa.string()), pa.array(share.max(axis=1), pa.float64())], ["id", "lettered", "guess", "sure"]
            )

    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    if model.languages:
        rows = rows.mapInArrow(guess, f"id {kind}, lettered boolean, guess string, sure double")
    else:
        rows = rows.select("id", F.lit(False).alias("lettered"), F.lit(None).cast("string").alias("guess"), F.lit(0.0).alias("sure"))
    score = F.when(F.col("lettered"), F.col("sure")).otherwise(0.0)
    return rows.select(
        F.col("id").alias(key), F.when(F.col("lettered"), F.col("guess")).otherwise(UNKNOWN).alias("lang_pred"), score.alias("score"), (score < model.least_score).alias("rejected")
    )
