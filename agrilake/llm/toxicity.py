"""Toxicity: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Each weight has a learning rate of its own, which falls as its feature is seen, and an L1 penalty keeps
the weights of features that don't pay at exactly zero. What is left is a short list of weights that is
small enough to go to every task. A feature counts once in a text, so long texts don't score higher for
being long.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.llm.texts import LOWER, Texts, add_columns, flat, keep_rows, slices

#: Everything but letters, digits and bytes of longer characters separates words.
BETWEEN_WORDS = np.array([not (x >= 128 or chr(x).isalnum()) for x in range(256)])
GRAMS = ((0, 1), (0, 2), (0, 1, 2))
STEMS = (5, 7)


@dataclass(frozen=True)
class Settings:
    """most_rows bounds the labelled documents that the model is fit on; scoring has no bound."""

    bits: int = 20
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 1.0
    passes: int = 3
    most_rows: int = 8000
    threshold: float = 0.3


@dataclass(frozen=True)
class Weights:
    """The weights that are not zero, by feature, and the bias."""

    features: np.ndarray
    values: np.ndarray
    bias: float

    def table(self, bits: int) -> np.ndarray:
        out = np.zeros(1 << bits, np.float32)
        out[self.features] = self.values
        return out


def features(column: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashed features of all texts, repeats included, and the text that each belongs to."""
    data, offsets = flat(column)
    texts = Texts(LOWER[data], offsets, BETWEEN_WORDS)
    words = texts.words()
    found, owner = [words], [texts.owner]
    for length in STEMS:  # inflected forms of a word share their first letters
        found.append(texts.hashes(texts.starts, np.minimum(texts.ends, texts.starts + length)) + np.uint64(length))
        owner.append(texts.owner)
    for places in GRAMS:
        grams, first = texts.grams(words, places)
        found.append(grams + np.uint64(places[-1] * len(places)))
        owner.append(texts.owner[first])
    return (np.concatenate(found) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owner), texts.n


def packed(features: np.ndarray, bits: int) -> bytes:
    """Ascending features in half the room: how many share each value of the bits above the lowest 16, then those 16."""
    high = np.bincount(features >> 16, minlength=1 << max(bits - 16, 0))
    return high.astype("<i4").tobytes() + (features & 0xFFFF).astype("<u2").tobytes()


def unpacked(data: pa.Buffer | bytes, bits: int) -> np.ndarray:
    parts = 1 << max(bits - 16, 0)
    high = np.repeat(np.arange(parts, dtype=np.int32) << 16, np.frombuffer(data, "<i4", parts))
    return high + np.frombuffer(data, "<u2", offset=4 * parts)


def train(rows: Sequence[np.ndarray], labels: np.ndarray, settings: Settings) -> Weights:
    """Fit on the distinct features of each text. Without both labels, every text scores as the one there is, or 0."""
    if not len(labels) or labels.min() == labels.max():
        return Weights(np.zeros(0, np.int64), np.zeros(0), 30.0 if labels.any() else -30.0)
    bias = 1 << settings.bits
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.where(at == bias, 0.0, settings.l1)
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - pull, 0) / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(7)
    for _ in range(settings.passes):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i], bias)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / settings.alpha * w
            n[at] += g * g
    w = np.concatenate([weights(at) for at in np.array_split(np.arange(bias + 1), 64)])
    used = np.flatnonzero(w[:-1])
    return Weights(used, w[used], float(w[-1]))


def score(column: pa.Array, table: np.ndarray, bias: float, bits: int) -> np.ndarray:
    at, owner, n = features(column, bits)
    used = np.flatnonzero(table[at])
    pairs = np.unique((owner[used] << bits) + at[used])
    sums = np.bincount(pairs >> bits, table[pairs & ((1 << bits) - 1)], minlength=n) + bias
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def labelled(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most_rows: int) -> DataFrame:
    """Text and label of at most `most_rows` documents, chosen by a hash of their id among those to learn from."""
    chosen = labels.filter(learn & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


class Examples(Sequence):
    """The packed features of each text, unpacked one text at a time, so that a whole sample needs little memory."""

    def __init__(self, sets: list[pa.Buffer], bits: int):
        self.sets, self.bits = sets, bits

    def __len__(self) -> int:
        return len(self.sets)

    def __getitem__(self, i: int) -> np.ndarray:
        return unpacked(self.sets[i], self.bits)


def examples(rows: DataFrame, settings: Settings) -> tuple[Examples, np.ndarray]:
    """Features and label of each text, in the same order whatever order tasks end in."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            at, owner, n = features(part["text"], settings.bits)
            pairs = np.unique((owner << settings.bits) + at)
            cuts = np.searchsorted(pairs >> settings.bits, np.arange(n + 1))
            at = (pairs & ((1 << settings.bits) - 1)).astype(np.int32)
            sets = pa.array([packed(at[a:b], settings.bits) for a, b in zip(cuts, cuts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([sets, part["label"]], ["features", "label"])

    found = rows.select("text", "label").mapInArrow(extract, "features binary, label int").toArrow()
    sets = [x.as_buffer() for x in found["features"]]
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), zlib.crc32(unpacked(sets[i], settings.bits))))
    return Examples([sets[i] for i in order], settings.bits), found["label"].to_numpy().astype(float)[order]


def fit(rows: DataFrame, settings: Settings = Settings()) -> Weights:
    """Fit on a frame of text and label. Features are hashed in tasks; the bounded sample then meets on one machine."""
    weights = train(*examples(rows, settings), settings)
    pa.default_memory_pool().release_unused()  # the sample's memory, for the jobs that follow
    return weights


def scores(docs: DataFrame, weights: Weights, settings: Settings = Settings()) -> DataFrame:
    """doc_id, score and predicted for each document; a null text counts as empty and scores by the bias alone."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def work(column: pa.Array) -> dict[str, np.ndarray]:
        found = score(column, sent.value.table(settings.bits), sent.value.bias, settings.bits)
        return {"score": found, "predicted": (found >= settings.threshold).astype(np.int32)}

    return add_columns(docs, "score double, predicted int", work)


def drop_toxic(docs: DataFrame, weights: Weights, settings: Settings = Settings()) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    return keep_rows(docs, lambda column: score(column, sent.value.table(settings.bits), sent.value.bias, settings.bits) < settings.threshold)


def fold(folds: int) -> Column:
    """The part of the data that a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; fold 2 of 4 is held out of training."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    weights = fit(labelled(docs, labels, "toxic", fold(4) != 2, Settings.most_rows))
    return scores(docs, weights).select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")
