"""Quality classifier: histogram gradient-boosted trees over statistics of each text.

Statistics are binned once, so a split is found from sums per bin rather than from sorted values. All
trees have the same depth and lie in flat arrays, one row for each tree, which lets numpy walk a whole
batch through every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.llm.quality_rules import word_statistics
from agrilake.llm.texts import Texts, add_columns, byte_table, flat, repeated, slices
from agrilake.llm.toxicity import fold, labelled

UPPER = byte_table(bytes(range(65, 91)))
DIGITS = byte_table(b"0123456789")
#: Each of these characters is counted by itself.
MARKS = tuple(byte_table(x) for x in (b"!", b".", b",", b"|", b"#*$%&", b"<>{}[]", b"?", b"\n", b"@/:"))


@dataclass(frozen=True)
class Settings:
    """most_rows bounds the labelled documents that the model is fit on; scoring has no bound."""

    trees: int = 120
    depth: int = 4
    bins: int = 64
    rate: float = 0.1
    l2: float = 5.0
    least_gain: float = 1e-3
    most_rows: int = 20_000
    threshold: float = 0.3


@dataclass(frozen=True)
class Trees:
    """feature and limit: trees x inner nodes, level by level; leaves: trees x leaves; start: the score before any tree."""

    feature: np.ndarray
    limit: np.ndarray
    leaves: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        trees, inner = self.feature.shape
        node, rows, each = np.zeros((len(x), trees), np.int64), np.arange(len(x))[:, None], np.arange(trees)
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (x[rows, self.feature[each, node]] > self.limit[each, node])
        total = self.start + self.leaves[each, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers for each text; all are shares or averages but the first two. An empty text has only zeros."""
    data, offsets = flat(column)
    counts = word_statistics(data, offsets)
    texts = Texts(data, offsets)
    size, words = np.maximum(np.diff(offsets), 1), np.maximum(counts["n_words"], 1)
    distinct = texts.owner[~repeated(texts.words(), texts.owner)[1]]
    lines = np.maximum(texts.count(data == 10) + 1, 1)
    return np.stack(
        [
            np.log1p(np.diff(offsets)),
            np.log1p(counts["n_words"]),
            counts["word_chars"] / words,
            counts["n_symbols"] / words,
            counts["n_dup_lines"] / lines,
            counts["n_repeat_words"] / words,
            texts.per_text(distinct) / words,
            counts["n_words"] / lines,
            texts.count(UPPER[data]) / size,
            texts.count(DIGITS[data]) / size,
            texts.count(data >= 128) / size,
            *(texts.count(mark[data]) / words for mark in MARKS),
        ],
        axis=1,
    )


def train(x: np.ndarray, y: np.ndarray, settings: Settings) -> Trees:
    """Fit to log loss. Without both labels there are no splits, and every text scores as the one there is, or a half."""
    inner, mean = (1 << settings.depth) - 1, y.mean() if len(y) else 0.5
    start = float(np.log(max(mean, 1e-9) / max(1 - mean, 1e-9)))
    shape = (settings.trees, inner)
    out = Trees(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros((settings.trees, inner + 1)), start)
    if not 0 < mean < 1:
        return out
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, settings.bins)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    total = np.full(len(y), start)
    for t in range(settings.trees):
        p = 1 / (1 + np.exp(-total))
        g, h, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(settings.depth):
            first, width = (1 << level) - 1, 1 << level
            best, gains = np.zeros((2, width), np.int64), np.full(width, settings.least_gain)
            for f, cuts in enumerate(edges):
                if not len(cuts):
                    continue
                at, size = (node - first) * (len(cuts) + 1) + binned[:, f], width * (len(cuts) + 1)
                gs, hs = (np.bincount(at, v, size).reshape(width, -1).cumsum(axis=1) for v in (g, h))
                rest, all_ = (gs[:, -1:] - gs, hs[:, -1:] - hs), (gs[:, -1:], hs[:, -1:])
                left, right, whole = (a * a / (b + settings.l2) for a, b in ((gs, hs), rest, all_))
                gain = left + right - whole
                cut = gain[:, :-1].argmax(axis=1)
                top = gain[np.arange(width), cut]
                better = top > gains
                gains[better], best[0, better], best[1, better] = top[better], f, cut[better]
            split = gains > settings.least_gain
            out.feature[t, first : first + width] = best[0]
            out.limit[t, first : first + width] = [edges[f][c] if s else np.inf for f, c, s in zip(*best, split)]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.limit[t, node])
        leaf = node - inner
        out.leaves[t] = -settings.rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + settings.l2)
        total += out.leaves[t, leaf]
    return out


def fit(rows: DataFrame, settings: Settings = Settings()) -> Trees:
    """Fit on a frame of text and label. Tasks make the statistics; only those of the bounded sample are gathered."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(list(statistics(part["text"]))), part["label"]], ["x", "label"])

    found = rows.select("text", "label").mapInArrow(extract, "x array<double>, label int").toArrow()
    x, y = np.array(found["x"].to_pylist()).reshape(found.num_rows, -1), found["label"].to_numpy().astype(float)
    order = np.lexsort([y, *x.T])  # the same trees whatever order tasks end in
    return train(x[order], y[order], settings)


def scores(docs: DataFrame, trees: Trees, settings: Settings = Settings()) -> DataFrame:
    """doc_id, score and predicted for each document; null counts as empty. Only doc_id and text are read."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def work(column: pa.Array) -> dict[str, np.ndarray]:
        found = sent.value.score(statistics(column))
        return {"score": found, "predicted": (found >= settings.threshold).astype(np.int32)}

    return add_columns(docs, "score double, predicted int", work)


def quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality; fold 0 of 5 is held out of training."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    trees = fit(labelled(docs, labels, "quality", fold(5) != 0, Settings.most_rows))
    return scores(docs, trees).select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
