"""Quality rules: word counts first, then how well zstandard compresses a text and its parts.

Repetitive text compresses far better than prose, noise far worse. Short texts compress badly whatever
they say, so each length band has limits of its own. Lengths and ratios are those of a form with one byte
for each letter, so that Cyrillic or Devanagari prose is judged like Latin prose. Chunks of fixed size catch a bad stretch that a
long text would hide in its average: a text goes if more than a share of its chunks are out of bounds, or
several in a row, however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from agrilake.llm.texts import WHITE_SPACE, Texts, add_columns, byte_table, flat, keep_rows, prefix_sum, repeated

SYMBOLS = byte_table(b"#*$%&|<>")


@dataclass(frozen=True)
class Band:
    """Limits for texts of up to `most_bytes`: the compression ratio must lie between `low` and `high`."""

    most_bytes: float
    low: float
    high: float


@dataclass(frozen=True)
class Limits:
    bands: tuple[Band, ...] = (Band(512, 1.1, 2.1), Band(1024, 1.2, 2.2), Band(4096, 1.3, 2.32), Band(16384, 1.4, 2.48), Band(float("inf"), 1.5, 3.2))
    chunk_bytes: int = 2048
    chunk_low: float = 1.3
    chunk_high: float = 2.5
    bad_chunk_share: float = 0.25
    bad_chunk_run: int = 2
    level: int = 3
    least_words: int = 50
    most_repeat_percent: int = 50


def word_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, their code points, symbols, repeated lines and words in repeated 3-word windows."""
    texts = Texts(data, offsets)
    words = texts.words()
    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    filled = prefix_sum(texts.inside)
    has_word = filled[ends] > filled[begins]
    begins, ends = begins[has_word], ends[has_word]
    line_owner = np.searchsorted(offsets, begins, "right") - 1
    _, extra_line = repeated(texts.hashes(begins, ends), line_owner)
    windows, first = texts.grams(words, (0, 1, 2))
    again, _ = repeated(windows, texts.owner[first])
    covered = np.zeros(len(words), bool)
    for place in range(3):
        covered[first[again] + place] = True
    return {
        "n_words": texts.per_text(texts.owner),
        "word_chars": texts.count(texts.inside & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.count(SYMBOLS[data]),
        "n_dup_lines": texts.per_text(line_owner[extra_line]),
        "n_repeat_words": texts.per_text(texts.owner[covered]),
    }


def one_byte_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a single byte for each letter of an alphabet, which is its place in its block of 128.

    Ideographs and Hangul syllables (from U+2E80 on) say more than a letter does and keep their UTF-8 bytes.
    """
    if not (data >= 0x80).any():
        return data, offsets
    padded = np.append(data, np.zeros(2, np.uint8))
    after, second = (padded[i : i + len(data)] for i in (1, 2))
    follows = (after & 0xC0) == 0x80
    pairs = np.flatnonzero((data >= 0xC2) & (data < 0xE0) & follows)
    triples = np.flatnonzero((data >= 0xE0) & ((data < 0xE2) | ((data == 0xE2) & (after < 0xBA))) & follows & ((second & 0xC0) == 0x80))
    keep, out = np.ones(len(data), bool), data.copy()
    keep[pairs] = keep[triples] = keep[triples + 1] = False
    last = np.concatenate([pairs + 1, triples + 2])
    out[last] = 0x80 | (data[last - 1] & 1) << 6 | data[last] & 0x3F
    return out[keep], prefix_sum(keep)[offsets]


def compression(data: np.ndarray, offsets: np.ndarray, limits: Limits) -> dict[str, np.ndarray]:
    """The ratio of each whole text (0 if empty), the share of its chunks that are out of bounds, and their longest run.

    The last chunk ends with the text and may overlap the one before. A text no longer than a chunk has none.
    """
    squeeze = zstandard.ZstdCompressor(level=limits.level, write_checksum=False, write_content_size=False).compress
    whole, view = memoryview(data), limits.chunk_bytes
    ratio, share, run = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if a == b:
            continue
        ratio[i] = (b - a) / len(squeeze(whole[a:b]))
        if b - a > view:
            ratios = [view / len(squeeze(whole[x : x + view])) for x in [*range(a, b - view, view), b - view]]
            bad = [not limits.chunk_low <= x <= limits.chunk_high for x in ratios]
            share[i] = sum(bad) / len(bad)
            run[i] = max(len(list(same)) if x else 0 for x, same in groupby(bad))
    return {"ratio": ratio, "bad_chunks": share, "bad_run": run}


def judge(column: pa.Array, limits: Limits = Limits()) -> dict[str, np.ndarray]:
    """Counts, ratios and verdicts for a column of texts."""
    data, offsets = flat(column)
    out = word_statistics(data, offsets)
    failed = (out["n_words"] < limits.least_words) | (100 * out["n_repeat_words"] > limits.most_repeat_percent * out["n_words"])
    data, offsets = one_byte_letters(data, offsets)
    out |= {"base_failed": failed} | compression(data, offsets, limits)
    run = out.pop("bad_run")
    band = np.searchsorted([b.most_bytes for b in limits.bands], np.diff(offsets))
    low, high = (np.array([getattr(b, side) for b in limits.bands])[band] for side in ("low", "high"))
    good = (out["ratio"] >= low) & (out["ratio"] <= high) & (out["bad_chunks"] <= limits.bad_chunk_share) & (run < limits.bad_chunk_run)
    return out | {"kept": good & ~failed}


COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, ratio double, bad_chunks double, kept boolean"


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row for each document with its counts, ratios and whether it is kept.

    A null or empty text has no words and is rejected. Repeated rows are judged alike, each on its own.
    Columns other than doc_id and text are not read.
    """
    return add_columns(docs, COLUMNS, lambda column: judge(column, limits))


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with all their columns as they came."""
    return keep_rows(docs, lambda column: judge(column, limits)["kept"])


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of the corpus."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
