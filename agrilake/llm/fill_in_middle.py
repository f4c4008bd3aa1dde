"""Fill-in-the-middle examples: a text is cut at two drawn places and its middle moves to the end.

Cuts fall between units: runs of letters, or single other characters. To find the cuts without matching
every text from its start, a rolling hash splits texts into chunks, and a passage that many texts share
is split alike in each. A chunk is counted the first time a process meets it; its summary (how many units
start in it, and whether a letter stands at either end) is kept under its whole content. A letter run that
crosses a join is counted once. Running totals over the chunks lead to the one that holds a cut, and only
there are the units themselves located.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.llm.chunk_encoding import cut_points
from agrilake.llm.texts import byte_table, flat, prefix_sum, slices

LETTER = byte_table(bytes([*range(65, 91), *range(97, 123)]))
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flags for the bytes where a unit starts, if each stretch between offsets stood alone."""
    letter = LETTER[data]
    goes_on = np.zeros(len(data), bool)
    goes_on[1:] = letter[1:] & letter[:-1]
    goes_on[offsets[:-1][offsets[:-1] < len(data)]] = False
    return ((data & 0xC0) != 0x80) & ~goes_on


class ChunkSummaries:
    """For each chunk met: units that start in it, and whether it starts and ends with a letter."""

    def __init__(self, most_bytes: int = 64_000_000):
        self.most, self.held = most_bytes, 0
        self.known: dict[bytes, tuple[int, bool, bool]] = {}

    def of(self, chunks: list[bytes]) -> np.ndarray:
        new = list({x for x in chunks if x not in self.known})
        if new:
            if self.held > self.most:
                self.known.clear()
                self.held, new = 0, list(set(chunks))
            data, offsets = np.frombuffer(b"".join(new), np.uint8), prefix_sum(np.fromiter(map(len, new), np.int64, len(new)))
            sums = prefix_sum(unit_starts(data, offsets))[offsets]
            self.known.update(zip(new, zip(np.diff(sums).tolist(), LETTER[data[offsets[:-1]]].tolist(), LETTER[data[offsets[1:] - 1]].tolist())))
            self.held += len(data)
        return np.array([self.known[x] for x in chunks], np.int64).reshape(-1, 3)


class UnitIndex:
    """The number of units in each text, and where any unit starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, summaries: ChunkSummaries):
        self.data, self.offsets = data, offsets
        self.points = np.concatenate([[0], cut_points(data, offsets)]) if len(data) else np.zeros(1, np.int64)
        self.points = np.unique(self.points)
        whole = data.tobytes()
        units, opens, closes = summaries.of([whole[a:b] for a, b in pairwise(self.points.tolist())]).T
        self.joined = np.zeros(len(units), np.int64)
        self.joined[1:] = closes[:-1] & opens[1:]
        self.joined[np.searchsorted(self.points, offsets[:-1][offsets[:-1] < len(data)])] = 0
        self.before = prefix_sum(units - self.joined)  # units that start before each chunk
        self.first = self.before[np.searchsorted(self.points, offsets)]
        self.counts = np.diff(self.first)

    def ends(self, text: np.ndarray, units: np.ndarray) -> np.ndarray:
        """The byte, from the start of all data, at which the first `units` units of each given text end."""
        out = self.offsets[text + 1].copy()
        inner = np.flatnonzero(units < self.counts[text])
        if not len(inner):
            return out
        sought = self.first[text[inner]] + units[inner]
        chunk = np.searchsorted(self.before, sought, "right") - 1
        held, back = np.unique(chunk, return_inverse=True)
        begin, sizes = self.points[held], self.points[held + 1] - self.points[held]
        local = prefix_sum(sizes)
        part = self.data[np.arange(local[-1]) + np.repeat(begin - local[:-1], sizes)]
        flags = unit_starts(part, local)
        starts, skipped = np.flatnonzero(flags), prefix_sum(flags)[local[:-1]]
        found = starts[skipped[back] + self.joined[chunk] + sought - self.before[chunk]]
        out[inner] = begin[back] + found - local[back]
        return out


SUMMARIES = ChunkSummaries()


def arrange(batches: Iterator[pa.RecordBatch], plain_percent: int, suffix_first_percent: int) -> Iterator[pa.RecordBatch]:
    """Cut and rearrange texts; columns: doc_id, text, and the draws for both cuts, for plain texts and for the order."""
    for part in slices(batches):
        data, offsets = flat(part.column(1))
        index = UnitIndex(data, offsets, SUMMARIES)
        draws = [part.column(i).to_numpy() for i in range(2, 6)]
        every = np.arange(part.num_rows)
        cuts = np.sort(np.stack([draws[i] % (index.counts + 1) for i in (0, 1)]), axis=0)
        middles, suffixes = (index.ends(every, x).tolist() for x in cuts)
        plain, suffix_first = draws[2] % 100 >= 100 - plain_percent, draws[3] % 100 < suffix_first_percent
        whole, rows = data.tobytes(), []
        for i, (begin, end) in enumerate(pairwise(offsets.tolist())):
            text = whole[begin:end]
            if plain[i] or not text or any(x.encode() in text for x in (PREFIX, SUFFIX, MIDDLE)):
                rows.append(("plain", None, None, text.decode()))
                continue
            prefix, middle, suffix = (whole[a:b].decode() for a, b in pairwise((begin, middles[i], suffixes[i], end)))
            parts = (SUFFIX, suffix, PREFIX, prefix) if suffix_first[i] else (PREFIX, prefix, SUFFIX, suffix)
            rows.append(("spm" if suffix_first[i] else "psm", len(prefix), len(middle), "".join((*parts, MIDDLE, middle))))
        form, prefix_chars, middle_chars, output = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(index.counts), pa.array(form), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64()), pa.array(output, pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row for each document: its number of units, its form and the rearranged text.

    form: `psm` is <P>prefix<S>suffix<M>middle, `spm` is <S>suffix<P>prefix<M>middle, `plain` the text as it
    was: the drawn share, empty texts and those that hold a marker themselves. Draws depend on the seed and
    doc_id alone, so rows that share an id are cut by the same draws; a null id draws as an empty one. A
    null text counts as empty. Only doc_id and text are read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *draws).mapInArrow(
        lambda batches: arrange(batches, plain_percent, suffix_first_percent), f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of a row of `fill_in_middle`."""
    parts = F.split(output, "<[PSM]>", -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every document; digests of the result and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    )
