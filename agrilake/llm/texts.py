"""Words, lines and their hashes for a batch of texts at once, over the bytes of an Arrow column.

Texts stay whole. Batches are cut between texts so that the arrays stay small: about 60 bytes are held
for each byte of the current slice, which is one text or half a million bytes, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 500_000
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def byte_table(chars: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


WHITE_SPACE = byte_table(b" \t\n\v\f\r")
LOWER = np.array([x + 32 if 65 <= x <= 90 else x for x in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Powers:
    """Powers of the hash base and of its inverse, as far as they were needed."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def prefix_sum(flags: np.ndarray) -> np.ndarray:
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


class Texts:
    """Byte positions of words in some texts.

    gap: which bytes separate words. cuts: places where a word ends and the next begins without a gap.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = WHITE_SPACE, cuts: np.ndarray | None = None):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        self.inside = ~gap[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        if cuts is not None:
            edge[cuts] = True
        before = np.empty(len(data), bool)
        before[:1] = False
        before[1:] = self.inside[:-1]
        self.starts = np.flatnonzero(self.inside & (~before | edge[:-1]))
        after = np.empty(len(data), bool)
        after[-1:] = False
        after[:-1] = self.inside[1:]
        self.ends = np.flatnonzero(self.inside & (~after | edge[1:])) + 1
        self.owner = np.searchsorted(offsets, self.starts, "right") - 1
        self._sums: np.ndarray | None = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges, equal for equal bytes wherever they stand."""
        up, down = Powers.upto(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def grams(self, words: np.ndarray, places: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words at `places` after each word, and the first word's index, within one text."""
        reach = places[-1]
        first = np.flatnonzero(self.owner[: len(words) - reach] == self.owner[reach:]) if len(words) > reach else np.zeros(0, np.int64)
        out = words[first]
        for place in places[1:]:
            out = mix(out * np.uint64(BASE) + words[first + place])
        return out, first

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = prefix_sum(flags)
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def per_text(self, owner: np.ndarray) -> np.ndarray:
        return np.bincount(owner, minlength=self.n)


def repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for keys that occur twice or more in their text, and for all but one of each."""
    keys = mix(keys ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again, extra = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    extra[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, extra


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, (offsets - offsets[0]) if len(column) else np.zeros(1, np.int64)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each has at most `most` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        ends, begin = flat(batch.column(at))[1], 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def add_columns(docs: DataFrame, schema: str, work: Callable[[pa.Array], dict], *ids: str) -> DataFrame:
    """One row for each document: its id columns, then the columns that `work` makes of a batch of texts."""
    names = ids or ("doc_id",)
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            made = work(part.column(len(names)))
            yield pa.RecordBatch.from_arrays([*part.columns[: len(names)], *map(pa.array, made.values())], [*names, *made])

    return docs.select(*names, "text").mapInArrow(run, f"{types}, {schema}")


def keep_rows(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The documents for which `keep` is true, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(keep(part.column(at))))

    return docs.mapInArrow(run, docs.schema)


def free_name(frame: DataFrame, name: str) -> str:
    """A column name that the frame doesn't have yet, made from `name`."""
    taken = {x.lower() for x in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
