"""Best-fit packing of tokenised documents into sequences, by minimum bin slack.

A sequence is filled by the fullest combination of lengths that are still there: the longest one, and
whatever a subset-sum over the others, kept as bits, brings closest to the capacity. Only the number of
pieces of each length matters for this, so the plan is made from a histogram with one entry for each
possible length, however many documents there are. A combination is used as often as its lengths allow.
Pieces are then numbered within their length and find their place in the plan by that number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilake.llm.texts import flat, slices
from agrilake.llm.word_codes import default_path, shared_codes
from agrilake.storage import saved

END_ID = 0
SLICE_BYTES = 1_000_000


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths, the longest among them, that fills most of `capacity`."""
    longest = max(counts)
    room = capacity - longest
    left = counts | {longest: counts[longest] - 1}
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((x for x, n in left.items() if n and x <= room), reverse=True):
        for _ in range(min(left[length], room // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {longest: 1}
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of length, first piece of that length, pieces for each sequence, first sequence and offset.

    Each use of `fullest` exhausts a length or leaves it too rare for the same combination, so the number
    of rows depends on the capacity and not on the counts.
    """
    counts, used, rows, sequence = {k: v for k, v in counts.items() if v}, dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen = fullest(counts, capacity)
        times, offset = min(counts[x] // n for x, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def locate(places: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces that have these lengths and numbers within their length."""
    base = np.int64(1) << 48
    at = np.searchsorted(places[:, 0] * base + places[:, 1], lengths * base + numbers, "right") - 1
    _, first, each, sequence, offset = places[at].T
    return sequence + (numbers - first) // each, offset + (numbers - first) % each * lengths


def cut(docs: DataFrame, definition: str, capacity: int) -> DataFrame:
    """Tokenise documents and cut those above `capacity`. Pieces are numbered by length within their task."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, seen, task = shared_codes(definition), np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for part in slices(batches, most=SLICE_BYTES):
            ids, begins = codes.encode_texts(*flat(part["text"]))
            packed = memoryview(np.insert(ids, begins[1:], END_ID).astype("<u4").tobytes())
            sizes = np.diff(begins) + 1
            place = begins[:-1] + np.arange(len(sizes))
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            sums = [zlib.crc32(packed[4 * a : 4 * (a + n)]) for a, n in zip((place[owner] + start).tolist(), length.tolist())]
            order = np.argsort(length, kind="stable")
            ranks = np.empty(len(order), np.int64)
            ordered = length[order]
            ranks[order] = np.arange(len(order)) - np.searchsorted(ordered, ordered)
            number = seen[length] + ranks
            seen += np.bincount(length, minlength=capacity + 1)
            columns = {"piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": np.array(sums, np.int64), "task": np.full(len(owner), task), "number": number}
            yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(owner)), *map(pa.array, columns.values())], ["doc_id", *columns])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task long, number long")


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """One row for each piece of each document, with its sequence and its place there.

    A document is its ids and a closing 0, so null and empty texts take one place. Repeated rows are
    packed as often as they come. Only doc_id and text are read. tokenizer: path of its JSON file.
    """
    with open(tokenizer or default_path(), encoding="utf-8") as file:
        pieces = cut(docs, file.read(), capacity).transform(saved)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    firsts = by_task.select("length", "task", earlier.alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row a length
    places = docs.sparkSession.sparkContext.broadcast(plan(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = locate(places.value, batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    numbered = pieces.join(firsts, ["length", "task"]).select(*columns, (F.col("number") + F.col("before")).alias("number"))
    schema = ", ".join(f"{x} {pieces.schema[x].dataType.simpleString()}" for x in columns)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def best_fit_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document of the corpus into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"))
