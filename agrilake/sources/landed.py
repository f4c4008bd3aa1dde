"""Landed files rebuilt from their physical lines.

A landed JSONL file arrives as rows of (file_path, line_no, line, landed_at).
A file is the rows sharing file_path and landed_at; its content is its lines
in line_no order, each followed by a line feed.

Per-file counts are ordinary partial aggregates. The checksum is different:
SHA-256 is sequential over the bytes and cannot be merged from pieces, and a
daily file grows with the feed, so its content is never collected into one
value. Instead the lines are clustered by file and sorted by line number, and
one pass per partition streams them through an incremental hash. Memory per
task stays at one Arrow batch plus at most `max_bytes` of kept payload.
"""

from __future__ import annotations

import hashlib
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The streaming hash runs in Python workers, which need not have this package
# installed: ship its code with the task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_KEY = ["file_path", "landed_at"]
MAX_PAYLOAD_BYTES = 100_000_000

CHECKSUM_SCHEMA = (
    "file_path string, landed_at timestamp_ntz, file_id string, content_sha256 string, "
    "file_size_bytes bigint, row_count int, raw_payload string"
)


class _File:
    """A landed file as far as its lines have been read."""

    def __init__(self, key: tuple, max_bytes: int, keep_payload: bool):
        self.key, self.size, self.rows = key, 0, 0
        self.named, self.content = hashlib.sha256(key[0].encode() + b"\x00"), hashlib.sha256()
        self.max_bytes, self.pieces = max_bytes, [] if keep_payload else None
        self.keep_payload = keep_payload

    def add(self, lines: list) -> None:
        text = "".join(f"{x or ''}\n" for x in lines).encode()
        self.named.update(text)
        self.content.update(text)
        self.size, self.rows = self.size + len(text), self.rows + len(lines)
        if self.pieces is not None:
            self.pieces = [*self.pieces, text] if self.size <= self.max_bytes else None

    def row(self) -> pd.DataFrame:
        payload = None
        if self.keep_payload:
            payload = f"[PAYLOAD_TOO_LARGE: {self.size} bytes]" if self.pieces is None else b"".join(self.pieces).decode()
        return pd.DataFrame([(*self.key, self.named.hexdigest(), self.content.hexdigest(), self.size, self.rows, payload)], columns=_COLS)


_COLS = ["file_path", "landed_at", "file_id", "content_sha256", "file_size_bytes", "row_count", "raw_payload"]


def _stream_checksums(batches, max_bytes: int, keep_payload: bool):
    """One row for each file, given out as soon as the file ends, so a task holds one payload at most."""
    file = None
    for batch in batches:
        key = batch[FILE_KEY]
        starts = [0, *(i for i in (key != key.shift()).any(axis=1).to_numpy().nonzero()[0].tolist() if i), len(batch)]
        lines = batch["line"].tolist()
        for a, b in zip(starts, starts[1:]):
            if a == b:
                continue
            name = tuple(key.iloc[a])
            if file is None or file.key != name:
                if file is not None:
                    yield file.row()
                file = _File(name, max_bytes, keep_payload)
            file.add(lines[a:b])
    if file is not None:
        yield file.row()


def file_checksums(lines: DataFrame, max_bytes: int = MAX_PAYLOAD_BYTES, keep_payload: bool = True) -> DataFrame:
    """One row per landed file: path+content id, content-only hash, byte size, line count and payload.

    file_id is the hex SHA-256 of the path bytes, a NUL byte and the content;
    content_sha256 hashes the content alone. The payload is the content, or a
    '[PAYLOAD_TOO_LARGE: N bytes]' marker above `max_bytes`.
    """
    ordered = (
        lines.select("file_path", "landed_at", "line_no", "line")
        .repartition(*FILE_KEY)
        .sortWithinPartitions(*FILE_KEY, "line_no")
        .select("file_path", "landed_at", "line")
    )
    return ordered.mapInPandas(
        lambda it: _stream_checksums(it, max_bytes, keep_payload), CHECKSUM_SCHEMA
    )


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per-file physical line count and blank/malformed line counts (partial aggregates)."""
    from agrilake.sources.records import is_json_value, trimmed_line

    t = trimmed_line("line")
    return lines.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("row_count"),
        F.count_if(t == "").cast("int").alias("blank_lines"),
        F.count_if((t != "") & ~is_json_value(t)).cast("int").alias("malformed_lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("file_size_bytes"),
    )


def path_below(spark: SparkSession, folder: str) -> Column:
    """The path of the file that a row was read from, relative to the folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = files.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    plain = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.element_at(F.split(plain, re.escape(prefix), 2), -1)


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The physical lines of all .jsonl and .jsonl.gz files below a folder; none where no file is there.

    file_path is relative to the folder, landed_at the time of the file. A plain file may be read in several
    blocks; lines are counted per block, and a block's lines follow those of the blocks before it.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return spark.createDataFrame([], "file_path string, line_no int, line string, landed_at timestamp_ntz")
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{jsonl,jsonl.gz}").text(folder)
    found = text.select(
        path_below(spark, folder).alias("file_path"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"),
    )
    blocks = found.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "block", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    line_no = (F.col("at") - F.col("first") + F.col("before") + 1).cast("int")
    return found.join(blocks, ["file_path", "block"]).select("file_path", line_no.alias("line_no"), "line", "landed_at")
