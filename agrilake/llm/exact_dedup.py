"""Exact deduplication against a history of digests that a minimal perfect hash indexes.

The history holds each digest seen before once, with the row that stays for it and the number of copies.
It is split into shards of a few thousand digests. Each shard gets a minimal perfect hash, so its full
digests and locators lie in plain arrays without gaps. A lookup compares the whole digest in the slot it
is led to, so a text that the history does not hold can never pass for one that it does. Rows found are
repeats; the others are grouped among themselves.

Rows travel to a shard in packed blocks of one shard each, and a common text has many blocks, so no task
receives all copies of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.llm.texts import free_name, mix
from agrilake.storage import saved

SHARD_DIGESTS = 4096
DIGEST = np.dtype("S32")


def keys_of(digests: np.ndarray) -> np.ndarray:
    """Two 64-bit halves of each 32-byte digest, folded into one."""
    parts = digests.view(np.uint64).reshape(-1, 4)
    return mix(parts[:, 0] ^ mix(parts[:, 1]))


def place(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) % np.uint64(width)).astype(np.int64)


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays, one for each level: a key belongs to the first level where it alone falls on its bit."""
    levels: list[np.ndarray] = []
    while len(keys):
        width = 2 * len(keys)
        at = place(keys, len(levels), width)
        levels.append(np.bincount(at, minlength=width) == 1)
        keys = keys[~levels[-1][at]]
    return levels


def slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each key: 0 to n - 1, each once, for the keys of the hash; any slot or -1 for others."""
    out, open_, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = place(keys[open_], level, len(bits))
        hit, ranks = bits[at], np.cumsum(bits)
        out[open_[hit]] = before + ranks[at[hit]] - 1
        open_, before = open_[~hit], before + int(ranks[-1])
    return out


def fixed(column: pa.Array) -> np.ndarray:
    """A column of 32-byte values as one array."""
    return np.frombuffer(b"".join(column.to_pylist()), DIGEST)


def index_shard(table: pa.Table) -> pa.Table:
    """One row for a shard: its hash, and digests, locators and copies in the order of the slots."""
    table = table.combine_chunks()
    digests = fixed(table["digest"])
    keys = keys_of(digests)
    levels = build_hash(keys)
    order = np.argsort(slots(keys, levels))
    columns = {k: [table[k].fill_null(-1).to_numpy()[order].tobytes()] for k in ("keep_id", "keep_row", "copies")}
    columns["keep_known"] = [table["keep_id"].is_valid().to_numpy()[order].tobytes()]
    return pa.table(
        {
            "shard": table["shard"][:1],
            "widths": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
            "bits": pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()),
            "slot_digests": pa.array([digests[order].tobytes()], pa.binary()),
            **{k: pa.array(v, pa.binary()) for k, v in columns.items()},
        }
    )


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn rows that come sorted by shard into one row for each shard of a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        shard = batch["shard"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        digests, ids, rows = fixed(batch["digest"]), batch["doc_id"].fill_null(-1).to_numpy(), batch["row"].to_numpy()
        known = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        made = [(shard[a], digests[a:b].tobytes(), ids[a:b].tobytes(), known[a:b].tobytes(), rows[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made)], ["shard", "digests", "ids", "known", "rows"])


def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack blocks and find each digest in the index of its shard; what it does not hold gets nulls."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            digests, ids, rows = np.frombuffer(block["digests"], DIGEST), np.frombuffer(block["ids"], np.int64), np.frombuffer(block["rows"], np.int64)
            found, known, values = np.zeros(len(ids), bool), np.zeros(len(ids), bool), {k: np.zeros(len(ids), np.int64) for k in ("keep_id", "keep_row", "copies")}
            if block["bits"]:
                cuts = np.cumsum(block["widths"])
                bits = np.unpackbits(np.frombuffer(block["bits"], np.uint8), count=int(cuts[-1])).astype(bool)
                slot = slots(keys_of(digests), np.split(bits, cuts[:-1]))
                found = (slot >= 0) & (np.frombuffer(block["slot_digests"], DIGEST)[slot] == digests)
                values = {k: np.frombuffer(block[k], np.int64)[slot] for k in values}
                known = found & np.frombuffer(block["keep_known"], bool)[slot]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, mask=~np.frombuffer(block["known"], bool)),
                    pa.array(rows),
                    pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(ids), [None, pa.py_buffer(block["digests"])]).cast(pa.binary()),
                    *(pa.array(v, mask=~(known if k == "keep_id" else found)) for k, v in values.items()),
                ],
                ["doc_id", "row", "digest", *values],
            )


def grouped(rows: DataFrame) -> DataFrame:
    """For each digest the row that stays, the one with the largest doc_id, and the number of copies."""
    last = F.max(F.struct("doc_id", "row"))
    return rows.groupBy("digest").agg(last.alias("last"), F.count("*").alias("copies")).select("digest", F.col("last.doc_id").alias("keep_id"), F.col("last.row").alias("keep_row"), "copies")


def digest_rows(docs: DataFrame) -> DataFrame:
    """doc_id, a row number and the SHA-256 of the whole text; stored, as row numbers must not change."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(text, 256)).alias("digest")).transform(saved)


def find_copies(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Give each row of `digest_rows` the row that stays for its text, and the number of copies.

    history: digest, keep_id, keep_row and copies, as `grouped` returns them, each digest once.
    """
    shards = max(1, -(-history.count() // SHARD_DIGESTS))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")
    index = (
        history.select(shard, "*")
        .groupBy("shard")
        .applyInArrow(index_shard, "shard int, widths array<int>, bits binary, slot_digests binary, keep_id binary, keep_row binary, copies binary, keep_known binary")
    )
    blocks = rows.select(shard, "*").repartitionByRange("shard", "row").sortWithinPartitions("shard").mapInArrow(pack, "shard int, digests binary, ids binary, known binary, rows binary")
    found = blocks.join(index, "shard", "left").drop("shard").mapInArrow(look_up, "doc_id long, row long, digest binary, keep_id long, keep_row long, copies long").transform(saved)
    new = found.filter("keep_row is null").select("doc_id", "row", "digest")
    return found.filter("keep_row is not null").unionByName(new.join(grouped(new), "digest"))


def decide(docs: DataFrame) -> DataFrame:
    """One row for each document: the copy that stays, how many there are, and whether this is the one.

    Texts are equal when every byte is; null counts as empty. The largest doc_id stays, a null one last of
    all; of rows that share even that, one stays. The history is every text that `docs` itself repeats, so
    the index stays small, and what it lacks is grouped separately. Only doc_id and text are read.
    """
    rows = digest_rows(docs)
    history = grouped(rows).filter("copies > 1").transform(saved)
    return find_copies(rows, history).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay by `decide`, with all their columns, whatever those are named."""
    text, owner, rows = (free_name(docs, name) for name in ("text_sha256", "keep_id", "same_rows"))
    same = F.sum(F.col("doc_id").eqNullSafe(F.col("keep_id")).cast("int"))
    winners = decide(docs).groupBy(F.col("text_sha256").alias(text), F.col("keep_id").alias(owner)).agg(same.alias(rows)).transform(saved)
    tagged = docs.withColumn(text, F.sha2(F.coalesce("text", F.lit("")), 256))

    def stay(winners: DataFrame) -> DataFrame:
        return tagged.join(winners, (tagged[text] == winners[text]) & tagged["doc_id"].eqNullSafe(winners[owner]), "left_semi")

    kept = stay(winners.filter(F.col(rows) == 1))
    repeated = winners.filter(F.col(rows) > 1)
    if not repeated.isEmpty():
        kept = kept.unionByName(stay(repeated).dropDuplicates([text, "doc_id"]))
    return kept.drop(text)


def exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Find the exact copies among all documents of the corpus."""
    return decide(spark.read.parquet(f"{root}/documents.parquet"))
