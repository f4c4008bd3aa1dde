"""A Merkle tree over the records of a dataset, and for each record the proof that leads to the root.

The records of a group (a language) stand in the order of their ids. Every two consecutive digests are hashed
into one until one is left, the group's subroot; the subroots give the root in the same way. One changed,
missing or extra record changes the root, and a record can be checked against it by its proof alone.

Rows are numbered over range partitions, so no task holds a group. A climb takes blocks of 1,024 consecutive
nodes through ten levels in one window: at each level the first row of a node finds the node's sibling at a
fixed distance, by lag or lead, and its own parent. Blocks then count as nodes of the next climb.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilake.storage import new_folder

MOST_LEVELS = 10
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def record_digest(*values: Column) -> Column:
    """Digest of some values, each written as `-` if null, else as its length in bytes, a colon and its text."""
    texts = [x.cast("string") for x in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to: each step hashes what stands before and after the digest with it."""
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def written(frame: DataFrame, name: str) -> DataFrame:
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's slot in its group, from 0 in the given order, and the group's size."""
    keys = ("group", *order)
    ranged = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "numbered")
    ranged = ranged.withColumn("part", F.shiftright("place", 33))
    runs = ranged.groupBy("group", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    before = F.sum("rows").over(group.orderBy("part")) - F.col("rows")
    runs = runs.select("group", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(group).alias("size"))
    return ranged.join(runs, ["group", "part"]).withColumn("slot", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def climb(nodes: DataFrame, most: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add to each node its steps and whatever else `finish` returns for the last node of its group.

    nodes: group, slot, size and digest, and columns to keep. most: the largest size. finish takes a table
    with one node for each group and adds `steps`, those that lead on from there, to it.
    """
    if most <= 1:
        return finish(nodes)
    levels = min(MOST_LEVELS, (most - 1).bit_length())
    slot, size = F.col("slot"), F.col("size")
    block = Window.partitionBy("group", "block").orderBy("slot")
    rows = nodes.withColumn("block", F.shiftright("slot", levels)).withColumn("node_0", F.col("digest"))
    for level in range(levels):
        span, node = 1 << level, F.col(f"node_{level}")
        first, left, several = slot % span == 0, slot % (2 * span) == 0, size > span
        rows = rows.withColumns({f"lag_{level}": F.lag(node, span).over(block), f"lead_{level}": F.lead(node, span).over(block)})
        before = F.when(left, "").otherwise(F.col(f"lag_{level}"))
        after = F.when(left, F.coalesce(f"lead_{level}", F.lit(""))).otherwise("")
        parent = F.when(several, F.sha2(F.concat(node, F.coalesce(f"lead_{level}", F.lit(""))), 256)).otherwise(node)
        rows = rows.withColumns({f"step_{level}": F.when(first & several, F.struct(before.alias("before"), after.alias("after"))), f"node_{level + 1}": F.when(left, parent)})
    tops = rows.filter(slot % (1 << levels) == 0).select("group", F.col("block").alias("slot"), F.ceil(size / (1 << levels)).alias("size"), F.col(f"node_{levels}").alias("digest"))
    above = climb(written(tops, "nodes"), -(-most >> levels), finish).withColumnRenamed("slot", "block").withColumnRenamed("steps", "later").drop("size", "digest")
    # A node's step stands on the node's first row: the latest one at or before each row.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.array(*(F.last(f"step_{level}", ignorenulls=True).over(so_far) for level in range(levels)))
    steps = rows.select(*nodes.columns, "block", F.filter(own, lambda x: x.isNotNull()).alias("sooner"))
    return steps.join(above, ["group", "block"]).withColumn("steps", F.concat("sooner", "later")).drop("block", "sooner", "later")


def largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def join_groups(subroots: DataFrame) -> DataFrame:
    """The tree over the subroots, in the order of their groups."""
    nodes = numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("member"), "digest"), "member")
    rooted = climb(nodes, largest(nodes), lambda top: top.withColumns({"root": F.col("digest"), "steps": F.array().cast(STEPS)}))
    return subroots.join(rooted.select(F.col("member").alias("group"), F.col("digest").alias("subroot"), "root", "steps"), "group")


def prove(leaves: DataFrame) -> DataFrame:
    """Add subroot, root and steps (the proof) to leaves, which have lang, doc_id, leaf and any columns besides.

    A null lang is a group of its own, before all others; a null doc_id comes first in its group. Rows that
    share a doc_id stand in the order of their leaves. An empty table gives no rows. Names of other columns
    must differ from those added here.
    """
    others = [x for x in leaves.columns if x != "leaf"]
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("group")
    rows = written(leaves.select(group, *others, F.col("leaf").alias("digest"), F.monotonically_increasing_id().alias("row")), "leaves")
    nodes = numbered(rows, "doc_id", "digest", "row")
    return climb(nodes, max(2, largest(nodes)), join_groups).select(*others, F.col("digest").alias("leaf"), "subroot", "root", "steps")


def siblings_digest(steps: Column) -> Column:
    """One digest for a proof: of all siblings, from the leaf to the root and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(steps, lambda x: F.concat(x["before"], x["after"]))), 256)


def document_leaves(docs: DataFrame, *more: Column) -> DataFrame:
    """lang, doc_id and the digest of each document's record, and any more columns."""
    return docs.select("lang", "doc_id", record_digest(*map(F.col, RECORD)).alias("leaf"), *more)


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of the corpus: for each document its leaf, subroot, root and proof."""
    return prove(document_leaves(spark.read.parquet(f"{root}/documents.parquet")))
