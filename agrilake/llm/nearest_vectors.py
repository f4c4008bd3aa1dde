"""Nearest neighbours by counting collisions of single projections.

Every vector is projected on a number of random lines, and a block of vectors keeps one sorted array for
each line. A query looks at a window around its own place on every line and counts how many windows hold a
vector. A vector that enough windows hold is compared exactly. Windows widen step by step (a virtual
rehash: nothing is hashed again) until they are as wide as the k-th distance found so far. A true neighbour
lies in each of those windows with a known probability, from which the number of collisions asked for follows.

Blocks of vectors meet blocks of queries, and a task carries the best distances from one block to the next,
so later blocks start with narrow windows and a task returns k rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINES = 128
REACH = 1.0  # half a window over the k-th distance
WIDEN = 1.5
HIT = erf(REACH / sqrt(2))
COLLISIONS = int(LINES * HIT - 2 * sqrt(LINES * HIT * (1 - HIT)))  # all but 2 % of true neighbours have these
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def random_lines(dims: int) -> np.ndarray:
    return np.random.default_rng(dims).standard_normal((dims, LINES))


class SortedBlock:
    """A block of vectors with their places on every line, in one array: each line has a stretch of its own."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        places = (vectors @ random_lines(vectors.shape[1])).T
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, 1)
        self.order = self.order.ravel()

    def search(self, query_id: int, query: np.ndarray, centre: np.ndarray, scores: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Improve the best scores and ids of one query, whose places on the lines are `centre`."""
        n, k = len(self.ids), len(scores)
        everything = float(np.abs(self.places[:, [0, -1]] - centre[:, None]).max()) * 1.001
        counts, open_ = np.zeros(n, np.int64), self.ids != query_id
        begins = np.arange(LINES) * n
        low = high = begins + np.fromiter(map(np.searchsorted, self.places, centre), np.int64, LINES)
        width = min(everything, REACH * scores[-1] if np.isfinite(scores[-1]) else everything / 16)
        while True:
            slack = width + 1e-9 * everything  # equal vectors may differ in the last digits of their places
            lower = begins + np.fromiter(map(np.searchsorted, self.places, centre - slack), np.int64, LINES)
            higher = begins + np.fromiter(map(np.searchsorted, self.places, centre + slack), np.int64, LINES)
            entered = [self.order[a:b] for a, b in zip([*lower.tolist(), *high.tolist()], [*low.tolist(), *higher.tolist()])]
            counts += np.bincount(np.concatenate(entered), minlength=n)
            low, high = lower, higher
            near = np.flatnonzero((counts >= COLLISIONS) & open_)
            if len(near):
                open_[near] = False
                scores = np.concatenate([scores, np.sqrt(((self.vectors[near] - query) ** 2).sum(1))])
                found = np.concatenate([found, self.ids[near]])
                best = np.lexsort((found, scores))[:k]
                scores, found = scores[best], found[best]
            if width >= min(everything, REACH * scores[-1]):
                return scores, found
            width = min(everything, WIDEN * width, REACH * scores[-1])


def unpack(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of one block."""
    ids = rows.field("vec_id").to_numpy()
    return ids, rows.field("vector").flatten().to_numpy().reshape(len(ids), -1)


def search_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k best vectors for each query among all blocks that this task is given."""
    best: dict[tuple, list] = {}
    name, block = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            dims, number, query_dims, query_number = (batch[x][row].as_py() for x in ("dims", "block", "query_dims", "query_block"))
            if dims != query_dims:
                continue
            if name != (dims, number):
                name, block = (dims, number), SortedBlock(*unpack(batch["vectors"][row].values))
            ids, queries = unpack(batch["queries"][row].values)
            held = best.setdefault((dims, query_number), [ids, np.full((len(ids), k), np.inf), np.full((len(ids), k), -1)])
            centres = queries @ random_lines(dims)
            for i, query_id in enumerate(ids.tolist()):
                held[1][i], held[2][i] = block.search(query_id, queries[i], centres[i], held[1][i], held[2][i])
    for ids, scores, found in best.values():
        known = np.isfinite(scores)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, known.sum(1))), pa.array(found[known]), pa.array(scores[known])], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """Ids and vectors without those that are null, zero, or hold null or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def in_blocks(vectors: DataFrame, most: int) -> DataFrame:
    """Rows of up to about `most` vectors of one length: dims, block, vectors."""
    blocks = max(1, -(-vectors.count() // most))
    row = F.struct("vec_id", "vector")
    return vectors.groupBy(F.size("vector").alias("dims"), (F.monotonically_increasing_id() % blocks).alias("block")).agg(F.collect_list(row).alias("vectors"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors nearest to each query by Euclidean distance, nearest first, ties to the smaller id.

    Both tables have vec_id and embedding. Rows with the query's own id are no candidates. Of queries that share
    an id, the greatest vector counts; candidates that share one count each. Vectors are compared with those of
    equal length. Vectors that are null, zero, or hold null or non-finite components take no part, nor do rows
    without an id. With k candidates or fewer, all are returned.
    """
    asked = usable(queries).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    packs = in_blocks(asked, BLOCK_QUERIES).select(F.col("dims").alias("query_dims"), F.col("block").alias("query_block"), F.col("vectors").alias("queries"))
    pairs = in_blocks(usable(vectors), BLOCK_VECTORS).crossJoin(packs.coalesce(max(1, packs.count() // 16)))
    found = pairs.mapInArrow(lambda batches: search_blocks(batches, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
