"""Near-duplicate documents by DartMinHash signatures of their five-word shingles.

Every shingle has a region as wide as its weight. Hashed darts fall on the regions over time, the same
for a shingle wherever it stands, and each dart belongs to one coordinate of the signature. The earliest
dart of a coordinate is its value. Two texts agree in a coordinate with the chance of their weighted
Jaccard similarity. Only darts are looked at, not shingles times coordinates, so long texts cost little.

Bands of coordinates lead similar texts to shared buckets. In a bucket all members are compared with its
first and last one, which ties most groups together. Buckets that still hold several groups after that are
compared in full, but only between different groups. Where a bucket is too large for one task, a join on the
rarest shingles finds every pair that can be similar. All links are checked on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.llm.components import components
from agrilake.llm.texts import BASE, Texts, flat, free_name, mix, slices
from agrilake.storage import saved

WORDS = 5
#: Shingles are counted by this many leading bits of their hash.
COUNT_BITS = 20


@dataclass(frozen=True)
class Settings:
    """At a similarity of 0.8, two texts miss every shared bucket with a chance of 5 in 100,000.

    counted: a shingle weighs as often as it occurs; else each weighs 1, and similarity is that of sets.
    chunk: the most texts of a bucket that one task compares with each other.
    """

    similarity: float = 0.8
    bands: int = 25
    rows: int = 5
    counted: bool = False
    chunk: int = 4096


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Distinct shingles of each text in order, with their counts and owners. A shorter text is one shingle."""
    data, offsets = flat(column)
    texts = Texts(data, offsets)
    found, first = texts.grams(texts.words(), tuple(range(WORDS)))
    owner = texts.owner[first]
    short = np.flatnonzero(np.bincount(owner, minlength=texts.n) == 0)
    words, hashes = np.searchsorted(texts.owner, short), texts.words()
    whole = np.zeros(len(short), np.uint64)
    ends = np.searchsorted(texts.owner, short, "right")
    for place in range(WORDS - 1):
        more = words + place < ends
        whole[more] = mix(whole[more] * np.uint64(BASE) + hashes[words[more] + place])
    found, owner = np.concatenate([found, whole]), np.concatenate([owner, short])
    order = np.lexsort([found, owner])
    found, owner = found[order], owner[order]
    new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])))
    return found[new], np.diff(np.append(new, len(found))), owner[new], texts.n


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """n x size values. A weight is thrown at in strips one unit wide, of which the last may be narrower."""
    strips = np.ceil(weights).astype(np.int64)
    strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
    width = np.minimum(np.repeat(weights, strips) - strip, 1.0)
    seeds = mix(np.repeat(elements, strips) + strip.astype(np.uint64) * np.uint64(BASE))
    owner = np.repeat(owner, strips)
    until = size * (np.log(size) + 3) / np.maximum(np.bincount(owner, width, n), 1e-12)
    values, earliest = np.zeros(n * size, np.uint64), np.full(n * size, np.inf)
    open_ = np.ones(n, bool)
    while open_.any():
        earliest.reshape(n, size)[open_] = np.inf
        at = np.flatnonzero(open_[owner])
        time, dart = np.zeros(len(at)), seeds[at]
        while len(at):
            dart = mix(dart + np.uint64(BASE))
            time = time - np.log1p(-(dart >> np.uint64(11)).astype(float) * 2.0**-53)
            soon = time <= until[owner[at]]
            at, time, dart = at[soon], time[soon], dart[soon]
            place = mix(dart)
            hit = (place >> np.uint64(32)).astype(float) * 2.0**-32 <= width[at]
            cell = owner[at[hit]] * size + (place[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
            np.minimum.at(earliest, cell, time[hit])
            won = earliest[cell] == time[hit]
            values[cell[won]] = dart[hit][won]
        open_ &= np.isinf(earliest.reshape(n, size)).any(axis=1)
        until[open_] *= 2
    return values.reshape(n, size)


def sets_of(column: pa.Array, counted: bool) -> tuple[list[bytes], list[bytes], tuple]:
    """A key for the shingles of each text, the packed shingles, and what they were made of."""
    found, counts, owner, n = shingles(column)
    cuts = np.searchsorted(owner, np.arange(n + 1)).tolist()
    if counted:  # the second and later uses of a shingle are elements of their own
        again = np.repeat(np.arange(len(found)), counts)
        use = np.arange(len(again)) - np.repeat(np.cumsum(counts) - counts, counts)
        full, at = found[again] + use.astype(np.uint64) * np.uint64(BASE), np.concatenate([[0], np.cumsum(counts)])[cuts].tolist()
        packed = [np.sort(full[a:b]).tobytes() for a, b in zip(at, at[1:])]
    else:
        packed = [found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    return [xxhash.xxh3_128_digest(x) for x in packed], packed, (found, counts.astype(float) if counted else np.ones(len(found)), owner, n)


def sign(docs: DataFrame, settings: Settings) -> DataFrame:
    """doc_id, row, key of the text's shingles, and the bucket of each band."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, _, made = sets_of(part["text"], settings.counted)
            values = signatures(*made, settings.bands * settings.rows).reshape(-1, settings.bands, settings.rows)
            bucket = np.broadcast_to(np.arange(settings.bands, dtype=np.uint64), values.shape[:2])
            for i in range(settings.rows):
                bucket = mix(bucket * np.uint64(BASE) + values[:, :, i])
            buckets = pa.FixedSizeListArray.from_arrays(pa.array(bucket.view(np.int64).ravel()), settings.bands).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["row"], pa.array(keys, pa.binary()), buckets], ["doc_id", "row", "key", "buckets"])

    return docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(run, f"doc_id {kind}, row long, key binary, buckets array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, settings: Settings) -> DataFrame:
    """key and packed shingles of the texts whose key is wanted. wanted: key and the doc_id of one such text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, packed, _ = sets_of(part["text"], settings.counted)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(packed, pa.binary())], ["key", "shingles"])

    texts = docs.select("doc_id", "text").join(wanted.select(F.col("doc_id").alias("one")), F.col("doc_id").eqNullSafe(F.col("one")), "left_semi")
    found = texts.select("text").mapInArrow(run, "key binary, shingles binary")
    return found.groupBy("key").agg(F.first("shingles").alias("shingles"))


def alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs a, b of keys whose shingles are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch["shingles"], batch["others"])):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = both >= similarity * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep))

    one = sets.select(F.col("key").alias("a"), "shingles")
    other = sets.select(F.col("key").alias("b"), F.col("shingles").alias("others"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "shingles", "others").mapInArrow(run, "a binary, b binary")


def compare_apart(similarity: float):
    """Compare the members of a bucket that are outside its main group with all its members."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["key", "component", "outside"]).to_pylist()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks()]
        sizes = np.array([len(x) for x in sets], np.int64)
        owner, all_ = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        pairs = []
        for own, x in zip(sets, rows):
            if x["outside"]:
                hit = own[np.minimum(np.searchsorted(own, all_), len(own) - 1)] == all_
                both = np.bincount(owner[hit], minlength=len(sets))
                close = np.flatnonzero(both >= similarity * (len(own) + sizes - both))
                pairs += [(x["key"], rows[j]["key"]) for j in close if rows[j]["component"] != x["component"]]
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return run


def still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold texts of several groups; `outside` marks those not in the bucket's largest."""
    grouped = members.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    apart = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("groups")).filter("groups > 1")
    return grouped.join(apart, "bucket").select("bucket", "key", "component", "size", (F.col("component") != F.col("main")).alias("outside")).transform(saved)


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all texts begin with each value of COUNT_BITS bits: a table of fixed size."""
    parts = 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << COUNT_BITS, np.int64)
        for part in slices(batches, "shingles", 8_000_000):
            seen += np.bincount((flat(part["shingles"])[0].view(np.uint64) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([x.tobytes() for x in np.split(seen, parts)], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"])
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    found = sets.select("shingles").mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(x.counts, np.int64) for x in sorted(found, key=lambda x: x.part)] or [np.zeros(1 << COUNT_BITS, np.int64)])


def rarest(texts: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """The rarest shingles of each text, with their places in its order from rare to common.

    Two similar texts share so many shingles that the first one they share stands early in both: within the
    rarest 1 - s of the longer text, and within the rarest (1 - s) / (1 + s) of the shorter one (`early`).
    """
    sent = texts.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "shingles"):
            data, offsets = flat(part["shingles"])
            found, cuts = data.view(np.uint64), offsets // 8
            sizes = np.diff(cuts)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            found = found[np.lexsort([found, sent.value[(found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], owner])]
            place = np.arange(len(found)) - cuts[owner]
            late, early = (sizes - np.ceil(share * sizes - 1e-6).astype(np.int64) for share in (similarity, 2 * similarity / (1 + similarity)))
            at = np.flatnonzero(place <= late[owner])
            own = owner[at]
            names = ["key", "component", "outside"]
            columns = [part[x].take(pa.array(own)) for x in names]
            made = [pa.array(x) for x in (found[at].view(np.int64), sizes[own], place[at], place[at] <= early[own])]
            yield pa.RecordBatch.from_arrays([*columns, *made], [*names, "shingle", "size", "place", "early"])

    return texts.select("key", "component", "outside", "shingles").mapInArrow(run, "key binary, component binary, outside boolean, shingle long, size long, place long, early boolean")


def pairs_by_rarest(texts: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs a, b of texts in different groups, at least one of them `outside`, among which are all similar ones.

    What two texts share comes at or after the first shingle they share, so its places limit how much that is.
    """
    rows = rarest(texts.join(sets, "key"), shingle_counts(sets), similarity).transform(saved)
    short = rows.filter("early").select(F.col("key").alias("a"), F.col("component").alias("group"), F.col("outside").alias("any"), "shingle", F.col("size").alias("n"), F.col("place").alias("at"))
    partners = F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    long = rows.select(F.col("key").alias("b"), "component", F.explode(partners).alias("any"), "shingle", "size", "place")
    shared = F.least(F.col("n") - F.col("at"), F.col("size") - F.col("place"))
    can_be = (F.col("n") <= F.col("size")) & (shared * (1 + similarity) >= similarity * (F.col("n") + F.col("size")) - 1e-6)
    return short.join(long, ["shingle", "any"]).filter((F.col("group") != F.col("component")) & can_be).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def links_between_groups(apart: DataFrame, sets: DataFrame, settings: Settings) -> DataFrame:
    """All similar pairs within a bucket whose texts are in different groups.

    Each such pair has a text outside the bucket's largest group, so no pair within that group is made. One
    task compares a bucket of up to `chunk` texts; the texts of larger ones are joined by their rarest shingles.
    """
    small = apart.filter(F.col("size") <= settings.chunk).select("bucket", "key", "component", "outside")
    links = small.join(sets, "key").groupBy("bucket").applyInArrow(compare_apart(settings.similarity), "a binary, b binary").distinct()
    large = apart.filter(F.col("size") > settings.chunk).groupBy("key", "component").agg(F.max("outside").alias("outside"))
    if large.isEmpty():
        return links
    return links.unionByName(alike(pairs_by_rarest(large, sets, settings.similarity), sets, settings.similarity))


def group(members: DataFrame, sets: DataFrame, settings: Settings) -> DataFrame:
    """key and component of the texts that share a bucket with a similar one. members: bucket, key, first and last."""

    def distinct_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    ends = distinct_pairs(members.select(F.col("key").alias("a"), F.explode(F.array("first", "last")).alias("b")))
    links = alike(ends, sets, settings.similarity).transform(saved)
    groups = components(links).withColumnRenamed("node", "key")
    apart = still_apart(members.select("bucket", "key"), groups)
    if apart.isEmpty():
        return groups
    more = links_between_groups(apart, sets, settings).transform(saved)
    return groups if more.isEmpty() else components(links.unionByName(more)).withColumnRenamed("node", "key")


def near_copies(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row for each document: its class, how many are in it, and whether this one stays.

    Documents that are linked directly or through others are one class, named by its smallest doc_id, and
    that one stays; of rows that share even the id, one. A text of fewer than five words is like equal ones
    only, and null and empty texts are equal. Only doc_id and text are read.
    """
    signed = sign(docs, settings).transform(saved)
    texts = signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    banded = texts.select("key", F.explode("buckets").alias("bucket"))
    ends = banded.groupBy("bucket").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter("first <> last")
    members = banded.join(ends, "bucket").transform(saved)
    wanted = texts.select("key", "doc_id").join(members.select("key").distinct(), "key")
    sets = shingle_sets(docs, wanted, settings).join(wanted.select("key"), "key", "left_semi").transform(saved)
    groups = group(members, sets, settings)
    rows = signed.select("doc_id", "row", "key").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key")).drop("key").transform(saved)
    return with_class(rows, F.col("component"))


def with_class(rows: DataFrame, component: Column) -> DataFrame:
    """Name each component by its smallest doc_id; nulls come last."""
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    classes = rows.groupBy(component.alias("component")).agg(F.min(order).alias("one"), F.count("*").alias("class_size"))
    kept = F.col("row") == F.col("one.row")
    return rows.join(classes, "component").select("doc_id", F.col("one.doc_id").alias("class_id"), "class_size", kept.alias("kept"))


def drop_near_copies(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One document of each class, with all its columns. Rows are told apart by doc_id and text; of equal ones, one stays."""
    one, digest, rows = (free_name(docs, name) for name in ("kept_id", "text_digest", "kept_rows"))
    text = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    named = docs.select(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", text.alias("digest")).alias("doc_id"), "text")
    found = near_copies(named, settings).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias(rows)).filter("kept")
    found = found.select(F.col("doc_id.doc_id").alias(one), F.col("doc_id.digest").alias(digest), rows).transform(saved)
    tagged = docs.withColumn(digest, text)

    def stay(found: DataFrame) -> DataFrame:
        return tagged.join(found, (tagged[digest] == found[digest]) & tagged["doc_id"].eqNullSafe(found[one]), "left_semi")

    kept = stay(found.filter(F.col(rows) == 1))
    repeated = found.filter(F.col(rows) > 1)
    if not repeated.isEmpty():
        kept = kept.unionByName(stay(repeated).dropDuplicates([digest, "doc_id"]))
    return kept.drop(digest)


def near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Find the near copies among all documents of the corpus."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
