"""Score whole texts with the language model, from counts of every training word of the corpus.

Documents are turned into blocks of a few million words: the distinct words of a block, and for each
document the places of its words among them. Only distinct words travel. They are split by hash range,
counts are added up within a range over all blocks, and each block gets its words' counts back. Words and
counts travel as packed arrays, so Spark moves a few rows for each block.

The network learns from every training document. In each round all blocks start from the same weights, each fits them
to its next share of documents, and the changes are averaged. The last round ends the pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.llm import language_model as lm
from agrilake.llm.texts import LOWER, Texts, flat, slices
from agrilake.llm.toxicity import fold
from agrilake.storage import saved

BLOCK_BYTES = 12_000_000
RANGE_BYTES = 64_000_000
END_HASH = np.uint64(1)
#: Words that occur so often get a symbol of their own, up to the widest softmax.
OFTEN = 20
MOST_HEADS = lm.WIDTHS[-1] ** 2 - lm.BUCKETS
#: Learning rate of each round, and the tokens that a block learns from in a round at least, if it has so many.
RATES = (0.05, 0.03, 0.01)
LESSON_TOKENS = 50_000

BLOCKS = "block long, part int, ids binary, sizes binary, learn binary, tokens binary, words binary, counts binary, endings binary"
COUNTED = "block long, part int, counts binary, endings binary, frequent binary, total long, distinct long, shares array<double>, heads array<struct<word:long,n:long,ending:int>>"


def lessons(block: int, sizes: np.ndarray, learn: np.ndarray) -> list[np.ndarray]:
    """Training documents of each round: every one takes part in a round, and those of a small block in several."""
    drawn, out = np.random.default_rng(block).permutation(np.flatnonzero(learn)), []
    for share in np.array_split(drawn, len(RATES)):
        n = max(1, len(share), int(np.searchsorted(np.cumsum(sizes[drawn]), LESSON_TOKENS, "right")))
        out.append(drawn[:n])
        drawn = np.roll(drawn, -len(share))
    return out


def block_rows(block: int, parts: int, ids: list, sizes: list, learn: list, words: list, endings: list) -> pa.Table:
    """One row for the documents of a block (part -1), and one for the distinct words of each hash range."""
    found, first, tokens = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    all_sizes, all_learn = np.concatenate(sizes), np.concatenate(learn)
    counts = np.bincount(tokens[np.repeat(all_learn, all_sizes)], minlength=len(found)).astype("<u4")
    ends = np.concatenate(endings)[first]
    packed = zstandard.compress(tokens.astype("<u4").tobytes(), 1)
    rows = [(block, -1, pickled(ids), all_sizes.astype("<i8").tobytes(), all_learn.tobytes(), packed, None, None, None)]
    cuts = np.searchsorted(found, np.array([i * (1 << 64) // parts for i in range(parts)], np.uint64)).tolist() + [len(found)]
    rows += [(block, i, *[None] * 4, found[a:b].tobytes(), counts[a:b].tobytes(), ends[a:b].tobytes()) for i, (a, b) in enumerate(pairwise(cuts))]
    names = [x.split()[0] for x in BLOCKS.split(", ")]
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 7]
    return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)


def pickled(ids: list[pa.Array]) -> bytes:
    """Ids of any type, with nulls, as an Arrow stream."""
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([pa.concat_arrays(ids)], ["doc_id"])
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def make_blocks(docs: DataFrame, parts: int) -> DataFrame:
    """docs: doc_id, text and learn. Each text's words, in lower case for A-Z, and then its end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, made, task = [[] for _ in range(5)], 0, 0, TaskContext.get().partitionId()
        for part in slices(batches):
            data, offsets = flat(part["text"])
            texts = Texts(LOWER[data], offsets)
            ends = np.cumsum(texts.per_text(texts.owner))
            for store, value in zip(held, (part["doc_id"], np.diff(ends, prepend=0) + 1, part["learn"].to_numpy(zero_copy_only=False), np.insert(texts.words(), ends, END_HASH), np.insert(texts.data[texts.ends - 1] % lm.ENDINGS, ends, 0))):
                store.append(value)
            size += len(data)
            if size >= BLOCK_BYTES:
                yield from block_rows(task << 32 | made, parts, *held).to_batches(1)
                held, size, made = [[] for _ in range(5)], 0, made + 1
        if held[0]:
            yield from block_rows(task << 32 | made, parts, *held).to_batches(1)

    return docs.select("doc_id", "text", "learn").mapInArrow(run, BLOCKS)


def add_up(table: pa.Table) -> pa.Table:
    """Add the counts of one hash range over all blocks; give each block its words' counts, and one row of totals."""
    blocks, parts = table["block"].to_pylist(), table["part"].to_pylist()
    words = [np.frombuffer(x, "<u8") for x in table["words"].to_pylist()]
    own = np.concatenate([np.frombuffer(x, "<u4") for x in table["counts"].to_pylist()])
    found, first, places = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
    counts = np.bincount(places, own, len(found)).astype("<i8")
    endings = np.frombuffer(b"".join(table["endings"].to_pylist()), np.uint8)[first]
    known = counts > 0
    shares = np.bincount(lm.bucket(counts[known], endings[known]), counts[known] + 0.5, lm.BUCKETS)
    top = np.flatnonzero(counts >= OFTEN)
    top = top[np.lexsort([found[top], -counts[top]])[:MOST_HEADS]]
    heads = [{"word": int(found[i].astype(np.int64)), "n": int(counts[i]), "ending": int(endings[i])} for i in top if found[i] != END_HASH]
    frequent = np.zeros(len(found), bool)
    frequent[top] = True
    rows = []
    for block, part, ending, at in zip(blocks, parts, table["endings"].to_pylist(), np.split(places, np.cumsum([len(x) for x in words])[:-1])):
        own_top = np.flatnonzero(frequent[at])
        pairs = np.stack([own_top.astype("<u8"), found[at[own_top]]], axis=1)
        rows.append((block, part, counts[at].tobytes(), ending, pairs.tobytes(), None, None, None, None))
    rows.append((None, parts[0], None, None, None, int(counts.sum()), int(known.sum()), shares.tolist(), heads))
    head_type = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64()), ("ending", pa.int32())]))
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.float64()), head_type]
    return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["block", "part", "counts", "endings", "frequent", "total", "distinct", "shares", "heads"])


@dataclass
class Vocabulary:
    """Words with a symbol of their own, sorted; each symbol's sum of counts; totals. Each word of a bucket adds half a count."""

    heads: np.ndarray
    symbols: np.ndarray
    shares: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counted: DataFrame) -> Vocabulary:
        """Totals are added up by Spark; what comes here has a fixed size."""
        totals = counted.filter("block is null")
        n, distinct = totals.agg(F.sum("total"), F.sum("distinct")).first()
        shares = np.zeros(lm.BUCKETS)
        for at, share in totals.select(F.posexplode("shares")).groupBy("pos").agg(F.sum("col")).collect():
            shares[at] = share
        rows = totals.select(F.inline("heads")).orderBy(F.desc("n"), "word").limit(MOST_HEADS - 1).toPandas()
        width = next((x for x in lm.WIDTHS if x * x - lm.BUCKETS > len(rows)), lm.WIDTHS[-1])
        np.subtract.at(shares, lm.bucket(rows["n"].to_numpy(), rows["ending"].to_numpy()), rows["n"].to_numpy() + 0.5)
        words = np.concatenate([[1], rows["word"].to_numpy()]).astype(np.int64).view(np.uint64)
        order = np.argsort(words)
        symbols = np.zeros(width * width)
        symbols[1 : len(words)], symbols[-lm.BUCKETS :] = rows["n"], np.maximum(shares, 0)
        return cls(words[order], order, symbols, n or 0, distinct or 0)

    def symbols_of(self, own: np.ndarray, counts: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Each word's own symbol, else that of its bucket."""
        return np.where(own >= 0, own, len(self.shares) - lm.BUCKETS + lm.bucket(counts, endings))

    def own_symbols(self, words: np.ndarray) -> np.ndarray:
        """The symbols of words that have one to themselves, else -1."""
        at = np.minimum(np.searchsorted(self.heads, words), len(self.heads) - 1)
        return np.where(self.heads[at] == words, self.symbols[at], -1)

    def within(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log of each word's share of its symbol. Words that were never seen share one place, as in the base score."""
        shared = (symbols >= len(self.shares) - lm.BUCKETS) & (counts > 0)
        return np.where(shared, np.log((counts + 0.5) / np.maximum(self.shares[symbols], counts + 0.5)), 0)


@dataclass
class Words:
    """The distinct words of a block: counts in the corpus, endings, and symbols of their own or -1."""

    counts: np.ndarray
    endings: np.ndarray
    own: np.ndarray

    @classmethod
    def of(cls, counted: pa.Table, vocabulary: Vocabulary) -> Words:
        counted = counted.sort_by("part")
        parts = [np.frombuffer(x, "<i8") for x in counted["counts"].to_pylist()]
        endings = np.frombuffer(b"".join(counted["endings"].to_pylist()), np.uint8).astype(np.int64)
        own, begin = np.full(len(endings), -1), 0
        for part, pairs in zip(parts, counted["frequent"].to_pylist()):
            at, words = np.frombuffer(pairs, "<u8").reshape(-1, 2).T
            own[at.astype(np.int64) + begin] = vocabulary.own_symbols(words)
            begin += len(part)
        return cls(np.concatenate(parts), endings, own)

    def lesson(self, sizes: np.ndarray, tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
        """The symbol of each token as if its own text hadn't been counted, which is how new texts look."""
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, places, times = np.unique(owner * len(self.counts) + tokens, return_inverse=True, return_counts=True)
        return vocabulary.symbols_of(self.own[tokens], self.counts[tokens] - times[places], self.endings[tokens])


def log_probabilities(docs: DataFrame, learn: Column) -> DataFrame:
    """One row for each document with the log10 probabilities of its whole text, by the model and by counts alone.

    `learn` says which documents are counted and trained on; null means no. A null text is empty and holds
    only its end. Repeated rows are scored and counted as often as they come. Only doc_id and text are read.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // RANGE_BYTES
    blocks = make_blocks(docs, parts).transform(saved)
    counted = blocks.filter("part >= 0").select("block", "part", "words", "counts", "endings").groupBy("part").applyInArrow(add_up, COUNTED).transform(saved)
    vocabulary = Vocabulary.of(counted)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts, words = blocks.filter("part < 0").select("block", "ids", "sizes", "learn", "tokens"), counted.filter("block is not null").select("block", "part", "counts", "endings", "frequent")
    context = docs.sparkSession.sparkContext
    known = context.broadcast(vocabulary)
    ready = texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(lambda rows, counted: prepare(rows.to_pylist()[0], counted, known.value), READY).transform(saved)
    model = context.broadcast(fit(ready, vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from score_block(row, known.value.total, model.value).to_batches()

    schema = f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return ready.select("ids", "sizes", "known", "base", "within", "symbols").mapInArrow(run, schema)


READY = "ids binary, sizes binary, known binary, base binary, within binary, symbols binary, lesson_sizes array<binary>, lesson_symbols array<binary>"


def prepare(row: dict, counted: pa.Table, vocabulary: Vocabulary) -> pa.Table:
    """What the counts say of each document of a block, the symbols of all its tokens, and those to learn from."""
    words, sizes = Words.of(counted, vocabulary), np.frombuffer(row["sizes"], "<i8")
    tokens = np.frombuffer(zstandard.decompress(row["tokens"]), "<u4").astype(np.int64)
    symbols, begins = vocabulary.symbols_of(words.own, words.counts, words.endings), np.cumsum(sizes) - sizes
    base = np.log10((words.counts + 0.5) / (vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    sums = [np.add.reduceat(x[tokens], begins).tobytes() for x in ((words.counts > 0).astype(np.int64), base, vocabulary.within(symbols, words.counts))]
    drawn = lessons(int(sizes.sum()), sizes, np.frombuffer(row["learn"], bool))
    own = [np.concatenate([np.zeros(0, np.int64), *(tokens[begins[i] : begins[i] + sizes[i]] for i in now.tolist())]) for now in drawn]
    learned = [zstandard.compress(words.lesson(sizes[now], x, vocabulary).astype("<i2").tobytes(), 1) for now, x in zip(drawn, own)]
    packed_symbols = zstandard.compress(symbols[tokens].astype("<i2").tobytes(), 1)
    values = [row["ids"], row["sizes"], *sums, packed_symbols, [sizes[now].tobytes() for now in drawn], learned]
    return pa.table([pa.array([x], pa.list_(pa.binary()) if isinstance(x, list) else pa.binary()) for x in values], [x.split()[0] for x in READY.split(", ")])


def packed(arrays: list[np.ndarray]) -> bytes:
    return np.concatenate([x.ravel() for x in arrays]).astype("<f4").tobytes()


def fit(ready: DataFrame, vocabulary: Vocabulary) -> lm.Model:
    """Fit the network in rounds: all blocks improve the same weights, and each weight takes the average of its changes.

    A change counts by the tokens that it was fitted on. Sums have the size of the network, whatever the corpus is.
    """
    context = ready.sparkSession.sparkContext
    model = lm.Model.new(vocabulary.shares)
    for step, rate in enumerate(RATES):
        start = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], start=start, rate=rate) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist() if row["sizes"]):
                symbols = np.frombuffer(zstandard.decompress(row["symbols"]), "<i2").astype(np.int64)
                better, weights = lm.improve(start.value, symbols, np.frombuffer(row["sizes"], "<i8"), rate), lm.uses(start.value, symbols)
                changes = [(new - old) * w for new, old, w in zip(vars(better).values(), vars(start.value).values(), weights)]
                yield pa.RecordBatch.from_arrays([pa.array([packed([*changes, *weights])])], ["sums"])

        sums = ready.select(F.col("lesson_sizes")[step].alias("sizes"), F.col("lesson_symbols")[step].alias("symbols")).mapInArrow(learn, "sums binary").mapInArrow(add_changes, "sums binary")
        for parts in (16, 1):
            sums = sums.repartition(parts).mapInArrow(add_changes, "sums binary")
        if total := sums.first():
            model = changed(model, np.frombuffer(total["sums"], "<f4"))
    return model


def add_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the sum of all that this task is given."""
    total = None
    for batch in batches:
        for row in batch["sums"]:
            sums = np.frombuffer(row.as_buffer(), "<f4")
            total = sums.astype(float) if total is None else total + sums
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.astype("<f4").tobytes()])], ["sums"])


def changed(model: lm.Model, sums: np.ndarray) -> lm.Model:
    """The weights with their average changes: sums holds the weighted changes, then the weights of `uses`."""
    old = list(vars(model).values())
    shapes = [x.shape for x in (*old, *lm.uses(model, np.zeros(0, np.int64)))]
    cuts = np.cumsum([np.prod(x, dtype=int) for x in shapes])
    parts = [x.reshape(shape) for x, shape in zip(np.split(sums, cuts[:-1]), shapes)]
    return lm.Model(*((x + change / np.maximum(w, 1)).astype(np.float32) for x, change, w in zip(old, parts[: len(old)], parts[len(old) :])))


def score_block(row: dict, total: int, model: lm.Model) -> pa.Table:
    sizes, (base, within) = np.frombuffer(row["sizes"], "<i8"), (np.frombuffer(row[x], "<f8") for x in ("base", "within"))
    symbols = np.frombuffer(zstandard.decompress(row["symbols"]), "<i2").astype(np.int64)
    found = np.add.reduceat(lm.score(model, symbols, sizes).astype(float), np.cumsum(sizes) - sizes)
    with pa.ipc.open_stream(row["ids"]) as ids:
        doc_id = ids.read_all()["doc_id"].combine_chunks()
    values = {"n_tokens": sizes, "n_known": np.frombuffer(row["known"], "<i8"), "train_tokens": np.full(len(sizes), total), "base_score": base, "score": (found + within) / np.log(10)}
    return pa.table({"doc_id": doc_id, **values})


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of the corpus; fold 1 of 5 is held out of counts and training."""
    found = log_probabilities(spark.read.parquet(f"{root}/documents.parquet"), fold(5) != 1)
    return found.select("doc_id", F.coalesce(fold(5) == 1, F.lit(False)).alias("held_out"), *found.columns[1:])
