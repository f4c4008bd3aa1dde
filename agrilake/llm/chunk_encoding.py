"""BPE encoding that reuses the chunks that documents share, and decoding.

A rolling hash over the last bytes decides where a text is cut, so a passage that many texts hold is cut
alike in each, wherever it stands. A chunk is encoded the first time a process meets it and then reused.
Cuts can split a word, and there the parts' ids are wrong. Each join is repaired by encoding again from
the last white space before it to the first one after it, over as many chunks as that takes: the
tokenizer never joins text across white space, so both sides agree with the whole text's ids from there.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from agrilake.llm.texts import Texts, add_columns, flat
from agrilake.llm.word_codes import default_path, shared_codes

WINDOW = 16
MEAN_CHUNK = 512
SPACES = b" \t\n\v\f\r"


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of chunks: every text's end, and where the hash of the last bytes of the text says so."""
    ends = np.arange(WINDOW, len(data) + 1)
    found = ends[Texts(data, offsets).hashes(ends - WINDOW, ends) % np.uint64(MEAN_CHUNK) == 0]
    owner = np.searchsorted(offsets, found, "left") - 1
    found = found[found - offsets[owner] >= WINDOW]
    found = found[(found == len(data)) | ((data[np.minimum(found, len(data) - 1)] & 0xC0) != 0x80)]
    return np.union1d(found, offsets[1:])


class ChunkStore:
    """Encoded chunks: the part before the first white space, ids of the whole words, the part after the last."""

    def __init__(self, definition: str, most_bytes: int = 32_000_000):
        self.words, self.most, self.held = shared_codes(definition), most_bytes, 0
        self.known: dict[bytes, tuple[bytes, bytes, bytes]] = {}

    def learn(self, chunks: list[bytes]) -> None:
        if self.held > self.most:
            self.known.clear()
            self.held = 0
        parts = []
        for chunk in chunks:
            body = chunk.lstrip(SPACES)
            first = next((i for i, x in enumerate(chunk) if x in SPACES), len(chunk)) if len(body) == len(chunk) else 0
            last = max(map(chunk.rfind, (SPACES[i : i + 1] for i in range(len(SPACES))))) + 1
            parts.append((chunk[:first], chunk[first:last], chunk[max(first, last) :]))
        ids = self.words.ids([x[1] for x in parts])
        self.known.update((chunk, (a, code, c)) for chunk, (a, _, c), code in zip(chunks, parts, ids))
        self.held += sum(map(len, chunks)) + sum(map(len, ids))

    def encode(self, texts: list[list[bytes]]) -> list[bytes]:
        """Packed ids of texts that are given as chunks."""
        new = {x for chunks in texts for x in chunks}.difference(self.known)
        if new:
            kept = {x: self.known[x] for chunks in texts for x in chunks if x in self.known}
            self.learn(list(new))
            self.known.update(kept)
        out, open_ = [], []
        for chunks in texts:
            found: list[bytes | int] = []
            joint = b""
            for chunk in chunks:
                head, ids, tail = self.known[chunk]
                joint += head
                if len(head) < len(chunk):  # there is white space, so what stood open ends here
                    if joint:
                        found.append(len(open_))
                        open_.append(joint)
                    found.append(ids)
                    joint = tail
            if joint:
                found.append(len(open_))
                open_.append(joint)
            out.append(found)
        repaired = self.words.ids(open_)
        return [b"".join(repaired[x] if isinstance(x, int) else x for x in found) for found in out]


@lru_cache(1)
def shared_chunks(definition: str) -> ChunkStore:
    """The store of this process, which later tasks find filled."""
    return ChunkStore(definition)


def encode(column: pa.Array, definition: str) -> list[np.ndarray]:
    """The ids of each text of a column, as the tokenizers library gives them for the whole text."""
    data, offsets = flat(column)
    points, whole = cut_points(data, offsets), data.tobytes()
    chunks = [whole[a:b] for a, b in zip([0, *points[:-1].tolist()], points.tolist())]
    bounds = np.searchsorted(points, offsets, "right").tolist()
    texts = [chunks[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return [np.frombuffer(x, "<u4") for x in shared_chunks(definition).encode(texts)]


@lru_cache(1)
def vocabulary(definition: str) -> tuple[list[bytes], list[bytes]]:
    """For each id its decimal digits and its token."""
    words = shared_codes(definition).tokenizer
    size = words.get_vocab_size(with_added_tokens=True)
    return [str(i).encode() for i in range(size)], [(words.id_to_token(i) or "").encode() for i in range(size)]


def decode(ids: np.ndarray, definition: str) -> bytes:
    """The text that ids stand for. This kind of tokenizer has no decoder: its tokens are joined by spaces."""
    return b" ".join(map(vocabulary(definition)[1].__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row for each document with its ids and the text decoded from them. Null counts as empty, without ids."""
    definition = read(tokenizer)

    def work(column: pa.Array) -> dict:
        ids = encode(column, definition)
        return {"ids": pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())), "decoded": pa.array([decode(x, definition).decode() for x in ids], pa.string())}

    return add_columns(docs, "ids array<int>, decoded string", work)


def read(tokenizer: str | None) -> str:
    with open(tokenizer or default_path(), encoding="utf-8") as file:
        return file.read()


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def encoding_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The number of ids of each document, and digests of the ids and of the decoded text, without keeping either."""
    definition = read(tokenizer)

    def work(column: pa.Array) -> dict:
        ids, digits = encode(column, definition), vocabulary(definition)[0].__getitem__
        return {"n_tokens": np.array(list(map(len, ids)), np.int64), "ids_sha256": [digest(b" ".join(map(digits, x.tolist()))) for x in ids], "decoded_sha256": [digest(decode(x, definition)) for x in ids]}

    return add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", work)


def bpe_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document of the corpus."""
    return encoding_digests(spark.read.parquet(f"{root}/documents.parquet"))
