"""Token ids of words by the tokenizers library, kept between texts.

The tokenizers that this serves drop white space and never join text across it, nor across the border
between a letter or digit and a mark, so the ids of a text are those of its parts, one after the other.
Each distinct part is encoded by the library once and found again by a 64-bit hash.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from agrilake.llm.texts import LOWER, Texts, byte_table

#: The apostrophe isn't among the marks: it can begin a suffix. Longer characters are neither, as some are letters.
MARKS = byte_table(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')
LETTERS = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
RUNS_TOGETHER = 100


def default_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCodes:
    """Hashes of known parts in order, and where the ids of each lie. Emptied when it has `most` parts."""

    def __init__(self, definition: str, most: int = 3_000_000):
        self.tokenizer, self.most = load(definition), most
        tokens = (self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size()))
        self.ends_run = np.array([x.endswith("</w>") for x in tokens])
        self.clear()

    def clear(self) -> None:
        self.keys, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, "<u4")

    def encode(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([x.decode() for x in texts], add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode_runs(self, runs: list[bytes]) -> list[bytes]:
        """Runs of letters or of marks, many to a text, which is cut again after each token that ends a run."""
        lines = [b" ".join(runs[i : i + RUNS_TOGETHER]) for i in range(0, len(runs), RUNS_TOGETHER)]
        ids = b"".join(self.encode(lines))
        cuts = ((np.flatnonzero(self.ends_run[np.frombuffer(ids, "<u4")]) + 1) * 4).tolist()
        if len(cuts) != len(runs):  # the library knows some letter otherwise than Python does
            return self.encode(runs)
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """Ids of new parts. Those of letters only, or of marks only, are one run each."""
        simple = [x.isalpha() or x.decode().isalpha() or MARKS[list(x)].all() for x in parts]
        found = {}
        for wanted, encode in ((True, self.encode_runs), (False, self.encode)):
            some = [x for x, y in zip(parts, simple) if y == wanted]
            found |= zip(some, encode(some))
        return [found[x] for x in parts]

    def learn(self, keys: np.ndarray, parts: list[bytes]) -> None:
        """Add parts under their hashes, which are in order and new."""
        codes = [code for i in range(0, len(parts), 10_000) for code in self.encode_parts(parts[i : i + 10_000])]
        sizes = np.array(list(map(len, codes)), np.int64) // 4
        at = np.searchsorted(self.keys, keys)
        self.keys, self.sizes = np.insert(self.keys, at, keys), np.insert(self.sizes, at, sizes)
        self.begins = np.insert(self.begins, at, np.cumsum(sizes) - sizes + len(self.flat))
        self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(codes), "<u4")])

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin."""
        texts = parts_of(data, offsets)
        found, first, places = np.unique(texts.words(), return_index=True, return_inverse=True)
        if len(self.keys) > self.most:
            self.clear()
        at = np.searchsorted(self.keys, found)
        new = np.append(self.keys, 0)[at] != found if len(self.keys) else np.ones(len(found), bool)
        if new.any():
            whole = texts.data.tobytes()
            self.learn(found[new], [whole[a:b] for a, b in zip(texts.starts[first[new]].tolist(), texts.ends[first[new]].tolist())])
        at = np.searchsorted(self.keys, found)
        sizes = self.sizes[at][places]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.arange(sums[-1]) + np.repeat(self.begins[at][places] - sums[:-1], sizes)]
        return ids, sums[np.searchsorted(texts.owner, np.arange(texts.n + 1))]

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of each text."""
        offsets = np.concatenate([[0], np.cumsum(list(map(len, texts)), dtype=np.int64)])
        ids, begins = self.encode_texts(np.frombuffer(b"".join(texts), np.uint8), offsets)
        packed, cuts = ids.tobytes(), (begins * 4).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


def parts_of(data: np.ndarray, offsets: np.ndarray) -> Texts:
    """Words, cut between letters and marks, with ASCII letters in lower case as the tokenizer makes them.

    Where that could change what the tokenizer sees, words stay whole and as written: special tokens hold
    marks, and letters join with combining marks before their case changes.
    """
    if ((data == 0xCC) | (data == 0xCD)).any() or b"<|" in data.tobytes():
        return Texts(data, offsets)
    marks, letters = MARKS[data], LETTERS[data]
    cuts = np.flatnonzero((marks[1:] & letters[:-1]) | (letters[1:] & marks[:-1])) + 1
    return Texts(LOWER[data], offsets, cuts=cuts)


@lru_cache(1)
def shared_codes(definition: str) -> WordCodes:
    """The store of this process, which later tasks find filled."""
    return WordCodes(definition)
