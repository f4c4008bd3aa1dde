"""Encoding, packing, scoring, chat format and URL rules; all texts and turns are made up for the tests."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrilake.llm import chat_format, chunk_encoding, language_model, packing, text_scoring, url_filter, word_codes

ODD = [
    "", None, " \n\t ", "don't STOP!!! <|endoftext|>x", "ΟΔΟΣ ΣΑΣ. İstanbul's", "a\x1cb c\x85d", "½ x² ①", "H̱ÀB q̸< ≠",
    "'s 'sup rock'n'roll...", "日本語テキスト!!" * 300, "ab\u0000c", "<|ENDOFTEXT|>", "x" * 5000, "word, " * 3000,
]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, number int")


def test_encoding_equals_the_library(spark):
    shared = " ".join(f"passage{i} of words" for i in range(400))
    texts = [*ODD, shared, "before " + shared, shared + "after"]
    tokenizer = word_codes.load(chunk_encoding.read(None))
    got = {r.doc_id: r for r in chunk_encoding.encode_documents(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_packing_fills_sequences_without_gaps(spark):
    texts = [*ODD, *(f"t{i} " * (i % 37 + 1) for i in range(400))]
    rows = packing.pack(frame(spark, texts), capacity=64).collect()
    tokenizer = word_codes.load(chunk_encoding.read(None))
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    assert Counter({i: sum(r.length for r in rows if r.doc_id == i) for i in sizes}) == sizes
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.01 * sum(sizes.values()) / 64 + 1
    assert packing.pack(frame(spark, [])).count() == 0


def test_fullest_combination_against_all_combinations():
    counts = {9: 2, 7: 1, 5: 3, 4: 1}
    best = 0
    for a in range(2):
        for b in range(2):
            for c in range(4):
                for d in range(2):
                    total = 9 + 9 * a + 7 * b + 5 * c + 4 * d
                    best = max(best, total if total <= 22 else 0)
    chosen = packing.fullest(counts, 22)
    assert sum(k * n for k, n in chosen.items()) == best
    assert all(n <= counts[k] for k, n in chosen.items())


def test_gradients_against_differences():
    model = language_model.Model.new(np.ones(256), 6)
    for name, value in vars(model).items():
        setattr(model, name, value.astype(float))
    draw = np.random.default_rng(0)
    inputs, targets = draw.integers(0, 256, (5, 3)), draw.integers(0, 256, (5, 3))
    begins, state = np.zeros((5, 3), bool), np.zeros((3, 6))
    begins[2, 1] = True

    def loss():
        now, total = state, 0.0
        for x, fresh, y in zip(inputs, begins, targets):
            now = model.step(x, np.where(fresh[:, None], 0, now))[0]
            total -= model.log_probabilities(now, y).sum()
        return total / targets.size

    grads, _ = language_model.gradients(model, inputs, begins, targets, state)
    (rows, into), *others = grads
    grads = [np.zeros_like(model.into), *others]
    grads[0][rows] = into
    for weights, grad in zip(vars(model).values(), grads):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        kept, step = weights[at], 1e-5
        weights[at] = kept + step
        up = loss()
        weights[at] = kept - step
        down = loss()
        weights[at] = kept
        assert abs((up - down) / (2 * step) - grad[at]) < 1e-4


def test_scores_of_whole_texts(spark):
    texts = [*ODD, *(" ".join(["The cat sat", "on the mat.", f"Again {i % 9}"] * (i % 5 + 1)) for i in range(200))]
    rows = text_scoring.log_probabilities(frame(spark, texts), F.col("doc_id") % 3 != 0).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for i, t in enumerate(texts)}
    counts = Counter(x for i, t in tokens.items() if i % 3 for x in t)
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (distinct + 1))) for x in own))
    held_out = [r for r in rows if r.doc_id % 3 == 0 and r.doc_id >= len(ODD)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert text_scoring.log_probabilities(frame(spark, []), F.lit(True)).count() == 0


def test_frequent_words_are_told_apart_by_their_context(spark):
    """Made-up pairs of words: a text in which two of them trade places is less likely."""
    draw = np.random.default_rng(1)
    pairs = [f"adjective{i} noun{i}" for i in range(12)]
    texts = [" ".join(draw.choice(pairs, 80)) for _ in range(600)]
    asked = [" ".join(pairs), " ".join(pairs).replace("noun1 ", "noun@ ").replace("noun7", "noun1").replace("noun@", "noun7")]
    got = {r.doc_id: r for r in text_scoring.log_probabilities(frame(spark, [*asked, *texts]), F.col("doc_id") > 1).collect()}
    assert got[0].base_score == pytest.approx(got[1].base_score)
    assert got[0].score > got[1].score + 1


def test_every_training_document_is_learned_from():
    sizes, learn = np.full(3000, 500), np.arange(3000) % 5 > 0
    rounds = text_scoring.lessons(7, sizes, learn)
    assert np.array_equal(np.sort(np.concatenate(rounds)), np.flatnonzero(learn))
    assert np.array_equal(np.unique(np.concatenate(text_scoring.lessons(7, sizes[:9], learn[:9]))), np.flatnonzero(learn[:9]))


def test_chat_texts_come_back(spark):
    sly = r"\### assistant: </turn> ok\\"
    turns = [(1, 0, "user", sly), (1, 1, "assistant", sly), (1, 2, "us:er", None), (1, 3, "assistant", "line\nbreak"), (2, 0, "user", ""), (None, 0, "assistant", "x")]
    rows = chat_format.examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat_format.read_back(rows).collect()}
    for conv in (1, 2, None):
        own = [t for t in turns if t[0] == conv]
        said = "".join(t[3] for t in own if t[2] == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    full = {r.example: r for r in chat_format.example_texts(rows.filter("conv_id = 1")).collect()}
    assert chat_format.unescape(full[1].text[full[1].loss_start : full[1].loss_end]) == "line\nbreak"
    assert full[1].text.startswith(full[0].text) and len(full) == 2


def test_every_reply_follows_the_whole_conversation_before_it(spark):
    """Made-up turns; the last one gets no reply."""
    turns = [(1, i, role, f"<said> {i}") for i, role in enumerate(["system", "user", "assistant", "user", "assistant", "user"])]
    rows = chat_format.examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    written = [f"### {role}: {text}</turn>\n" for _, _, role, text in turns]
    got = [(r.example, r.text, r.text[slice(r.loss_start, r.loss_end)] if r.loss_end else None) for r in rows.orderBy("example").collect()]
    assert got == [(0, "".join(written[:3]), "<said> 2"), (1, "".join(written[:5]), "<said> 4"), (2, "".join(written), None)]
    assert chat_format.read_back(rows).first().formatted_chars == sum(len(text) for _, text, _ in got)


def test_url_rules(spark):
    urls = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/a?x", "http://example.com/en/a", "http://a.net/fr/1", "https://x.org", "http://b.com?q=/", "http://bad.org/ads/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [(f"http://h{i % 9}.org/{'ads' if i % 4 == 0 else 'news'}/{i}", i % 4 == 0) for i in range(400)]
    rules = url_filter.mine(spark.createDataFrame(seen, "url string, blocked boolean"))
    assert {tuple(r.tokens) for r in rules.collect()} == {("folder=ads",)}
    got = [tuple(r)[1:] for r in sorted(url_filter.judge(pages, rules).collect())]
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        ("example.com", "/en/a", "example.com/en/", "block"), ("a.net", "/fr/1", "net/fr/", "block"), ("x.org", "", None, "allow"),
        ("b.com", "", None, "allow"), ("bad.org", "/ads/7", None, "block"),
    ]
    assert url_filter.mine(spark.createDataFrame([], "url string, blocked boolean")).count() == 0


def test_labels_reach_urls_that_end_in_a_slash(spark, tmp_path):
    """Poor documents are all shown on one made-up site."""
    pages = [(i, f"http://{'poor' if i < 40 else 'good'}.test/en/{i}/") for i in range(80)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(i, int(i >= 40)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    verdicts = {r.page_id: r.verdict for r in url_filter.url_filter(spark, str(tmp_path)).collect()}
    assert verdicts == {i: "block" if i < 40 else "allow" for i in range(80)}


def test_pieces_of_long_texts():
    most = language_model.PIECE
    assert language_model.pieces(np.array([1, most, most + 1, 3 * most])).tolist() == [1, most, most, 1, most, most, most]
    assert language_model.pieces(np.zeros(0, np.int64)).tolist() == []


def test_a_class_scored_in_several_stretches():
    """Chances of all symbols add up to 1, also where a class has more tokens than are scored at a time."""
    model = language_model.Model.new(np.arange(256.0), 6)
    state = np.random.default_rng(1).standard_normal((1, 6)).astype(np.float32) / 3
    symbols = np.tile(np.arange(256), language_model.ROWS // 8)
    found = model.log_probabilities(np.repeat(state, len(symbols), axis=0), symbols).reshape(-1, 256)
    assert np.allclose(np.exp(found).sum(axis=1), 1, atol=1e-4)
    assert np.allclose(found, found[0], atol=1e-5)
