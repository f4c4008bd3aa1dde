"""Operators on documents against plain Python versions, on small rows made up for the tests."""

import base64
import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from agrilake.llm import exact_dedup, near_dedup, quality_classifier, quality_rules, toxicity
from agrilake.llm.components import components

WORDS = [f"w{chr(97 + i % 26)}{i}é" if i % 7 == 0 else f"w{chr(97 + i % 26)}{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


ODD = ["", None, " \n\t ", "one", "a b c\na b c\n a b c", "x#y | <z> k\x85", "日本 語 " * 40, "same words here again " * 60, prose(1, 30_000)]
SCHEMA = "doc_id long, text string, keep_id string, row int"


def frame(spark, texts, first=0):
    """Extra columns bear names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts, first)], SCHEMA)


def word_counts(text):
    words, seen, lines = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0
    windows = list(zip(words, words[1:], words[2:]))
    times, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            covered |= {i, i + 1, i + 2}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered)


def test_quality_counts_and_verdicts(spark):
    good = "\n".join(prose(9, 12).capitalize() + "." for _ in range(1)) + prose(5, 300)
    got = {r.doc_id: r for r in quality_rules.judge_documents(frame(spark, [*ODD, good])).collect()}
    for i, text in enumerate([*ODD, good]):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == word_counts(text or "")
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    assert got[len(ODD)].kept and not any(got[i].kept for i in (0, 1, 2, 3, 7))
    kept = quality_rules.keep_good(frame(spark, [*ODD, good]))
    assert kept.columns == ["doc_id", "text", "keep_id", "row"]
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


@pytest.mark.parametrize("alphabet", ["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщы", "αβγδεζηθικλμνξοπρστυφχψωάέ", "कखगघचछजझटठडढणतथदधनपफबभमयरल"])
def test_clean_texts_of_any_alphabet_are_kept(alphabet):
    """Made-up words with common and rare letters, of which some are used far more than others."""
    draw = np.random.default_rng(4)
    letters = (26 * draw.random((5000, 9)) ** 2.5).astype(int)
    words = ["".join(alphabet[i] for i in x[: 2 + at % 8]) for at, x in enumerate(letters)]
    text = " ".join(words[i] for i in (5000 * draw.random(500) ** 5).astype(int))
    assert quality_rules.judge(pa.array([text]))["kept"].all()


def test_a_stretch_of_noise_is_found_in_texts_of_any_length():
    """The noise is random bytes in base64, made up for the test."""
    noise = base64.b64encode(np.random.default_rng(3).bytes(27_000)).decode()
    long, short = prose(1, 30_000), prose(2, 300)
    texts = [long, long[:80_000] + noise + long[80_000:], short, short + " " + noise[:1900]]
    assert quality_rules.judge(pa.array(texts))["kept"].tolist() == [True, False, True, False]


def test_exact_copies(spark):
    texts = ["a", "b", "a", None, "", "c", "a ", "b", "a"] + ["hot"] * 300
    rows = exact_dedup.decide(frame(spark, texts)).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    assert len(rows) == len(texts)
    for r in rows:
        own = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    twice = frame(spark, texts).unionByName(frame(spark, texts))
    left = exact_dedup.drop_copies(twice)
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))
    assert left.columns == twice.columns
    assert exact_dedup.decide(frame(spark, [])).count() == 0


def test_exact_copies_with_null_and_large_ids(spark):
    large = 2**60 + 1
    rows = [(None, "no id"), (None, "no id"), (large, "large"), (large + 1, "large"), (None, "both"), (large + 2, "both"), (None, "once")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {"no id": None, "large": large + 1, "both": large + 2, "once": None}
    assert {(r.text, r.doc_id) for r in exact_dedup.drop_copies(docs).collect()} == set(expected.items())
    assert exact_dedup.drop_copies(docs).count() == len(expected)
    names = {hashlib.sha256(t.encode()).hexdigest(): t for t in expected}
    found = exact_dedup.decide(docs).collect()
    assert all(r.keep_id == expected[names[r.text_sha256]] for r in found) and sum(r.kept for r in found) == len(expected)


def test_perfect_hash_places_each_key_once():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 5000).astype(np.uint64))
    levels = exact_dedup.build_hash(keys)
    assert sorted(exact_dedup.slots(keys, levels)) == list(range(len(keys)))


def test_history_from_before(spark):
    old = exact_dedup.grouped(exact_dedup.digest_rows(frame(spark, ["a", "a", "b"], 10)))
    new = exact_dedup.digest_rows(frame(spark, ["a", "new", "new"]))
    got = {r.doc_id: (r.keep_id, r.copies) for r in exact_dedup.find_copies(new, old).collect()}
    assert got == {0: (11, 2), 1: (2, 2), 2: (2, 2)}


def jaccard_classes(texts):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append(set(zip(*(w[i:] for i in range(5)))) or {tuple(w)})
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_near_copies(spark):
    texts = [prose(i, 120) for i in range(20)]
    for i in range(40):  # one word changed, another one in each copy
        words = texts[i % 3].split()
        words[5 + 2 * i] = f"changed{i}"
        texts.append(" ".join(words))
    texts += ["one two", "one two", "two one", "", None]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in near_dedup.near_copies(docs).collect()}
    expected = jaccard_classes(texts)
    assert [rows[i].class_id for i in range(len(texts))] == expected
    assert {i for i, r in rows.items() if r.kept} == set(expected)
    left = near_dedup.drop_near_copies(docs.unionByName(docs))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected))
    assert near_dedup.near_copies(frame(spark, [])).count() == 0


def test_near_copies_with_shared_and_null_ids(spark):
    one, two = prose(21, 300), prose(22, 300)
    rows = [(None, one), (None, one + " end"), (7, two), (7, two + " end"), (7, two + " end"), (None, prose(23, 300))]
    left = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text[:20] for r in left) == sorted({t[:20] for _, t in rows})


def test_groups_apart_in_a_bucket_are_compared_in_full(spark):
    """Of a chain of texts, only neighbours are alike, and the bucket's first and last member are far apart."""
    sets = {bytes([i]) * 16: np.arange(10 * i, 10 * i + 100, dtype=np.uint64) for i in range(1, 9)}
    table = spark.createDataFrame([(k, v.tobytes()) for k, v in sets.items()], "key binary, shingles binary")
    members = spark.createDataFrame([(1, k, min(sets), max(sets)) for k in sets], "bucket long, key binary, first binary, last binary")
    groups = near_dedup.group(members, table, near_dedup.Settings(similarity=0.8, chunk=3)).collect()
    assert len(groups) == len(sets) and len({bytes(r.component) for r in groups}) == 1


def test_a_large_bucket_of_one_template_is_split(spark, monkeypatch):
    """Pages share 75 % of their shingles with all others, and some are near copies of another page."""
    draw = np.random.default_rng(6)
    new = lambda n: draw.integers(0, 1 << 64, n, np.uint64)
    template, sets = new(300), []
    for i in range(300):
        own = new(100 + i % 7)
        sets.append(np.concatenate([template, own]))
        if i % 10 == 0:
            sets.append(np.concatenate([template, own[: 60 + i // 10], new(i // 5)]))
    expected = {(i, j) for i, x in enumerate(sets) for j in range(i) if (both := len(np.intersect1d(x, sets[j]))) >= 0.8 * (len(x) + len(sets[j]) - both)}
    assert 10 < len(expected) < 60
    names = [i.to_bytes(16, "big") for i in range(len(sets))]
    table = spark.createDataFrame([(k, np.sort(x).tobytes()) for k, x in zip(names, sets)], "key binary, shingles binary")
    apart = spark.createDataFrame([(1, k, k, len(sets), k != names[0]) for k in names], "bucket long, key binary, component binary, size long, outside boolean")
    most, compare = 50, near_dedup.compare_apart

    def bounded(similarity):
        def run(rows):
            assert rows.num_rows <= most
            return compare(similarity)(rows)

        return run

    monkeypatch.setattr(near_dedup, "compare_apart", bounded)
    links = near_dedup.links_between_groups(apart, table, near_dedup.Settings(chunk=most)).collect()
    found = {tuple(sorted((names.index(bytes(r.a)), names.index(bytes(r.b))), reverse=True)) for r in links}
    assert found == expected


@pytest.mark.parametrize("counted", [False, True])
def test_signatures_agree_as_often_as_sets(counted):
    a, b = (" ".join(WORDS[i : i + 300]) + " again and again and" * 3 for i in (0, 20))
    _, packed, made = near_dedup.sets_of(pa.array([a, b]), counted)
    one, two = (set(np.frombuffer(x, np.uint64)) for x in packed)
    values = near_dedup.signatures(*made, 4000)
    assert abs((values[0] == values[1]).mean() - len(one & two) / len(one | two)) < 0.03


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.fixture(scope="module")
def labelled_texts():
    """Made-up insults mark the toxic texts, and symbols the poor ones."""
    rows = []
    for i in range(600):
        text = prose(i, 60)
        rows.append((i, text + (" you nasty blorp" if i % 5 == 0 else ""), int(i % 5 == 0)))
    return rows


def test_toxicity_sample_is_small():
    """A text's features take two bytes each, with little on top, and come back as they were."""
    for bits in (12, 20):
        for found in (np.arange(0, 1 << bits, 3, dtype=np.int32), np.array([(1 << bits) - 1], np.int32), np.zeros(0, np.int32)):
            data = toxicity.packed(found, bits)
            assert len(data) <= 2 * len(found) + 64
            back = toxicity.unpacked(data, bits)
            assert back.dtype == np.int32 and back.tolist() == found.tolist()


def test_toxicity_on_held_out_texts(spark, labelled_texts):
    rows = spark.createDataFrame(labelled_texts, "doc_id long, text string, label int")
    weights = toxicity.fit(rows.filter("doc_id < 400"))
    got = {r.doc_id: r for r in toxicity.scores(rows, weights).collect()}
    assert np.mean([got[i].predicted == y for i, _, y in labelled_texts if i >= 400]) > 0.97
    assert toxicity.drop_toxic(frame(spark, ODD), weights).count() == len(ODD)
    none = toxicity.fit(rows.filter("doc_id < 0"))
    assert {r.predicted for r in toxicity.scores(frame(spark, ODD), none).collect()} == {0}


def test_quality_classifier_on_held_out_texts(spark, labelled_texts):
    texts = [(i, t.replace(" ", "$$ ") if y else t, 1 - y) for i, t, y in labelled_texts]
    rows = spark.createDataFrame(texts, "doc_id long, text string, label int")
    trees = quality_classifier.fit(rows.filter("doc_id < 400"))
    got = {r.doc_id: r for r in quality_classifier.scores(rows, trees).collect()}
    assert np.mean([got[i].predicted == y for i, _, y in texts if i >= 400]) > 0.97
    odd = quality_classifier.scores(frame(spark, ODD), trees).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
