"""Rearranged texts, proofs and nearest neighbours against plain Python versions, on small rows made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrilake.llm import fill_in_middle, merkle_manifest, nearest_vectors

SHARED = " ".join(f"passage{i} of9words, é" for i in range(300))
TEXTS = [
    "", None, " ", "a", "ab", "é", "a<P>b", "ends in <S", "S> starts so", "日本 ab語c\n\t\r\n", "x" * 9000, SHARED, "before" + SHARED, SHARED + "after", "1" + SHARED + "é", "q\u0000r",
    *(f"text {i} of some words {i * 7}" for i in range(60)),
]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def rearranged(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_to_the_end_and_back(spark):
    rows = [*((i, t, "n") for i, t in enumerate(TEXTS)), (None, "no id here", "n"), (11, SHARED, "n")]
    made = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    got = made.withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert Counter(tuple(r) for r in got) == Counter((i, *rearranged(i, t or ""), t or "") for i, t, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_chunks_are_counted_alike_after_the_memory_was_cleared():
    data = np.frombuffer((SHARED * 3).encode(), np.uint8)
    offsets = np.array([0, len(data) // 3, len(data)])
    small, large = fill_in_middle.ChunkSummaries(most_bytes=1), fill_in_middle.ChunkSummaries()
    for _ in range(3):
        assert (fill_in_middle.UnitIndex(data, offsets, small).counts == fill_in_middle.UnitIndex(data, offsets, large).counts).all()


def tree(nodes):
    """The last digest, and for each node the pairs that stand before and after it on the way there."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            pair = nodes[k - k % 2 : k - k % 2 + 2]
            steps[i].append((pair[0], "") if k % 2 else ("", pair[1] if len(pair) > 1 else ""))
            at[i] = k // 2
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


@pytest.mark.parametrize("levels", [2, 10])
def test_proofs_lead_to_the_root(spark, monkeypatch, levels):
    """Few levels at a time need several climbs."""
    monkeypatch.setattr(merkle_manifest, "MOST_LEVELS", levels)
    docs = [(i, "s", lang, i, t) for i, (t, lang) in enumerate(zip(TEXTS, ["en"] * 37 + [None] * 5 + ["de"] + ["é"] * 2 + ["en"] * 60))]
    docs += [(3, None, "en", None, "same id"), (None, "s", "en", 1, "no id"), (None, "s", "en", 1, "no id")]
    got = merkle_manifest.prove(merkle_manifest.document_leaves(spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string"))).collect()
    groups = defaultdict(list)
    for doc_id, source, lang, n, text in docs:
        leaf = sha(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n, text)))
        groups[lang].append((doc_id is not None, doc_id or 0, leaf))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([x[2] for x in sorted(groups[lang])]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    want = Counter()
    for lang, later in zip(langs, above):
        for (known, doc_id, leaf), steps in zip(sorted(groups[lang]), trees[lang][1]):
            want[lang, doc_id if known else None, leaf, trees[lang][0], root, tuple(steps + later)] += 1
    assert Counter((r.lang, r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.steps))) for r in got) == want


def test_one_record_and_none(spark):
    schema = "lang string, doc_id long, leaf string"
    assert merkle_manifest.prove(spark.createDataFrame([], schema)).collect() == []
    only = merkle_manifest.prove(spark.createDataFrame([("en", 1, "f")], schema)).first()
    assert (only.subroot, only.root, only.steps) == ("f", "f", [])


def test_a_changed_record_fails_its_proof(spark):
    leaves = spark.createDataFrame([("en", i, sha(str(i))) for i in range(20)], "lang string, doc_id long, leaf string")
    root = merkle_manifest.folded(F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")), F.col("steps"))
    assert [r.doc_id for r in merkle_manifest.prove(leaves).filter(root != F.col("root")).collect()] == [7]


def nearest(rows, k):
    out = {}
    for query_id in sorted({i for i, _ in rows if i % 5 == 0}):
        query = max(v for i, v in rows if i == query_id)
        near = sorted((float(np.sqrt(((np.array(v) - query) ** 2).sum())), i) for i, v in rows if i != query_id and len(v) == len(query))
        out[query_id] = [i for _, i in near[:k]]
    return out


def test_nearest_vectors_are_found(spark, monkeypatch):
    """Copies, ties, two lengths, blocks smaller than the table, and rows that take no part."""
    monkeypatch.setattr(nearest_vectors, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 30)
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=24).tolist()) for i in range(600)]
    rows += [(i, rows[0][1]) for i in range(600, 900)] + [(900 + i, [float(i + 1), 1.0]) for i in range(6)] + [(17, rows[3][1])]
    odd = [(1000, None), (1005, [0.0] * 24), (1010, [None] + [1.0] * 23), (1015, [float("nan")] * 24), (1020, [float("inf")] * 24), (None, [1.0] * 24), (1025, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, score int")
    found = defaultdict(list)
    for r in nearest_vectors.nearest(table, table.filter("vec_id % 5 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    want = nearest(rows, 10)
    assert found.keys() == want.keys()
    assert found[0] == want[0] and found[605] == want[605] and found[900] == want[900]
    assert sum(len(set(found[i]) & set(want[i])) for i in want) >= 0.97 * sum(map(len, want.values()))


def test_no_vectors_and_no_queries(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert nearest_vectors.nearest(table, table.filter("vec_id > 9")).collect() == []
    assert nearest_vectors.nearest(table, table).collect() == []
