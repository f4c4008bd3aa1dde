"""Odd lines, links and runs; all values are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from agrilake.plans import prices
from agrilake.sources.records import as_written, parse_array, parse_object


def values(spark, texts, work):
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, v string")
    return [r.out for r in frame.select("i", work(F.col("v")).alias("out")).orderBy("i").collect()]


def test_only_whole_json_values_count(spark):
    texts = ['{"a": 1} garbage', '{"a": 1}{"b": 2}', "{'a': 1}", '{"a": 1', '{"a": 1.50}', "{}"]
    assert values(spark, texts, parse_object) == [None, None, None, None, {"a": "1.5"}, {}]
    assert values(spark, ['[{"a":1}] x', "[1, 2]"], parse_array) == [None, ["1", "2"]]


def test_numbers_keep_their_digits(spark):
    texts = ['{"a": 1.50, "b": "2.50"}', '{"b": "x", "a": 12}', '{"a": "007"}']
    assert values(spark, texts, lambda v: as_written(v, F.lit("a"), parse_object(v)["a"])) == ["1.50", "12", "007"]


def test_runs_continue_a_history(spark):
    """Prices 1, 1, 2 in three files: the second makes no version, and must not come back in a later run."""
    record = {"market_name": "M", "commodity_name": "C", "reported_date": "2024-06-01"}
    lines = [(f"p/2024-06-0{i}.jsonl.gz", 1, json.dumps(record | {"modal_price": p}), dt.datetime(2024, 6, i)) for i, p in ((1, 1), (2, 1), (3, 2))]
    lines.append(("p/2024-06-01.jsonl.gz", 1, lines[0][2], dt.datetime(2024, 6, 9)))  # the first file lands again
    frame = spark.createDataFrame(lines, "file_path string, line_no int, line string, landed_at timestamp_ntz")
    for day in (1, 2, 3, 4, 10):
        rows = prices.history_in_runs(frame, dt.datetime(2024, 6, day)).orderBy("version").collect()
        assert [(r.version, r.modal_price, r.is_latest) for r in rows] == [(1, 1.0, False), (2, 2.0, True)]
        assert [r.created_run for r in rows] == [2 if day < 2 else 1, 2 if day < 4 else 1]
