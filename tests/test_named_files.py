"""Files at exact paths, folders read back, growing file tables and request lists. All input is made up."""

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

from agrilake.operators import registration as reg
from agrilake.operators.series import write_location_months
from agrilake.plans import planning
from agrilake.sources.landed import file_checksums, landed_lines

T0 = dt.datetime(2024, 6, 2)
LINES = "file_path string, line_no int, line string, landed_at timestamp_ntz"


def files_below(folder):
    return sorted(str(p.relative_to(folder)) for p in folder.rglob("*") if p.is_file() and not p.name.startswith("."))


def test_landed_folder_gives_every_line_with_its_number(spark, tmp_path):
    (tmp_path / "2024/Jun").mkdir(parents=True)
    text = [f"line {i}" for i in range(3000)]
    (tmp_path / "2024/Jun/plain.jsonl").write_text("\n".join(text))
    gzip.open(tmp_path / "2024/Jun/packed.jsonl.gz", "wt").write("one\n\ntwo\n")
    (tmp_path / "2024/notes.txt").write_text("no feed")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several blocks of one file
    try:
        rows = landed_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    plain = sorted((r.line_no, r.line) for r in rows if r.file_path == "2024/Jun/plain.jsonl")
    assert plain == list(enumerate(text, 1))
    assert sorted((r.line_no, r.line) for r in rows if r.file_path == "2024/Jun/packed.jsonl.gz") == [(1, "one"), (2, ""), (3, "two")]
    assert len(rows) == 3003
    assert landed_lines(spark, str(tmp_path / "missing")).count() == 0


def test_weather_months_are_json_files_at_their_path(spark, tmp_path):
    days = [("2024/Jun/in_x.json", dt.date(2024, 6, 2), None), ("2024/Jun/in_x.json", dt.date(2024, 6, 1), 1.5)]
    rows = spark.createDataFrame(days, "path string, date date, rain_sum double")
    assert [tuple(r) for r in write_location_months(rows, str(tmp_path), ["rain_sum"]).collect()] == [("2024/Jun/in_x.json", 2)]
    written = json.loads((tmp_path / "2024/Jun/in_x.json").read_text())
    assert written == [{"date": "2024-06-01", "rain_sum": 1.5}, {"date": "2024-06-02", "rain_sum": None}]


def test_payload_above_the_limit_is_marked_but_counted_whole(spark):
    lines = spark.createDataFrame([("a.jsonl", i, "x" * 10, T0) for i in range(1, 6)] + [("b.jsonl", 1, "y", T0)], LINES)
    small, large = (sorted(file_checksums(lines, max_bytes=n).collect()) for n in (20, 1000))
    assert [(r.file_id, r.file_size_bytes, r.row_count) for r in small] == [(r.file_id, r.file_size_bytes, r.row_count) for r in large]
    assert [r.raw_payload for r in small] == ["[PAYLOAD_TOO_LARGE: 55 bytes]", "y\n"]
    assert large[0].raw_payload == ("x" * 10 + "\n") * 5


def test_file_table_grows_by_new_files_only(spark, tmp_path):
    lines = spark.createDataFrame(
        [("p/2024/Jun/2024-06-01.jsonl", 1, "{}", T0), ("p/2024/Jun/2024-06-01.jsonl", 1, "{}", T0 + dt.timedelta(1)), ("p/2024/Jun/2024-06-02.jsonl", 1, "{}", T0 + dt.timedelta(2))],
        LINES,
    )
    table = str(tmp_path)

    def run(part, name):
        seen = reg.register_run(reg.price_file_rows(part), table, name, T0, reg.PRICE_FILE_COLUMNS)
        return [r.outcome for r in seen.orderBy("landed_at").collect()]

    assert run(lines.filter(F.col("landed_at") < F.lit(T0 + dt.timedelta(2)).cast("timestamp_ntz")), "one") == ["ingested", "skipped"]
    assert run(lines, "two") == ["skipped", "skipped", "ingested"]
    assert run(lines, "three") == ["skipped"] * 3
    stored = reg.file_table(spark, table).orderBy("file_path").collect()
    assert [(r.file_path[-16:], r.ingest_job_id) for r in stored] == [("2024-06-01.jsonl", "one"), ("2024-06-02.jsonl", "two")]
    manifests = {r.run_id: (r.files_scanned, r.files_ingested, r.files_skipped) for r in spark.read.json(f"{table}/manifests").collect()}
    assert manifests == {"one": (2, 1, 1), "two": (3, 1, 2), "three": (3, 0, 3)}


def test_feed_requests_name_url_and_file(spark):
    districts = spark.createDataFrame([("Tamil Nadu", "The Nilgiris")], "state string, district string")
    day = dt.date(2024, 6, 5)
    found = {r.feed: r for r in planning.feed_requests(districts, day, day).collect()}
    assert found["bulletins"].url.endswith("?state=Tamil%20Nadu&district=The%20Nilgiris&date=2024-06-05&language=English")
    assert found["bulletins"].target_path == "2024/Jun/Tamil_Nadu/tamil_nadu_the_nilgiris_2024-06-05.pdf"
    assert found["trades"].form.endswith("&fromDate=2024-06-05&toDate=2024-06-05")
    assert "filedate_both=05-Jun-2024&" in found["futures"].url and found["futures"].target_path == "2024/Jun/2024-06-05.zip"
    with pytest.raises(ValueError):
        planning.feed_requests(districts, day, day - dt.timedelta(1))
