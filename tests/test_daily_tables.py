"""Daily price, weather and station tables on a few made-up rows, with results worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from agrilake.functions.hashing import sha256_hex
from agrilake.operators import silver as S
from agrilake.plans import  prices

D = dt.date(2024, 6, 1)


def price_line(**change):
    record = {"state_name": "Goa", "district_name": "North", "market_name": "Mapusa", "commodity_name": "Rice", "variety": "Fine",
              "grade": "FAQ", "reported_date": "01 Jun 2024", "arrivals": 1, "min_price": 10, "max_price": 30, "modal_price": 20}
    return json.dumps(record | change)


def test_parse_manifest_counts_each_file_and_keeps_rejects(spark, tmp_path):
    first, later = dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 9)
    rows = [
        ("a.jsonl", 1, price_line(), first), ("a.jsonl", 2, "{broken", first), ("a.jsonl", 3, price_line(reported_date="31/02/2024"), first),
        ("b.jsonl", 1, price_line(), later), ("b.jsonl", 2, price_line(modal_price=21), later),
        ("c.jsonl", 1, "", later),
    ]
    spark.createDataFrame(rows, "file_path string, line_no int, line string, landed_at timestamp_ntz").write.parquet(str(tmp_path / "price_lines.parquet"))
    names = {r.file_id: r.file_path for r in prices.stored_files(spark, str(tmp_path)).collect()}
    got = {names.get(r.file_id): tuple(r)[1:] for r in prices.parse_manifest(spark, str(tmp_path)).collect()}
    assert got == {
        "a.jsonl": (2, 1, 0, 0, 1, "PARSED_WITH_WARNINGS"),
        "b.jsonl": (2, 1, 1, 1, 0, "PARSED"),
        "c.jsonl": (0, 0, 0, 0, 0, "ERROR"),
        None: (4, 2, 1, 1, 1, None),
    }
    rejected = prices.quarantine_price_records(spark, str(tmp_path)).collect()
    assert [(names[r.file_id], r.source_row_number, r.reject_reason, json.loads(r.record)["reported_date"]) for r in rejected] == [("a.jsonl", 2, "bad_date", "31/02/2024")]
    assert [(r.modal_price, r.version) for r in prices.latest_price_rows(spark, str(tmp_path)).collect()] == [(21.0, 2)]


def test_prices_of_varieties_merge_to_their_median(spark):
    rows = [("f1", "Fine", 10.0, None), ("f1", "Bold", 20.0, None), ("f2", "Red", 60.0, 5.0)]
    latest = spark.createDataFrame(rows, "file_id string, variety string, modal_price double, arrivals double").select(
        "*", F.lit("Goa").alias("state_name"), F.lit("North").alias("district_name"), F.lit("Mapusa").alias("market_name"),
        F.lit("Rice").alias("commodity_name"), F.lit(D).alias("reported_date"), F.lit(None).cast("double").alias("min_price"), F.lit(None).cast("double").alias("max_price"),
    )
    markets = spark.range(1).select(sha256_hex(F.lit("goa|north|mapusa")).alias("market_id"))
    got = {r.price_type: (r.price_value, r.unit) for r in S.prices_long(latest, markets).collect()}
    assert got == {"modal": (20.0, "Rs/Quintal"), "arrival": (5.0, "Tonnes")}


def test_a_merged_price_has_the_newest_landing_of_its_rows(spark):
    """All prices of a day are merged at once, yet each has the time of the rows that hold it."""
    times = [dt.datetime(2024, 6, day) for day in (2, 3, 4)]
    rows = [(10.0, 1.0, times[0]), (20.0, None, times[1]), (None, None, times[2])]
    latest = spark.createDataFrame(rows, "modal_price double, arrivals double, landed_at timestamp_ntz").select(
        "*", F.lit("Goa").alias("state_name"), F.lit("North").alias("district_name"), F.lit("Mapusa").alias("market_name"),
        F.lit("Rice").alias("commodity_name"), F.lit(D).alias("reported_date"), F.lit(None).cast("double").alias("min_price"), F.lit(None).cast("double").alias("max_price"),
    )
    markets = spark.range(1).select(sha256_hex(F.lit("goa|north|mapusa")).alias("market_id"))
    got = {r.price_type: (r.price_value, r.source_ts) for r in S.prices_long(latest, markets, dated=True).collect()}
    assert got == {"modal": (15.0, times[1]), "arrival": (1.0, times[0])}


def test_weather_of_one_day_merges_by_median_and_mode(spark):
    rows = [("f1", 20.0, 90.0), ("f2", 22.0, 180.0), ("f3", 30.0, 180.0), ("f4", None, None)]
    frame = spark.createDataFrame(rows, "file_id string, temperature_2m_mean double, wind_direction_10m_dominant double")
    frame = frame.select("*", F.lit("m").alias("market_id"), F.lit(1.0).alias("map_lat"), F.lit(2.0).alias("map_lon"))
    one = S.merge_by_median(frame, ["market_id"], ["temperature_2m_mean"]).collect()
    assert [(r.temperature_2m_mean, r.wind_direction_10m_dominant, r.upstream_file_ids) for r in one] == [(22.0, 180.0, ["f1", "f2", "f3", "f4"])]
