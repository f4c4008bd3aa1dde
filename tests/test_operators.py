"""Operators on small hand-built inputs, checked against brute-force Python versions.

All rows here are made up for the tests (markets, prices, paths and coordinates).
"""

import datetime as dt
import hashlib
import random

from pyspark.sql import functions as F

from agrilake.operators import dimensions as dims
from agrilake.operators import registration as reg
from agrilake.operators import silver as S
from agrilake.operators.series import expand_daily_series, local_date_of_epoch
from agrilake.operators.versioning import history_after, keep_first, version_rows
from agrilake.plans import audit, features, planning
from agrilake.sources.landed import file_checksums
from agrilake.sources.records import price_records

LINE_SCHEMA = "file_path string, line_no int, line string, landed_at timestamp_ntz"


def sequential_history(events):
    """Sequential model: apply (key, hash, id) events one by one."""
    latest, out = {}, []
    for key, h, rid in events:
        cur = latest.get(key)
        if cur is not None and cur["h"] == h:
            continue
        v = 1 if cur is None else cur["v"] + 1
        if cur is not None:
            cur["next"] = rid
        row = {"key": key, "h": h, "id": rid, "v": v, "next": None}
        out.append(row)
        latest[key] = row
    return {(r["id"]): (r["key"], r["v"], r["next"]) for r in out}


def _events_df(spark, events, offset=0):
    rows = [(k, h, rid, i + offset) for i, (k, h, rid) in enumerate(events)]
    return spark.createDataFrame(rows, "k string, record_hash string, row_id string, seq int")


def _as_dict(df):
    return {r.row_id: (r.k, r.version, r.superseded_by) for r in df.collect()}


def test_versions_skip_equal_latest(spark):
    ev = [("a", "A", "r1"), ("a", "A", "r2"), ("a", "B", "r3"), ("a", "A", "r4")]
    ann = version_rows(_events_df(spark, ev), ["k"], ["seq"])
    hist = history_after(ann, None, ["k"])
    got = _as_dict(hist)
    assert got == {"r1": ("a", 1, "r3"), "r3": ("a", 2, "r4"), "r4": ("a", 3, None)}
    outcomes = sorted(r.outcome for r in ann.collect())
    assert outcomes == ["inserted", "inserted", "inserted", "skipped"]


def test_versions_match_sequential_model_in_any_split(spark):
    rng = random.Random(7)
    ev = [(rng.choice("xyz"), rng.choice("AB"), f"r{i}") for i in range(60)]
    expect = sequential_history(ev)
    one = history_after(version_rows(_events_df(spark, ev), ["k"], ["seq"]), None, ["k"])
    assert _as_dict(one) == expect
    cut = 23
    first = history_after(version_rows(_events_df(spark, ev[:cut]), ["k"], ["seq"]), None, ["k"])
    first = spark.createDataFrame(first.collect(), first.schema)
    second = version_rows(_events_df(spark, ev[cut:], offset=cut), ["k"], ["seq"], history=first)
    both = history_after(second, first, ["k"])
    assert _as_dict(both) == expect
    latest = both.filter("is_latest").groupBy("k").count().collect()
    assert all(r["count"] == 1 for r in latest)


def test_keep_first(spark):
    df = spark.createDataFrame([("ADONI", "GROUNDNUT", 5600.0, 1), ("ADONI", "GROUNDNUT", 5700.0, 2)], "apmc string, commodity string, modal double, seq int")
    got = keep_first(df, ["apmc", "commodity"], ["seq"]).collect()
    assert [(r.modal, r.version, r.is_latest) for r in got] == [(5600.0, 1, True)]
    existing = spark.createDataFrame([("ADONI", "GROUNDNUT")], "apmc string, commodity string")
    assert keep_first(df, ["apmc", "commodity"], ["seq"], existing).count() == 0


def test_explode_numbers_after_dropping_bad_lines(spark):
    t = dt.datetime(2024, 6, 2)
    lines = spark.createDataFrame(
        [("p/2024/Jun/2024-06-01.jsonl.gz", 1, '{"a": 1}', t), ("p/2024/Jun/2024-06-01.jsonl.gz", 2, "   ", t),
         ("p/2024/Jun/2024-06-01.jsonl.gz", 3, '{"a": 2', t), ("p/2024/Jun/2024-06-01.jsonl.gz", 4, '{"a": 3}', t)],
        LINE_SCHEMA,
    )
    recs = price_records(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.source_row_number) for r in recs] == [(1, 1), (4, 2)]
    stats = reg.file_line_stats(lines).first()
    assert (stats.row_count, stats.blank_lines, stats.malformed_lines) == (4, 1, 1)


def test_file_checksum_is_sha256_of_path_nul_content(spark):
    t = dt.datetime(2024, 6, 2)
    lines = [("d/2024-06-01.jsonl.gz", i + 1, s, t) for i, s in enumerate(['{"x": "é"}', "", '{"y": 2}'])]
    df = spark.createDataFrame(list(reversed(lines)), LINE_SCHEMA)
    got = file_checksums(df, max_bytes=12).first()
    content = "".join(s + "\n" for _, _, s, _ in lines).encode()
    assert got.file_id == hashlib.sha256(b"d/2024-06-01.jsonl.gz\x00" + content).hexdigest()
    assert got.content_sha256 == hashlib.sha256(content).hexdigest()
    assert got.file_size_bytes == len(content)
    assert got.raw_payload == f"[PAYLOAD_TOO_LARGE: {len(content)} bytes]"
    kept = file_checksums(df).first()
    assert kept.raw_payload == content.decode()


def test_fill_short_gaps(spark):
    d0 = dt.date(2024, 6, 1)
    rows = [("m1", d0 + dt.timedelta(days=i), v) for i, v in enumerate([10.0, None, None, 16.0])]
    rows += [("m2", d0 + dt.timedelta(days=i), v) for i, v in enumerate([10.0, None, None, None, 18.0]) if i != 2]
    df = spark.createDataFrame(rows, "market_id string, date date, t double")
    out = S.fill_short_gaps(df, "market_id", "date", ["t"], []).orderBy("market_id", "date").collect()
    m1 = [r.t for r in out if r.market_id == "m1"]
    m2 = [r.t for r in out if r.market_id == "m2"]
    assert m1 == [10.0, 12.0, 14.0, 16.0]
    assert m2 == [10.0, None, None, None, 18.0]
    assert [r.imputed_count for r in out if r.market_id == "m1"] == [0, 1, 1, 0]


def test_days_since_rain_and_windows(spark):
    d0 = dt.date(2024, 6, 1)
    rows = [("m", d0 + dt.timedelta(days=i), p, t, 0.0) for i, (p, t) in enumerate([(0.0, 20.0), (2.0, 22.0), (0.0, 24.0), (0.0, 26.0)])]
    rows.append(("m", d0 + dt.timedelta(days=8), 0.0, 30.0, 0.0))
    df = spark.createDataFrame(rows, "market_id string, date_utc date, precip_mm double, temperature_2m_mean double, percent_imputed double")
    out = {r.date_utc: r for r in features.weather_features(df).collect()}
    assert [out[d0 + dt.timedelta(days=i)].days_since_rain for i in range(4)] == [None, 0, 1, 2]
    assert out[d0 + dt.timedelta(days=1)].temp_lag_1 == 20.0
    assert out[d0 + dt.timedelta(days=8)].temp_lag_7 == 22.0
    assert out[d0 + dt.timedelta(days=8)].temp_lag_1 is None
    assert out[d0].temp_std_30 is None
    assert out[d0 + dt.timedelta(days=3)].precip_cum_7 == 2.0


def test_forward_label(spark):
    d0 = dt.date(2024, 6, 1)
    rows = [("m", "onion", d0, "modal", 100.0), ("m", "onion", d0 + dt.timedelta(days=1), "modal", 105.0),
            ("m", "onion", d0 + dt.timedelta(days=7), "modal", 110.0), ("m", "onion", d0, "min", 90.0)]
    df = spark.createDataFrame(rows, "market_id string, crop_id string, date_utc date, price_type string, price_value double")
    got = {r.date_utc: r.target_pct_change_7d for r in features.labels(df).collect()}
    assert abs(got[d0] - 0.10) < 1e-12
    assert got[d0 + dt.timedelta(days=1)] is None and got[d0 + dt.timedelta(days=7)] is None


def test_best_geocode_and_resolution(spark):
    cands = spark.createDataFrame(
        [("q", 0, "A", "1.0", "2.0", "c", "t", 0.9, ("np", None, None)),
         ("q", 1, "B", "3.0", "4.0", "c", "t", 0.4, ("in", None, None)),
         ("q", 2, "C", "5.0", "6.0", "c", "t", 0.4, ("in", None, None)),
         ("n", 0, "N", None, "7.0", "c", "t", None, ("in", None, None)),
         ("d", 0, "D", "8.5", "9.5", "c", "t", 0.1, ("in", None, None))],
        "query string, position int, display_name string, lat string, lon string, place_class string, place_type string, "
        "importance double, address struct<country_code:string,state:string,county:string>",
    )
    best = {r.query: r for r in dims.best_candidates(cands).collect()}
    assert best["q"].position == 1 and best["q"].resolved_name == "B"
    markets = spark.createDataFrame([("S", "D", "M")], "state_name string, district_name string, market_name string")
    queries = markets.select("*", F.lit("n").alias("name_query"), F.lit("d").alias("district_query"))
    res = dims.resolve(queries, dims.best_candidates(cands)).first()
    assert (res.resolution_strategy, res.resolved_name, res.latitude) == ("district", "D", 8.5)


def test_geocode_query_text(spark):
    m = spark.createDataFrame([("Uttar Pradesh", "Sarvapur", "Kesarganj"), ("Goa India", "", " "), ("", "", "X")],
                              "state_name string, district_name string, market_name string")
    got = {r.market_name: (r.name_query, r.district_query) for r in dims.geocode_queries(m).collect()}
    assert got["Kesarganj"] == ("Kesarganj Sarvapur Uttar Pradesh India", "Sarvapur Uttar Pradesh India")
    assert got[" "][0] == "Goa India"
    assert got["X"] == ("X India", None)


def test_compare_counts(spark):
    left = spark.createDataFrame([("goa",), ("goa",), (None,)], "state string")
    right = spark.createDataFrame([("goa",), ("bihar",)], "state string")
    got = {r.state: (r.left_count, r.right_count, r.diff) for r in audit.compare_counts(left, right, "state").collect()}
    assert got == {"goa": (2, 1, 1), "bihar": (0, 1, -1), None: (1, 0, 1)}


def test_merge_keeplarger_and_rename(spark):
    src = spark.createDataFrame([("a.json", 20), ("b.json", 10), ("c.json", 5), ("d/e.jsonl.gz", 1), ("noext", 3)], "rel_path string, size_bytes bigint")
    dst = spark.createDataFrame([("a.json", 10), ("b.json", 10), ("c.json", 10), ("d/e.jsonl.gz", 2), ("noext", 1)], "rel_path string, size_bytes bigint")
    got = {r.rel_path: (r.action, r.new_path) for r in reg.merge_plan(src, dst, "keeplarger").collect()}
    assert got["a.json"] == ("overwrite", "a.json") and got["b.json"] == ("skip", None) and got["c.json"] == ("keep", None)
    ren = {r.rel_path: r.new_path for r in reg.merge_plan(src, dst, "rename", dt.datetime(2025, 3, 4, 5, 6, 7)).collect()}
    assert ren["d/e.jsonl.gz"] == "d/e.jsonl_20250304_050607.gz"
    assert ren["noext"] == "noext_20250304_050607"


def test_weather_windows(spark):
    loc = spark.createDataFrame([("m1",)], "market_id string")
    a = planning.windows(loc, 2025, "archive", dt.date(2025, 9, 7)).first()
    f = planning.windows(loc, 2025, "forecast", dt.date(2025, 9, 7)).first()
    assert (a.start_date, a.end_date) == (dt.date(2025, 1, 1), dt.date(2025, 9, 2))
    assert (f.start_date, f.end_date) == (dt.date(2025, 9, 7), dt.date(2025, 9, 22))
    assert planning.windows(loc, 2026, "archive", dt.date(2025, 9, 7)).count() == 0


def test_expand_series_local_calendar(spark):
    got = spark.range(1).select(local_date_of_epoch(F.lit(1735669800)).alias("d")).first().d
    assert got == dt.date(2025, 1, 1)
    resp = spark.createDataFrame(
        [("f", 1735669800, 1735669800 + 3 * 86400, 86400, dt.date(2025, 1, 1), dt.date(2025, 1, 2), [1.0, 2.0, 3.0])],
        "id string, start_epoch long, end_epoch long, interval_s int, range_start date, range_end date, t array<double>",
    )
    rows = expand_daily_series(resp, ["id"], ["t"]).orderBy("date").collect()
    assert [(r.date, r.t) for r in rows] == [(dt.date(2025, 1, 1), 1.0), (dt.date(2025, 1, 2), 2.0)]


def test_location_file_name_hash(spark):
    res = spark.createDataFrame(
        [("Uttar Pradesh", "Sarvapur", "Kesarganj", "Kesarganj, Sarvapur, Uttar Pradesh, India", 27.312, 81.427, "in")],
        "state_name string, district_name string, market_name string, resolved_name string, latitude double, longitude double, country_code string",
    )
    name = planning.location_file_names(res).first().file_name
    h = hashlib.sha256("Kesarganj, Sarvapur, Uttar Pradesh, India27.31281.427".encode()).hexdigest()[:8]
    assert name == f"in_uttar_pradesh_sarvapur_kesarganj_27.312_81.427_{h}.json"


def test_nearest_location_without_cross_join(spark):
    markets = spark.createDataFrame([("m1", "Alpha", 27.30, 81.40), ("m2", "Beta", 10.0, 70.0), ("m3", "Gamma", None, None)],
                                    "market_id string, market_name string, lat double, lon double")
    locs = spark.createDataFrame([(27.312, 81.427, "near"), (27.5, 81.6, "far"), (1.0, 1.0, "gamma")],
                                 "lat double, lon double, place_name_norm string")
    got = {r.market_id: r for r in S.map_to_markets(markets, locs).collect()}
    assert (got["m1"].lat, got["m1"].match) == (27.312, "distance") and got["m1"].distance_km < 3
    assert "m2" not in got
    assert (got["m3"].lat, got["m3"].match, got["m3"].distance_km) == (1.0, "name", None)
    plan = S.map_to_markets(markets, locs)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
