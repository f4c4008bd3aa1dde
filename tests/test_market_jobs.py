"""Nearby prices, forecasts, filled labels, refreshed features and the backtest on rows made up for the tests."""

import datetime as dt
import os
from math import asin, cos, radians, sin, sqrt

import pytest

from agrilake.operators.nearby import best_nearby
from agrilake.operators.parsing import WEATHER_MEASURES
from agrilake.plans import features, markets, prices, silver, weather

D = dt.date(2024, 6, 1)


def day(n):
    return D + dt.timedelta(n)


def km(a, b):
    lat1, lon1, lat2, lon2 = map(radians, (*a, *b))
    return 2 * 6371.0 * asin(min(1.0, sqrt(sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2)))


def nearby_by_hand(offers, places, max_km):
    out = {}
    for market, crop, date, price in offers:
        here = places.get(market)
        near = []
        for other, its_crop, its_date, cost in offers:
            if here and places.get(other) and other != market and (its_crop, its_date) == (crop, date) and km(here, places[other]) <= max_km:
                near.append((-cost, round(km(here, places[other]), 6), other))
        if near:
            cost, distance, best = min(near)
            out[market, crop, date] = (len(near), best, -cost, distance, round(-cost / price - 1, 9) if price else None)
    return out


def as_found(rows):
    return {(r.market_id, r.crop_id, r.date_utc): (r.neighbours, r.best_market_id, r.best_price, round(r.distance_km, 6), None if r.gain is None else round(r.gain, 9)) for r in rows}


def test_best_nearby_price(spark):
    """Shared coordinates, equal prices, a zero price, and markets without coordinates or with a zero for one."""
    places = {"a": (20.0, 75.0), "b": (20.0, 75.0), "c": (20.0, 75.0), "d": (20.3, 75.1), "e": (20.3, 75.2), "far": (25.0, 80.0), "zero": (0.0, 75.0), "none": (None, None)}
    offers = [(m, "rice", D, p) for m, p in zip(places, (10.0, 30.0, 30.0, 30.0, 0.0, 90.0, 95.0, 99.0))]
    offers += [("a", "rice", day(1), 10.0), ("d", "rice", day(1), 8.0), ("a", "maize", D, 5.0), ("far", "maize", D, 6.0)]
    got = best_nearby(
        spark.createDataFrame(offers, "market_id string, crop_id string, date_utc date, price double"),
        spark.createDataFrame([(m, *at) for m, at in places.items()], "market_id string, lat double, lon double"),
    )
    real = {m: at for m, at in places.items() if at[0]}
    want = nearby_by_hand(offers, real, 50.0)
    assert as_found(got.collect()) == want
    assert want["b", "rice", D][1] == "c" and want["c", "rice", D][1] == "b" and want["a", "rice", D][1] == "b"


def test_best_nearby_price_on_real_markets(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    places = {r.market_id: (r.lat, r.lon) for r in markets.build_market_master(spark, root, write=False).collect() if r.lat and r.lon}
    daily = silver.clean_prices_daily(spark, root, write=False).filter("price_type = 'modal'")
    offers = [(r.market_id, r.crop_id, r.date_utc, r.price_value) for r in daily.collect()]
    assert as_found(silver.compare_nearby_markets(spark, root).collect()) == nearby_by_hand(offers, places, 50.0)


def test_forecast_errors_per_day_ahead(spark):
    def row(file, landed, number, date, mean, rain):
        return {"file_path": f"x/{file}", "landed_at": dt.datetime.combine(day(landed), dt.time(5)), "source_row_number": number, "date": day(date), "temperature_2m_mean": mean, "rain_sum": rain}

    rows = [
        row("p_1.5_forecast.json", 0, 1, 0, 20.0, 1.0), row("p_1.5_forecast.json", 0, 2, 1, 22.0, None), row("p_1.5_forecast.json", 0, 3, 1, 24.0, 4.0),
        row("p_1.5_forecast.json", 1, 1, 0, 99.0, 9.0), row("p_1.5_forecast.json", 1, 1, 1, 30.0, 5.0), row("q_1.5_forecast.json", 0, 1, 1, 10.0, 0.0),
        row("p_1.5.json", 7, 1, 0, 21.0, None), row("p_1.5.json", 7, 2, 1, 0.0, 0.0), row("p_1.5.json", 8, 2, 1, 25.0, 2.0), row("q_1.5.json", 8, 1, 1, 16.0, 1.0),
    ]
    schema = "file_path string, landed_at timestamp_ntz, source_row_number int, date date, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES)
    frame = spark.createDataFrame([{m: None for m in WEATHER_MEASURES} | r for r in rows], schema)
    got = {(r.measure, r.lead_days): tuple(r)[2:] for r in weather.forecast_errors(frame).collect()}
    assert got == {
        ("temperature_2m_mean", 0): (2, 25.0, 23.0, 3.0), ("temperature_2m_mean", 1): (2, 17.0, 20.5, 3.5),
        ("rain_sum", 0): (1, 5.0, 2.0, 3.0), ("rain_sum", 1): (2, 2.0, 1.5, 1.5),
    }


def test_labels_fill_gaps_from_trades_and_futures(spark):
    spot = [("rice", 0, 100.0, "agmarknet"), ("rice", 7, 110.0, "enam"), ("rice", 8, 0.0, "agmarknet"), ("rice", 15, 50.0, "agmarknet")]
    spot = spark.createDataFrame([("goa", "mapusa", c, day(d), p, s) for c, d, p, s in spot], "state string, market string, crop string, day date, price double, source string")
    futures = spark.createDataFrame([("rice", day(7), 500.0), ("rice", day(14), 121.0), ("maize", day(22), 7.0)], "crop string, day date, price double")
    got = {(r.day - D).days: (r.price_t, r.source_t, r.price_7d, r.source_7d, r.target_pct_change_7d and round(r.target_pct_change_7d, 9)) for r in features.filled_labels(spot, futures).collect()}
    assert got == {
        0: (100.0, "agmarknet", 110.0, "enam", 0.1), 7: (110.0, "enam", 121.0, "ncdex", 0.1),
        8: (0.0, "agmarknet", 50.0, "agmarknet", None), 15: (50.0, "agmarknet", None, None, None),
    }


def test_late_files_change_old_features_into_new_ones(spark, data_dir, tmp_path):
    root, path = os.path.join(data_dir, "sf0.01"), str(tmp_path / "gold")
    changes = features.refresh_price_features(spark, root, table=path).collect()
    old = features.labels(silver.S.prices_long(prices.latest_prices_before(spark, root, prices.early_cut(prices.price_lines(spark, root))), markets.build_market_master(spark, root, write=False)))
    state = {tuple(r)[:3]: tuple(r)[3:] for r in old.collect()}
    for r in changes:
        key = (r.market_id, r.crop_id, r.date_utc)
        assert state.pop(key, (None, None)) == (r.old_price_t, r.old_target)
        if r.change != "removed":
            state[key] = (r.new_price_t, r.new_target)
    columns = ["market_id", "crop_id", "date_utc", "price_t", "target_pct_change_7d"]
    assert state == {tuple(r)[:3]: tuple(r)[3:] for r in features.feature_rows(spark, root).select(*columns).collect()}
    assert state == {tuple(r)[:3]: tuple(r)[3:] for r in spark.read.parquet(path).select(*columns).collect()}
    assert {r.change for r in changes} >= {"added", "changed"}
