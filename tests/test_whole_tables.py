"""Jobs over several feeds against plain Python versions, over whole tables."""

import datetime as dt
import json
import math
import os
import re
import statistics
from collections import defaultdict

import pytest

from agrilake.functions.text import canonical_state, place_key
from agrilake.plans import features, weather
from agrilake.sources.tables import read_table

WEEK = dt.timedelta(days=7)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def assert_same(frame, expected):
    """expected: the other columns of each row by its first ones."""
    width = len(next(iter(expected)))
    found = {tuple(r)[:width]: tuple(r)[width:] for r in frame.collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        close = [pytest.approx(x, rel=1e-9, abs=1e-12) if isinstance(x, float) else x for x in values]
        assert list(found[key]) == close, key


def medians(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        if value is not None and all(key):
            groups[tuple(key)].append(value)
    return {key: float(statistics.median(values)) for key, values in groups.items()}


def modal_prices(rows, state, market, crop):
    return medians(rows.select(canonical_state(state), place_key(market), place_key(crop), "reported_date", "modal_price").collect())


def number(value):
    try:
        return None if math.isnan(float(value)) else float(value)
    except (TypeError, ValueError):
        return None


def test_forecasts_against_archived_days(spark, root):
    archive, said, pairs = {}, {}, defaultdict(list)
    for r in sorted(read_table(spark, root, "weather_files").collect(), key=lambda r: (r.landed_at, r.file_path)):
        name = r.file_path.rsplit("/")[-1]
        place = re.sub(r"(_forecast)?\.json$", "", name)
        for row in json.loads(r.content):
            day = dt.date.fromisoformat(row["date"].split("T")[0])
            values = {m: number(row.get(m)) for m in weather.WEATHER_MEASURES if m != "wind_direction_10m_dominant"}
            if name.endswith("_forecast.json"):
                said[place, day, (day - r.landed_at.date()).days] = values
            else:
                archive[place, day] = values
    for (place, day, ahead), values in said.items():
        for measure, value in values.items():
            was = archive.get((place, day), {}).get(measure)
            if ahead >= 0 and None not in (value, was):
                pairs[measure, ahead].append((value, was, abs(value - was)))
    assert_same(weather.verify_weather_forecasts(spark, root), {k: (len(v), *map(statistics.fmean, zip(*v))) for k, v in pairs.items()})
