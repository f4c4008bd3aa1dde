"""Column functions on small hand-built rows, including odd values (all made up for the tests)."""

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from agrilake.functions.dates import ARGUMENT_DATE_FORMATS, matched_format, parse_date
from agrilake.functions.numbers import first_number, plain_decimal, py_float_text, sorted_json_object, station_number
from agrilake.functions.paths import file_geography, name_any_date, path_month, path_year
from agrilake.functions.text import canonical_header, canonical_state, filename_stem, place_key, slug


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_name_styles(spark):
    df = one_col(spark, [" Pune (F&V) ", "", "--", None, "Kesarganj", " कानपुर देहात "])
    got = df.select("v", place_key("v").alias("p"), slug("v").alias("s"), filename_stem("v").alias("f")).collect()
    by = {r.v: (r.p, r.s, r.f) for r in got}
    assert by[" Pune (F&V) "] == ("pune_f_v", "pune_fv", "Pune_FV")
    assert by[""][0] is None
    assert by["--"][0] == ""
    assert by[None] == (None, None, None)
    # Devanagari letters survive in the place key (vowel signs are marks, not
    # letters, so they become '_' exactly as Python's \w would treat them); the
    # slug keeps only ASCII.
    raw = " कानपुर देहात "
    expect = re.sub("_+", "_", re.sub(r"[^\w]", "_", raw.strip().lower())).strip("_")
    assert by[raw][0] == expect
    assert by[raw][1] == "_"


def test_canonical_states(spark):
    df = one_col(spark, [" Orissa", "Jammu & Kashmir", "JAMMU  &  KASHMIR", "Uttar Pradesh ", None, "NCT of Delhi", "Daman & Diu", "dadra &  Nagar Haveli"])
    got = {r.v: r.c for r in df.select("v", canonical_state("v").alias("c")).collect()}
    assert got[" Orissa"] == "odisha"
    assert got["Jammu & Kashmir"] == "jammu and kashmir"
    assert got["JAMMU  &  KASHMIR"] == "jammu and kashmir"
    assert got["Uttar Pradesh "] == "uttar pradesh"
    assert got[None] is None
    assert got["NCT of Delhi"] == "delhi"
    assert got["Daman & Diu"] == got["dadra &  Nagar Haveli"] == "dadra and nagar haveli and daman and diu"


def test_price_dates(spark):
    df = one_col(spark, ["1 Jan 2025", "01-JUN-2024", "2024-06-01", "02/03/2025", "31/02/2025", "--", "", " 7 jun 2024 "])
    got = {r.v: (r.d, r.f) for r in df.select("v", parse_date("v").alias("d"), matched_format("v").alias("f")).collect()}
    assert got["1 Jan 2025"] == (dt.date(2025, 1, 1), "d MMM yyyy")
    assert got["01-JUN-2024"] == (dt.date(2024, 6, 1), "d-MMM-yyyy")
    assert got["2024-06-01"] == (dt.date(2024, 6, 1), "yyyy-MM-dd")
    assert got["02/03/2025"] == (dt.date(2025, 3, 2), "d/M/yyyy")
    assert got["31/02/2025"] == (None, None)
    assert got["--"] == (None, None)
    assert got[""] == (None, None)
    assert got[" 7 jun 2024 "][0] == dt.date(2024, 6, 7)


def test_argument_dates_month_first_last(spark):
    df = one_col(spark, ["02/03/2025", "03/25/2025"])
    got = {r.v: r.d for r in df.select("v", parse_date("v", ARGUMENT_DATE_FORMATS).alias("d")).collect()}
    assert got["02/03/2025"] == dt.date(2025, 3, 2)
    assert got["03/25/2025"] == dt.date(2025, 3, 25)


def test_number_styles(spark):
    df = one_col(spark, ["1,23,456.5", "N/A", "12 kg", "na", "-", "0", " 2,400 ", "32.5 °C", "10-15", "1,200", "- - -", "12.5mm", ""])
    got = {
        r.v: (r.p, r.f, r.s)
        for r in df.select("v", plain_decimal("v").alias("p"), first_number("v").alias("f"), station_number("v").alias("s")).collect()
    }
    assert got["1,23,456.5"][0] == 123456.5
    assert got["N/A"][0] is None and got["12 kg"][0] is None and got["na"][0] is None and got["-"][0] is None
    assert got["0"][0] == 0.0 and got[" 2,400 "][0] == 2400.0
    assert got["32.5 °C"][1] == 32.5 and got["10-15"][1] == 10.0 and got["1,200"][1] == 1.0
    assert got["- - -"][2] is None and got["12.5mm"][2] == 12.5 and got["10-15"][2] is None and got[""][2] is None


def test_float_text_matches_python_repr(spark):
    values = [2500.0, 12.5, 0.1 + 0.2, 1e16, 1.5e-05, 0.0005, 123456789.5, 12345678.0, -0.0, 0.0, 3235.6,
              -45.25, 1e-4, 9999999.0, 1e7, 2.5e20, 1e-300, 6.02e23, 1 / 3]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    got = {r.i: r.t for r in df.select("i", py_float_text("v").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == repr(v), (v, got[i])


def test_measure_hash_text(spark):
    df = spark.createDataFrame([(12.5, 2400.0, 2600.0, 2500.0)], "arrivals double, min_price double, max_price double, modal_price double")
    text = df.select(sorted_json_object(["arrivals", "min_price", "max_price", "modal_price"]).alias("t")).first().t
    assert text == '{"arrivals": 12.5, "max_price": 2600.0, "min_price": 2400.0, "modal_price": 2500.0}'
    assert hashlib.sha256(text.encode()).hexdigest()[:32] == "a498c5db39c4fbed44937d862356d7d7"
    nulls = spark.createDataFrame([(None,)], "a double").select(sorted_json_object(["a"]).alias("t")).first().t
    assert nulls == '{"a": null}'


def test_path_periods(spark):
    paths = ["agmarknet/c00/2024/Jun/2024-06-07.jsonl.gz", "x/market/13/2023/05/BhavCopy_20240604.xls", "a/b/notes.txt", "y/2024/MAR/2024_03_31_x.json"]
    df = one_col(spark, paths)
    got = {r.v: (r.y, r.m, r.d) for r in df.select("v", path_year("v").alias("y"), path_month("v").alias("m"), name_any_date("v").alias("d")).collect()}
    assert got[paths[0]] == (2024, 6, dt.date(2024, 6, 7))
    assert got[paths[1]] == (2023, 5, dt.date(2024, 6, 4))
    assert got[paths[2]] == (None, None, None)
    assert got[paths[3]] == (2024, 3, dt.date(2024, 3, 31))


def test_file_geography(spark):
    df = one_col(spark, [
        "open_meteo/c/2025/Jan/in_andhra_pradesh_anantapur_anantapur_14.678_77.607_1010f03d.json",
        "open_meteo/c/2025/Jan/in_goa_north_goa_mapusa_15.59_73.81_ab12cd34.json",
        "open_meteo/c/2024/May/in_uttar_pradesh_sarvapur_kesarganj_27.312_81.427_4e5e2a77_forecast.json",
        "open_meteo/c/2024/May/xx_nowhere_22.5_80.1.json",
    ])
    geo = file_geography("v")
    rows = df.select("v", *[c.alias(k) for k, c in geo.items()]).collect()
    a, g, k, x = rows
    assert (a.state, a.district, a.place_name_raw, a.lat, a.lon) == ("Andhra Pradesh", "anantapur", "anantapur", 14.678, 77.607)
    assert (g.state, g.district, g.place_name_raw) == ("Goa", "north", "goa")
    assert (k.state, k.district, k.place_name_norm, k.geo_type) == ("Uttar Pradesh", "sarvapur", "kesarganj", "place_name")
    assert x.state is None and x.district == "nowhere" and x.lat == 22.5 and x.lon == 80.1


def test_bulletin_headers(spark):
    df = one_col(spark, ["Max. Temp (°C)", "RH-II", "", None, "Rain (mm)", "DATE", "Wnd Spd", "Soil Moisture", "Direction (Degree)", "T Min"])
    got = {r.v: r.c for r in df.select("v", canonical_header("v").alias("c")).collect()}
    assert got["Max. Temp (°C)"] == "tmax"
    assert got["RH-II"] == "rh ii"
    assert got[""] == "col" and got[None] == "col"
    assert got["Rain (mm)"] == "rainfall" and got["DATE"] == "date" and got["Wnd Spd"] == "wind speed"
    assert got["Soil Moisture"] == "soil moisture" and got["Direction (Degree)"] == "wind direction" and got["T Min"] == "tmin"
