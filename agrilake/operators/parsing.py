"""Typing, validation and quality flags of raw records, one pass per feed.

Each function maps record rows (with a `fields` string map and, for prices,
the raw `record` text) to typed columns plus the quality flags and a reject
reason. Nothing here shuffles: all of it is row-local expression work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilake.functions.dates import PRICE_DATE_FORMATS, parse_date
from agrilake.functions.numbers import json_measure, plain_decimal
from agrilake.functions.text import clean_text, place_key, utrim
from agrilake.sources.records import as_written, is_json_string

PRICE_TEXT = ["state_name", "district_name", "market_name", "variety", "grade", "commodity_name"]
PRICE_MEASURES = ["arrivals", "min_price", "max_price", "modal_price"]
PRICE_REQUIRED = ["state_name", "district_name", "market_name", "commodity_name", "reported_date"]
PRICE_RAW_FIELDS = [
    "state_name", "district_name", "market_name", "variety", "group", "arrivals", "min_price",
    "max_price", "modal_price", "reported_date", "grade", "commodity_name",
]

TRADE_TEXT = {"state": "state", "apmc": "apmc", "commodity": "commodity", "status": "status", "commodity_uom": "Commodity_Uom"}
TRADE_MEASURES = ["min_price", "modal_price", "max_price", "commodity_arrivals", "commodity_traded"]

WEATHER_MEASURES = [
    "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min", "cloud_cover_mean",
    "relative_humidity_2m_max", "relative_humidity_2m_min", "relative_humidity_2m_mean",
    "wind_speed_10m_max", "wind_speed_10m_min", "wind_speed_10m_mean",
    "wet_bulb_temperature_2m_min", "wet_bulb_temperature_2m_max", "wet_bulb_temperature_2m_mean",
    "wind_direction_10m_dominant", "rain_sum", "precipitation_sum",
]


def _field(key: str) -> Column:
    return F.col("fields")[key]


def _absent(key: str) -> Column:
    return ~F.map_contains_key(F.col("fields"), key)


def _json_null(key: str) -> Column:
    return F.map_contains_key(F.col("fields"), key) & _field(key).isNull()


def _count(conds: list[Column]) -> Column:
    return sum((c.cast("int") for c in conds), F.lit(0)).cast("int")


def price_quality(required=PRICE_REQUIRED, measures=PRICE_MEASURES) -> dict[str, Column]:
    """has_nulls, is_complete and null_field_count judged on the raw record.

    A required field that is absent, JSON null or exactly '' counts; a measure
    counts only when it is JSON null.
    """
    missing = [(_absent(k) | _json_null(k) | (_field(k) == "")) for k in required]
    missing = [F.coalesce(m, F.lit(True)) for m in missing]
    nulls = [_json_null(k) for k in measures]
    return {
        "has_nulls": _count(nulls) > 0,
        "is_complete": _count(missing) == 0,
        "null_field_count": _count(missing + nulls),
    }


def typed_prices(records: DataFrame, date_formats=PRICE_DATE_FORMATS) -> DataFrame:
    """Typed price columns, quality flags and reject_reason (null for accepted records)."""
    cols = {k: clean_text(_field(k)) for k in PRICE_TEXT}
    cols["commodity_group"] = clean_text(_field("group"))
    for m in PRICE_MEASURES:
        cols[m] = json_measure(_field(m), is_json_string("record", m))
    raw_date = utrim(_field("reported_date"))
    cols["reported_date"] = parse_date(_field("reported_date"), date_formats)
    df = records.withColumns(cols).withColumns(price_quality())
    reason = (
        F.when(raw_date.isNull() | (raw_date == ""), "missing_date")
        .when(F.col("reported_date").isNull(), "bad_date")
        .when(F.col("market_name").isNull() | F.col("commodity_name").isNull(), "missing_key")
    )
    return df.withColumns(
        {
            "reject_reason": reason,
            "market_name_norm": place_key("market_name"),
            "country": F.lit("IN"),
            "year": F.year("reported_date"),
            "month": F.month("reported_date"),
            "day": F.dayofmonth("reported_date"),
        }
    )


def raw_price_fields(records: DataFrame) -> DataFrame:
    """The twelve raw price fields as text (null or absent as null)."""
    return records.withColumns({k: as_written("record", F.lit(k), _field(k)) for k in PRICE_RAW_FIELDS})


def typed_trades(records: DataFrame) -> DataFrame:
    """Typed trade columns and a validity flag; the trade day comes from created_at."""
    cols = {out: clean_text(_field(src)) for out, src in TRADE_TEXT.items()}
    for m in TRADE_MEASURES:
        cols[m] = plain_decimal(_field(m))
    created = utrim(_field("created_at"))
    day_text = F.regexp_extract(created, r"^([^ T]*)", 1)
    cols["reported_date"] = F.try_to_date(day_text, "yyyy-MM-dd")
    df = records.withColumns(cols)
    return df.withColumns(
        {
            "apmc_norm": place_key("apmc"),
            "is_valid": F.col("reported_date").isNotNull() & F.col("apmc").isNotNull() & F.col("commodity").isNotNull(),
        }
    )


def typed_weather(elements: DataFrame) -> DataFrame:
    """Typed daily weather: the date before 'T' and 16 measures; flags per the raw element.

    Measures are read in one lambda over the measure names, so the generated
    code stays small however many measures a feed carries.
    """
    names = F.array(*[F.lit(m) for m in WEATHER_MEASURES])
    fields = F.col("fields")

    def read(n):
        v = fields[n]
        d = v.try_cast("double")
        return F.struct(
            F.map_contains_key(fields, n).alias("present"),
            F.when(~F.isnan(d), d).alias("value"),
        )

    parsed = elements.withColumn("__m", F.transform(names, read))
    cols = {m: F.get(F.col("__m"), i)["value"] for i, m in enumerate(WEATHER_MEASURES)}
    d = F.substring_index(utrim(fields["date"]), "T", 1)
    cols["date"] = F.try_to_date(d, "yyyy-MM-dd")
    absent = F.size(F.filter("__m", lambda e: ~e["present"]))
    nullish = F.size(F.filter("__m", lambda e: e["present"] & e["value"].isNull()))
    flags = {
        "is_complete": absent == 0,
        "has_nulls": nullish > 0,
        "null_field_count": (absent + nullish).cast("int"),
    }
    return parsed.withColumns(cols).withColumns(flags).drop("__m")


def typed_futures(rows: DataFrame) -> DataFrame:
    """Typed futures quotes from sheet rows."""
    price_raw = F.col("close_price")
    price = plain_decimal(price_raw)
    td = utrim(F.col("trade_date"))
    return rows.withColumns(
        {
            "crop_name": F.when(F.upper(utrim("tckr_symb")) != "", F.upper(utrim("tckr_symb"))),
            "contract_type": F.col("instrument_type"),
            "price_value": price,
            "unit": F.col("price_unit"),
            "date_utc": F.coalesce(F.try_to_date(td, "yyyy-MM-dd"), F.try_to_date(td, "dd-MMM-yyyy")),
            "original_record_index": F.col("row_no"),
            "parse_warnings": F.when(price_raw.isNull(), "price_missing").when(price.isNull(), "price_unparsed"),
        }
    )
