"""Silver daily tables: weather per market and long daily prices, from the current bronze history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.dates import ymd
from agrilake.functions.hashing import sha256_hex
from agrilake.functions.text import canonical_state, place_key
from agrilake.operators import silver as S
from agrilake.operators.nearby import best_nearby
from agrilake.operators.quality import assert_unique
from agrilake.plans import futures as fut
from agrilake.plans import markets as mk
from agrilake.plans import prices, trades
from agrilake.plans import weather as wx
from agrilake.plans.common import work_dir
from agrilake.plans.layers import stored

WEATHER_INPUTS = ["price_lines", "geocode_candidates", "weather_files"]
PRICE_INPUTS = ["price_lines", "geocode_candidates"]

CLEANING_VERSION = "v1"


def weather_locations(latest: DataFrame) -> DataFrame:
    """Distinct weather locations: file-name coordinates and place name of the history."""
    return latest.select("lat", "lon", "place_name_norm").distinct()


def map_weather_to_markets(spark: SparkSession, root: str, max_km: float = 25.0) -> DataFrame:
    """Each market's weather location: nearest within max_km, else the same place name."""
    master = mk.build_market_master(spark, root, write=False)
    locs = weather_locations(wx.weather_versions(spark, root))
    return S.map_to_markets(master, locs, max_km).select("market_id", "lat", "lon", "match", "distance_km")


def _merged(spark: SparkSession, root: str) -> DataFrame:
    latest = wx.latest_weather(spark, root)
    conv = S.silver_units(latest)
    master = mk.build_market_master(spark, root, write=False)
    mapping = S.map_to_markets(master, weather_locations(wx.weather_versions(spark, root)))
    j = conv.join(
        mapping.select("market_id", F.col("lat").alias("map_lat"), F.col("lon").alias("map_lon")),
        (conv["lat"] == F.col("map_lat")) & (conv["lon"] == F.col("map_lon")),
        "inner",
    )
    return S.merge_by_median(j, ["market_id", "date"])


def merge_weather_by_median(spark: SparkSession, root: str) -> DataFrame:
    """One weather row per market and day: medians of measures, mode of wind direction."""
    return _merged(spark, root).select(
        "market_id", "date", "lat", "lon", "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min",
        "relative_humidity_2m_mean", "wind_speed_10m_mean", "wind_direction_10m_dominant", "precip_mm",
        "precip_alt_mm", "upstream_file_ids",
    )


def _filled(spark: SparkSession, root: str) -> DataFrame:
    def build():
        merged = _merged(spark, root)
        return S.fill_short_gaps(merged, "market_id", "date", S.LINEAR_MEASURES, [S.DIRECTION], counted=S.SILVER_MEASURES)

    return stored(spark, root, "weather_filled", WEATHER_INPUTS, build)


def fill_short_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per market on a full calendar, gaps of up to two days interpolated."""
    return _filled(spark, root).select(
        "market_id", "date", "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min",
        "relative_humidity_2m_mean", "wind_speed_10m_mean", "wind_direction_10m_dominant", "precip_mm", "imputed_count",
    )


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return S.weather_quality(_filled(spark, root))


def flag_weather_quality(spark: SparkSession, root: str) -> DataFrame:
    """Outlier flag, imputed share and quality code of each filled market-day."""
    return _flagged(spark, root).select("market_id", "date", "is_outlier", "percent_imputed", "quality_flag")


def weather_daily(spark: SparkSession, root: str, cleaning_version: str = CLEANING_VERSION) -> DataFrame:
    """The silver weather table with every measure (not written)."""
    return stored(spark, root, f"silver_weather_{cleaning_version}", WEATHER_INPUTS,
                  lambda: _weather_daily(spark, root, cleaning_version))


def _weather_daily(spark: SparkSession, root: str, cleaning_version: str) -> DataFrame:
    f = _flagged(spark, root)
    return f.select(
        sha256_hex(F.concat_ws("|", "market_id", ymd("date"))).alias("weather_id"),
        "market_id",
        F.col("date").alias("date_utc"),
        *[c for c in S.SILVER_MEASURES if c != S.DIRECTION],
        "precip_alt_mm",
        F.round(S.DIRECTION).cast("int").alias(S.DIRECTION),
        "percent_imputed",
        "quality_flag",
        "is_outlier",
        "imputed_count",
        F.lit("open_meteo").alias("data_source"),
        F.coalesce(F.col("upstream_file_ids"), F.array().cast("array<string>")).alias("upstream_file_ids"),
        F.when(F.col("imputed_count") > 0, "linear_2d").alias("imputed_by"),
        F.lit(cleaning_version).alias("cleaning_version"),
    )


def clean_weather_daily(spark: SparkSession, root: str, cleaning_version: str = CLEANING_VERSION,
                        out: str | None = None, write: bool = True) -> DataFrame:
    """The silver daily weather table per market."""
    daily = weather_daily(spark, root, cleaning_version).select(
        "weather_id", "market_id", "date_utc", "temperature_2m_mean", "precip_mm", S.DIRECTION, "percent_imputed",
        "quality_flag", "data_source", "upstream_file_ids", "imputed_by", "cleaning_version",
    )
    if write:
        path = out or work_dir(spark, "silver_weather_daily")
        daily.write.mode("overwrite").parquet(path)
        daily = spark.read.parquet(path)
        assert_unique(daily, ["market_id", "date_utc"], "silver weather")
    return daily


def _long(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    def build():
        latest = prices.stored_history(spark, root).filter("is_latest")
        return S.prices_long(latest, mk.build_market_master(spark, root, write=False), exact=exact, dated=True).drop("price_id")

    # Ids hardly compress and follow from the other columns, so they are not stored here.
    return stored(spark, root, f"prices_long_{'exact' if exact else 'approx'}", PRICE_INPUTS, build).withColumn("price_id", S.price_id())


LONG_COLUMNS = ["price_id", "market_id", "crop_id", "date_utc", "price_type", "price_value", "unit", "source"]


def prices_long(spark: SparkSession, root: str) -> DataFrame:
    """One price per market, crop, day and type, varieties and grades merged by median."""
    return _long(spark, root).select(*LONG_COLUMNS)


def approx_price_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians for the same groups as prices_long, within a small rank error."""
    return _long(spark, root, exact=False).select("market_id", "crop_id", "date_utc", "price_type", "price_value")


def clean_prices_daily(spark: SparkSession, root: str, out: str | None = None, write: bool = True) -> DataFrame:
    """The silver daily price table, with the landing time of its newest source file."""
    daily = _long(spark, root).select(*LONG_COLUMNS, "source_ts")
    if write:
        path = out or work_dir(spark, "silver_prices_daily")
        daily.write.mode("overwrite").parquet(path)
        daily = spark.read.parquet(path)
        assert_unique(daily, ["market_id", "crop_id", "date_utc", "price_type"], "silver prices")
    return daily


def compare_nearby_markets(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    """For each market, crop and day, the nearby market with the best modal price and its gain over the own price."""
    modal = clean_prices_daily(spark, root, write=False).filter("price_type = 'modal'").select("market_id", "crop_id", "date_utc", F.col("price_value").alias("price"))
    return best_nearby(modal, mk.build_market_master(spark, root, write=False), max_km)


def fill_by_source_priority(spark: SparkSession, root: str) -> DataFrame:
    """Modal price per state, market, crop and day from the price feed, else trades, else futures by crop and day."""
    p_latest = prices.version_price_rows(spark, root).filter("is_latest")
    p = p_latest.select(
        place_key(canonical_state("state_name")).alias("state_key"), place_key("market_name").alias("market_key"),
        place_key("commodity_name").alias("crop_id"), F.col("reported_date").alias("date_utc"), F.col("modal_price").alias("v"),
    ).groupBy("state_key", "market_key", "crop_id", "date_utc").agg(F.median("v").alias("price_feed"))
    t_latest = trades.trade_history(trades.trade_lines(spark, root)).filter((F.col("outcome") != "skipped") & F.col("is_latest"))
    t = t_latest.select(
        place_key(canonical_state("state")).alias("state_key"), place_key("apmc").alias("market_key"),
        place_key("commodity").alias("crop_id"), F.col("reported_date").alias("date_utc"), F.col("modal_price").alias("v"),
    ).groupBy("state_key", "market_key", "crop_id", "date_utc").agg(F.median("v").alias("trade_feed"))
    f = fut.futures_quotes(fut.futures_rows(spark, root)).select(
        place_key("crop_name").alias("crop_id"), "date_utc", F.col("price_value").alias("v")
    ).filter(F.col("crop_id").isNotNull() & F.col("date_utc").isNotNull()).groupBy("crop_id", "date_utc").agg(
        F.median("v").alias("futures_feed")
    )
    keys = ["state_key", "market_key", "crop_id", "date_utc"]
    both = p.join(t, keys, "full_outer").join(f, ["crop_id", "date_utc"], "left")
    value = F.coalesce("price_feed", "trade_feed", "futures_feed")
    source = (
        F.when(F.col("price_feed").isNotNull(), "agmarknet")
        .when(F.col("trade_feed").isNotNull(), "enam")
        .when(F.col("futures_feed").isNotNull(), "ncdex")
    )
    return both.select(
        F.col("state_key").alias("state"), F.col("market_key").alias("market"), "crop_id", "date_utc",
        value.alias("price_value"), source.alias("source"),
    )
