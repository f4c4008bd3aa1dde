"""Gold features: weather lags and rolling windows, seasonality, the forward price label and the snapshot.

All offsets are calendar days: windows order by the day number and use
range frames, so a series with gaps never reads the wrong day. Weather
windows are computed per market before any crop is joined, and all of them
share one window partitioning, hence one shuffle.
"""

from __future__ import annotations

import datetime as _dt
import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilake.functions.dates import ymd
from agrilake.functions.hashing import sha256_hex
from agrilake.operators.quality import assert_unique
from agrilake.operators.silver import prices_long
from agrilake.operators.sinks import write_layer
from agrilake.plans import futures, markets, prices, silver
from agrilake.plans.audit import SERIES_DAY, feed_medians
from agrilake.plans.common import DEFAULT_RUN_TS, work_dir
from agrilake.plans.layers import stored
from agrilake.storage import saved

FEATURE_VERSION = "v1"


def _w(series, lo, hi):
    return Window.partitionBy(*series).orderBy(F.unix_date(F.col("date_utc"))).rangeBetween(lo, hi)


def weather_features(daily: DataFrame, rain_threshold: float = 0.0) -> DataFrame:
    """Lags, rolling sums and spreads, and days since rain per market-day (one window partitioning)."""
    s = ["market_id"]
    rainy_day = F.when(F.col("precip_mm") > rain_threshold, F.col("date_utc"))
    return daily.select(
        "market_id",
        "date_utc",
        F.max("temperature_2m_mean").over(_w(s, -1, -1)).alias("temp_lag_1"),
        F.max("temperature_2m_mean").over(_w(s, -7, -7)).alias("temp_lag_7"),
        F.sum("precip_mm").over(_w(s, -6, 0)).alias("precip_cum_7"),
        F.avg("temperature_2m_mean").over(_w(s, -29, 0)).alias("temp_roll_30"),
        F.stddev_samp("temperature_2m_mean").over(_w(s, -29, 0)).alias("temp_std_30"),
        F.datediff(F.col("date_utc"), F.max(rainy_day).over(_w(s, Window.unboundedPreceding, 0))).cast("int").alias("days_since_rain"),
        "percent_imputed",
    )


def weather_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature one and seven calendar days earlier for each market-day."""
    return weather_features(silver.clean_weather_daily(spark, root, write=False)).select("market_id", "date_utc", "temp_lag_1", "temp_lag_7")


def rolling_weather_features(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rain total and thirty-day temperature mean and spread per market-day."""
    return weather_features(silver.clean_weather_daily(spark, root, write=False)).select(
        "market_id", "date_utc", "precip_cum_7", "temp_roll_30", "temp_std_30"
    )


def days_since_rain(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Days since the latest rainy day on or before each market-day."""
    return weather_features(silver.clean_weather_daily(spark, root, write=False), threshold).select("market_id", "date_utc", "days_since_rain")


def seasonal(dates: DataFrame) -> DataFrame:
    doy = F.dayofyear("date_utc")
    angle = F.lit(2 * math.pi) * doy / F.lit(365.25)
    return dates.select("date_utc", doy.cast("int").alias("day_of_year"), F.sin(angle).alias("doy_sin"), F.cos(angle).alias("doy_cos"))


def seasonal_features(spark: SparkSession, root: str) -> DataFrame:
    """Day of year with its sine and cosine for each priced day."""
    return seasonal(silver.clean_prices_daily(spark, root, write=False).select("date_utc").distinct())


def labels(daily_prices: DataFrame, horizon: int = 7) -> DataFrame:
    modal = daily_prices.filter(F.col("price_type") == "modal").select("market_id", "crop_id", "date_utc", F.col("price_value").alias("price_t"))
    ahead = F.max("price_t").over(_w(["market_id", "crop_id"], horizon, horizon))
    return modal.withColumn("target_pct_change_7d", F.when(F.col("price_t") != 0, F.try_divide(ahead, F.col("price_t")) - 1))


def forward_price_label(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day forward change of the modal price, as a fraction, per market, crop and day."""
    return labels(silver.clean_prices_daily(spark, root, write=False))


def filled_labels(spot: DataFrame, futures_prices: DataFrame, horizon: int = 7) -> DataFrame:
    """The forward price change where a missing later price is taken from the crop's futures.

    spot: state, market, crop, day, price and source. futures_prices: crop, day and price.
    """
    series = Window.partitionBy("state", "market", "crop").orderBy(F.unix_date("day")).rangeBetween(horizon, horizon)
    ahead = F.max(F.struct("price", "source")).over(series)
    later = futures_prices.select("crop", F.date_sub("day", horizon).alias("day"), F.col("price").alias("futures_price"))
    both = spot.withColumn("ahead", ahead).join(later, ["crop", "day"], "left")
    price = F.coalesce("ahead.price", "futures_price")
    source = F.when(F.col("ahead").isNotNull(), F.col("ahead.source")).when(F.col("futures_price").isNotNull(), "ncdex")
    return both.select(
        *SERIES_DAY, F.col("price").alias("price_t"), F.col("source").alias("source_t"), price.alias("price_7d"), source.alias("source_7d"),
        F.when(F.col("price") != 0, price / F.col("price") - 1).alias("target_pct_change_7d"),
    )


def label_filled_prices(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day price changes from the price feed, its gaps filled by trades and, for the later day, by futures."""
    feed, trade = feed_medians(spark, root)
    both = feed.unionByName(trade, allowMissingColumns=True).groupBy(*SERIES_DAY).agg(F.max("price_modal").alias("feed"), F.max("trade_modal").alias("trade"))
    spot = both.select(*SERIES_DAY, F.coalesce("feed", "trade").alias("price"), F.when(F.col("feed").isNotNull(), "agmarknet").otherwise("enam").alias("source"))
    quote = F.when(F.col("unit") == "Rs/Quintal", F.col("price_value")).when(F.col("unit") == "Rs/Kg", F.col("price_value") * 100)
    quotes = futures.load_futures_rows(spark, root).filter("contract_type = 'FUTCOM'").select(silver.place_key("crop_name").alias("crop"), F.col("date_utc").alias("day"), quote.alias("price"))
    return filled_labels(spot, quotes.filter("price is not null").groupBy("crop", "day").agg(F.median("price").alias("price")))


FEATURE_COLUMNS = [
    "feature_id", "market_id", "crop_id", "date_utc", "feature_version", "temp_lag_1", "temp_lag_7", "precip_cum_7",
    "temp_roll_30", "temp_std_30", "days_since_rain", "day_of_year", "doy_sin", "doy_cos", "percent_imputed",
    "price_t", "target_pct_change_7d", "lineage_json", "feature_generation_ts",
]


def feature_rows(spark: SparkSession, root: str, feature_version: str = FEATURE_VERSION,
                 upstream_silver_version: str = silver.CLEANING_VERSION, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The gold feature rows (not written), stored once per session for their default settings."""
    def build():
        return _feature_rows(spark, root, feature_version, upstream_silver_version, run_ts)

    if (feature_version, upstream_silver_version, run_ts) == (FEATURE_VERSION, silver.CLEANING_VERSION, DEFAULT_RUN_TS):
        return stored(spark, root, "gold_features", silver.WEATHER_INPUTS, build)
    return build()


def _feature_rows(spark, root, feature_version, upstream_silver_version, run_ts) -> DataFrame:
    return joined_features(spark, root, labels(silver.clean_prices_daily(spark, root, write=False)), feature_version, upstream_silver_version, run_ts)


def joined_features(spark, root, lab: DataFrame, feature_version=FEATURE_VERSION, upstream_silver_version=silver.CLEANING_VERSION,
                    run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Labelled prices with the weather and season of their market and day."""
    wf = weather_features(silver.clean_weather_daily(spark, root, write=False))
    lineage = json.dumps(
        {
            "agmarknet_silver_prices_daily": upstream_silver_version,
            "openmeteo_silver_weather_daily": upstream_silver_version,
        },
        sort_keys=True,
    )
    joined = lab.join(wf, ["market_id", "date_utc"], "left")
    joined = joined.join(seasonal(lab.select("date_utc").distinct()), "date_utc", "left")
    return joined.withColumns(
        {
            "feature_version": F.lit(feature_version),
            "feature_id": sha256_hex(F.concat_ws("|", "market_id", "crop_id", ymd("date_utc"), F.lit(feature_version))),
            "lineage_json": F.lit(lineage),
            "feature_generation_ts": F.lit(run_ts).cast("timestamp_ntz"),
        }
    ).select(*FEATURE_COLUMNS)


def build_price_features(spark: SparkSession, root: str, feature_version: str = FEATURE_VERSION,
                         upstream_silver_version: str = silver.CLEANING_VERSION, out: str | None = None) -> DataFrame:
    """Write the versioned gold feature snapshot and return it read back, key checked."""
    rows = feature_rows(spark, root, feature_version, upstream_silver_version)
    path = out or work_dir(spark, f"gold_features_{feature_version}")
    rows.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    assert_unique(back, ["market_id", "crop_id", "date_utc"], "gold features")
    return back


def refresh_table(table: str, rows: DataFrame) -> DataFrame:
    """Bring a stored feature table to `rows` and return what changed in its prices and labels.

    The table is partitioned by month, and only months in which any column of a row differs are written again.
    """
    spark, key = rows.sparkSession, ["market_id", "crop_id", "date_utc"]

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(*key, F.struct("price_t", "target_pct_change_7d", F.xxhash64(*FEATURE_COLUMNS).alias("all")).alias(name))

    old, new = F.col("old"), F.col("new")
    pairs = side(spark.read.parquet(table), "old").join(side(rows, "new"), key, "full_outer")
    changes = pairs.filter(~old["all"].eqNullSafe(new["all"])).transform(saved)
    month = F.trunc("date_utc", "month").alias("month")
    months = changes.select(month).distinct()
    write_layer(rows.select("*", month).join(months, "month", "left_semi"), table, ["month"], sort_by=key)
    emptied = months.join(rows.select(month).distinct(), "month", "left_anti").collect()  # a calendar's worth at most
    for r in emptied:
        rows.limit(0).write.mode("overwrite").parquet(f"{table}/month={r.month}")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    differs = old.isNull() | new.isNull() | ~old["price_t"].eqNullSafe(new["price_t"]) | ~old["target_pct_change_7d"].eqNullSafe(new["target_pct_change_7d"])
    values = [s[c].alias(f"{n}_{short}") for c, short in (("price_t", "price_t"), ("target_pct_change_7d", "target")) for s, n in ((old, "old"), (new, "new"))]
    return changes.filter(differs).select(*key, change.alias("change"), *values)


def refresh_price_features(spark: SparkSession, root: str, cut: _dt.datetime | None = None, table: str | None = None) -> DataFrame:
    """Store the features as they were before the files from `cut` on landed, then bring the table up to date.

    One row for each price or label that late files added, corrected or withdrew.
    """
    cut = cut or prices.early_cut(prices.price_lines(spark, root))
    before = prices_long(prices.latest_prices_before(spark, root, cut), markets.build_market_master(spark, root, write=False))
    table = table or work_dir(spark, "gold_features_by_month")
    old = joined_features(spark, root, labels(before))
    write_layer(old.withColumn("month", F.trunc("date_utc", "month")), table, ["month"], sort_by=["market_id", "crop_id", "date_utc"])
    return refresh_table(table, feature_rows(spark, root))
