"""Silver layer: weather mapped to markets, converted, merged, gap-filled and flagged; long daily prices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.dates import ymd
from agrilake.functions.hashing import sha256_hex
from agrilake.functions.text import place_key

EARTH_RADIUS_KM = 6371.0
GRID_DEG = 0.25

TEMPERATURES = [
    "temperature_2m_mean", "temperature_2m_max", "temperature_2m_min",
    "wet_bulb_temperature_2m_min", "wet_bulb_temperature_2m_max", "wet_bulb_temperature_2m_mean",
]
HUMIDITY_CLOUD = ["relative_humidity_2m_max", "relative_humidity_2m_min", "relative_humidity_2m_mean", "cloud_cover_mean"]
WIND_SPEEDS = ["wind_speed_10m_max", "wind_speed_10m_min", "wind_speed_10m_mean"]
DIRECTION = "wind_direction_10m_dominant"
SILVER_MEASURES = [*TEMPERATURES, *HUMIDITY_CLOUD, *WIND_SPEEDS, DIRECTION, "precip_mm"]
LINEAR_MEASURES = [m for m in SILVER_MEASURES if m != DIRECTION] + ["precip_alt_mm"]
MEDIAN_MEASURES = [*TEMPERATURES, *HUMIDITY_CLOUD, *WIND_SPEEDS, "precip_mm", "precip_alt_mm"]

# Physical bounds (inclusive) for the outlier flag, per measure group.
DEFAULT_BOUNDS = {
    **{m: (-30.0, 55.0) for m in TEMPERATURES},
    **{m: (0.0, 100.0) for m in HUMIDITY_CLOUD},
    **{m: (0.0, 60.0) for m in WIND_SPEEDS},
    DIRECTION: (0.0, 360.0),
    "precip_mm": (0.0, 1000.0),
}


def silver_units(latest: DataFrame) -> DataFrame:
    """Wind speeds from km/h to m/s; precip_mm is precipitation, else rain; precip_alt_mm the rain when both exist."""
    conv = {m: F.col(m) / 3.6 for m in WIND_SPEEDS}
    conv["precip_mm"] = F.coalesce(F.col("precipitation_sum"), F.col("rain_sum"))
    conv["precip_alt_mm"] = F.when(F.col("precipitation_sum").isNotNull() & F.col("rain_sum").isNotNull(), F.col("rain_sum"))
    return latest.withColumns(conv)


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    r = F.radians
    dlat = r(lat2) - r(lat1)
    dlon = r(lon2) - r(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(r(lat1)) * F.cos(r(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def cells_around(lat, lon, max_km: float) -> F.Column:
    """Grid cells (i, j) that can hold points within max_km of (lat, lon)."""
    km_per_deg = math.pi * EARTH_RADIUS_KM / 180.0
    di = int(math.ceil(max_km / (km_per_deg * GRID_DEG)))
    i0 = F.floor(lat / GRID_DEG).cast("int")
    j0 = F.floor(lon / GRID_DEG).cast("int")
    band = F.least(F.lit(89.9), F.abs(lat) + F.lit(di * GRID_DEG))
    dj = F.ceil(F.lit(max_km) / (F.lit(km_per_deg * GRID_DEG) * F.cos(F.radians(band)))).cast("int")
    ii = F.sequence(i0 - di, i0 + di)
    jj = F.sequence(j0 - dj, j0 + dj)
    return F.flatten(F.transform(ii, lambda i: F.transform(jj, lambda j: F.struct(i.alias("i"), j.alias("j")))))


def map_to_markets(markets: DataFrame, locations: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Assign each market its weather location: nearest within max_km, else one with its place name.

    Nearest search is an equi-join on grid cells: every market lists the few
    cells that can hold a location within range, locations sit in one cell
    each, and only those pairs are measured. No market is compared with
    every location.
    """
    locs = locations.select(
        F.col("lat").alias("loc_lat"), F.col("lon").alias("loc_lon"), "place_name_norm",
        F.floor(F.col("lat") / GRID_DEG).cast("int").alias("i"), F.floor(F.col("lon") / GRID_DEG).cast("int").alias("j"),
    )
    located = markets.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cand = located.select("market_id", "lat", "lon", F.explode(cells_around(F.col("lat"), F.col("lon"), max_km)).alias("c")).select(
        "market_id", "lat", "lon", "c.i", "c.j"
    )
    located_locs = locs.filter(F.col("loc_lat").isNotNull() & F.col("loc_lon").isNotNull())
    pairs = cand.join(located_locs, ["i", "j"], "inner")
    pairs = pairs.withColumn("d", haversine_km("lat", "lon", "loc_lat", "loc_lon")).filter(F.col("d") <= max_km)
    nearest = pairs.groupBy("market_id").agg(
        F.min_by(F.struct("loc_lat", "loc_lon", "d"), F.struct("d", "loc_lat", "loc_lon")).alias("__b")
    ).select("market_id", F.col("__b.loc_lat").alias("lat"), F.col("__b.loc_lon").alias("lon"),
             F.lit("distance").alias("match"), F.col("__b.d").alias("distance_km"))
    rest = markets.join(nearest.select("market_id"), "market_id", "left_anti").withColumn("__p", place_key("market_name"))
    by_name = rest.join(located_locs.withColumnRenamed("place_name_norm", "__p"), "__p", "inner")
    named = by_name.groupBy("market_id").agg(F.min(F.struct("loc_lat", "loc_lon")).alias("__b")).select(
        "market_id", F.col("__b.loc_lat").alias("lat"), F.col("__b.loc_lon").alias("lon"),
        F.lit("name").alias("match"), F.lit(None).cast("double").alias("distance_km"),
    )
    return nearest.unionByName(named)


def merge_by_median(rows: DataFrame, key: list[str], measures: list[str] = MEDIAN_MEASURES) -> DataFrame:
    """One row per key: median of each measure's non-null values, mode of wind direction, source file ids."""
    aggs = [F.median(m).alias(m) for m in measures]
    aggs.append(F.mode(DIRECTION, True).alias(DIRECTION))
    aggs.append(F.sort_array(F.collect_set("file_id")).alias("upstream_file_ids"))
    aggs.append(F.first("map_lat").alias("lat"))
    aggs.append(F.first("map_lon").alias("lon"))
    return rows.groupBy(*key).agg(*aggs)


def fill_short_gaps(df: DataFrame, series: str, date_col: str, linear: list[str], carried: list[str],
                    max_gap: int = 2, counted: list[str] | None = None) -> DataFrame:
    """Fill runs of at most max_gap missing days between observed values.

    A calendar from each series' first to last date is built, then for each
    measure the previous and next observed values are sought within max_gap days
    each way, as a value further off can't end a short gap. Linear measures
    interpolate by day; carried measures repeat the previous value. Longer runs
    and edges stay null; observed values never change. Adds imputed_count, the filled measures among `counted` (all by default).
    """
    counted = [*linear, *carried] if counted is None else counted
    span = df.groupBy(series).agg(F.min(date_col).alias("__lo"), F.max(date_col).alias("__hi"))
    cal = span.select(series, F.explode(F.sequence("__lo", "__hi")).alias(date_col))
    full = cal.join(df, [series, date_col], "left")
    dnum = F.unix_date(F.col(date_col))
    back = Window.partitionBy(series).orderBy(dnum).rowsBetween(-max_gap, -1)
    fwd = Window.partitionBy(series).orderBy(dnum).rowsBetween(1, max_gap)
    out_cols = {}
    flags = []
    for m in [*linear, *carried]:
        obs = F.col(m).isNotNull()
        prev_d = F.last(F.when(obs, dnum), ignorenulls=True).over(back)
        prev_v = F.last(F.when(obs, F.col(m)), ignorenulls=True).over(back)
        next_d = F.first(F.when(obs, dnum), ignorenulls=True).over(fwd)
        next_v = F.first(F.when(obs, F.col(m)), ignorenulls=True).over(fwd)
        short = (~obs) & prev_d.isNotNull() & next_d.isNotNull() & ((next_d - prev_d - 1) <= max_gap)
        if m in linear:
            val = prev_v + (next_v - prev_v) * (dnum - prev_d) / (next_d - prev_d)
        else:
            val = prev_v
        out_cols[m] = F.when(obs, F.col(m)).when(short, val)
        if m in counted:
            flags.append(short.cast("int"))
    return full.withColumns({**out_cols, "imputed_count": sum(flags, F.lit(0)).cast("int")})


def weather_quality(df: DataFrame, bounds: dict | None = None, measures: list[str] = SILVER_MEASURES) -> DataFrame:
    """is_outlier, percent_imputed and quality_flag (0 good, 1 imputed, 2 outlier or low coverage)."""
    bounds = DEFAULT_BOUNDS if bounds is None else bounds
    out = [
        F.coalesce(~F.col(m).between(lo, hi), F.lit(False)).cast("int")
        for m, (lo, hi) in bounds.items() if m in measures
    ]
    present = sum((F.col(m).isNotNull().cast("int") for m in measures), F.lit(0))
    n = len(measures)
    return df.withColumns(
        {
            "is_outlier": sum(out, F.lit(0)) > 0,
            "percent_imputed": F.col("imputed_count") * 100.0 / n,
            "__present": present,
        }
    ).withColumn(
        "quality_flag",
        F.when(F.col("is_outlier") | (F.col("__present") <= n // 2), 2).when(F.col("imputed_count") > 0, 1).otherwise(0).cast("smallint"),
    ).drop("__present")


PRICE_TYPES = [("modal", "modal_price"), ("min", "min_price"), ("max", "max_price"), ("arrival", "arrivals")]


def price_id() -> F.Column:
    return sha256_hex(F.concat_ws("|", "market_id", "crop_id", ymd("date_utc"), "price_type"))


def prices_long(latest: DataFrame, markets: DataFrame, exact: bool = True, accuracy: int = 10000, dated: bool = False) -> DataFrame:
    """One value per market, crop, day and price type; varieties and grades merged by median.

    With exact=False the median is percentile_approx, whose answer is a value
    of the group within a rank error of 1/accuracy of the group size.
    With dated=True, source_ts is the newest landed_at of the rows that a value comes from.
    Each row of `latest` is shuffled once; its prices become rows of their own only after they are merged.
    """
    mk = markets.select("market_id")
    keyed = latest.select(
        sha256_hex(F.concat_ws("|", *[F.coalesce(place_key(c), F.lit("")) for c in ("state_name", "district_name", "market_name")])).alias("market_id"),
        place_key("commodity_name").alias("crop_id"), F.col("reported_date").alias("date_utc"),
        *[F.col(c).cast("double").alias(t) for t, c in PRICE_TYPES], *(["landed_at"] if dated else []),
    ).join(mk, "market_id", "inner")

    def merged(price_type: str) -> F.Column:
        value = F.median(price_type) if exact else F.percentile_approx(price_type, 0.5, accuracy)
        newest = [F.max(F.when(F.col(price_type).isNotNull(), F.col("landed_at"))).alias("source_ts")] if dated else []
        return F.struct(F.lit(price_type).alias("price_type"), value.cast("double").alias("price_value"), *newest)

    days = keyed.groupBy("market_id", "crop_id", "date_utc").agg(F.array(*[merged(t) for t, _ in PRICE_TYPES]).alias("prices"))
    return days.select("market_id", "crop_id", "date_utc", F.inline("prices")).filter(F.col("price_value").isNotNull()).withColumns(
        {
            "unit": F.when(F.col("price_type") == "arrival", "Tonnes").otherwise("Rs/Quintal"),
            "source": F.lit("agmarknet"),
            "price_id": price_id(),
        }
    )
