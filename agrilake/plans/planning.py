"""Collection planning: what the price and weather collectors still have to fetch.

The collectors themselves are network tools; these jobs compute their work
lists from the stored dropdowns, the market dimension and the done-sets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.hashing import sha256_hex
from agrilake.functions.numbers import py_float_text
from agrilake.functions.paths import month_folder, name_iso_date
from agrilake.functions.text import filename_stem, utrim
from agrilake.operators.dimensions import market_id_of
from agrilake.plans import documents, markets, prices
from agrilake.sources.html import query_param
from agrilake.sources.landed import FILE_KEY
from agrilake.sources.records import price_objects
from agrilake.sources.tables import read_table

PRICE_BASE_URL = "https://mandi-prices.example/SearchCmmMkt.aspx"
DEFAULT_START = _dt.date(2024, 6, 1)
DEFAULT_END = _dt.date(2024, 6, 30)
DEFAULT_TODAY = _dt.date(2024, 12, 31)
WEATHER_MODES = ("archive", "forecast")

# Reference SQL (DuckDB) for the commodity-day request grid of June 2024 (the default range),
# built on the dropdown reference SQL.
REQUEST_GRID_SQL = """
WITH o AS ({dropdowns}),
e AS (SELECT DISTINCT option_value, option_text FROM o WHERE select_id = 'ddlCommodity'),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
g AS (SELECT option_value AS commodity_id, option_text AS commodity_name, day, strftime(day, '%d-%b-%Y') AS ds FROM e, d)
SELECT commodity_id, commodity_name, day,
       'https://mandi-prices.example/SearchCmmMkt.aspx?Tx_State=0&Tx_District=0&Tx_Market=0&Tx_Trend=2'
       || '&DateFrom=' || ds || '&DateTo=' || ds || '&Fr_Date=' || ds || '&To_Date=' || ds
       || '&Tx_CommodityHead=' || replace(url_encode(commodity_name), '%20', '+')
       || '&Tx_Commodity=' || replace(url_encode(commodity_id), '%20', '+') AS url,
       strftime(day, '%Y/%b/%Y-%m-%d') || '.jsonl.gz' AS target_path
FROM g
""".replace("{dropdowns}", documents.DROPDOWN_OPTIONS_SQL)

# Reference SQL (DuckDB) for the requests of that grid not yet recorded as done.
PENDING_PRICE_REQUESTS_SQL = "SELECT * FROM (" + REQUEST_GRID_SQL + """) g
WHERE url NOT IN (
    SELECT trim(entry, ' \t\n\r') FROM done_keys WHERE cache_name = 'price_urls' AND trim(entry, ' \t\n\r') <> ''
)
"""


def _form(name: str, value) -> F.Column:
    return F.concat(F.lit(name + "="), F.url_encode(value))


def price_request_grid(entities: DataFrame, start: _dt.date, end: _dt.date, base_url: str = PRICE_BASE_URL) -> DataFrame:
    """Every commodity crossed with every day of [start, end] with its request URL and target path.

    The days are a literal sequence exploded per entity, so the grid needs no
    join; a reversed range gives no rows.
    """
    if end < start:
        return entities.limit(0).select(
            F.col("option_value").alias("commodity_id"), F.col("option_text").alias("commodity_name"),
            F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("target_path"),
        )
    days = F.sequence(F.lit(start), F.lit(end))
    g = entities.select(
        F.col("option_value").alias("commodity_id"), F.col("option_text").alias("commodity_name"), F.explode(days).alias("day")
    )
    d = F.date_format("day", "dd-MMM-yyyy")
    query = F.concat_ws(
        "&",
        F.lit("Tx_State=0"), F.lit("Tx_District=0"), F.lit("Tx_Market=0"), F.lit("Tx_Trend=2"),
        _form("DateFrom", d), _form("DateTo", d), _form("Fr_Date", d), _form("To_Date", d),
        _form("Tx_CommodityHead", F.col("commodity_name")), _form("Tx_Commodity", F.col("commodity_id")),
    )
    return g.select(
        "commodity_id", "commodity_name", "day",
        F.concat(F.lit(base_url + "?"), query).alias("url"),
        F.concat(month_folder("day"), F.date_format("day", "yyyy-MM-dd"), F.lit(".jsonl.gz")).alias("target_path"),
    )


def commodity_entities(spark: SparkSession, root: str) -> DataFrame:
    opts = documents.dropdown_options(spark, root)
    return opts.filter(F.col("select_id") == "ddlCommodity").select("option_value", "option_text").distinct()


def request_grid(spark: SparkSession, root: str, start: _dt.date = DEFAULT_START, end: _dt.date = DEFAULT_END,
                 base_url: str = PRICE_BASE_URL) -> DataFrame:
    """Each price request of the commodity dropdown for every day of the range."""
    return price_request_grid(commodity_entities(spark, root), start, end, base_url)


TRADE_URL = "https://trade-prices.example/trade_data_list"
FUTURES_URL = "https://futures-archive.example/bhavcopy"
BULLETIN_URL = "https://agromet-bulletins.example/DistrictBulletin.php"


def feed_requests(districts: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Every request for trades, futures and district bulletins of the days from start to end.

    districts: the state and district codes that have bulletins.
    """
    if end < start:
        raise ValueError(f"bulletins need a range of days that runs forward, not {start} to {end}")
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    iso, none = F.date_format("day", "yyyy-MM-dd"), F.lit(None).cast("string")
    one = districts.sparkSession.range(1).select(none.alias("state"), none.alias("district"), days)
    form = ("language=en&stateName=--+All+--&apmcName=--+Select+APMCs+--&commodityName=--+Select+Commodity+--&fromDate=", "&toDate=")
    query = F.concat(F.lit("?file_type_both=final&type_both=bhavcopy&bhavcopy_for=both&filedate_both="), F.date_format("day", "dd-MMM-yyyy"), F.lit("&format_both=file"))

    def requests(rows: DataFrame, feed: str, url: F.Column, body: F.Column, file: F.Column) -> DataFrame:
        return rows.select(F.lit(feed).alias("feed"), "state", "district", "day", url.alias("url"), body.alias("form"), F.concat(month_folder("day"), file).alias("target_path"))

    def coded(column: str) -> F.Column:
        return F.replace(F.url_encode(column), F.lit("+"), F.lit("%20"))

    trades = requests(one, "trades", F.lit(TRADE_URL), F.concat(F.lit(form[0]), iso, F.lit(form[1]), iso), F.concat(iso, F.lit(".jsonl.gz")))
    futures = requests(one, "futures", F.concat(F.lit(FUTURES_URL), query), none, F.concat(iso, F.lit(".zip")))
    url = F.concat(F.lit(f"{BULLETIN_URL}?state="), coded("state"), F.lit("&district="), coded("district"), F.lit("&date="), iso, F.lit("&language=English"))
    state = filename_stem("state")
    file = F.concat(state, F.lit("/"), F.lower(F.concat_ws("_", state, filename_stem("district"), iso)), F.lit(".pdf"))
    bulletins = requests(districts.select("state", "district", days), "bulletins", url, none, file)
    return trades.unionByName(futures).unionByName(bulletins)


def plan_feed_requests(spark: SparkSession, root: str, start: _dt.date = DEFAULT_START, end: _dt.date = DEFAULT_END) -> DataFrame:
    """The requests that collect trades, futures and district bulletins, with the file that each one fills."""
    options = documents.dropdown_options(spark, root).filter("select_id = 'seldist'")
    districts = options.select(query_param("url", "sc").alias("state"), F.col("option_value").alias("district"))
    return feed_requests(districts.filter("state <> ''").distinct(), start, end)


def done_set(spark: SparkSession, root: str, cache_name: str) -> DataFrame:
    """Distinct trimmed non-empty entries of one done-set."""
    d = read_table(spark, root, "done_keys").filter(F.col("cache_name") == cache_name)
    return d.select(utrim("entry").alias("done")).filter(F.col("done") != "").distinct()


def plan_price_requests(spark: SparkSession, root: str, start: _dt.date = DEFAULT_START, end: _dt.date = DEFAULT_END,
                        base_url: str = PRICE_BASE_URL) -> DataFrame:
    """Price requests not yet recorded as done."""
    grid = request_grid(spark, root, start, end, base_url)
    done = done_set(spark, root, "price_urls")
    return grid.join(done, grid["url"] == done["done"], "left_anti")


# Reference SQL (DuckDB) for finished price requests against the price records that landed.
PRICE_REQUEST_OUTCOMES_SQL = r"""
WITH asked AS (
    SELECT CAST(try_strptime(url_decode(replace(regexp_extract(entry, '[?&]DateFrom=([^&#\s]*)', 1), '+', ' ')), '%d-%b-%Y') AS DATE) AS day,
           trim(url_decode(replace(regexp_extract(entry, '[?&]Tx_CommodityHead=([^&#\s]*)', 1), '+', ' '))) AS commodity_name, true AS done, 0 AS n
    FROM done_keys WHERE cache_name = 'price_urls'
), landed AS (
    SELECT CAST(try_strptime(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1), '%Y-%m-%d') AS DATE),
           trim(json_extract_string(trim(line, ' \t\n\r'), '$.commodity_name')), false, 1
    FROM price_lines
    WHERE json_valid(trim(line, ' \t\n\r')) AND json_type(trim(line, ' \t\n\r')) = 'OBJECT'
), both_sides AS (SELECT * FROM asked UNION ALL SELECT * FROM landed)
SELECT day, commodity_name, bool_or(done) AS done, sum(n)::BIGINT AS records,
       CASE WHEN NOT bool_or(done) THEN 'unrecorded' WHEN sum(n) > 0 THEN 'landed' ELSE 'empty' END AS outcome
FROM both_sides WHERE day IS NOT NULL AND commodity_name <> '' GROUP BY ALL
"""


def audit_price_requests(spark: SparkSession, root: str) -> DataFrame:
    """Per day and commodity, whether its price request is done and how many records landed for it.

    `empty` requests are done but brought nothing; `unrecorded` records would be collected a second time.
    """
    asked = done_set(spark, root, "price_urls").select(
        F.try_to_date(query_param("done", "DateFrom"), "dd-MMM-yyyy").alias("day"), utrim(query_param("done", "Tx_CommodityHead")).alias("commodity_name"),
        F.lit(True).alias("done"), F.lit(0).alias("records"),
    )
    lines = prices.price_lines(spark, root).join(prices.stored_files(spark, root).select(*FILE_KEY), FILE_KEY, "left_semi")
    landed = price_objects(lines).select(
        name_iso_date("file_path").alias("day"), utrim(F.col("fields")["commodity_name"]).alias("commodity_name"), F.lit(False).alias("done"), F.lit(1).alias("records")
    )
    both = asked.unionByName(landed).filter("day is not null and commodity_name <> ''")
    found = both.groupBy("day", "commodity_name").agg(F.max("done").alias("done"), F.sum("records").alias("records"))
    return found.withColumn("outcome", F.when(~F.col("done"), "unrecorded").when(F.col("records") > 0, "landed").otherwise("empty"))


def record_done(entries: DataFrame, done_path: str, cache_name: str) -> None:
    """Append newly finished keys to a done-set folder (one entry per line)."""
    entries.select(F.col(entries.columns[0]).alias("value")).write.mode("append").text(f"{done_path}/{cache_name}")


def windows(locations: DataFrame, year: int, mode: str, today: _dt.date) -> DataFrame:
    """Request window per location: archive up to today - 5 days, or a 16-day forecast."""
    if mode not in WEATHER_MODES:
        raise ValueError(f"unknown weather mode {mode!r}; expected one of {WEATHER_MODES}")
    if mode == "archive":
        if year > today.year:
            return locations.limit(0).select("market_id", F.lit(mode).alias("mode"), F.lit(None).cast("date").alias("start_date"),
                                             F.lit(None).cast("date").alias("end_date"))
        start = _dt.date(year, 1, 1)
        end = min(_dt.date(year, 12, 31), today - _dt.timedelta(days=5))
    else:
        start, end = today, today + _dt.timedelta(days=15)
    out = locations.select("market_id", F.lit(mode).alias("mode"), F.lit(start).alias("start_date"), F.lit(end).alias("end_date"))
    return out if start <= end else out.limit(0)


def weather_windows(spark: SparkSession, root: str, year: int = 2024, mode: str = "archive",
                    today: _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Weather request window of every located market."""
    master = markets.build_market_master(spark, root, write=False).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return windows(master, year, mode, today)


def _part(c) -> F.Column:
    t = F.regexp_replace(F.lower(utrim(c)), r"(?U)\s+", "_")
    return F.regexp_replace(t, "[^a-z0-9_]", "")


def _default(c: F.Column, default: str) -> F.Column:
    return F.when(F.coalesce(c, F.lit("")) != "", c).otherwise(F.lit(default))


def location_file_names(resolved: DataFrame) -> DataFrame:
    """Weather file name of each resolved location with coordinates."""
    located = resolved.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lat_t = py_float_text(F.round("latitude", 3))
    lon_t = py_float_text(F.round("longitude", 3))
    h = F.substring(sha256_hex(F.concat(F.coalesce("resolved_name", F.lit("")), lat_t, lon_t)), 1, 8)
    name = F.concat_ws(
        "_",
        _default(_part("country_code"), "in"), _default(_part("state_name"), "unknown"),
        _default(_part("district_name"), "unknown"), _default(_part("market_name"), "unknown"), lat_t, lon_t, h,
    )
    return located.select("state_name", "district_name", "market_name", F.concat(name, F.lit(".json")).alias("file_name"))


def location_keys(spark: SparkSession, root: str) -> DataFrame:
    """Weather file name for each resolved market location."""
    return location_file_names(markets.resolve_locations(spark, root))


def plan_weather_requests(spark: SparkSession, root: str, year: int = 2024, mode: str = "archive",
                          today: _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Weather requests still to make: each located market's window minus keys recorded as done."""
    keys = location_keys(spark, root).withColumn("market_id", market_id_of("state_name", "district_name", "market_name"))
    win = weather_windows(spark, root, year, mode, today)
    if mode == "archive":
        done_key = F.concat(F.col("file_name"), F.lit(f":{year}:archive"))
    else:
        done_key = F.concat(F.col("file_name"), F.lit(f":{today.year}:forecast:{today.isoformat()}"))
    reqs = keys.join(win, "market_id", "inner").select("file_name", "mode", "start_date", "end_date", done_key.alias("done_key")).distinct()
    done = done_set(spark, root, "weather_keys")
    return reqs.join(done, reqs["done_key"] == done["done"], "left_anti")
