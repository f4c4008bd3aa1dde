"""Cross-feed audits and column standardisation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.functions.numbers import first_number, plain_decimal, station_number
from agrilake.functions.text import canonical_state, place_key
from agrilake.operators.parsing import PRICE_MEASURES
from agrilake.plans import prices, trades
from agrilake.sources.records import is_json_string, price_objects, trade_records
from agrilake.sources.tables import read_table

# Reference SQL (DuckDB) for the three numeric-text styles: price measures written as JSON
# strings, and bulletin cells read as a first number and as a station value.
NUMBER_STYLES_SQL = r"""
WITH r AS (
    SELECT trim(line, ' \t\n\r') AS l FROM price_lines
    WHERE json_valid(trim(line, ' \t\n\r')) AND json_type(trim(line, ' \t\n\r')) = 'OBJECT'
), texts AS (
    SELECT json_extract_string(l, '$.' || m) AS raw
    FROM r, (VALUES ('arrivals'), ('min_price'), ('max_price'), ('modal_price')) AS t(m)
    WHERE json_type(l, '$.' || m) = 'VARCHAR'
), cells AS (
    SELECT DISTINCT c AS raw FROM bulletin_grids, unnest(flatten(cells)) AS t(c) WHERE c IS NOT NULL
)
SELECT 'price' AS style, raw,
       CASE WHEN regexp_full_match(trim(replace(raw, ',', '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trim(replace(raw, ',', '')) AS DOUBLE) END AS value
FROM (SELECT DISTINCT raw FROM texts)
UNION ALL
SELECT 'first', raw, TRY_CAST(nullif(regexp_extract(raw, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)'), '') AS DOUBLE) FROM cells
UNION ALL
SELECT 'station', raw,
       CASE WHEN regexp_full_match(raw, '[\- ]*') THEN NULL
            ELSE TRY_CAST(regexp_replace(raw, '[^0-9.+\-]', '', 'g') AS DOUBLE) END
FROM cells
"""

_STATE_NORM_SQL = "trim(regexp_replace(replace(lower(trim({c})), '&', ' and '), '\\s+', ' ', 'g'))"
_STATE_CASE_SQL = (
    "CASE {n} WHEN 'orissa' THEN 'odisha' WHEN 'pondicherry' THEN 'puducherry' "
    "WHEN 'uttrakhand' THEN 'uttarakhand' WHEN 'uttaranchal' THEN 'uttarakhand' "
    "WHEN 'chattisgarh' THEN 'chhattisgarh' WHEN 'delhi nct' THEN 'delhi' WHEN 'nct of delhi' THEN 'delhi' "
    "WHEN 'telengana' THEN 'telangana' WHEN 'himanchal pradesh' THEN 'himachal pradesh' "
    "WHEN 'dadra and nagar haveli' THEN 'dadra and nagar haveli and daman and diu' "
    "WHEN 'daman and diu' THEN 'dadra and nagar haveli and daman and diu' ELSE {n} END"
)
_STATE_RECORDS_SQL = """
WITH pl AS (
    SELECT trim(line, ' \t\n\r') AS l FROM price_lines
    WHERE json_valid(trim(line, ' \t\n\r')) AND json_type(trim(line, ' \t\n\r')) = 'OBJECT'
), tl AS (
    SELECT trim(line, ' \t\n\r') AS l FROM trade_lines WHERE json_valid(trim(line, ' \t\n\r'))
), te AS (
    SELECT CASE
             WHEN json_type(l) = 'OBJECT' AND json_type(l, '$.data') = 'ARRAY' THEN json_extract(l, '$.data[*]')
             WHEN json_type(l) = 'OBJECT' AND json_type(l, '$.records') = 'ARRAY' THEN json_extract(l, '$.records[*]')
             WHEN json_type(l) = 'OBJECT' THEN [l::JSON]
             WHEN json_type(l) = 'ARRAY' THEN json_extract(l, '$[*]')
           END AS elems
    FROM tl
), tr AS (
    SELECT e FROM te, unnest(elems) AS t(e) WHERE json_type(e) = 'OBJECT'
), sides AS (
    SELECT json_extract_string(l, '$.state_name') AS raw, 1 AS l_n, 0 AS r_n FROM pl
    UNION ALL
    SELECT json_extract_string(e, '$.state'), 0, 1 FROM tr
)
"""

# Reference SQL (DuckDB) for the canonical name of every state spelling of both feeds.
CANONICAL_STATES_SQL = _STATE_RECORDS_SQL + """
SELECT DISTINCT raw AS state_raw, {canonical} AS canonical FROM sides WHERE raw IS NOT NULL
""".format(canonical=_STATE_CASE_SQL.format(n=_STATE_NORM_SQL.format(c="raw")))

# Reference SQL (DuckDB) for record counts per canonical state in the price and trade feeds.
STATE_COVERAGE_SQL = _STATE_RECORDS_SQL + """
SELECT state, sum(l_n)::BIGINT AS left_count, sum(r_n)::BIGINT AS right_count,
       (sum(l_n) - sum(r_n))::BIGINT AS diff
FROM (SELECT {canonical} AS state, l_n, r_n FROM sides)
GROUP BY state
""".format(canonical=_STATE_CASE_SQL.format(n=_STATE_NORM_SQL.format(c="raw")))


def canonicalize_states(spark: SparkSession, root: str) -> DataFrame:
    """Every state spelling of the price and trade feeds with its canonical lower-case name."""
    p = price_objects(prices.price_lines(spark, root)).select(F.col("fields")["state_name"].alias("state_raw"))
    t = trade_records(trades.trade_lines(spark, root)).select(F.col("fields")["state"].alias("state_raw"))
    raw = p.unionByName(t).filter(F.col("state_raw").isNotNull()).distinct()
    return raw.select("state_raw", canonical_state("state_raw").alias("canonical"))


def compare_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows per key on two sides (0 when a side lacks it) and their difference; null keys form one group.

    The sides are tagged and unioned, so one aggregate replaces a full outer join.
    """
    both = left.select(F.col(key).alias("k"), F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(F.col(key).alias("k"), F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    return both.groupBy("k").agg(F.sum("l").cast("bigint").alias("left_count"), F.sum("r").cast("bigint").alias("right_count")).select(
        F.col("k").alias(key), "left_count", "right_count", (F.col("left_count") - F.col("right_count")).alias("diff")
    )


def audit_state_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Price-feed and trade-feed record counts per canonical state."""
    p = price_objects(prices.price_lines(spark, root)).select(canonical_state(F.col("fields")["state_name"]).alias("state"))
    t = trade_records(trades.trade_lines(spark, root)).select(canonical_state(F.col("fields")["state"]).alias("state"))
    return compare_counts(p, t, "state")


def standardize_price_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Numeric text read in the market-price, first-number and station-cell styles."""
    recs = price_objects(prices.price_lines(spark, root))
    texts = recs.select(F.explode(F.array(*[F.when(is_json_string("record", m), F.col("fields")[m]) for m in PRICE_MEASURES])).alias("raw"))
    price = texts.filter(F.col("raw").isNotNull()).distinct().select(F.lit("price").alias("style"), "raw", plain_decimal("raw").alias("value"))
    cells = read_table(spark, root, "bulletin_grids").select(F.explode(F.flatten("cells")).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    first = cells.select(F.lit("first").alias("style"), "raw", first_number("raw").alias("value"))
    station = cells.select(F.lit("station").alias("style"), "raw", station_number("raw").alias("value"))
    return price.unionByName(first).unionByName(station)


SERIES_DAY = ["state", "market", "crop", "day"]


def feed_medians(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Median current modal price per state, market, crop and day: price_modal of the price feed, trade_modal of trades."""

    def side(rows: DataFrame, state: str, market: str, crop: str, name: str) -> DataFrame:
        columns = [canonical_state(state).alias("state"), place_key(market).alias("market"), place_key(crop).alias("crop"), F.col("reported_date").alias("day")]
        keyed = rows.filter("modal_price is not null").select(*columns, "modal_price").filter("state <> '' and market <> '' and crop <> ''")
        return keyed.groupBy(*SERIES_DAY).agg(F.median("modal_price").alias(name))

    left = side(prices.latest_price_rows(spark, root), "state_name", "market_name", "commodity_name", "price_modal")
    right = side(trades.latest_trade_rows(spark, root), "state", "apmc", "commodity", "trade_modal")
    return left, right


def compare_feed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current modal prices of the price and trade feeds side by side, per state, market, crop and day."""
    left, right = feed_medians(spark, root)
    return left.join(right, SERIES_DAY).withColumn("difference", F.try_divide("trade_modal", "price_modal") - 1)
