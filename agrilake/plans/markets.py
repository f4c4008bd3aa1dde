"""Market dimension jobs: directory flattening, geocoding, resolution and the market master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.operators import dimensions as dims
from agrilake.plans import prices
from agrilake.plans.common import work_dir
from agrilake.plans.layers import stored
from agrilake.sources.tables import read_table

# Reference SQL (DuckDB, tables as views under their names) for the APMC directory.
FLATTENED_APMC_DIRECTORY_SQL = """
SELECT DISTINCT state_id, state_name, trim(a) AS apmc_name
FROM apmc_states, unnest(apmc_names) AS t(a)
WHERE trim(a) <> ''
"""

# Reference SQL for the best geocoder candidate per query.
BEST_GEOCODE_SQL = """
SELECT query, position, display_name AS resolved_name,
       TRY_CAST(lat AS DOUBLE) AS latitude, TRY_CAST(lon AS DOUBLE) AS longitude,
       address.country_code AS country_code, place_class, place_type, importance
FROM geocode_candidates
QUALIFY row_number() OVER (
    PARTITION BY query
    ORDER BY CASE WHEN address.country_code = 'in' THEN 0 ELSE 1 END,
             coalesce(importance, 0) DESC, position, display_name NULLS LAST, lat NULLS LAST, lon NULLS LAST
) = 1
"""


# Reference SQL (DuckDB) for the geocoder queries of each distinct market; it reuses the
# distinct-market SQL as its input.
GEOCODE_QUERIES_SQL = """
WITH m AS ({distinct_markets}),
q AS (
    SELECT state_name, district_name, market_name,
           trim(concat_ws(' ', nullif(market_name, ''), nullif(district_name, ''), nullif(state_name, ''))) AS base,
           concat_ws(' ', nullif(trim(district_name), ''), nullif(trim(state_name), '')) AS dist
    FROM m
)
SELECT state_name, district_name, market_name,
       trim(CASE WHEN contains(lower(base), 'india') THEN base ELSE base || ' India' END) AS name_query,
       CASE WHEN dist = '' THEN NULL ELSE dist || ' India' END AS district_query
FROM q
""".format(distinct_markets=prices.DISTINCT_MARKETS_SQL)


def flatten_apmc_directory(spark: SparkSession, root: str) -> DataFrame:
    """One APMC list across states, each APMC tagged with its state id and name."""
    states = read_table(spark, root, "apmc_states")
    return dims.flatten_directory(states, "state_id", "state_name", "apmc_names", "apmc_name").select(
        "state_id", "state_name", "apmc_name"
    )


def geocode_queries(spark: SparkSession, root: str) -> DataFrame:
    """Geocoder name and district queries for each distinct market."""
    return dims.geocode_queries(prices.distinct_markets(spark, root))


def best_geocode(spark: SparkSession, root: str) -> DataFrame:
    """The best geocoder candidate per query."""
    return dims.best_candidates(read_table(spark, root, "geocode_candidates")).select(*dims.BEST_COLUMNS)


def resolve_locations(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates per market from its name match, else its district match."""
    return dims.resolve(geocode_queries(spark, root), best_geocode(spark, root))


def build_market_master(spark: SparkSession, root: str, out: str | None = None, write: bool = True) -> DataFrame:
    """The market dimension: one row per normalised market with a stable id."""
    master = stored(
        spark, root, "market_master", ["price_lines", "geocode_candidates"],
        lambda: dims.market_master(resolve_locations(spark, root)).select("market_id", "market_name", "state", "district", "lat", "lon"),
    )
    if write:
        path = out or work_dir(spark, "market_master")
        master.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    return master
