"""Market dimension: geocoder queries, best candidates, resolution and the market master."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilake.functions.hashing import sha256_hex
from agrilake.functions.numbers import plain_decimal
from agrilake.functions.text import place_key, utrim

MARKET_COLS = ["state_name", "district_name", "market_name"]


def flatten_directory(parents: DataFrame, id_col: str, name_col: str, list_col: str, child_col: str) -> DataFrame:
    """One row per parent and distinct trimmed child name; blank names dropped."""
    kids = parents.select(id_col, name_col, F.explode(list_col).alias("__c"))
    kids = kids.select(id_col, name_col, utrim("__c").alias(child_col)).filter(F.col(child_col) != "")
    return kids.dropDuplicates([id_col, child_col])


def geocode_queries(markets: DataFrame) -> DataFrame:
    """Name query and district fallback query per market."""
    name_q = F.trim(F.array_join(F.filter(F.array("market_name", "district_name", "state_name"),
                                          lambda p: p.isNotNull() & (p != "")), " "))
    name_q = F.when(F.lower(name_q).contains("india"), name_q).otherwise(F.concat(name_q, F.lit(" India")))
    d, s = utrim("district_name"), utrim("state_name")
    parts = F.filter(F.array(d, s), lambda p: p.isNotNull() & (p != ""))
    district_q = F.when(F.size(parts) > 0, F.array_join(F.concat(parts, F.array(F.lit("India"))), " "))
    return markets.select(*MARKET_COLS, F.trim(name_q).alias("name_query"), district_q.alias("district_query"))


BEST_COLUMNS = ["query", "position", "resolved_name", "latitude", "longitude", "country_code", "place_class", "place_type", "importance"]


def best_candidates(candidates: DataFrame) -> DataFrame:
    """Top geocoder candidate per query: Indian first, then importance (null as 0), then response order."""
    cc = F.col("address.country_code")
    w = Window.partitionBy("query").orderBy(
        F.when(cc == "in", 0).otherwise(1),
        F.coalesce(F.col("importance"), F.lit(0.0)).desc(),
        F.col("position").asc(),
        F.col("display_name").asc_nulls_last(),
        F.col("lat").asc_nulls_last(),
        F.col("lon").asc_nulls_last(),
    )
    top = candidates.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    return top.select(
        "query", "position", F.col("display_name").alias("resolved_name"),
        plain_decimal("lat").alias("latitude"), plain_decimal("lon").alias("longitude"),
        cc.alias("country_code"), "place_class", "place_type", "importance",
    )


RESOLVED_FIELDS = ["resolved_name", "latitude", "longitude", "country_code", "place_class", "place_type", "importance"]


def resolve(queries: DataFrame, best: DataFrame) -> DataFrame:
    """Name match when it has non-zero coordinates, else the district match as a whole, else unresolved."""
    fields = F.struct(*RESOLVED_FIELDS)
    b = best.select("query", fields.alias("__m"))
    j = (
        queries.join(b.withColumnRenamed("query", "name_query").withColumnRenamed("__m", "__n"), "name_query", "left")
        .join(b.withColumnRenamed("query", "district_query").withColumnRenamed("__m", "__d"), "district_query", "left")
    )
    good_name = (
        F.col("__n").isNotNull() & F.col("__n.latitude").isNotNull() & F.col("__n.longitude").isNotNull()
        & (F.col("__n.latitude") != 0) & (F.col("__n.longitude") != 0)
    )
    chosen = F.when(good_name, F.col("__n")).when(F.col("__d").isNotNull(), F.col("__d"))
    strategy = F.when(good_name, "name").when(F.col("__d").isNotNull(), "district").otherwise("unresolved")
    return j.select(*MARKET_COLS, chosen.alias("__c"), strategy.alias("resolution_strategy")).select(
        *MARKET_COLS, *[F.col(f"__c.{f}").alias(f) for f in RESOLVED_FIELDS], "resolution_strategy"
    )


def market_id_of(state, district, market) -> F.Column:
    """Stable market id: SHA-256 of the place keys of state, district and market joined by '|'."""
    parts = [F.coalesce(place_key(c), F.lit("")) for c in (state, district, market)]
    return sha256_hex(F.concat_ws("|", *parts))


def market_master(resolved: DataFrame) -> DataFrame:
    """One row per normalised (state, district, market) with id, trimmed names and coordinates."""
    keyed = resolved.withColumn("market_id", market_id_of("state_name", "district_name", "market_name"))
    pick = F.min_by(
        F.struct(
            utrim("market_name").alias("market_name"), utrim("state_name").alias("state"),
            utrim("district_name").alias("district"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        ),
        F.struct("state_name", "district_name", "market_name"),
    )
    return keyed.groupBy("market_id").agg(pick.alias("__p")).select("market_id", "__p.*")
