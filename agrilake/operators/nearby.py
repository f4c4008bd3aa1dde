"""Prices at nearby markets.

Markets often share coordinates, those of their district's centre. Work is therefore done per place: each keeps
its two best offers (two, as a market is not its own neighbour), and only places are paired by distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilake.operators.silver import GRID_DEG, cells_around, haversine_km


def places_within(places: DataFrame, max_km: float) -> DataFrame:
    """Pairs of places (lat, lon) at most max_km apart, each with itself too: lat, lon, to_lat, to_lon, distance_km."""
    reach = places.select("lat", "lon", F.explode(cells_around(F.col("lat"), F.col("lon"), max_km)).alias("cell"))
    cell = F.struct(F.floor(F.col("lat") / GRID_DEG).cast("int").alias("i"), F.floor(F.col("lon") / GRID_DEG).cast("int").alias("j"))
    others = places.select(F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), cell.alias("cell"))
    return reach.join(others, "cell").drop("cell").withColumn("distance_km", haversine_km("lat", "lon", "to_lat", "to_lon")).filter(F.col("distance_km") <= max_km)


def best_nearby(prices: DataFrame, markets: DataFrame, max_km: float = 50.0) -> DataFrame:
    """For each price with neighbours, their number and the best of them: the highest price, then the nearest, then the smallest id.

    prices: market_id, crop_id, date_utc and price. markets: market_id, lat and lon; without coordinates, or with
    a zero for one, a market takes no part.
    """
    placed = markets.filter("lat <> 0 and lon <> 0").select("market_id", "lat", "lon")
    located = prices.join(placed, "market_id")
    at = ["lat", "lon", "crop_id", "date_utc"]
    rank = F.row_number().over(Window.partitionBy(*at).orderBy(F.desc("price"), "market_id"))
    offers = located.withColumn("rank", rank).filter("rank <= 2")
    offers = offers.join(located.groupBy(*at).agg(F.count("*").alias("markets")), at)
    heard = offers.join(places_within(placed.select("lat", "lon").distinct(), max_km), ["lat", "lon"])
    offer = F.struct((-F.col("price")).alias("cost"), "distance_km", "market_id")
    around = heard.groupBy(F.col("to_lat").alias("lat"), F.col("to_lon").alias("lon"), "crop_id", "date_utc").agg(
        F.sum(F.when(F.col("rank") == 1, F.col("markets")).otherwise(0)).alias("markets"), F.slice(F.sort_array(F.collect_list(offer)), 1, 2).alias("offers")
    )
    best = F.get(F.filter("offers", lambda x: x["market_id"] != F.col("market_id")), 0)
    found = located.join(around, at).filter("markets > 1").withColumn("best", best)
    gain = F.when(F.col("price") != 0, -F.col("best.cost") / F.col("price") - 1)
    return found.select(
        "market_id", "crop_id", "date_utc", "price", (F.col("markets") - 1).alias("neighbours"), F.col("best.market_id").alias("best_market_id"),
        (-F.col("best.cost")).alias("best_price"), "best.distance_km", gain.alias("gain"),
    )
