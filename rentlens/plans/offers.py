"""The listings of each region that no other one there beats on rent, space, bedrooms and bathrooms together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ("state", "region_first")
ROOMS = ("beds", "baths")


def best_offers_by_region(listings: DataFrame, min_price: int = 100) -> DataFrame:
    """The cleaned `listings` that no other listing of their state and region beats.

    One listing beats another if it costs no more, has no less space, bedrooms or bathrooms, and differs in one
    of these. Equal ones don't beat each other. Rents below `min_price` are taken for placeholders and left out, and
    so are listings without one of the four values.

    Listings are never compared in pairs. Of those with as many rooms and the same rent only the largest floor area
    counts, so even the largest region is soon down to its different rents.
    """
    offers = listings.select("id", *PLACE, "price", "sqfeet", *ROOMS).where(F.col("price") >= min_price).dropna(subset=["sqfeet", *ROOMS])
    largest = offers.groupBy(*PLACE, *ROOMS, "price").agg(F.max("sqfeet").alias("sqfeet"))
    cheaper = Window.partitionBy(*PLACE, *ROOMS).orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    unbeaten = largest.withColumn("rival", F.max("sqfeet").over(cheaper)).where("rival is null or rival < sqfeet")

    # What is left also competes with homes that have fewer rooms: it is copied once to each such kind of home.
    with_kinds = unbeaten.withColumn("kinds", F.collect_set(F.struct(*ROOMS)).over(Window.partitionBy(*PLACE)))
    no_better = F.filter("kinds", lambda kind: (kind["beds"] <= F.col("beds")) & (kind["baths"] <= F.col("baths")))
    copied = with_kinds.withColumn("kind", F.explode(no_better))
    own = F.col("kind") == F.struct(*ROOMS)
    no_dearer = Window.partitionBy(*PLACE, "kind").orderBy("price").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    copied = copied.select("*", own.alias("own"), F.max(F.when(~own, F.col("sqfeet"))).over(no_dearer).alias("larger_rival"))
    best = copied.where("own and (larger_rival is null or larger_rival < sqfeet)")
    return offers.join(best, [*PLACE, "price", "sqfeet", *ROOMS], "left_semi").select("id", *PLACE, "price", "sqfeet", *ROOMS)


# DuckDB statement over a view `listings` of cleaned listings. It compares all pairs.
BEST_OFFERS_SQL = """, offers AS (
  SELECT id, state, region_first, price, sqfeet, beds, baths FROM listings
  WHERE price >= 100 AND sqfeet IS NOT NULL AND beds IS NOT NULL AND baths IS NOT NULL)
SELECT * FROM offers AS o WHERE NOT EXISTS (
  SELECT 1 FROM offers AS r WHERE r.state = o.state AND r.region_first = o.region_first
  AND r.price <= o.price AND r.sqfeet >= o.sqfeet AND r.beds >= o.beds AND r.baths >= o.baths
  AND (r.price <> o.price OR r.sqfeet <> o.sqfeet OR r.beds <> o.beds OR r.baths <> o.baths))"""
