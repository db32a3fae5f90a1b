"""Which amenities go with higher rents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AMENITIES = (
    "laundry_options", "parking_options", "cats_allowed", "dogs_allowed",
    "smoking_allowed", "wheelchair_access", "electric_vehicle_charge", "comes_furnished",
)


def rent_by_amenity(listings: DataFrame, amenities: tuple[str, ...] = AMENITIES) -> DataFrame:
    """Rents of cleaned `listings` with each value of each amenity, compared with what such homes usually cost.

    The usual rent is the mean of all listings with the same state and number of bedrooms. `rent_ratio` is the sum
    of rents over the sum of usual ones, null if that is 0. The listings are read once: rents are summed up by
    state, bedrooms and value, and the usual rents follow from the same sums.
    """
    priced = listings.where("price is not null and beds is not null")
    values = F.explode(F.array(*(F.struct(F.lit(name).alias("amenity"), F.col(name).cast("string").alias("value")) for name in amenities)))
    sums = priced.select("state", "beds", "price", values.alias("has")).groupBy("state", "beds", "has.amenity", "has.value")
    sums = sums.agg(F.count("*").alias("n"), F.sum("price").alias("rent"))
    alike = Window.partitionBy("state", "beds", "amenity")
    usual = F.col("n") * F.sum("rent").over(alike) / F.sum("n").over(alike)
    return (
        sums.withColumn("usual", usual)
        .groupBy("amenity", "value")
        .agg(F.sum("n").alias("n_listings"), F.try_divide(F.sum("rent").cast("double"), F.sum("usual")).alias("rent_ratio"))
    )


# DuckDB statement of rent_by_amenity over the cleaned listings.
RENT_BY_AMENITY_SQL = """, priced AS (
  SELECT *, avg(price) OVER (PARTITION BY state, beds) AS usual FROM listings WHERE price IS NOT NULL AND beds IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS amenity, CAST({name} AS VARCHAR) AS value, count(*) AS n_listings, sum(price) / nullif(sum(usual), 0) AS rent_ratio FROM priced GROUP BY {name}"
    for name in AMENITIES
)
