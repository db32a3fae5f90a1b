"""Rents on a zoomable map: listings and mean rent per tile of the Web Mercator world map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.casts import lenient_int
from rentlens.operators.cleaning import lenient_text_int_sql
from rentlens.operators.sightings import latest_sightings

MAX_LATITUDE = 85


def rent_map_tiles(raw: DataFrame, max_zoom: int = 14) -> DataFrame:
    """`n_listings` and `avg_price` per tile (`zoom`, `x`, `y`) with listings, for zoom levels 0 to `max_zoom`.

    Level z has 2^z by 2^z tiles, counted from 0 at the north-west corner. Each listing counts once, where its latest
    sighting puts it. Listings without a rent or place, or more than 85 degrees north or south, are left out.

    Listings are added up in the smallest tiles only; every other level is made from those.
    """
    latest = latest_sightings(raw.select("id", "scraped_at", "price", "lat", "long"))
    priced = latest.withColumn("price", lenient_int("price", raw.schema["price"].dataType))
    # NaN is above every number, so this leaves it out too.
    placed = priced.where(F.col("price").isNotNull() & F.abs("lat").between(0, MAX_LATITUDE) & F.abs("long").between(0, 180))
    n_tiles, lat, long = float(1 << max_zoom), F.radians("lat"), F.when(F.col("long") == 180, -180.0).otherwise(F.col("long"))
    x = F.floor(n_tiles * (long + 180) / 360)
    y = F.floor(n_tiles * (1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2)
    smallest = placed.groupBy(x.cast("int").alias("x"), y.cast("int").alias("y")).agg(F.count("price").alias("n"), F.sum("price").alias("total"))

    levels = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    x, y = (F.call_function("shiftright", F.col(name), max_zoom - F.col("zoom")).alias(name) for name in ("x", "y"))
    tiles = levels.groupBy("zoom", x, y).agg(F.sum("n").alias("n_listings"), F.sum("total").alias("total"))
    return tiles.select("zoom", "x", "y", "n_listings", (F.col("total") / F.col("n_listings")).alias("avg_price"))


def write_rent_map(tiles: DataFrame, path: str) -> None:
    """Write `tiles` to `path` with a folder for each zoom level; a rerun replaces them."""
    tiles.hint("rebalance", "zoom").write.mode("overwrite").partitionBy("zoom").parquet(path)


def read_rent_map(spark: SparkSession, path: str, zoom: int | None = None) -> DataFrame:
    """The tiles that `write_rent_map` wrote, or those of one zoom level, for which only its folder is read."""
    tiles = spark.read.schema("zoom int, x int, y int, n_listings long, avg_price double").parquet(path)
    tiles = tiles.select("zoom", "x", "y", "n_listings", "avg_price")
    return tiles if zoom is None else tiles.where(F.col("zoom") == zoom)


# DuckDB statement over the rental_posts view. It places every listing on every level.
RENT_MAP_SQL = f"""WITH latest AS (
  SELECT {lenient_text_int_sql("price")} AS price, lat, CASE WHEN long = 180 THEN -180 ELSE long END AS long
  FROM rental_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1),
placed AS (
  SELECT price, (long + 180) / 360 AS east, (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 AS south
  FROM latest WHERE price IS NOT NULL AND lat BETWEEN -85 AND 85 AND long BETWEEN -180 AND 180)
SELECT zoom, CAST(floor((1 << zoom) * east) AS INTEGER) AS x, CAST(floor((1 << zoom) * south) AS INTEGER) AS y, count(*) AS n_listings, avg(price) AS avg_price
FROM placed, (SELECT unnest(range(15))::INTEGER AS zoom) GROUP BY ALL"""
