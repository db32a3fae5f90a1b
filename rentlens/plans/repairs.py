"""Current listings with region, state and type repaired from the site list and by tidying their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.casts import lenient_int
from rentlens.functions.text import normalised_region, region_prefix
from rentlens.operators.cleaning import lenient_text_int_sql
from rentlens.operators.sightings import latest_sightings

NUMBERS = ("price", "sqfeet", "beds", "baths", "cats_allowed", "dogs_allowed")


def repaired_listings(raw: DataFrame, region_sites: DataFrame, state_codes: DataFrame) -> DataFrame:
    """One row per listing, from its latest sighting, none left out.

    A listing on a known regional site has that site's region and state (`place_source` is 'site'). Any other has
    what its own text says ('text'), with an unknown state made null. Letter case and outer spaces of the
    listings' texts make no difference, and empty texts become null. Numbers that can't be read become null.
    """
    latest = latest_sightings(raw.select("id", "scraped_at", "region_url", "region", "state", "type", *NUMBERS))
    sites = region_sites.groupBy("region_url").agg(F.min(F.struct("region", "state")).alias("site"))
    codes = state_codes.select(F.col("state").alias("known_state")).distinct()
    placed = latest.withColumn("own_state", tidied("state")).join(sites, "region_url", "left")
    placed = placed.join(codes, F.col("own_state") == F.col("known_state"), "left")

    on_site = F.col("site").isNotNull()
    numbers = (lenient_int(name, raw.schema[name].dataType).alias(name) for name in NUMBERS)
    return placed.select(
        "id",
        F.when(on_site, F.col("site.region")).otherwise(tidied(region_prefix("region"))).alias("region"),
        F.when(on_site, F.col("site.state")).otherwise(F.col("known_state")).alias("state"),
        F.when(on_site, "site").otherwise("text").alias("place_source"),
        tidied("type").alias("type"),
        *numbers,
    )


def tidied(column: str | Column) -> Column:
    """A text in lower case without outer spaces; null if nothing is left."""
    return F.nullif(normalised_region(column), F.lit(""))


def _tidied_sql(text: str) -> str:
    return f"nullif(lower(trim({text}, ' ')), '')"


# DuckDB statement over views of the three tables.
REPAIRED_LISTINGS_SQL = f"""WITH latest AS (SELECT * FROM rental_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1)
SELECT l.id,
       CASE WHEN s.region_url IS NULL THEN {_tidied_sql("split_part(l.region, '/', 1)")} ELSE s.region END AS region,
       CASE WHEN s.region_url IS NOT NULL THEN s.state WHEN {_tidied_sql("l.state")} IN (SELECT state FROM state_codes) THEN {_tidied_sql("l.state")} END AS state,
       CASE WHEN s.region_url IS NULL THEN 'text' ELSE 'site' END AS place_source,
       {_tidied_sql("l.type")} AS type, {lenient_text_int_sql("l.price")} AS price, TRY_CAST(l.sqfeet AS INTEGER) AS sqfeet, l.beds,
       TRY_CAST(trunc(l.baths) AS INTEGER) AS baths, l.cats_allowed, l.dogs_allowed
FROM latest AS l LEFT JOIN region_sites AS s ON s.region_url = l.region_url"""
