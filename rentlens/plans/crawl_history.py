"""Crawl-history analytics: how listings change and how long they stay up.

Both start with one row per listing, built by partial aggregates (min_by / max_by over
``scraped_at``), so a listing crawled many times is reduced in every task before the
shuffle; the second grouping is by region or state, over one row per listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.casts import lenient_int
from rentlens.functions.text import region_prefix
from rentlens.operators.aggregates import mean_from
from rentlens.operators.sketches import QUANTILE_ACCURACY

SECONDS_PER_DAY = 86400.0


def per_listing_history(raw: DataFrame) -> DataFrame:
    """One row per listing id: sightings, distinct price texts, first and last rent, where and when.

    The location (state, region_first) is the latest sighting's; rents use the lenient
    integer conversion.
    """
    rent = lenient_int("price", raw.schema["price"].dataType)
    return raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.count_distinct("price").alias("n_price_texts"),
        F.min_by(rent, "scraped_at").alias("first_rent"),
        F.max_by(rent, "scraped_at").alias("last_rent"),
        F.max_by("state", "scraped_at").alias("state"),
        F.max_by(region_prefix("region"), "scraped_at").alias("region_first"),
        F.min("posted_at").alias("posted_at"),
        F.max("scraped_at").alias("last_seen_at"),
    )


def price_changes_by_region(raw: DataFrame) -> DataFrame:
    """Per (state, region_first): listings, listings seen again, listings whose price text changed,
    the share of re-seen listings with a change and the mean change from first to last rent."""
    history = per_listing_history(raw)
    changed = F.col("n_price_texts") >= 2
    change = F.when(changed, F.col("last_rent") - F.col("first_rent"))
    return history.groupBy("state", "region_first").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(F.col("n_sightings") >= 2).alias("n_seen_again"),
        F.count_if(changed).alias("n_price_changed"),
        F.try_divide(F.count_if(changed).cast("double"), F.count_if(F.col("n_sightings") >= 2)).alias("changed_share"),
        mean_from(F.sum(change.cast("bigint")), F.count(change)).alias("avg_rent_change"),
    )


def listing_lifetime_by_state(raw: DataFrame) -> DataFrame:
    """Per state: listings with a posting time, and their days from posting to last sighting
    (mean, approximate median and 90th percentile)."""
    history = per_listing_history(raw).where(F.col("posted_at").isNotNull())
    days = (F.unix_micros("last_seen_at") - F.unix_micros("posted_at")) / F.lit(SECONDS_PER_DAY * 1e6)
    with_days = history.withColumn("lifetime_days", days)
    quantiles = F.percentile_approx("lifetime_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        with_days.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.avg("lifetime_days").alias("avg_lifetime_days"),
            quantiles.alias("_q"),
        )
        .select(
            "state",
            "n_listings",
            "avg_lifetime_days",
            F.col("_q")[0].alias("median_lifetime_days"),
            F.col("_q")[1].alias("p90_lifetime_days"),
        )
    )


def site_crawl_freshness(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Per regional site: raw posts, distinct listings, the last sighting and how many days
    it trails the latest sighting of the whole crawl (NULL for sites with no posts).

    Posts are reduced to one row per (site, listing) and then per site before the join
    with the site list; the crawl's latest sighting, also of posts without a site, is a
    scalar subquery that reads one column.
    """
    per_listing = (
        raw.where(F.col("region_url").isNotNull())
        .groupBy("region_url", "id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("scraped_at").alias("last"))
    )
    per_site = per_listing.groupBy("region_url").agg(
        F.sum("n").alias("n_posts"), F.count(F.lit(1)).alias("n_listings"), F.max("last").alias("last_scraped_at")
    )
    crawl_last = raw.select(F.max("scraped_at")).scalar()
    behind = (F.unix_micros(crawl_last) - F.unix_micros("last_scraped_at")) / F.lit(SECONDS_PER_DAY * 1e6)
    return sites.select("region_url", "region", "state").join(per_site, "region_url", "left").select(
        "region_url",
        "region",
        "state",
        F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"),
        F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"),
        "last_scraped_at",
        behind.alias("days_behind"),
    )
