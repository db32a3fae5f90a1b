"""Homes on offer over time, their price histories and the activity of regional sites.

Every listing is first reduced to a few values or periods by partial aggregates, so a listing with very many
sightings does not meet in one task, and no step makes a row for each listing and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.casts import lenient_int
from rentlens.operators.cleaning import lenient_text_int_sql
from rentlens.plans.incremental import utc_day

MICROS_PER_DAY = 86_400_000_000


def active_listings_by_day(raw: DataFrame) -> DataFrame:
    """Listings on offer and newly on offer per state and day.

    A listing is on offer from the day it was posted, or first seen if that is earlier or the posting time is
    missing, to the day it was last seen. State and posting time are those of its latest sighting; without a state it is left out.
    """
    latest = F.max_by(F.struct("state", "posted_at"), "scraped_at")
    listings = raw.groupBy("id").agg(latest.alias("latest"), F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"))
    listings = listings.select("latest.state", F.least("latest.posted_at", "first_seen").alias("from"), "last_seen").where("state is not null")
    starts = listings.select("state", utc_day("from").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended"))
    ends = listings.select("state", F.date_add(utc_day("last_seen"), 1).alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended"))
    changes = starts.union(ends).groupBy("state", "day").agg(F.sum("started").alias("n_new"), F.sum("ended").alias("n_gone"))

    in_order = Window.partitionBy("state").orderBy("day")
    running = changes.select(
        "state",
        F.col("day").alias("since"),
        F.sum(F.col("n_new") - F.col("n_gone")).over(in_order).alias("n_active"),
        "n_new",
        F.date_sub(F.lead("day").over(in_order), 1).alias("until"),
    )
    # The number holds until the day before the next change.
    held = running.where("n_active > 0").select("*", F.explode(F.sequence("since", "until")).alias("day"))
    return held.select("state", "day", "n_active", F.when(F.col("day") == F.col("since"), F.col("n_new")).otherwise(0).cast("long").alias("n_new"))


def listing_price_history(raw: DataFrame) -> DataFrame:
    """The periods in which each listing was seen with the same rent.

    Copies of a sighting count once. Rents that are no numbers are null, and null periods count too. A rent that
    comes back after another one begins a new period.
    """
    seen = raw.select("id", lenient_int("price", raw.schema["price"].dataType).alias("price"), F.col("scraped_at").alias("first_seen"))
    seen = seen.dropDuplicates(["id", "first_seen"]).select("*", F.col("first_seen").alias("last_seen"), F.lit(1).cast("long").alias("n_sightings"))
    # Within days first, which spreads a listing that is seen all the time over many tasks.
    by_day = _joined_periods(seen.withColumn("day", utc_day("first_seen")), ["id", "day"])
    return _joined_periods(by_day, ["id"])


def _joined_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """`periods` with neighbours of the same price made one, within `keys`."""
    in_order = Window.partitionBy(*keys).orderBy("first_seen")
    # The row number is there so that the first period counts as new also if its price is null.
    new = (F.row_number().over(in_order) == 1) | ~F.col("price").eqNullSafe(F.lag("price").over(in_order))
    numbered = periods.withColumn("new", new.cast("int")).withColumn("period", F.sum("new").over(in_order))
    joined = numbered.groupBy(*keys, "period").agg(
        F.first("price").alias("price"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("n_sightings").alias("n_sightings")
    )
    return joined.select("id", "price", "first_seen", "last_seen", "n_sightings")


def region_site_activity(raw: DataFrame, days_later: int = 30) -> DataFrame:
    """Per regional site and month of posting: listings posted, and how many of them were seen `days_later` days on or later."""
    posted = raw.where("region_url is not null and posted_at is not null")
    later = F.unix_micros("scraped_at") - F.unix_micros("posted_at") >= days_later * MICROS_PER_DAY
    month = F.trunc(utc_day("posted_at"), "month").alias("posted_month")
    listings = posted.groupBy("region_url", month, "id").agg(F.bool_or(later).alias("seen_later"))
    return (
        listings.groupBy("region_url", "posted_month")
        .agg(F.count("*").alias("n_listings"), F.count_if("seen_later").alias("n_seen_later"))
        .withColumn("share_seen_later", F.col("n_seen_later") / F.col("n_listings"))
    )


# DuckDB statements of the queries above over the rental_posts view. The first one counts every day of every listing.
ACTIVE_LISTINGS_SQL = """WITH listings AS (
  SELECT arg_max_null(state, scraped_at) AS state, CAST(max(scraped_at) AS DATE) AS last_day,
         CAST(least(arg_max_null(posted_at, scraped_at), min(scraped_at)) AS DATE) AS first_day
  FROM rental_posts GROUP BY id),
days AS (SELECT state, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM listings WHERE state IS NOT NULL)
SELECT state, day, count(*) AS n_active, count(*) FILTER (WHERE day = first_day) AS n_new FROM days GROUP BY state, day"""

PRICE_HISTORY_SQL = f"""WITH seen AS (SELECT DISTINCT id, scraped_at, {lenient_text_int_sql("price")} AS price FROM rental_posts),
marked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at) - row_number() OVER (PARTITION BY id, price ORDER BY scraped_at) AS gap FROM seen)
SELECT id, price, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS n_sightings FROM marked GROUP BY id, price, gap"""

SITE_ACTIVITY_SQL = """WITH listings AS (
  SELECT region_url, CAST(date_trunc('month', posted_at) AS DATE) AS posted_month, id, max(epoch_us(scraped_at) - epoch_us(posted_at)) AS longest
  FROM rental_posts WHERE region_url IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL)
SELECT region_url, posted_month, count(*) AS n_listings, count(*) FILTER (WHERE longest >= 2592000000000) AS n_seen_later,
       count(*) FILTER (WHERE longest >= 2592000000000) / count(*) AS share_seen_later
FROM listings GROUP BY region_url, posted_month"""
