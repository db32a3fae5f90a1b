"""Further reports over the cleaned listings, built from the same operators.

Most of them start from the additive (state, region_first) summary, whose size is the
number of regions whatever the row count, so everything after the first aggregate
works on a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.columns import REGION_KEY
from rentlens.functions.text import normalised_region
from rentlens.operators.aggregates import (
    BED_COLUMNS,
    PET_COLUMNS,
    SUMMARY_COLUMNS,
    TYPE_COLUMNS,
    listing_summary,
    mean_from,
    mean_of,
    rollup_summary,
    with_means,
)
from rentlens.operators.ranking import top_k, top_k_within
from rentlens.operators.shaping import report_series
from rentlens.plans.reports import TOP_K, type_counts_by_state


def counts_by_state_region(listings: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Bucket counts for every (state, region_first), zero rows included."""
    return listing_summary(listings).select("state", REGION_KEY, *columns)


def type_counts_by_region_all_states(listings: DataFrame) -> DataFrame:
    """Four property type counts for every region of every state."""
    return counts_by_state_region(listings, TYPE_COLUMNS)


def bedroom_counts_by_region_all_states(listings: DataFrame) -> DataFrame:
    """Zero to four bedroom counts for every region of every state."""
    return counts_by_state_region(listings, BED_COLUMNS)


def pet_counts_by_region_all_states(listings: DataFrame) -> DataFrame:
    """Pet policy counts for every region of every state."""
    return counts_by_state_region(listings, PET_COLUMNS)


def summary_by_state_region(listings: DataFrame) -> DataFrame:
    """The additive summary, one row per (state, region_first)."""
    return listing_summary(listings).select("state", REGION_KEY, *SUMMARY_COLUMNS)


def mean_price_by_state_region(listings: DataFrame) -> DataFrame:
    """Listing count, mean rent and mean floor area for every (state, region_first)."""
    return with_means(listing_summary(listings)).select(
        "state", REGION_KEY, "n_listings", "avg_price", "avg_sqfeet"
    )


def state_summary(listings: DataFrame) -> DataFrame:
    """Per state: count, mean rent and floor area, and every bucket count (one shuffle)."""
    return with_means(listing_summary(listings, keys=("state",))).select(
        "state", "n_listings", "avg_price", "avg_sqfeet", *TYPE_COLUMNS, *BED_COLUMNS, *PET_COLUMNS
    )


def summary_to_state_summary(summary: DataFrame) -> DataFrame:
    """Roll a (state, region_first) summary up to the per-state summary."""
    return with_means(rollup_summary(summary, "state")).select(
        "state", "n_listings", "avg_price", "avg_sqfeet", *TYPE_COLUMNS, *BED_COLUMNS, *PET_COLUMNS
    )


def pet_policy_share_by_state(listings: DataFrame) -> DataFrame:
    """Share of each state's listings that allow cats and that allow dogs."""
    return listings.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_listings"),
        (F.count_if(F.col("cats_allowed") == 1) / F.count(F.lit(1))).alias("cats_allowed_share"),
        (F.count_if(F.col("dogs_allowed") == 1) / F.count(F.lit(1))).alias("dogs_allowed_share"),
    )


def listing_rollup(listings: DataFrame) -> DataFrame:
    """Counts and mean rent per (state, region_first), per state and overall, in one result.

    The listings are summed per region first, so only that small table is rolled up.
    """
    per_region = listings.groupBy("state", REGION_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum"), F.count("price").alias("price_count")
    )
    grouped = per_region.rollup("state", REGION_KEY).agg(
        F.grouping_id().alias("_gid"),
        F.sum("n").alias("n_listings"),
        mean_from(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
    )
    level = F.when(F.col("_gid") == 0, "region").when(F.col("_gid") == 1, "state").otherwise("all")
    return grouped.select(level.alias("level"), "state", REGION_KEY, "n_listings", "avg_price")


def region_name_collisions(listings: DataFrame) -> DataFrame:
    """Region keys found in two or more states, with their state and row counts."""
    per_pair = listings.groupBy(REGION_KEY, "state").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy(REGION_KEY)
        .agg(F.count(F.lit(1)).alias("n_states"), F.sum("n").alias("n_listings"))
        .where(F.col("n_states") >= 2)
    )


def region_key_variants(listings: DataFrame) -> DataFrame:
    """Normalised region keys (spaces trimmed, lower case) with two or more raw spellings."""
    per_key = listings.groupBy(REGION_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy(normalised_region(REGION_KEY).alias("normalised_key"))
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_listings"))
        .where(F.col("n_variants") >= 2)
    )


def most_listed_regions(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k (state, region_first) pairs with the most listings, ranked 1..k."""
    counted = listings.groupBy("state", REGION_KEY).agg(F.count(F.lit(1)).alias("n_listings"))
    best = top_k(counted, "n_listings", ["state", REGION_KEY], k)
    # Numbering the at most k kept rows; they already sit in one partition after top_k.
    order = Window.orderBy(F.desc("n_listings"), F.asc("state"), F.asc(REGION_KEY))
    return best.select(F.row_number().over(order).alias("rank"), "state", REGION_KEY, "n_listings")


def type_mix_by_state(listings: DataFrame) -> DataFrame:
    """Listings per (state, type) for every type value as written."""
    return listings.groupBy("state", "type").agg(F.count(F.lit(1)).alias("n_listings"))


def bedroom_distribution_by_state(listings: DataFrame) -> DataFrame:
    """Listings per (state, beds) for every bedroom count that occurs."""
    return listings.groupBy("state", "beds").agg(F.count(F.lit(1)).alias("n_listings"))


def ranked_regions_each_state(listings: DataFrame, measure: str, descending: bool, k: int = TOP_K) -> DataFrame:
    """Per state, its k regions ranked by mean `measure`, with their rank."""
    means = listings.groupBy("state", REGION_KEY).agg(mean_of(measure).alias(f"avg_{measure}"))
    ranked = top_k_within(means, "state", f"avg_{measure}", REGION_KEY, k, descending)
    return ranked.select("state", "rank", REGION_KEY, f"avg_{measure}")


def cheapest_regions_each_state(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per state, its k regions with the lowest mean rent."""
    return ranked_regions_each_state(listings, "price", False, k)


def largest_homes_by_region_each_state(listings: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per state, its k regions with the highest mean floor area."""
    return ranked_regions_each_state(listings, "sqfeet", True, k)


def type_counts_long(listings: DataFrame) -> DataFrame:
    """The per-state type counts reshaped to one row per bar (category, series, value)."""
    return report_series(type_counts_by_state(listings), "state")


def with_state_names(ranked: DataFrame, states: DataFrame) -> DataFrame:
    """Attach state_name to a ranked per-state report, keeping its order and all its rows.

    The report is at most k rows; adaptive execution measures both sides at run time and
    broadcasts the smaller one.
    """
    named = ranked.join(states.select("state", "state_name"), on="state", how="left")
    return named.orderBy(F.asc_nulls_last("avg_price"), F.asc("state")).select("state", "state_name", "avg_price")


def census_region_mean_price(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Listings and mean rent per census region; unmatched states form a NULL region.

    Rows are summed per state before the join, so the join sees one row per state.
    """
    per_state = listings.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum"), F.count("price").alias("price_count")
    )
    joined = per_state.join(states.select("state", "census_region"), on="state", how="left")
    return joined.groupBy("census_region").agg(
        F.sum("n").alias("n_listings"),
        mean_from(F.sum("price_sum"), F.sum("price_count")).alias("avg_price"),
    )


def rent_quartiles_by_region(listings: DataFrame) -> DataFrame:
    """First and third quartile of the rents of every (state, region_first).

    Approximate per region, and exact for regions of up to about ten thousand priced rows.
    """
    quartiles = listings.where(F.col("price").isNotNull()).groupBy("state", REGION_KEY).agg(
        F.percentile_approx("price", [0.25, 0.75], 10000).alias("_q")
    )
    return quartiles.select("state", REGION_KEY, F.col("_q")[0].alias("q1_price"), F.col("_q")[1].alias("q3_price"))


def rent_outliers_by_region(listings: DataFrame, quartiles: DataFrame, factor: float = 3.0) -> DataFrame:
    """Listings whose rent lies more than `factor` interquartile ranges outside their
    region's `quartiles`, such as placeholder rents of 0 or 99999.

    Pass quartiles that are stored already: Spark then knows their size when it plans the
    join, and sends that small table to the listings instead of shuffling the listings.
    """
    iqr = F.col("q3_price") - F.col("q1_price")
    low = F.col("price") < F.col("q1_price") - F.lit(factor) * iqr
    high = F.col("price") > F.col("q3_price") + F.lit(factor) * iqr
    return (
        listings.join(quartiles, ["state", REGION_KEY])
        .where(low | high)
        .select("id", "scraped_at", "state", REGION_KEY, "price", "q1_price", "q3_price")
    )


# Floor areas treated as plausible for rent per square foot, in square feet.
PLAUSIBLE_SQFEET = (100, 20000)


def rent_per_sqfoot_by_region(listings: DataFrame) -> DataFrame:
    """Per (state, region_first): listings with a positive rent and a plausible floor area,
    their mean rent per square foot, and total rent over total floor area."""
    lo, hi = PLAUSIBLE_SQFEET
    usable = listings.where((F.col("price") > 0) & F.col("sqfeet").between(lo, hi))
    return usable.groupBy("state", REGION_KEY).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg(F.col("price") / F.col("sqfeet")).alias("avg_rent_per_sqfoot"),
        mean_from(F.sum(F.col("price").cast("bigint")), F.sum(F.col("sqfeet").cast("bigint"))).alias("total_rent_per_sqfoot"),
    )


def mean_price_by_state_beds(listings: DataFrame) -> DataFrame:
    """Listings and mean rent per (state, beds), for every bedroom count that occurs."""
    return listings.groupBy("state", "beds").agg(
        F.count(F.lit(1)).alias("n_listings"), mean_of("price").alias("avg_price")
    )


def monthly_rent_trend_by_state(listings: DataFrame) -> DataFrame:
    """Mean rent per state and UTC month of posting, and its ratio to the month directly before.

    The ratio is NULL where that month has no priced listing or a mean of 0.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).cast("int"))
    months = (
        listings.where(F.col("price").isNotNull())
        .groupBy("state", F.trunc(day, "month").alias("posted_month"))
        .agg(F.count("price").alias("n_priced"), mean_of("price").alias("avg_price"))
    )
    in_order = Window.partitionBy("state").orderBy("posted_month")
    follows = F.add_months(F.lag("posted_month").over(in_order), 1) == F.col("posted_month")
    previous = F.when(follows, F.lag("avg_price").over(in_order))
    return months.withColumn("ratio_to_previous", F.try_divide("avg_price", previous))
