"""Jobs for the further reports over cleaned listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.functions.columns import REGION_KEY
from rentlens.jobs.reports import cleaned_listings
from rentlens.operators import sketches
from rentlens.operators.cleaning import filter_state
from rentlens.plans import analytics as a
from rentlens.plans.reports import cheapest_states as cheapest_states_report
from rentlens.session import job_dir
from rentlens.sources.tables import read_table

DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def type_counts_by_region_all_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property type counts for every region of every state."""
    return a.type_counts_by_region_all_states(cleaned_listings(spark, tables_dir))


def bedroom_counts_by_region_all_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bedroom counts for every region of every state."""
    return a.bedroom_counts_by_region_all_states(cleaned_listings(spark, tables_dir))


def pet_counts_by_region_all_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pet policy counts for every region of every state."""
    return a.pet_counts_by_region_all_states(cleaned_listings(spark, tables_dir))


def pet_policy_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of listings allowing cats and dogs per state."""
    return a.pet_policy_share_by_state(cleaned_listings(spark, tables_dir))


def listing_rollup_state_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and mean rent at region, state and overall level."""
    return a.listing_rollup(cleaned_listings(spark, tables_dir))


def region_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region keys used in more than one state."""
    return a.region_name_collisions(cleaned_listings(spark, tables_dir))


def most_listed_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (state, region) pairs with the most listings."""
    return a.most_listed_regions(cleaned_listings(spark, tables_dir))


def cheapest_states_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest states with their full names."""
    ranked = cheapest_states_report(cleaned_listings(spark, tables_dir))
    return a.with_state_names(ranked, read_table(spark, tables_dir, "state_codes"))


def census_region_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean rent per census region."""
    return a.census_region_mean_price(cleaned_listings(spark, tables_dir), read_table(spark, tables_dir, "state_codes"))


def state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per state with every count and mean."""
    return a.state_summary(cleaned_listings(spark, tables_dir))


def region_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region keys differing only in case or surrounding spaces."""
    return a.region_key_variants(cleaned_listings(spark, tables_dir))


def listing_summary_by_state_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The additive per (state, region) summary."""
    return a.summary_by_state_region(cleaned_listings(spark, tables_dir))


def report_series_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state type counts, one row per bar."""
    return a.type_counts_long(cleaned_listings(spark, tables_dir))


def mean_price_by_state_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rent and floor area for every (state, region)."""
    return a.mean_price_by_state_region(cleaned_listings(spark, tables_dir))


def type_mix_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per state for every type value."""
    return a.type_mix_by_state(cleaned_listings(spark, tables_dir))


def bedroom_distribution_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per state for every bedroom count."""
    return a.bedroom_distribution_by_state(cleaned_listings(spark, tables_dir))


def cheapest_regions_each_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, its ten cheapest regions."""
    return a.cheapest_regions_each_state(cleaned_listings(spark, tables_dir))


def largest_homes_by_region_each_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, its ten regions with the largest homes."""
    return a.largest_homes_by_region_each_state(cleaned_listings(spark, tables_dir))


def approx_median_price_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median rent per state."""
    return sketches.approx_median(cleaned_listings(spark, tables_dir), "state", "price", "approx_median_price")


def approx_price_deciles_by_region_ca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate rent deciles of every California region."""
    ca = filter_state(cleaned_listings(spark, tables_dir), "ca")
    return sketches.approx_quantiles(ca, REGION_KEY, "price", DECILES, "price_deciles")


def approx_distinct_regions_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct regions per state."""
    return sketches.approx_distinct(cleaned_listings(spark, tables_dir), "state", REGION_KEY, "approx_regions")


def approx_distinct_listings_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct listing ids per state in the raw crawl."""
    raw = read_table(spark, tables_dir, "rental_posts").where("state IS NOT NULL")
    return sketches.approx_distinct(raw, "state", "id", "approx_listings", with_rows=True)


def approx_heavy_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(state, region) pairs holding at least one percent of the cleaned listings."""
    return sketches.heavy_groups(cleaned_listings(spark, tables_dir), ["state", REGION_KEY], 0.01)


# DuckDB statements of the exact queries above, over a view named listings (the cleaned
# table) and the state_codes view; the tests compare each query with its statement.
_TYPE_COUNTS = """count(*) FILTER (WHERE type = 'apartment') AS apartment_count,
  count(*) FILTER (WHERE type = 'condo') AS condo_count,
  count(*) FILTER (WHERE type = 'duplex') AS duplex_count,
  count(*) FILTER (WHERE type = 'house') AS house_count"""
_BED_COUNTS = ",\n  ".join(f"count(*) FILTER (WHERE beds = {n}) AS beds_{n}" for n in range(5))
_PET_COUNTS = """count(*) FILTER (WHERE cats_allowed = 0) AS cats_disallowed_count,
  count(*) FILTER (WHERE dogs_allowed = 1) AS dogs_allowed_count,
  count(*) FILTER (WHERE cats_allowed = 1) AS cats_allowed_count"""
_MEAN_PRICE = "CAST(sum(price) AS DOUBLE) / nullif(count(price), 0)"
_MEAN_SQFEET = "CAST(sum(sqfeet) AS DOUBLE) / nullif(count(sqfeet), 0)"


def _ranked_each_state_sql(measure: str, direction: str) -> str:
    return f"""SELECT state, CAST(rank AS INTEGER) AS rank, region_first, avg_{measure} FROM (
  SELECT state, region_first, avg_{measure},
         row_number() OVER (PARTITION BY state ORDER BY avg_{measure} {direction} NULLS LAST, region_first) AS rank
  FROM (SELECT state, region_first, CAST(sum({measure}) AS DOUBLE) / nullif(count({measure}), 0) AS avg_{measure}
        FROM listings GROUP BY state, region_first)) WHERE rank <= 10"""


ANALYTICS_SQL = {
    "type_counts_by_region_all_states": f"SELECT state, region_first, {_TYPE_COUNTS} FROM listings GROUP BY state, region_first",
    "bedroom_counts_by_region_all_states": f"SELECT state, region_first, {_BED_COUNTS} FROM listings GROUP BY state, region_first",
    "pet_counts_by_region_all_states": f"SELECT state, region_first, {_PET_COUNTS} FROM listings GROUP BY state, region_first",
    "pet_policy_share_by_state": """SELECT state, count(*) AS n_listings,
  CAST(count(*) FILTER (WHERE cats_allowed = 1) AS DOUBLE) / count(*) AS cats_allowed_share,
  CAST(count(*) FILTER (WHERE dogs_allowed = 1) AS DOUBLE) / count(*) AS dogs_allowed_share
FROM listings GROUP BY state""",
    "listing_rollup_state_region": f"""SELECT CASE grouping(state, region_first) WHEN 0 THEN 'region' WHEN 1 THEN 'state' ELSE 'all' END AS level,
  state, region_first, count(*) AS n_listings, {_MEAN_PRICE} AS avg_price
FROM listings GROUP BY ROLLUP (state, region_first)""",
    "region_name_collisions": """SELECT region_first, count(DISTINCT state) AS n_states, count(*) AS n_listings
FROM listings GROUP BY region_first HAVING count(DISTINCT state) >= 2""",
    "most_listed_regions": """SELECT CAST(rank AS INTEGER) AS rank, state, region_first, n_listings FROM (
  SELECT state, region_first, n_listings,
         row_number() OVER (ORDER BY n_listings DESC, state, region_first) AS rank
  FROM (SELECT state, region_first, count(*) AS n_listings FROM listings GROUP BY state, region_first))
WHERE rank <= 10""",
    "cheapest_states_named": f"""SELECT c.state, s.state_name, c.avg_price FROM (
  SELECT state, {_MEAN_PRICE} AS avg_price FROM listings GROUP BY state
  ORDER BY avg_price ASC NULLS LAST, state LIMIT 10) c
LEFT JOIN state_codes s ON c.state = s.state
ORDER BY c.avg_price ASC NULLS LAST, c.state""",
    "census_region_mean_price": f"""SELECT s.census_region, count(*) AS n_listings, {_MEAN_PRICE} AS avg_price
FROM listings l LEFT JOIN state_codes s ON l.state = s.state GROUP BY s.census_region""",
    "state_summary": f"""SELECT state, count(*) AS n_listings, {_MEAN_PRICE} AS avg_price, {_MEAN_SQFEET} AS avg_sqfeet,
  {_TYPE_COUNTS}, {_BED_COUNTS}, {_PET_COUNTS}
FROM listings GROUP BY state""",
    "region_key_variants": """SELECT lower(trim(region_first, ' ')) AS normalised_key,
  count(DISTINCT region_first) AS n_variants, count(*) AS n_listings
FROM listings GROUP BY lower(trim(region_first, ' ')) HAVING count(DISTINCT region_first) >= 2""",
    "listing_summary_by_state_region": f"""SELECT state, region_first, count(*) AS n_listings,
  sum(price) AS price_sum, count(price) AS price_count, sum(sqfeet) AS sqfeet_sum, count(sqfeet) AS sqfeet_count,
  {_TYPE_COUNTS}, {_BED_COUNTS}, {_PET_COUNTS}
FROM listings GROUP BY state, region_first""",
    "report_series_long": "\nUNION ALL\n".join(
        f"SELECT state AS category, '{c}' AS series, CAST(count(*) FILTER (WHERE type = '{t}') AS DOUBLE) AS value "
        "FROM listings GROUP BY state"
        for c, t in (("apartment_count", "apartment"), ("condo_count", "condo"), ("duplex_count", "duplex"), ("house_count", "house"))
    ),
    "mean_price_by_state_region": f"""SELECT state, region_first, count(*) AS n_listings,
  {_MEAN_PRICE} AS avg_price, {_MEAN_SQFEET} AS avg_sqfeet
FROM listings GROUP BY state, region_first""",
    "type_mix_by_state": "SELECT state, type, count(*) AS n_listings FROM listings GROUP BY state, type",
    "bedroom_distribution_by_state": "SELECT state, beds, count(*) AS n_listings FROM listings GROUP BY state, beds",
    "cheapest_regions_each_state": _ranked_each_state_sql("price", "ASC"),
    "largest_homes_by_region_each_state": _ranked_each_state_sql("sqfeet", "DESC"),
    "mean_price_by_state_beds": f"""SELECT state, beds, count(*) AS n_listings, {_MEAN_PRICE} AS avg_price
FROM listings GROUP BY state, beds""",
    "rent_per_sqfoot_by_region": """SELECT state, region_first, count(*) AS n_listings,
  avg(CAST(price AS DOUBLE) / sqfeet) AS avg_rent_per_sqfoot,
  CAST(sum(price) AS DOUBLE) / sum(sqfeet) AS total_rent_per_sqfoot
FROM listings WHERE price > 0 AND sqfeet BETWEEN 100 AND 20000 GROUP BY state, region_first""",
    "approx_heavy_regions": """SELECT state, region_first, count(*) AS approx_count FROM listings
GROUP BY state, region_first HAVING count(*) >= 0.01 * (SELECT count(*) FROM listings)""",
}


def rent_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the rent model on the cleaned listings and score every listing."""
    from rentlens.plans.model import fit_rent_model, score_listings

    listings = cleaned_listings(spark, tables_dir)
    return score_listings(fit_rent_model(listings, evaluate=False), listings)


def rent_outliers_by_region(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned listings with rents far outside their region's interquartile range; publishes the quartiles."""
    listings = cleaned_listings(spark, tables_dir)
    out_dir = out_dir or job_dir(spark, "rent-quartiles", tables_dir)
    a.rent_quartiles_by_region(listings).write.mode("overwrite").parquet(out_dir)
    return a.rent_outliers_by_region(listings, spark.read.parquet(out_dir))


def rent_per_sqfoot_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent per square foot for every (state, region)."""
    return a.rent_per_sqfoot_by_region(cleaned_listings(spark, tables_dir))


def mean_price_by_state_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean rent per state and bedroom count."""
    return a.mean_price_by_state_beds(cleaned_listings(spark, tables_dir))


def monthly_rent_trend_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rent per state and month of posting, with its ratio to the month before."""
    return a.monthly_rent_trend_by_state(cleaned_listings(spark, tables_dir))


# DuckDB statement of the monthly trend over the cleaned listings.
MONTHLY_RENT_TREND_SQL = """SELECT m.state, m.posted_month, m.n_priced, m.avg_price,
  m.avg_price / nullif(p.avg_price, 0) AS ratio_to_previous
FROM (SELECT state, CAST(date_trunc('month', posted_at) AS DATE) AS posted_month, count(price) AS n_priced,
        CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM listings WHERE price IS NOT NULL GROUP BY ALL) m
LEFT JOIN (SELECT state, CAST(date_trunc('month', posted_at) AS DATE) AS posted_month,
        CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM listings WHERE price IS NOT NULL GROUP BY ALL) p ON p.state = m.state AND p.posted_month + INTERVAL 1 MONTH = m.posted_month"""
