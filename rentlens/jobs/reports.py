"""Jobs for the cleaned listings and the twelve reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators.aggregates import group_mean
from rentlens.operators.cleaning import clean_listings as clean
from rentlens.operators.cleaning import drop_columns, filter_state
from rentlens.plans import reports as r
from rentlens.operators.sightings import latest_sightings
from rentlens.plans.batch import publish_listing_reports, read_published_reports
from rentlens.plans.storage import read_by_state, write_by_state
from rentlens.session import job_dir
from rentlens.sources.tables import read_table


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw crawl, one row per sighting of a listing."""
    return read_table(spark, tables_dir, "rental_posts")


def cleaned_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned listings every report reads."""
    return clean(raw_listings(spark, tables_dir))


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings cleaned: unused columns dropped, region_first added, incomplete rows removed, measures converted."""
    return cleaned_listings(spark, tables_dir)


def cheapest_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten regions with the lowest mean rent nationwide."""
    return r.cheapest_regions(cleaned_listings(spark, tables_dir))


def cheapest_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten states with the lowest mean rent."""
    return r.cheapest_states(cleaned_listings(spark, tables_dir))


def cheapest_regions_ca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten California regions with the lowest mean rent."""
    return r.cheapest_regions_in_state(cleaned_listings(spark, tables_dir), "ca")


def cheapest_regions_fl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten Florida regions with the lowest mean rent."""
    return r.cheapest_regions_in_state(cleaned_listings(spark, tables_dir), "fl")


def type_counts_by_region_ca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of four property types per California region."""
    return r.type_counts_by_region(cleaned_listings(spark, tables_dir), "ca")


def type_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of four property types per state."""
    return r.type_counts_by_state(cleaned_listings(spark, tables_dir))


def largest_homes_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten states with the highest mean floor area."""
    return r.largest_homes_by_state(cleaned_listings(spark, tables_dir))


def largest_homes_by_region_ca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten California regions with the highest mean floor area."""
    return r.largest_homes_by_region(cleaned_listings(spark, tables_dir), "ca")


def bedroom_counts_by_region_ca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with 0 to 4 bedrooms per California region."""
    return r.bedroom_counts_by_region(cleaned_listings(spark, tables_dir), "ca")


def bedroom_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with 0 to 4 bedrooms per state."""
    return r.bedroom_counts_by_state(cleaned_listings(spark, tables_dir))


def pet_counts_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings by cat and dog policy per state."""
    return r.pet_counts_by_state(cleaned_listings(spark, tables_dir))


def pet_counts_by_region_ca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings by cat and dog policy per California region."""
    return r.pet_counts_by_region(cleaned_listings(spark, tables_dir), "ca")


def listing_reports_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch job: publish the twelve reports, then read them back in long form."""
    out_dir = out_dir or job_dir(spark, "listing-reports", tables_dir)
    publish_listing_reports(raw_listings(spark, tables_dir), out_dir)
    return read_published_reports(spark, out_dir)


def reports_on_latest_sightings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch job over each listing's latest sighting only, read back in long form.

    Which row is latest depends only on id and scraped_at, so the columns the cleaning
    drops (long descriptions, links) are dropped first and never cross the shuffle.
    """
    out_dir = out_dir or job_dir(spark, "latest-sighting-reports", tables_dir)
    publish_listing_reports(latest_sightings(drop_columns(raw_listings(spark, tables_dir))), out_dir)
    return read_published_reports(spark, out_dir)


def store_clean_listings_by_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned listings partitioned by state and read the table back."""
    listings = cleaned_listings(spark, tables_dir)
    out_dir = out_dir or job_dir(spark, "listings-by-state", tables_dir)
    write_by_state(listings, out_dir)
    return read_by_state(spark, out_dir, listings.schema)


def drop_unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without the free-text, link and location columns no report uses."""
    return drop_columns(raw_listings(spark, tables_dir))


def clean_listings_ca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned California listings; the state filter is pushed into the file scan."""
    return filter_state(cleaned_listings(spark, tables_dir), "ca")


def mean_price_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rent of every state, unranked."""
    return group_mean(cleaned_listings(spark, tables_dir), "state", "price")


# DuckDB statements of the three queries above over the raw rental_posts view.
DROP_UNUSED_COLUMNS_SQL = """SELECT * EXCLUDE (reviews, description, region_url, image_url, url, lat, long)
FROM rental_posts"""
CLEAN_LISTINGS_CA_SQL = "SELECT * FROM listings WHERE state = 'ca'"
MEAN_PRICE_BY_STATE_SQL = """SELECT state, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM listings GROUP BY state"""
