"""Jobs validating the raw crawl: completeness, conversion, copies and reference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.jobs.reports import raw_listings
from rentlens.operators import quality as q
from rentlens.plans import crawl_history
from rentlens.operators import sightings as s
from rentlens.functions.text import region_prefix as region_prefix_expr
from rentlens.operators.cleaning import COMPLETE_ROW_SQL, lenient_text_int_sql
from rentlens.session import job_dir
from rentlens.sources.tables import read_table


def region_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's region key."""
    raw = raw_listings(spark, tables_dir)
    return raw.select("id", "region", region_prefix_expr("region").alias("region_first"))


def lenient_integer_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its measures converted to int leniently."""
    return q.lenient_integers(raw_listings(spark, tables_dir))


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows complete in every kept column, values unconverted."""
    return q.complete_rows(raw_listings(spark, tables_dir))


def rejects_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows missing a value, per kept column."""
    return q.rejects_by_column(raw_listings(spark, tables_dir))


def rejected_listing_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows cleaning removes, with their reason, to a quarantine table and read it back."""
    out_dir = out_dir or job_dir(spark, "rejected-listing-rows", tables_dir)
    q.rejected_rows(raw_listings(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def conversion_failures_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values lost by the lenient conversion, per converted column."""
    return q.conversion_failures(q.complete_rows(raw_listings(spark, tables_dir)))


def dirty_price_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price texts that are not integer rents."""
    return q.dirty_price_texts(raw_listings(spark, tables_dir))


def duplicate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once."""
    return s.duplicate_rows(raw_listings(spark, tables_dir))


def repeated_listing_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids seen more than once."""
    return s.repeated_ids(raw_listings(spark, tables_dir))


def latest_sighting_per_listing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current-listings table (latest sighting per id) and read it back."""
    out_dir = out_dir or job_dir(spark, "current-listings", tables_dir)
    s.latest_sightings(raw_listings(spark, tables_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs and NaNs per raw column."""
    return q.null_profile(raw_listings(spark, tables_dir))


def unknown_region_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw region_url values missing from the site list."""
    return q.unknown_values(raw_listings(spark, tables_dir), "region_url", read_table(spark, tables_dir, "region_sites"), "region_url")


def unknown_state_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw state values that are not known lower-case codes."""
    return q.unknown_values(raw_listings(spark, tables_dir), "state", read_table(spark, tables_dir, "state_codes"), "state")


def site_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per regional site."""
    return q.posts_per_site(raw_listings(spark, tables_dir), read_table(spark, tables_dir, "region_sites"))


# DuckDB statements of the exact queries above, over the raw rental_posts view and the
# reference lists; the tests compare each query with its statement.
_KEPT = (
    "id", "region", "price", "type", "sqfeet", "beds", "baths", "cats_allowed", "dogs_allowed",
    "smoking_allowed", "wheelchair_access", "electric_vehicle_charge", "comes_furnished",
    "laundry_options", "parking_options", "state", "posted_at", "scraped_at",
)
_RAW = _KEPT[:1] + ("url",) + _KEPT[1:2] + ("region_url",) + _KEPT[2:15] + (
    "image_url", "description", "reviews", "lat", "long",
) + _KEPT[15:]
_FLOATS = ("baths", "lat", "long")


def _missing_sql(column: str) -> str:
    return f"({column} IS NULL OR isnan({column}))" if column in _FLOATS else f"{column} IS NULL"


_LENIENT_SQL = {
    "price": lenient_text_int_sql("price"),
    "sqfeet": "TRY_CAST(sqfeet AS INTEGER)",
    "beds": "TRY_CAST(beds AS INTEGER)",
    "baths": "CASE WHEN NOT isnan(baths) THEN TRY_CAST(trunc(baths) AS INTEGER) END",
    "cats_allowed": "TRY_CAST(cats_allowed AS INTEGER)",
    "dogs_allowed": "TRY_CAST(dogs_allowed AS INTEGER)",
}

QUALITY_SQL = {
    "region_prefix": "SELECT id, region, split_part(region, '/', 1) AS region_first FROM rental_posts",
    "lenient_integer_cast": "SELECT id, scraped_at, "
    + ", ".join(f"{expr} AS {c}" for c, expr in _LENIENT_SQL.items())
    + " FROM rental_posts",
    "drop_incomplete_rows": f"SELECT {', '.join(_KEPT)} FROM rental_posts WHERE {COMPLETE_ROW_SQL}",
    "rejects_by_column": "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS n_missing FROM rental_posts"
        for c in _KEPT
    ),
    "rejected_listing_rows": "SELECT id, scraped_at, CASE "
    + " ".join(f"WHEN {_missing_sql(c)} THEN '{c}'" for c in _KEPT)
    + f" END AS first_missing_column FROM rental_posts WHERE NOT ({COMPLETE_ROW_SQL})",
    "conversion_failures_by_column": "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {expr} IS NULL) AS n_failed "
        f"FROM rental_posts WHERE {COMPLETE_ROW_SQL}"
        for c, expr in _LENIENT_SQL.items()
    ),
    "dirty_price_texts": f"""SELECT price AS price_text, count(*) AS n_rows FROM rental_posts
WHERE price IS NOT NULL AND {_LENIENT_SQL['price']} IS NULL GROUP BY price""",
    "duplicate_listing_rows": f"""SELECT id, scraped_at, count(*) AS n_copies FROM rental_posts
GROUP BY {', '.join(_RAW)} HAVING count(*) > 1""",
    "repeated_listing_ids": """SELECT id, count(*) AS n_rows, min(scraped_at) AS first_scraped_at,
  max(scraped_at) AS last_scraped_at, count(DISTINCT price) AS n_prices
FROM rental_posts GROUP BY id HAVING count(*) > 1""",
    "latest_sighting_per_listing": """SELECT * FROM rental_posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1""",
    "raw_null_profile": "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        + (f"count(*) FILTER (WHERE isnan({c})) AS n_nan" if c in _FLOATS else "0 AS n_nan")
        + " FROM rental_posts"
        for c in _RAW
    ),
    "unknown_region_urls": """SELECT region_url, count(*) AS n_posts FROM rental_posts
WHERE region_url IS NOT NULL AND region_url NOT IN (SELECT region_url FROM region_sites) GROUP BY region_url""",
    "unknown_state_codes": """SELECT state, count(*) AS n_posts FROM rental_posts
WHERE state IS NOT NULL AND state NOT IN (SELECT state FROM state_codes) GROUP BY state""",
    "site_post_counts": """SELECT s.region_url, s.region, s.state, count(p.region_url) AS n_posts
FROM region_sites s LEFT JOIN rental_posts p ON p.region_url = s.region_url
GROUP BY s.region_url, s.region, s.state""",
}


def price_changes_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose asking rent changed between sightings, per region."""
    return crawl_history.price_changes_by_region(raw_listings(spark, tables_dir))


def listing_lifetime_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from posting to last sighting, per state."""
    return crawl_history.listing_lifetime_by_state(raw_listings(spark, tables_dir))


# DuckDB statement of price_changes_by_region over the raw rental_posts view.
PRICE_CHANGES_BY_REGION_SQL = f"""WITH history AS (
  SELECT id, count(*) AS n_sightings, count(DISTINCT price) AS n_price_texts,
         arg_min_null({_LENIENT_SQL['price']}, scraped_at) AS first_rent,
         arg_max_null({_LENIENT_SQL['price']}, scraped_at) AS last_rent,
         arg_max_null(state, scraped_at) AS state,
         arg_max_null(split_part(region, '/', 1), scraped_at) AS region_first
  FROM rental_posts GROUP BY id)
SELECT state, region_first, count(*) AS n_listings,
       count(*) FILTER (WHERE n_sightings >= 2) AS n_seen_again,
       count(*) FILTER (WHERE n_price_texts >= 2) AS n_price_changed,
       CAST(count(*) FILTER (WHERE n_price_texts >= 2) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE n_sightings >= 2), 0) AS changed_share,
       CAST(sum(last_rent - first_rent) FILTER (WHERE n_price_texts >= 2) AS DOUBLE)
         / nullif(count(last_rent - first_rent) FILTER (WHERE n_price_texts >= 2), 0) AS avg_rent_change
FROM history GROUP BY state, region_first"""


def site_crawl_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, listings and days since the last sighting per regional site."""
    return crawl_history.site_crawl_freshness(raw_listings(spark, tables_dir), read_table(spark, tables_dir, "region_sites"))


# DuckDB statement of site_crawl_freshness over the raw rental_posts and region_sites views.
SITE_CRAWL_FRESHNESS_SQL = """WITH per_site AS (
  SELECT region_url, count(*) AS n_posts, count(DISTINCT id) AS n_listings, max(scraped_at) AS last_scraped_at
  FROM rental_posts WHERE region_url IS NOT NULL GROUP BY region_url)
SELECT s.region_url, s.region, s.state, coalesce(p.n_posts, 0) AS n_posts, coalesce(p.n_listings, 0) AS n_listings,
       p.last_scraped_at,
       (epoch_us((SELECT max(scraped_at) FROM rental_posts)) - epoch_us(p.last_scraped_at)) / 86400e6 AS days_behind
FROM region_sites s LEFT JOIN per_site p ON p.region_url = s.region_url"""
