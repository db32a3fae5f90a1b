"""One table of current listings from the crawl and the CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.casts import lenient_int
from rentlens.functions.text import region_prefix
from rentlens.operators.csv_records import assemble_records, field_count, parse_records
from rentlens.operators.sightings import latest_sightings
from rentlens.sources.tables import EXPORT_COLUMNS, EXPORT_SCHEMA

NUMBERS = ("price", "sqfeet", "beds", "baths", "cats_allowed", "dogs_allowed")


def write_merged_listings(raw: DataFrame, export_lines: DataFrame, out_dir: str) -> None:
    """Write one row per listing to ``out_dir/listings``, and export records that can't take part to ``out_dir/set_aside``.

    The crawl goes before the exports: an id that both have keeps its latest sighting. Of several export records with
    an id the last one counts, by file name and then line. A record can't take part if its number of fields is
    wrong or its id is no whole number of up to 64 bits. Both tables are replaced on a rerun.
    """
    records = assemble_records(export_lines).where("not is_header").withColumn("n_fields", field_count(F.col("record")))
    parsed = parse_records(records, EXPORT_SCHEMA, keep=["file_name", "first_line_no", "record", "n_fields"])
    number = F.when(F.col("id").rlike(r"\A[0-9]+\z"), F.col("id").try_cast("long"))
    exported = parsed.withColumn("number", F.when(F.col("n_fields") == len(EXPORT_COLUMNS), number))
    set_aside = exported.where("number is null").select("file_name", "first_line_no", "n_fields", "record")
    set_aside.write.mode("overwrite").parquet(f"{out_dir}/set_aside")

    columns = ["region", "state", "type", *NUMBERS]
    crawled = latest_sightings(raw.select("id", "scraped_at", *columns))
    last = F.max_by(F.struct(*columns), F.struct("file_name", "first_line_no"))
    exported = exported.where("number is not null").groupBy(F.col("number").alias("id")).agg(last.alias("record")).select("id", "record.*")
    new = exported.join(crawled.select("id"), "id", "left_anti")
    merged = _current(crawled, "crawl").unionByName(_current(new, "export"))
    merged.write.mode("overwrite").parquet(f"{out_dir}/listings")


def read_merged_listings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The listings that `write_merged_listings` wrote."""
    return spark.read.parquet(f"{out_dir}/listings")


def _current(listings: DataFrame, source: str) -> DataFrame:
    def number(name: str) -> Column:
        return lenient_int(name, listings.schema[name].dataType).alias(name)

    return listings.select("id", F.lit(source).alias("source"), region_prefix("region").alias("region_first"), "state", "type", *map(number, NUMBERS))
