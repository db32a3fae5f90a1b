"""Reading the listing tables and CSV listing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The columns of a listing export file, in file order; every field is read as text.
EXPORT_COLUMNS = (
    "id", "url", "region", "region_url", "price", "type", "sqfeet", "beds", "baths",
    "cats_allowed", "dogs_allowed", "smoking_allowed", "wheelchair_access",
    "electric_vehicle_charge", "comes_furnished", "laundry_options", "parking_options",
    "image_url", "description", "lat", "long", "state",
)

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` stored as Parquet under `base_dir`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read Parquet table `name` from `base_dir`; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_listings(spark: SparkSession, path: str, schema: T.StructType | str | None = None, **options) -> DataFrame:
    """Read listing CSV files with a header.

    Without `schema`, types are inferred, which costs an extra pass over the files; pass
    a schema for large inputs. Options go to Spark's CSV reader unchanged (for example
    ``multiLine=True, escape='"'`` for fields with quoted line breaks).
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.options(**options).csv(path)


def read_listing_export(spark: SparkSession, path: str) -> DataFrame:
    """Read listing export CSV files as 22 text columns.

    Quoted fields may hold commas, doubled quotes and line breaks, so records are parsed
    multi-line; text is kept exactly (no trimming), an empty field, quoted or not, is
    NULL, empty lines are skipped, short records get NULLs and extra fields are dropped.
    Multi-line parsing reads each file in one task; export files are written in chunks
    of a few thousand records, so many files give the parallelism.
    """
    return (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_listing_export_default(spark: SparkSession, path: str) -> DataFrame:
    """Read export CSV files with the reader's defaults: header, inferred types.

    Header, inferred types and default one-line-per-record parsing: a quoted line break
    splits a record, which can turn numeric columns into text. Kept for comparison with
    jobs that read CSV this way; use read_listing_export for correct records.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
