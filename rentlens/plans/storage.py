"""Cleaned listings stored as a table partitioned by state.

Reports limited to one state then read only that state's folder: the equality filter
on ``state`` becomes a partition filter and other states' files are never opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_by_state(listings: DataFrame, path: str) -> None:
    """Write cleaned listings to `path`, one partition per state value; a rerun replaces the table.

    Rows are clustered by state before writing so each task writes few files per state.
    The rebalance hint lets adaptive execution split a state that holds a large share
    of the rows over several tasks (and merge small states), instead of one task per
    state.
    """
    (
        listings.hint("rebalance", "state")
        .write.mode("overwrite")
        .partitionBy("state")
        .parquet(path)
    )


def read_by_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by write_by_state with the columns and types of `schema`.

    Spark stores an empty partition value as its default (NULL) partition; cleaned rows
    never have a NULL state, so that partition is read back as empty text.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.withColumn("state", F.coalesce(F.col("state"), F.lit(""))).select(*schema.fieldNames())
