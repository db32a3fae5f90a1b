"""A current-listings table kept by upserting each listing's latest sighting from a stream.

Plain Parquet has no in-place MERGE, so the table is a log that readers resolve:

* ``changes/batch=N``: the latest sighting per id among the rows of micro-batch N, so a
  small batch writes a small folder;
* ``snapshots/upto=N``: every so many batches, the whole current table after batch N;
* ``finished``: the snapshots that were written completely.

Readers take the newest finished snapshot and the changes after it, and keep the row with
the greatest ``scraped_at`` per id, so an older row that arrives late loses. A batch
replayed after a failure rewrites its own folder, which gives the same table.

Changes up to the newest finished snapshot, and the snapshots before it, are no longer
read; a retention rule of the storage may delete them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators.sightings import latest_sightings


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def newest_snapshot(spark: SparkSession, target: str) -> int:
    """The last batch covered by a finished snapshot; -1 before the first one."""
    finished = _read_or_empty(spark, f"{target}/finished", T.StructType().add("upto", "long"))
    return finished.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]


def read_current(spark: SparkSession, target: str, schema: T.StructType, key: str = "id", order: str = "scraped_at") -> DataFrame:
    """The current table: one row per `key`, the one with the greatest `order`."""
    upto = newest_snapshot(spark, target)
    changes = _read_or_empty(spark, f"{target}/changes", T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    rows = changes.where(F.col("batch") > upto).select(*schema.fieldNames())
    if upto >= 0:
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{target}/snapshots/upto={upto}"))
    return latest_sightings(rows, key, order)


def merge_batch(batch: DataFrame, batch_id: int, target: str, key: str = "id", order: str = "scraped_at", snapshot_every: int = 50) -> None:
    """Upsert one micro-batch into the table at `target`; every `snapshot_every` batches, write it whole."""
    spark = batch.sparkSession
    latest_sightings(batch, key, order).write.mode("overwrite").parquet(f"{target}/changes/batch={batch_id}")
    if (batch_id + 1) % snapshot_every == 0 and newest_snapshot(spark, target) < batch_id:
        current = read_current(spark, target, batch.schema, key, order)
        current.write.mode("overwrite").parquet(f"{target}/snapshots/upto={batch_id}")
        spark.range(batch_id, batch_id + 1, 1, 1).toDF("upto").write.mode("append").parquet(f"{target}/finished")


def upsert_into(target: str, key: str = "id", order: str = "scraped_at", snapshot_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function merging each micro-batch into `target`."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, target, key, order, snapshot_every)

    return merge


def start_latest_upsert(raw_stream: DataFrame, target: str, checkpoint_dir: str, snapshot_every: int = 50, available_now: bool = True) -> StreamingQuery:
    """Keep the current-listings table at `target` up to date from `raw_stream`."""
    writer = (
        raw_stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_into(target, snapshot_every=snapshot_every))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
