"""Alerts for listings whose asking rent has dropped, kept correct while sightings arrive in any order.

The stream's state holds every listing's sightings with a rent, in groups of listings: a call for each listing would
take far longer than its few sightings do. A sighting that arrives late takes its
place among them, so it can bring an alert, change one or make one wrong. Only such changes are written, to a
log table like that of the current listings (see `streaming.upsert`): the newest change of a (listing, sighting)
counts, and one without a price withdraws its alert. The table can be read at any time.

State and log are both kept by micro-batch, so a batch that is repeated after a stop replaces its own
changes. The state grows with the number of sightings; sessions with very many should set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps it on disk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rentlens.functions.casts import lenient_int
from rentlens.streaming.upsert import merge_batch, read_current

CHANGES = "id long, at long, previous_price int, price int"
#: Groups that listings are dealt to. A checkpoint belongs to one number of groups.
GROUPS = 256
LOGGED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("previous_price", T.IntegerType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("changed_in", T.LongType()),
])
KEY = ["id", "scraped_at"]


def start_price_drops(raw_stream: DataFrame, target: str, checkpoint_dir: str, snapshot_every: int = 50, available_now: bool = True) -> StreamingQuery:
    """Keep the alerts at `target` up to date from `raw_stream`, the crawl's rows in any order."""
    price = lenient_int("price", raw_stream.schema["price"].dataType)
    sightings = raw_stream.select("id", F.unix_micros("scraped_at").alias("at"), price.alias("price")).where("price is not null")
    grouped = sightings.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(GROUPS))).groupBy("group")
    changes = grouped.applyInPandasWithState(changed_alerts, CHANGES, "sightings binary", "update", GroupStateTimeout.NoTimeout)

    def log(batch: DataFrame, batch_id: int) -> None:
        logged = batch.select("id", F.timestamp_micros("at").alias("scraped_at"), "previous_price", "price", F.lit(batch_id).cast("long").alias("changed_in"))
        merge_batch(logged, batch_id, target, KEY, "changed_in", snapshot_every)

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(log)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_price_drops(spark: SparkSession, target: str) -> DataFrame:
    """The alerts as they stand: sightings with a lower rent than the sighting before."""
    alerts = read_current(spark, target, LOGGED, KEY, "changed_in")
    return alerts.where("price is not null").select("id", "scraped_at", "previous_price", "price")


def changed_alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new sightings change about the alerts of one group of listings."""
    new = pd.concat([batch[["id", "at", "price"]] for batch in batches])
    known = pd.DataFrame(np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, 3), columns=new.columns)
    # Copies of a sighting are equal, so any of them will do.
    seen = pd.concat([known, new]).drop_duplicates(["id", "at"]).sort_values(["id", "at"])
    state.update((seen.to_numpy(np.int64).tobytes(),))
    both = drops(known).merge(drops(seen), "outer", ["id", "at"], suffixes=("_before", ""))
    changed = (both["price"] != both["price_before"]) | (both["previous_price"] != both["previous_price_before"])
    yield both.loc[changed, ["id", "at", "previous_price", "price"]].astype({"previous_price": "Int32", "price": "Int32"})


def drops(sightings: pd.DataFrame) -> pd.DataFrame:
    """The sightings with a lower price than the one before of the same listing, with both prices; expects them in order."""
    before = sightings.shift()
    lower = (sightings["id"] == before["id"]) & (sightings["price"] < before["price"])
    return sightings.assign(previous_price=before["price"])[lower]
