"""How many partitions a stream spreads its running state over.

Every micro-batch opens and commits the state of each partition, however few rows it
holds. The partitions default to those of the session's shuffles, which are set for large
tables, so a small state would cost more with every batch the larger the input gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SMALL_STATE_PARTITIONS = 8


@contextmanager
def small_state(spark: SparkSession, partitions: int = SMALL_STATE_PARTITIONS) -> Iterator[None]:
    """Streams first started inside keep their state in at most `partitions` partitions.

    A stream copies the session's settings when it starts, so the setting is put back right
    after. A stream that resumes from a checkpoint keeps the number it began with.
    """
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(partitions, int(before)))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
