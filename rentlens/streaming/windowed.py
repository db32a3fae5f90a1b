"""Listings per state and posting day from a stream, with a lateness allowance.

Rows arrive in crawl order, while the count is by posting day, and a listing may be
crawled days after it was posted. The watermark trails the latest posting time seen by
the allowance; a day is final, and emitted once, when the watermark passes its end,
and rows for days already closed are dropped. State holds only the open days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators.cleaning import clean_listings
from rentlens.streaming.state import small_state


def daily_posts(raw_stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Cleaned listings per (state, posting day), closing each day after `lateness`."""
    listings = clean_listings(raw_stream)
    return (
        listings.withWatermark("posted_at", lateness)
        .groupBy("state", F.window("posted_at", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_listings"))
        .select("state", F.col("day.start").alias("day_start"), F.col("day.end").alias("day_end"), "n_listings")
    )


def start_daily_posts(raw_stream: DataFrame, out_dir: str, checkpoint_dir: str, lateness: str = "3 days", available_now: bool = True) -> StreamingQuery:
    """Append each closed (state, day) count to the Parquet table at `out_dir`."""
    writer = (
        daily_posts(raw_stream, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", out_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with small_state(raw_stream.sparkSession):
        return writer.start()
