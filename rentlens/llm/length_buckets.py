"""Batches of documents of similar length, with as little padding as the bucket count allows.

Every document is padded to the length of its bucket. The buckets follow from the histogram of
all lengths by dynamic programming, and each batch holds as many documents of one bucket as the
token budget takes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents numbered together; a bucket's last batch in each such share may be short.
SHARE_ROWS = 100_000


def pack_by_length(docs: DataFrame, length: str | Column | None = None, buckets: int = 16, batch_tokens: int = 1 << 18, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a batch.

    `length` gives each document's number of tokens, for example as counted by
    `token_counts.py`; by default it is the number of bytes, the tokens of a byte-level model.
    Returns one row per input row: `doc_id`, `n_tokens`, `padded_tokens` (its bucket's length),
    `batch` (unique over the result) and `slot` (from 0 within the batch). A batch's padded
    lengths sum to `batch_tokens` at most; a longer document is a batch of its own.

    A null or empty text has length 0 and is placed like any other. Ids may be null or repeat;
    other columns are ignored.
    """
    size = F.octet_length(text_col) if length is None else F.col(length) if isinstance(length, str) else length
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(size.cast("long"), F.lit(0)).alias("n_tokens"))
    bounds, counts = choose_buckets(sizes, buckets)
    per_batch = [max(1, batch_tokens // max(bound, 1)) for bound in bounds]
    shares = [count // max(SHARE_ROWS, 8 * n) + 1 for count, n in zip(counts, per_batch)]
    bucket = F.array_position(F.transform(F.lit(bounds), lambda b: b >= F.col("n_tokens")), True)
    placed = sizes.withColumn("bucket", bucket.cast("int")).withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.element_at(F.lit(shares), F.col("bucket")))
    )
    number = F.row_number().over(Window.partitionBy("bucket", "share").orderBy("doc_id", "n_tokens")) - 1
    placed = placed.withColumn("number", number).withColumn("per_batch", F.element_at(F.lit(per_batch), F.col("bucket")))
    return placed.select(
        "doc_id",
        "n_tokens",
        F.element_at(F.lit(bounds), F.col("bucket")).cast("long").alias("padded_tokens"),
        F.concat_ws("-", "bucket", "share", F.floor(F.col("number") / F.col("per_batch"))).alias("batch"),
        (F.col("number") % F.col("per_batch")).cast("int").alias("slot"),
    )


def choose_buckets(sizes: DataFrame, buckets: int) -> tuple[list[int], list[int]]:
    """The best bucket lengths for `n_tokens` of `sizes`, and the documents in each bucket.

    Lengths are counted in bins of under one percent of their size, so the histogram has a few
    thousand rows however many documents there are and however long they get.
    """
    n = F.col("n_tokens")
    step = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(n, F.lit(1)))) - 7)
    bins = sizes.groupBy(step.alias("step"), F.floor(n / F.pow(F.lit(2.0), step)).alias("bin"))
    histogram = bins.agg(F.max("n_tokens"), F.count("n_tokens"), F.sum("n_tokens")).collect()
    lengths, counts, totals = np.array(sorted(row[2:] for row in histogram), np.int64).reshape(-1, 3).T
    if not histogram:
        return [0], [0]
    ends = least_padding(lengths, counts, totals, buckets)
    return lengths[ends].tolist(), np.diff(np.cumsum(counts)[ends], prepend=0).tolist()


def least_padding(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """The bins at which buckets end, so that padding to the last bin's length is least.

    Bins are in ascending order; each has its largest length, its documents and the sum of
    their lengths.
    """
    n = len(lengths)
    documents, tokens = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (counts, totals))
    best = np.full(n + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        reached, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for end in range(1, n + 1):
            padding = best[:end] + lengths[end - 1] * (documents[end] - documents[:end]) - (tokens[end] - tokens[:end])
            choice[end] = padding.argmin()
            reached[end] = padding[choice[end]]
        best = reached
        choices.append(choice)
    ends, end = [], n
    for choice in reversed(choices):
        ends.append(end - 1)
        end = choice[end]
    return ends[::-1]
