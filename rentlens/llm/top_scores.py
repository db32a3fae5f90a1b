"""Exact search for the vectors with the highest integer inner products.

Queries and candidates meet in blocks. Each block of candidates has an impact-ordered index: the
postings of a component are cut into segments by quantised impact, and a query adds up segments
in descending order of what they contribute, over all components (score at a time). It stops as
soon as the segments left cannot lift most candidates among the best any more, and scores the
possible members exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block.
CANDIDATES, QUERIES = 1 << 15, 1 << 12
#: Impacts that differ by less than this are in one segment.
SEGMENT_WIDTH = 8
#: Candidates that are scored exactly rather than narrowed down further.
FEW = 256
#: Segments added up between two looks at what is still possible.
_STRIDE = 128


def top_scores(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` best-scoring vectors of each query: `query_id`, `rank`, `vec_id` and `score`.

    Every component x becomes floor(`scale` * x), and a score is the inner product of two such
    vectors. `is_query` is a condition on the rows of `vectors`; all rows are candidates for all
    queries but those with the query's own id. Equal scores rank by the smaller id, and a query
    with fewer than `k` candidates gets all of them.

    Vectors without an id, and those that are null or have a null or non-finite component, take
    no part. Only vectors with equally many components are compared. Repeated rows count each.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("is_query"),
    )
    n, n_queries = rows.agg(F.count("id"), F.count_if("is_query")).first()
    blocks, query_blocks = n // CANDIDATES + 1, n_queries // QUERIES + 1
    place = F.xxhash64("id", "vector")
    candidates = rows.select(
        F.pmod(place, F.lit(blocks)).cast("long").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
        "id", "vector", F.lit(False).alias("is_query"),
    )
    queries = rows.where("is_query").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"),
        "id", "vector", "is_query",
    )

    def searched(pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in pdf.groupby(pdf["vector"].map(len)):
            asked = same["is_query"].to_numpy()
            if asked.any() and not asked.all():
                index = ImpactIndex(same["id"].to_numpy()[~asked], np.stack(same["vector"][~asked].to_list()))
                for query, vector in zip(same["id"][asked], same["vector"][asked]):
                    ids, scores = index.best(query, vector, k)
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    met = candidates.union(queries).groupBy("block", "query_block")
    best = met.applyInPandas(searched, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class ImpactIndex:
    """The segments of one block of candidates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        # A positive weight counts impacts from a component's least value up, a negative one
        # from its largest value down, so that no contribution is negative.
        self.rising = [_segments(column) for column in (vectors - self.low).T]
        self.falling = [_segments(column) for column in (self.high - vectors).T]

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `k` best candidates, the query's own id left out."""
        weights, segments = np.abs(query), []
        left = np.zeros(len(query), np.int64)  # what each component can still add
        for j in np.flatnonzero(weights):
            side = self.rising[j] if query[j] > 0 else self.falling[j]
            contributions = [weights[j] * impact for impact, _ in side] + [0]
            left[j] = contributions[0]
            segments += [(c, after, j, rows) for c, after, (_, rows) in zip(contributions, contributions[1:], side)]
        segments.sort(key=lambda segment: -segment[0])
        rounding = int(weights.sum()) * (SEGMENT_WIDTH - 1)

        sums = np.zeros(len(self.ids), np.int64)
        own = self.ids == query_id
        possible = ~own
        for first in range(0, len(segments), _STRIDE):
            for contribution, after, j, rows in segments[first : first + _STRIDE]:
                sums[rows] += contribution
                left[j] = after
            possible = self._possible(sums, own, k, int(left.sum()) + rounding)
            if np.count_nonzero(possible) <= max(FEW, k):
                break
        members = np.flatnonzero(possible)
        scores = self.vectors[members] @ query
        order = np.lexsort((self.ids[members], -scores))[:k]
        return self.ids[members][order], scores[order]

    @staticmethod
    def _possible(sums: np.ndarray, own: np.ndarray, k: int, slack: int) -> np.ndarray:
        """Candidates that may be among the `k` best if every sum can still grow by `slack`."""
        others = sums[~own]
        if len(others) <= k:
            return ~own
        return (sums + slack >= np.partition(others, -k)[-k]) & ~own


def _segments(impacts: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(quantised impact, rows) for each segment of a component's postings, largest first."""
    order = np.argsort(-impacts, kind="stable")
    levels = impacts[order] // SEGMENT_WIDTH
    cuts = np.flatnonzero(np.diff(levels)) + 1
    return [(int(levels[part[0]]) * SEGMENT_WIDTH, order[part]) for part in np.split(np.arange(len(order)), cuts) if levels[part[0]]]
