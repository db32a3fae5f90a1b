"""Groups of near-duplicate documents, found by circulant MinHash and confirmed exactly.

1. Every document becomes its set of hashed five-word shingles. Documents with equal sets
   form one class, represented by its smallest id.
2. Circulant MinHash (Li and Li, "C-MinHash") signs each set: one permutation scatters the
   shingles over a circle of positions, a second one, shifted by k, gives coordinate k.
   All coordinates of a shingle are therefore one contiguous slice of the second permutation.
3. Representatives that share a band of coordinates belong to one family of candidates.
4. Within a family, the exact intersection of every two sets decides on their link.
   A large family is cut into blocks, and each pair of blocks is a task of its own.
5. The links' connected components are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.llm.components import connected_components
from rentlens.llm.rows import row_key, without_rows
from rentlens.session import stored

SHINGLE_WORDS = 5
CIRCLE_BITS = 20
BAND_ROWS = 6
#: A pair at the threshold shares no band, and is missed, with at most this probability.
MISS_PROBABILITY = 1e-6
BLOCK_SETS = 512
_VOCABULARY_STEP = 8192


def near_duplicate_groups(docs: DataFrame, min_percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document.

    Words are separated by ASCII white space and compared with A-Z lower-cased. Two documents
    are linked if their shingle sets' intersection is at least `min_percent` percent of the
    union. Returns one row per input row: `doc_id`, `n_shingles` (set size), `component_id`
    (the smallest id reachable over links, the document's own included) and `kept` (whether
    that is its own id).

    A text of one to four words is one shingle. A null, empty or blank text has no shingles
    and is linked with nothing. A row without an id belongs to no group: its component is
    null and it is kept. Rows with equal ids count as one document for `kept`. Other columns are
    ignored.
    """
    return _grouped_rows(docs, min_percent, id_col, text_col).drop("row_key")


def drop_near_duplicate_rows(docs: DataFrame, min_percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows that `near_duplicate_groups` does not keep, each by its own text.

    Rows without an id stay, and so do repeats of a kept row with its id.
    """
    rejected = _grouped_rows(docs, min_percent, id_col, text_col).where("not kept")
    return without_rows(docs, rejected.select("row_key"), id_col, text_col)


def _grouped_rows(docs: DataFrame, min_percent: int, id_col: str, text_col: str) -> DataFrame:
    """The columns of `near_duplicate_groups` and `row_key` (of id and text)."""
    bands = math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - (min_percent / 100) ** BAND_ROWS))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row_key"))
    sketches = stored(texts.mapInArrow(_sketcher(bands), _SKETCH), "shingle-sketches")

    classes = (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"))
    )
    classes = stored(classes, "shingle-classes")
    members = stored(_family_members(classes), "near-duplicate-families")
    links = stored(_links(members, texts, min_percent), "near-duplicate-links")
    groups = classes.select("set_key", "rep").join(
        connected_components(links).withColumnRenamed("node", "rep"), "rep", "left"
    ).select("set_key", F.coalesce("component", "rep").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketches.drop("bands").join(groups, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        "row_key",
    )


def _family_members(classes: DataFrame) -> DataFrame:
    """(rep, family, n_blocks) of the representatives that share a band with another one."""
    banded = classes.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("least"), F.count("rep").alias("n")).where("n > 1")
    stars = banded.join(shared, "band").where("rep <> least").select(F.col("rep").alias("a"), F.col("least").alias("b"))
    labels = connected_components(stars.distinct())
    labels = labels.union(labels.select("component", "component").distinct()).toDF("rep", "family")
    sizes = labels.groupBy("family").agg(F.ceil(F.count("rep") / BLOCK_SETS).cast("int").alias("n_blocks"))
    return labels.join(sizes, "family")


def _links(members: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) that connect the same representatives as all links within the families."""
    sets = texts.join(members, texts["doc_id"] == members["rep"]).select("rep", "family", "n_blocks", "text")
    sets = sets.mapInArrow(_shingle_sets, "rep long, family long, n_blocks int, shingles binary")
    block = F.pmod(F.xxhash64("rep"), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    placed = sets.withColumn("block", block).withColumn("other", other)
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def linked(_: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return spanning_links(pdf["rep"].to_numpy(), [np.frombuffer(s, np.uint64) for s in pdf["shingles"]], min_percent)

    placed = placed.select("family", "low", "high", "rep", "shingles")
    return placed.groupBy("family", "low", "high").applyInPandas(linked, "a long, b long")


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - SHINGLE_WORDS + 1, 1)
    shingles = hashes[:n].copy()
    for j in range(1, min(SHINGLE_WORDS, len(words))):
        shingles = _mixed(shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + n])
    return np.unique(shingles)


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """The first `size` circulant MinHash coordinates of a non-empty shingle set."""
    slices = _circle_slices(size)
    places = np.unique(_mixed(shingles + np.uint64(1)) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    least = slices[places[:4096]].min(axis=0)
    for start in range(4096, len(places), 4096):
        np.minimum(least, slices[places[start : start + 4096]].min(axis=0), out=least)
    return least


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], min_percent: int) -> pd.DataFrame:
    """Links (a, b) between the similar ones of `sets`, without those that close a cycle."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(uses > 1) - 1
    shared = (uses > 1)[place]
    owner, place = owner[shared], rank[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = int(rank[-1]) + 1 if len(rank) else 0
    for start in range(0, width, _VOCABULARY_STEP):
        a, b = np.searchsorted(place, [start, start + _VOCABULARY_STEP])
        has = np.zeros((len(sets), min(_VOCABULARY_STEP, width - start)), np.float32)
        has[owner[a:b], place[a:b] - start] = 1
        common += has @ has.T
    similar = 100 * common.astype(np.int64) >= min_percent * (sizes[:, None] + sizes[None, :] - common.astype(np.int64))
    links, reached = [], np.zeros(len(sets), bool)
    for root in range(len(sets)):
        if reached[root]:
            continue
        reached[root] = True
        front = [root]
        while front:
            node = front.pop()
            new = np.flatnonzero(similar[node] & ~reached)
            reached[new] = True
            front.extend(new)
            links.extend((ids[node], ids[x]) for x in new)
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


_SKETCH = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("row_key", T.LongType()),
    T.StructField("n_shingles", T.LongType()),
    T.StructField("set_key", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
])


def _sketcher(bands: int):
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            sizes, keys, rows = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                rows.append(_band_keys(signature(shingles, bands * BAND_ROWS), number) if len(shingles) else None)
            columns = [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(rows, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "n_shingles", "set_key", "bands"])

    return sketched


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([shingle_set(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], sets], ["rep", "family", "n_blocks", "shingles"])


def _band_keys(coordinates: np.ndarray, number: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band's number and coordinates."""
    keys = _mixed(number + np.uint64(1))
    for column in coordinates.reshape(len(number), BAND_ROWS).T:
        keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _circle_slices(size: int) -> np.ndarray:
    """Row p holds the second permutation's values at positions p, p + 1, ... of the circle."""
    circle = np.random.default_rng(1).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([circle, circle[: size - 1]]), size)
