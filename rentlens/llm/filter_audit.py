"""How quality filters interact: what each one removes on its own, after others, and on average.

For every part of the corpus, range of ids and filter there is a sorted list of the ids that fail the
filter. What a filter removes after others are its ids without the union of theirs. Unions and
differences are merged within a range, where the lists are short, and only their sizes are added up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import stored

#: A range has 2 to the power of this many ids, so a list never has more.
RANGE_BITS = 14
SPACES = " \t\n\x0b\f\r"


def quality_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """`doc_id`, `part` and one boolean column for each filter a document can fail.

    A: under 200 words. B: fewer than half of the words are different. C: over 3 % of the characters
    are A-Z. D: has any of ``#$%&*|``. E: an earlier id has the same text. Words are separated by ASCII
    white space. A null text counts as empty, a null part as an empty string. Rows without an id
    are left out, since they can't be listed.
    """
    text = F.coalesce(text_col, F.lit(""))
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(part_col, F.lit("")).alias("part"), text.alias("text")
    )
    split = docs.withColumn("words", F.split(F.btrim("text", F.lit(SPACES)), f"[{SPACES}]+"))
    n_words = F.when(F.btrim("text", F.lit(SPACES)) == "", 0).otherwise(F.size("words"))
    n_capitals = F.octet_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long")
    checked = split.select(
        "doc_id",
        "part",
        _range("doc_id"),
        F.sha2("text", 256).alias("text_key"),
        (n_words < 200).alias("A"),
        ((n_words > 0) & (100 * F.size(F.array_distinct("words")) < 50 * n_words)).alias("B"),
        (100 * n_capitals > 3 * F.char_length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
    )
    checked = stored(checked, "filter-failures")
    # One row for each text and range of ids, so that a text with very many copies is spread.
    least = checked.groupBy("text_key", "range").agg(F.min("doc_id").alias("least"))
    first = least.select("text_key", "range", F.min("least").over(Window.partitionBy("text_key")).alias("first"))
    return checked.join(first, ["text_key", "range"]).select("doc_id", "part", "A", "B", "C", "D", (F.col("doc_id") > F.col("first")).alias("E"))


def filter_interactions(failures: DataFrame, labels: DataFrame, filters: Sequence[str] = "ABCDE") -> DataFrame:
    """What every filter does at every step of every order in which the `filters` can be applied.

    `failures` has `doc_id`, `part` and a boolean column for each filter; `labels` has `doc_id`, `quality` and
    `toxic`. Returns one row per part, order and step: documents `kept` after the step and `removed` by
    it, `redundant` ones that fail its filter but had gone before, `unique_fails` that fail no other
    filter, the `good_lost` and `toxic_lost` among the removed, and `shapley`, the filter's removed over
    all orders. Rows with equal ids in a part count as one document; without documents there are no rows.
    The number of orders grows with the factorial of the number of filters, so it suits a handful.
    """
    lists = failures.groupBy("part", _range("doc_id")).agg(_listed("documents", F.lit(True)), *(_listed(f, F.col(f)) for f in filters))
    marks = labels.where("doc_id is not null").groupBy(_range("doc_id")).agg(_listed("good", F.col("quality") == 1), _listed("toxic", F.col("toxic") == 1))
    sizes = lists.join(marks, "range", "left").drop("range").mapInArrow(_removed_sizes(filters), _SIZES)
    sizes = sizes.groupBy("part", "filter", "others").agg(*(F.sum(c).alias(c) for c in ("documents", "removed", "good_lost", "toxic_lost")))
    # A filter removes most if it is applied first and least if it is applied last.
    alone = Window.partitionBy("part", "filter")
    sizes = sizes.withColumns({"fails": F.max("removed").over(alone), "unique_fails": F.min("removed").over(alone)})

    steps = [
        ("".join(order), step + 1, name, sum(1 << filters.index(other) for other in order[:step]))
        for order in permutations(filters)
        for step, name in enumerate(order)
    ]
    steps = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, others int")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return sizes.join(steps, ["filter", "others"]).select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(alone).alias("shapley"),
    )


_SIZES = "part string, filter string, others int, documents long, removed long, good_lost long, toxic_lost long"


def _range(id_col: str):
    return F.shiftright(id_col, RANGE_BITS).alias("range")


def _listed(name: str, condition):
    return F.array_sort(F.collect_set(F.when(condition, F.col("doc_id")))).alias(name)


def _removed_sizes(filters: Sequence[str]):
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                lists = {name: ids_of(batch.column(name)[i]) for name in ("documents", *filters, "good", "toxic")}
                part, documents = batch.column("part")[i].as_py(), len(lists["documents"])
                rows += [(part, name, others, documents, *counts) for name, others, *counts in removed_sizes(lists, filters)]
            columns = zip(*rows) if rows else [[]] * 7
            types = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = [field.split()[0] for field in _SIZES.split(", ")]
    return sizes


def ids_of(ids: pa.ListScalar) -> np.ndarray:
    """The ids of a posting list; none if there is no list."""
    return ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int64)


def removed_sizes(lists: dict[str, np.ndarray], filters: Sequence[str]) -> Iterator[tuple[str, int, int, int, int]]:
    """For every filter and set of `others` (bits) applied before: removed documents, good and toxic ones."""
    unions = [np.empty(0, np.int64)]
    for others in range(1, 1 << len(filters)):
        last = others.bit_length() - 1
        unions.append(union(unions[others ^ (1 << last)], lists[filters[last]]))
    for i, name in enumerate(filters):
        failing = lists[name]
        good, toxic = contained(failing, lists["good"]), contained(failing, lists["toxic"])
        for others, before in enumerate(unions):
            if not others >> i & 1:
                left = ~contained(failing, before)
                yield name, others, *(int(np.count_nonzero(x)) for x in (left, left & good, left & toxic))


def contained(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the sorted `ids` are `among` other sorted ones. Skips through the longer list."""
    if len(ids) > len(among):
        found = np.zeros(len(ids), bool)
        at = np.searchsorted(ids, among)
        found[at[(at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == among)]] = True
        return found
    at = np.searchsorted(among, ids)
    return (among[np.minimum(at, len(among) - 1)] == ids) if len(among) else np.zeros(len(ids), bool)


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sorted ids of two sorted lists: those that the longer one lacks are put in their places."""
    short, long = sorted((a, b), key=len)
    new = short[~contained(short, long)]
    return np.insert(long, np.searchsorted(long, new), new) if len(new) else long
