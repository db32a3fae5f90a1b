"""Telling rows apart by their id and text, since ids may be null or repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(doc_id: Column | str, text: Column | str) -> Column:
    """A hash of a row's id and text; a null text counts as an empty one."""
    return F.xxhash64(doc_id, F.coalesce(text, F.lit("")))


def without_rows(docs: DataFrame, rejected: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`docs` without the rows whose key is in `rejected` (`row_key`)."""
    return docs.join(rejected, row_key(docs[id_col], docs[text_col]) == rejected["row_key"], "left_anti")
