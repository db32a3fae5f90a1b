"""From raw documents to training batches: the corpus operators applied one after another.

Each stage takes (spark, docs, tables_dir) and returns a table. All but the last keep the columns
of `documents`; each table is written as Parquet and read again as the next stage's documents.
The last takes its tokenizer from the folder in the environment variable TOKENIZER_DIR.

Ids and texts may be null or repeat, and `documents` may have any other columns: the first four stages
decide on each row by its own text and keep what has no text. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.jobs import pack_by_tokens
from rentlens.llm.near_duplicates import drop_near_duplicate_rows
from rentlens.llm.personal_data import mask_personal_data as mask_personal_data_in
from rentlens.llm.repeated_lines import remove_repeated_lines
from rentlens.llm.toxicity import drop_toxic_rows
from rentlens.session import stored
from rentlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not scored as toxic."""
    return drop_toxic_rows(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages of earlier ones. A document that had nothing else goes."""
    columns = docs.columns
    had_text = f"{max(columns, key=len)}_had_text"  # longer than any other column's name
    left = remove_repeated_lines(docs.withColumn(had_text, F.length(F.trim("text")) > 0))
    left = left.where(~F.coalesce(had_text, F.lit(False)) | (F.length(F.trim("text")) > 0))
    return _measured(left).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return drop_near_duplicate_rows(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data, and terms that give it away, replaced by their kinds."""
    return _measured(mask_personal_data_in(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place in a training batch of documents with similar numbers of tokens."""
    return pack_by_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


def _measured(docs: DataFrame) -> DataFrame:
    """`docs` with the lengths of their present texts, if they have a column for it."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs
