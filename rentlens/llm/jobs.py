"""Jobs that apply the corpus operators to whole tables.

Each is a function of (spark, tables_dir) that reads Parquet tables from `tables_dir`. Those that
need a tokenizer take its file from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.byte_pairs import decode_texts, encode_texts
from rentlens.llm.collocations import find_collocations
from rentlens.llm.filter_audit import filter_interactions, quality_failures
from rentlens.llm.length_buckets import pack_by_length
from rentlens.llm.license_scan import scan_licenses
from rentlens.llm.near_duplicates import near_duplicate_groups
from rentlens.llm.personal_data import FORMATS, find_personal_data
from rentlens.llm.repeated_lines import remove_repeated_lines
from rentlens.llm.token_counts import count_tokens
from rentlens.llm.token_files import count_ids, read_token_files, write_token_files
from rentlens.llm.top_scores import top_scores
from rentlens.llm.toxicity import score_toxicity
from rentlens.session import shared_dir, stored
from rentlens.sources.tables import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, for a similarity of 0.85 or more."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), min_percent=85)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether they exceed 4,096."""
    return count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as digests."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = decode_texts(encode_texts(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of all documents in packed blocks, and describe what the files hold."""
    path = shared_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without the passages that earlier ones already have."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts by kind and all spans as kind:start:end."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def written(spans) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    formats = F.filter("spans", lambda s: s["kind"].isin(*FORMATS))
    return found.select("doc_id", *map(counted, FORMATS), F.sha2(written(formats), 256).alias("base_sha256"), written("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity. A quarter of the ids is held out from fitting, to measure it by."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scores = score_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def length_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's batch, in buckets of similar numbers of tokens."""
    return pack_by_tokens(read_table(spark, tables_dir, "documents"))


def pack_by_tokens(docs: DataFrame) -> DataFrame:
    """Place every document in a batch by its number of byte-level BPE tokens."""
    return pack_by_length(stored(count_ids(docs, _tokenizer("byte_bpe_50k.json")), "token-counts"), "n_tokens")


def best_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-scoring vectors for every fiftieth id."""
    return top_scores(read_table(spark, tables_dir, "embeddings"), is_query="vec_id % 50 = 0")


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or has a notice of, and where the names stand."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", "noticed")), ",").alias("labels"),
        "score",
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two thousand strongest collocations of every language."""
    return find_collocations(read_table(spark, tables_dir, "documents"))


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from every language, in all orders."""
    failures = quality_failures(read_table(spark, tables_dir, "documents"))
    return filter_interactions(failures, read_table(spark, tables_dir, "labels"))


def _tokenizer(file_name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)
