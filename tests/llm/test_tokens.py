"""Token counts, ids and files against the tokenizers' own libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import regex

from rentlens.llm.byte_pairs import decode_texts, encode_texts
from rentlens.llm.length_buckets import least_padding, pack_by_length
from rentlens.llm.packed_integers import pack, unpack
from rentlens.llm.pretokens import pieces
from rentlens.llm.token_counts import TokenCounter, count_tokens, read_pieces
from rentlens.llm.token_files import read_token_files, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts with odd white space, scripts, control characters and special strings.
ODD = ["", " ", "  a  ", "don't 'stop", "it's'll\n\n x", "é日本 \U0001f600", "<s> </s>", "\x00\t x", "a" * 5000, "▁ ▁▁b", "12 345.6"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(5)
    parts = ["the", " ", "  ", "ing", "'s", "\n", "é", "7", "!", "<", "ß", "re", "Zu", "日", "."]
    return ODD + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]


@pytest.fixture
def docs(spark, texts):
    rows = [(i, text, "x", 0) for i, text in enumerate(texts)] + [(len(texts), None, "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(4)


def test_counts_equal_sentencepiece(docs, texts):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    expected = [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    got = {r["doc_id"]: r for r in count_tokens(docs, path, limit=10).collect()}
    assert [got[i]["n_tokens"] for i in range(len(got))] == [*expected, 0]
    assert all(r["over_limit"] == (r["n_tokens"] > 10) for r in got.values())


def test_counts_do_not_depend_on_chunks(texts, monkeypatch):
    counter = TokenCounter(read_pieces(tokenizer("piece_bpe_32k.model")))
    whole = [counter.count(text) for text in texts]
    for size in (1, 3, 17):
        monkeypatch.setattr("rentlens.llm.token_counts.CHUNK_CHARS", size)
        assert [counter.count(text) for text in texts] == whole


def test_pieces_equal_the_pattern(texts):
    assert [pieces(text) for text in texts] == [regex.findall(PATTERN, text) for text in texts]


def test_ids_equal_tiktoken_and_decode_to_the_text(docs, texts):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: r for r in decode_texts(encode_texts(docs, path), path).collect()}
    for i, text in enumerate([*texts, ""]):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(got[i]["decoded"]) == text.encode()


def test_token_files_hold_all_ids_in_order(spark, docs, texts, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    write_token_files(docs, path, f"{scratch_dir}/ids")
    library, start = Tokenizer.from_file(path), 0
    got = sorted(read_token_files(spark, f"{scratch_dir}/ids").collect())
    for i, (row, text) in enumerate(zip(got, [*texts, ""], strict=True)):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    write_token_files(docs.where("false"), path, f"{scratch_dir}/none")
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


@pytest.mark.parametrize("high", [1, 2, 300, 2**32])
def test_packed_integers_round_trip(high):
    rng = np.random.default_rng(high)
    values = rng.integers(0, high, 10_000).astype(np.uint32)
    values[::997] = 2**32 - 1
    for part in (values, values[:1], values[:0]):
        assert (unpack(*pack(part)) == part).all()


def test_buckets_have_the_least_padding():
    from itertools import combinations

    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([4, 1, 7, 2, 2, 1])
    padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))
    ends = lengths[least_padding(lengths, counts, lengths * counts, 3)]
    assert padding(ends) == min(padding([*rest, 30]) for rest in combinations(lengths[:-1], 2))


def test_batches_keep_to_the_budget(spark):
    rows = [(i, "x" * (i % 50)) for i in range(500)] + [(600, None), (None, "y"), (7, "x" * 900)]
    placed = pack_by_length(spark.createDataFrame(rows, "doc_id long, text string"), buckets=4, batch_tokens=200).toPandas()
    assert len(placed) == 503 and (placed["n_tokens"] <= placed["padded_tokens"]).all()
    assert not placed.duplicated(["batch", "slot"]).any() and placed["padded_tokens"].nunique() <= 4
    sizes = placed.groupby("batch")["padded_tokens"].agg(["sum", "size", "nunique"])
    assert ((sizes["sum"] <= 200) | (sizes["size"] == 1)).all() and (sizes["nunique"] == 1).all()
    assert pack_by_length(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_starts_go_on_over_runs_and_parts(spark, scratch_dir):
    docs = spark.range(200).selectExpr("id AS doc_id", "repeat('a b ', CAST(id % 7 AS INT)) AS text")
    write_token_files(docs, tokenizer("byte_bpe_50k.json"), f"{scratch_dir}/ids", run_ids=5)
    assert spark.read.parquet(f"{scratch_dir}/ids").count() > 50
    start = 0
    for row in read_token_files(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect():
        assert row["start"] == start
        start += len(row["ids"]) // 4
    assert start > 200
