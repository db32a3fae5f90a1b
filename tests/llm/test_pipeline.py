"""The whole corpus pipeline on the smallest tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from rentlens.llm.byte_pairs import encode_texts
from rentlens.llm.jobs import length_batches
from rentlens.sources.tables import read_table


def test_stages_keep_the_columns_of_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    assert docs.where("n_chars <> char_length(text)").count() == 0
    packed = corpus_pipeline.pack(spark, docs, sf001)
    assert packed.count() == before
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
    assert packed.select("doc_id", "n_tokens").exceptAll(tokens).count() == 0


def test_stages_decide_on_rows_by_their_own_text(spark, scratch_dir):
    """Made-up documents: `grumbus` is an invented insult, and the address belongs to nobody."""
    plain = {i: " ".join(f"w{i}x{n}" for n in range(40)) + "." for i in range(30)}
    rude = {i: f"you grumbus number{i}" for i in range(100, 130)}
    passage = " ".join(f"p{n}" for n in range(35)) + "."
    added = [(None, "what a grumbus"), (None, None), (1, "other text of that id, ask me@example.org"), (1, "you grumbus"), (50, passage), (51, f"Start. {passage}"), (52, passage), (53, None), (54, "")]
    added += [(60, plain[2][:-1] + " once"), (2, "a different text for this id")]
    rows = [*plain.items(), *rude.items(), *added]
    clashing = ["_had_text", "row_key", "spans", "_again", "kept", "predicted", "line", "n_chars"]
    docs = spark.createDataFrame([(*row, *"abcdefg", 0) for row in rows], ", ".join(["doc_id long", "text string", *(f"{c} string" for c in clashing[:-1]), "n_chars long"]))
    spark.createDataFrame([(i, int(i >= 100)) for i in [*plain, *rude] if i > 2], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    left, none = docs, docs.where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left, none = (corpus_pipeline.stored(stage(spark, table, scratch_dir), "stage") for table in (left, none))
        assert left.columns == docs.columns and none.count() == 0
    expected = [*plain.items(), (None, None), (1, "other text of that id, ask [EMAIL]"), (50, passage), (51, "Start. "), (53, None), (54, ""), (2, "a different text for this id")]
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in left.collect()))) == sorted(map(str, expected))
    assert left.where("_had_text <> 'a' or row_key <> 'b' or line <> 'g'").count() == 0
    packed = corpus_pipeline.pack(spark, left, scratch_dir)
    assert packed.count() == len(expected) and corpus_pipeline.pack(spark, none, scratch_dir).count() == 0


def test_batches_are_filled_by_tokens(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))
    packed = length_batches(spark, sf001).select("doc_id", "n_tokens")
    assert packed.count() == docs.count() and packed.exceptAll(tokens).count() == 0
