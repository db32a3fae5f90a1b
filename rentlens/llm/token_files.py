"""Token ids of a whole corpus, stored in document order as packed binary blocks.

The table has one row for each run of documents: `part` and `before`, the number of ids of earlier runs
of its part, give its place in the order, `doc_ids` and `counts` its documents and their numbers of ids, `n_ids` their sum, `data` the ids
as patched frame-of-reference blocks (`packed_integers.py`) and `block_starts` where they start.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.packed_integers import pack, unpack
from rentlens.llm.pretokens import pieces

END_ID = 0
#: Ids after which a run of documents is closed.
RUN_IDS = 1 << 18
#: Pieces that a Python worker remembers before it starts afresh.
MAX_PIECES = 1_500_000
_RUN = "part int, before long, n_ids long, doc_ids array<long>, counts array<long>, block_starts array<long>, data binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id", text_col: str = "text", run_ids: int = RUN_IDS) -> None:
    """Encode every text and store the ids at `path`, in ascending order of the documents' ids.

    `tokenizer_path` is a file of the tokenizers library with a byte-level BPE model, read here
    and sent to the workers with the function. Every document ends with `END_ID`, also one whose
    text is null or empty. Documents without an id come first; those with equal ids are ordered
    by text. Other columns are ignored. `path` must not exist yet. A run of documents is closed once it
    has `run_ids` ids.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(tokenizer).encode, TaskContext.get().partitionId()
        before, size, doc_ids, ids = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                doc_ids.append(doc_id.as_py())
                ids.append(encode(text.as_py()) + END_ID.to_bytes(4, "little"))
                size += len(ids[-1]) // 4
                if size >= run_ids:
                    yield _row(part, before, doc_ids, ids)
                    before, size, doc_ids, ids = before + size, 0, [], []
        if doc_ids:
            yield _row(part, before, doc_ids, ids)

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(runs, _RUN).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents stored at `path`: `doc_id`, `start` and `ids`.

    `start` is the number of ids of all documents before it. `ids` holds the document's ids, its
    end included, as little-endian unsigned 32-bit integers in binary form.
    """
    files = spark.read.schema(_RUN).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("size"))
    starts = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("part_start"))
    # One short row for each task that wrote the files, however many documents there are. The ids themselves are not shuffled.
    placed = files.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("before"))
    columns = placed.select("start", "doc_ids", "counts", "block_starts", "data")
    return columns.mapInArrow(_documents, "doc_id long, start long, ids binary")


def count_ids(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many ids the tokenizer gives each text, without an end: `doc_id` and `n_tokens`.

    Returns one row per input row. A null text has none. Ids may be null or repeat; other columns are ignored.
    """
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer).encode
        for batch in batches:
            counts = [len(encode(text.as_py())) // 4 for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return texts.mapInArrow(counted, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def _row(part: int, before: int, doc_ids: list, ids: list[bytes]) -> pa.RecordBatch:
    values = np.frombuffer(b"".join(ids), "<u4")
    data, block_starts = pack(values)
    row = {"part": part, "before": before, "n_ids": len(values), "doc_ids": doc_ids, "counts": [len(x) // 4 for x in ids], "block_starts": block_starts, "data": data}
    return pa.RecordBatch.from_pylist([row], _ARROW_RUN)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["data"], row["block_starts"]).astype("<u4").tobytes()
            ends = np.cumsum(row["counts"])
            starts = ends - row["counts"]
            parts = pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), parts], ["doc_id", "start", "ids"])


class PieceEncoder(dict):
    """Piece of text -> its ids in binary form, asked of the tokenizers library when first needed.

    A byte-level BPE model encodes each piece by itself, so a text's ids are those of its
    pieces in a row. Only a text that holds the string of an added token is encoded whole.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        """The ids of `text` as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.added):
            return _binary(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) > MAX_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, pieces(text)))

    def __missing__(self, piece: str) -> bytes:
        written = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(_BYTE_CHARACTERS)
        ids = self[piece] = _binary([token.id for token in self.model.tokenize(written)])
        return ids


def _binary(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


def _byte_characters() -> dict[int, int]:
    """How byte-level models write a byte as a character: as itself if that is visible, else
    as the next character from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


_BYTE_CHARACTERS = _byte_characters()


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> PieceEncoder:
    return PieceEncoder(tokenizer)


_ARROW_RUN = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int64())), ("data", pa.binary()),
])
