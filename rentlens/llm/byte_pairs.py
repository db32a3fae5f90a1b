"""Encoding texts with a byte-level BPE vocabulary, and decoding them again.

A vocabulary is a file of ranks: each line has a token's bytes in base 64 and its id. Texts are
split into pieces by code point classes (`pretokens.py`), and each distinct piece is merged once
and remembered. Beside the ids, encoding keeps where each token ends in the text's UTF-8 bytes,
so decoding copies all tokens to their places in one step.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.pretokens import pieces

#: Pieces that a Python worker remembers before it starts afresh.
MAX_PIECES = 400_000
#: Texts that a worker holds in encoded form at once.
TEXTS_AT_ONCE = 1000


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text: `doc_id`, `ids` and `ends`.

    Both are arrays of little-endian unsigned 32-bit integers in binary form: the ids, and the
    offset in the text's UTF-8 bytes at which each token ends. No special tokens are recognised
    or added. A null text counts as empty and has no tokens. Ids may be null or repeat; other
    columns are ignored. The rank file is read here and goes to the workers with the function.
    """
    ranks = Path(ranks_path).read_bytes()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in _small(batches):
            ids = [encoder.encode(text.as_py()) for text in batch.column("text")]
            ends = [encoder.ends(x).tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], ["doc_id", "ids", "ends"])

    return texts.mapInArrow(encoded, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary, ends binary")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add `decoded`, the UTF-8 bytes of each text, to the result of `encode_texts`."""
    ranks = Path(ranks_path).read_bytes()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in _small(batches):
            texts = [encoder.decode(i.as_py(), e.as_py()) for i, e in zip(batch.column("ids"), batch.column("ends"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    encoded = encoded.select("doc_id", "ids", "ends")
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decoded, f"doc_id {id_type}, ids binary, ends binary, decoded binary")


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(first, TEXTS_AT_ONCE)


class BytePairEncoder(dict):
    """One vocabulary: piece of text -> its ids in binary form, merged when first needed."""

    def __init__(self, ranks: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.uint32)
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, text: str) -> bytes:
        """The ids of `text` as little-endian unsigned 32-bit integers."""
        if len(self) > MAX_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, pieces(text)))

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = np.array(self.merged(piece.encode("utf-8", "surrogatepass")), "<u4").tobytes()
        return ids

    def ends(self, ids: bytes) -> np.ndarray:
        """Where each token ends in the encoded text's bytes."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")], dtype="<u4")

    def decode(self, ids: bytes, ends: bytes) -> bytes:
        """The bytes of the text that has these ids and ends."""
        tokens, stops = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
        if not len(tokens):
            return b""
        lengths = self.lengths[tokens]
        from_text_to_vocabulary = self.starts[tokens] - (stops - lengths)
        return self.bytes[np.repeat(from_text_to_vocabulary, lengths) + np.arange(stops[-1])].tobytes()

    def merged(self, piece: bytes) -> list[int]:
        """The ids of one piece: neighbours with the lowest rank merge first, the leftmost of equals."""
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(ranks[piece[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapify(heap)
        while heap:
            _, start, middle, stop = heappop(heap)
            if end[start] != middle or end[middle] != stop:
                continue  # one of the two has merged with another neighbour
            end[start], end[middle], before[stop] = stop, 0, start
            for a, b in ((before[start], start), (start, stop)):
                if a >= 0 and b < n and piece[a : end[b]] in ranks:
                    heappush(heap, (ranks[piece[a : end[b]]], a, b, end[b]))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : end[at]]])
            at = end[at]
        return ids


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> BytePairEncoder:
    return BytePairEncoder(ranks)
