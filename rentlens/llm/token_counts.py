"""Counting a text's tokens with a finite-state machine instead of encoding it.

The vocabulary is a byte-pair one with white space written as a mark before the word
(SentencePiece). It is compiled, as far as the texts need it, into a deterministic transducer
over characters: each transition carries the number of tokens that the text read so far gains,
which is negative where a character lets earlier tokens merge. Two facts make that possible. The
last token of every prefix is unique, and it follows another token only if the two stay apart
when encoded together. And no piece reaches from a word into the mark of the next one, so the
machine is back in its first state wherever a word begins.

A text is cut into chunks. A chunk's state map says how it takes any state before it to a state
and a count after it: everything from its first word on has a fixed count, only the part before
depends on the state it is entered in. Such maps compose associatively.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
CHUNK_CHARS = 1 << 16
#: Words and transducer states that a Python worker remembers before it starts afresh.
MAX_WORDS, MAX_STATES = 400_000, 200_000


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every text under the SentencePiece BPE model at `model_path`.

    Returns one row per input row: `doc_id`, `n_bytes` (UTF-8), `n_tokens` (without begin or
    end tokens) and `over_limit` (more than `limit` tokens). A null text counts as empty and has
    no tokens. Ids may be null or repeat; other columns are ignored. The model file is read
    here and its pieces go to the workers with the function.
    """
    pieces = read_pieces(model_path)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(pieces)
        for batch in batches:
            counts = pa.array([counter.count(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counts = texts.mapInArrow(counted, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def read_pieces(model_path: str) -> tuple[tuple[str, float], ...]:
    """The model's pieces that merges can form, with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special = (model.is_control, model.is_unknown, model.is_byte)
    ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in ids)


class _State(dict):
    """Character -> (next state, tokens gained). `open` has an entry for each position where a
    longer piece may still begin: the text since, the token before and the tokens since."""

    __slots__ = ("open",)


class StateMap(NamedTuple):
    """What a chunk does to the state before it: `head` is read in that state. `count` more
    tokens follow and lead to the state `after`, unless all of the chunk is head."""

    head: str
    count: int
    after: _State | None


class TokenCounter:
    """The transducer of one vocabulary, compiled as texts need it."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.scores = dict(pieces)
        self.beginnings = {piece[:n] for piece in self.scores for n in range(len(piece))}
        self.words: dict[str, int] = {}
        self._restart()

    def count(self, text: str) -> int:
        """The number of tokens of `text`."""
        if not text:
            return 0
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        if len(self.states) > MAX_STATES:
            self._restart()
        marked = MARK + text.replace(" ", MARK)
        chunks = [self.state_map(marked[i : i + CHUNK_CHARS]) for i in range(0, len(marked), CHUNK_CHARS)]
        whole = reduce(self.composed, chunks)
        return self._read(self.first, whole.head)[1] + whole.count

    def state_map(self, chunk: str) -> StateMap:
        head, *words = WORD.findall(chunk)
        if not words:
            return StateMap(head, 0, None)
        after, count = self._read(self.first, words.pop())
        known = self.words
        for word in words:
            if word not in known:
                known[word] = self._read(self.first, word)[1]
            count += known[word]
        return StateMap(head, count, after)

    def composed(self, left: StateMap, right: StateMap) -> StateMap:
        """The map of two neighbouring chunks."""
        if left.after is None:
            return StateMap(left.head + right.head, right.count, right.after)
        after, count = self._read(left.after, right.head)
        return StateMap(left.head, left.count + count + right.count, right.after or after)

    def _read(self, state: _State, text: str) -> tuple[_State, int]:
        count = 0
        for character in text:
            step = state.get(character)
            if step is None:
                step = state[character] = self._compiled(state, character)
            state, gained = step
            count += gained
        return state, count

    def _compiled(self, state: _State, character: str) -> tuple[_State, int]:
        """The transition of `state` by `character`."""
        if character not in self.scores:  # its bytes become tokens that merge with nothing
            return self.first, len(character.encode("utf-8", "surrogatepass"))
        for text, before, count in state.open:  # the longest piece comes first
            token = text + character
            if token in self.scores and (before is None or self._stay_apart(before, token)):
                break
        gained = 1 - count
        still_open = [(t + character, b, n + gained) for t, b, n in state.open if t + character in self.beginnings]
        return self._state((*still_open, ("", token, 0))), gained

    def _state(self, open_: tuple) -> _State:
        state = self.states.get(open_)
        if state is None:
            state = self.states[open_] = _State()
            state.open = open_
        return state

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether encoding `left` + `right` gives just these two tokens."""
        apart = self.apart.get((left, right))
        if apart is None:
            apart = self.apart[left, right] = self._merged(left + right) == [left, right]
        return apart

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best-scored neighbours first."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _restart(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.first = self._state((("", None, 0),))


@lru_cache(maxsize=1)
def _counter(pieces: tuple[tuple[str, float], ...]) -> TokenCounter:
    return TokenCounter(pieces)
