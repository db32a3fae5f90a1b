"""Removing passages that an earlier document already has, by winnowing over line hashes.

A line is a sentence or the rest of a text line. The windows of a text are the stretches of lines
that just reach the minimum passage length. Each window selects its least line hash, so two texts
with a common passage are certain to select a common line in it. Lines that only one text selected
are done with. Around the others, the windows that selected them are compared as a whole, since a common
sentence may well be selected in texts that share nothing else. A window that an earlier document
has, or that the same text has further up, extends the match around its line to both sides; together
these windows are exactly the repeated passages.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import stored

#: Read by Python and by Spark's own functions alike; the lines of a text together are the text.
LINE = r"[^.!?\n]*[.!?\n]+[ \t\r\n]*|[^.!?\n]+"
#: An odd number, so it has an inverse among 64-bit integers.
BASE = 0x9E3779B97F4A7C15
#: Texts whose lines are worked on together.
TEXTS_AT_ONCE = 256


def remove_repeated_lines(docs: DataFrame, min_words: int = 30, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with every repeated passage of `min_words` words or more taken out of its text.

    A passage stays where it occurs first, in the order of ids and then of positions, and goes
    everywhere else; white space around its lines does not count. All rows and columns are
    kept. A document that only repeats others ends with an empty text. A null text stays null, and a row
    without an id keeps its text. Rows with equal ids count as one document. Words are parted by
    spaces and sentences end with `.`, `!` or `?`, so passages in scripts that use neither are only
    found where they span enough words by that count.
    """
    lines = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    lines = lines.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def winnowed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts, *selected = selected_lines(*hashed_lines(part.column("text").to_pylist()), min_words)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(texts), *selected], ["doc_id", "line", "starts", "ends", "hashes"])

    selected = stored(lines.mapInArrow(winnowed, "doc_id long, line long, starts array<int>, ends array<int>, hashes array<long>"), "selected-lines")
    shared = _in_several(selected.where("line is not null"), "line").select("line")
    windows = F.inline(F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"), F.col("hashes").alias("hash")))
    around = stored(selected.join(shared, "line", "left_semi").select("doc_id", windows), "shared-lines")
    later = around.join(_in_several(around, "hash"), "hash").where("doc_id > first").select("doc_id", "start", "end")
    later = later.union(selected.where("line is null").select("doc_id", windows).select("doc_id", "start", "end"))
    later = later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))

    def covered(batches):
        for batch in batches:
            again = [covered_lines(*(s.values.field(name).to_numpy() for name in ("start", "end"))) for s in batch.column("stretches")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(again, pa.list_(pa.bool_()))], ["_repeating_id", "_again"])

    repeats = later.mapInArrow(covered, "_repeating_id long, _again array<boolean>")
    # The texts themselves never leave Spark here.
    split = F.regexp_extract_all(docs[text_col], F.lit(LINE), 0)
    rest = F.array_join(F.filter(split, lambda _, i: ~F.coalesce(F.get(repeats["_again"], i), F.lit(False))), "")
    joined = docs.join(repeats, docs[id_col] == repeats["_repeating_id"], "left")
    joined = joined.withColumn(text_col, F.when(repeats["_again"].isNull(), docs[text_col]).otherwise(rest))
    return joined.drop(repeats["_repeating_id"], repeats["_again"])


def _in_several(found: DataFrame, key: str) -> DataFrame:
    """Every `key` that several documents have, with the `first` of them."""
    return found.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")


def hashed_lines(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the number of words of every line of all `texts`, and the number of its text."""
    lines = [[line.strip() for line in re.findall(LINE, text)] for text in texts]
    text, lines = np.repeat(np.arange(len(lines)), [len(of_text) for of_text in lines]), list(chain(*lines))
    hashes = (xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass")) for line in lines)
    words = (line.count(" ") + 1 if line else 0 for line in lines)
    return np.fromiter(hashes, np.uint64, len(lines)), np.fromiter(words, np.int64, len(lines)), text


def selected_lines(hashes: np.ndarray, words: np.ndarray, text: np.ndarray, min_words: int) -> tuple[pa.Array, ...]:
    """Every selected line: the number of its text, its hash, and the first lines, ends and hashes of
    the windows that selected it. Windows that a text has further up already stand without a line.
    """
    starts, ends, values, again = shortest_stretches(hashes, words, text, min_words)
    order, n_new = np.argsort(again, kind="stable"), np.count_nonzero(~again)
    starts, ends, values = starts[order], ends[order], values[order]
    # Windows move forward only, and so do their selected lines.
    row = np.concatenate([least_lines(hashes, starts[:n_new], ends[:n_new]), len(hashes) + text[starts[n_new:]]])
    lines, offsets = np.unique(row, return_index=True)
    keys = np.append(hashes, np.uint64(0))[np.minimum(lines, len(hashes))].view(np.int64)
    texts, first_line = text[starts[offsets]], np.searchsorted(text, text[starts])
    offsets = pa.array(np.append(offsets, len(row)), pa.int32())
    lists = (pa.ListArray.from_arrays(offsets, pa.array(column)) for column in ((starts - first_line).astype(np.int32), (ends - first_line).astype(np.int32), values))
    return pa.array(texts), pa.array(keys, mask=lines >= len(hashes)), *lists


def least_lines(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The line with the least hash in each window, the rightmost of equals."""
    order = np.lexsort((-np.arange(len(hashes)), hashes))
    least = np.argsort(order)
    lengths, width, found = ends - starts, 1, np.zeros(len(starts), np.int64)
    # `least` holds the minima of `width` lines in a row; two of those, overlapping, make up a window.
    while (lengths >= width).any():
        fits = (lengths >= width) & (lengths < 2 * width)
        found[fits] = np.minimum(least[starts[fits]], least[ends[fits] - width])
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return order[found]


def shortest_stretches(hashes: np.ndarray, words: np.ndarray, text: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First line, end (exclusive) and hash of the stretches with `min_words` words that lose them
    without their first or without their last line, and whether their text has the same stretch further up.

    Whatever passage of `min_words` words contains a line, one of these stretches lies within the
    passage and contains the line too.
    """
    n = len(hashes)
    before = np.concatenate([[0], np.cumsum(words)])
    from_start = np.arange(n), np.searchsorted(before, before[:-1] + min_words)
    to_end = np.searchsorted(before, before[1:] - min_words, "right") - 1, np.arange(1, n + 1)
    starts, ends = np.concatenate([from_start, to_end], axis=1)
    within = (starts >= 0) & (ends <= n)
    within[within] = text[starts[within]] == text[ends[within] - 1]
    starts, ends = np.divmod(np.unique(starts[within] * (n + 1) + ends[within]), n + 1)

    # Sums of the lines' hashes times powers of BASE, shifted to the same power for every stretch.
    powers, inverses = (np.cumprod(np.full(n + 1, x, np.uint64)) for x in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    values = ((sums[ends] - sums[starts]) * inverses[starts]).view(np.int64)
    order = np.lexsort((values, text[starts]))
    again = np.zeros(len(values), bool)
    again[order[1:]] = (np.diff(values[order]) == 0) & (np.diff(text[starts[order]]) == 0)
    return starts, ends, values, again


def covered_lines(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each line, up to the last of the `ends`, lies in one of the stretches."""
    n = ends.max() + 1
    return np.cumsum(np.bincount(starts, minlength=n) - np.bincount(ends, minlength=n))[:-1] > 0
