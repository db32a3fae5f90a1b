"""Counting quotient filters: compact, lossless counters of word sequences.

A word is a 64-bit number, and a sequence of n words is n of them. The first is scrambled with the others,
which can be undone, so that the sequences spread evenly. Its upper bits are the quotient, the
place in the filter; the rest of the sequence is the remainder. A filter keeps remainders in the order of
quotients, with the number of remainders for each quotient instead of the quotients themselves, and one
byte for each count. Filters of different shards are merged by quotient.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

QUOTIENT_BITS = 16
#: Counts from here on are kept apart.
LARGE = 255
FILTER = "place int, runs binary, remainders binary, counts binary, large array<long>"


def scrambled(words: list[np.ndarray]) -> np.ndarray:
    """The first of the `words` (one array for each position) after mixing in the others.

    Applied to its own result, with the same other words, it gives the first words back.
    """
    rest = np.zeros(len(words[0]), np.uint64)
    for word in reversed(words[1:]):
        rest = (rest + word) * np.uint64(0x9E3779B97F4A7C15)
        rest ^= rest >> np.uint64(32)
    return words[0] ^ rest


def summed(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct sequences in order, with the sums of their counts."""
    if not len(counts):
        return keys, counts
    order = np.argsort(keys[0], kind="stable")
    changed = _changes(keys, order)
    if np.any(changed & ~_changes(keys[:1], order)):  # different sequences with one first number
        order = np.lexsort(keys[::-1])
        changed = _changes(keys, order)
    starts = np.flatnonzero(np.concatenate([[True], changed]))
    return [key[order[starts]] for key in keys], np.add.reduceat(counts[order], starts)


def _changes(keys: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    changed = np.zeros(len(order) - 1, bool)
    for key in keys:
        in_order = key[order]
        changed |= in_order[1:] != in_order[:-1]
    return changed


def packed(keys: list[np.ndarray], counts: np.ndarray, n_places: int) -> Iterator[tuple]:
    """The filter of `summed` sequences as rows of the schema `FILTER`, one for each of `n_places` that has any."""
    quotients = (keys[0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64)
    runs = np.bincount(quotients, minlength=1 << QUOTIENT_BITS).astype("<u4").reshape(n_places, -1)
    parts = [key.astype("<u8").view(np.uint8).reshape(-1, 8) for key in keys]
    parts[0] = parts[0][:, : 8 - QUOTIENT_BITS // 8]
    remainders, small = np.hstack(parts), np.minimum(counts, LARGE).astype(np.uint8)
    ends = runs.sum(axis=1, dtype=np.int64).cumsum()
    for place, (start, end) in enumerate(zip(np.concatenate([[0], ends[:-1]]), ends)):
        if start < end:
            large = counts[start:end][small[start:end] == LARGE]
            yield place, runs[place].tobytes(), remainders[start:end].tobytes(), small[start:end].tobytes(), large


def unpacked(row: tuple, n_words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sequences and counts of one row of a filter."""
    place, runs, remainders, counts, large = row
    runs = np.frombuffer(runs, "<u4")
    counts = np.frombuffer(counts, np.uint8).astype(np.int64)
    counts[counts == LARGE] = large
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64) + np.uint64(place * len(runs)), runs)
    width = 8 - QUOTIENT_BITS // 8
    remainders = np.frombuffer(remainders, np.uint8).reshape(len(counts), -1)
    first = np.zeros((len(counts), 8), np.uint8)
    first[:, :width] = remainders[:, :width]
    others = np.ascontiguousarray(remainders[:, width:]).view("<u8").reshape(len(counts), n_words - 1)
    return [first.view("<u8")[:, 0] | quotients << np.uint64(64 - QUOTIENT_BITS), *others.T], counts


def merged(filters: Iterable[tuple], n_words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sequences and summed counts of several filters' rows for one place."""
    keys, counts = zip(*(unpacked(row, n_words) for row in filters))
    return summed([np.concatenate(column) for column in zip(*keys)], np.concatenate(counts))


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Filter rows for Spark."""
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in FILTER.split(", ")])
