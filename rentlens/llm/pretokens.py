"""Splitting text into the pieces a byte-level BPE vocabulary encodes one by one.

The pieces are the matches of the usual split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

but no pattern is run. Each code point gets a class, and each class is a transition function
of a small automaton. Composing two neighbouring functions already gives one that no longer
depends on the state before them, so the scan over all of them ends after one step: whether a
piece starts at a position follows from the classes before, at and after it.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np

#: Classes of code points. Two that differ only in the last bit form runs with each other.
END, LETTER, NUMBER, OTHER, APOSTROPHE, BLANK, SPACE = 0, 2, 4, 6, 7, 8, 9
_RUN = np.uint8(0xFE)
#: What may follow an apostrophe as one piece, and its length.
SUFFIXES = {"s": 1, "t": 1, "m": 1, "d": 1, "re": 2, "ve": 2, "ll": 2}


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    # White_Space of the Unicode character database.
    blanks = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[blanks] = BLANK
    table[ord(" ")] = SPACE
    table[ord("'")] = APOSTROPHE
    return table


@lru_cache(maxsize=1)
def _one_byte_classes() -> bytes:
    return _classes()[:256].tobytes()


def classify(text: str) -> np.ndarray:
    """The class of each code point of `text`, between two `END`s."""
    try:
        kinds = text.encode("latin-1").translate(_one_byte_classes())
    except UnicodeEncodeError:
        kinds = _classes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].tobytes()
    return np.frombuffer(b"\0" + kinds + b"\0", np.uint8)


def pieces(text: str) -> list[str]:
    """The pieces of `text`, in order; together they are the text."""
    if not text:
        return []
    kinds = classify(text)
    before, at = kinds[:-2], kinds[1:-1]
    runs = kinds & _RUN
    changes = runs[1:] != runs[:-1]
    blank = runs[1:-1] == BLANK
    # A single space belongs to the piece after it; a run of white space leaves its last one.
    starts = changes[:-1] & (blank | (before != SPACE))
    starts |= blank & changes[1:] & (runs[2:] != END)
    for i in np.flatnonzero((at == APOSTROPHE) & starts & (kinds[2:] == LETTER)).tolist():
        length = SUFFIXES.get(text[i + 1]) or SUFFIXES.get(text[i + 1 : i + 3])
        if length:
            starts[i + 1] = False
            starts[i + 1 + length : i + 2 + length] = True
    cuts = np.flatnonzero(starts).tolist()
    return [text[start:end] for start, end in zip(cuts, [*cuts[1:], len(text)])]
