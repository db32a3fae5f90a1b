"""Blocks of unsigned integers in patched frame-of-reference form.

A block stores its minimum and each value's distance from it in as few bits as most distances
need. The high bits of the few larger ones (the exceptions) follow in a list of their own.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
#: The share of a block's values that its width must hold.
WIDTH_PERCENTILE = 98
_HEADER = np.dtype([("least", "<u4"), ("values", "<u2"), ("exceptions", "<u2"), ("width", "u1")])


def pack(values: np.ndarray) -> tuple[bytes, list[int]]:
    """The blocks of `values` (unsigned 32-bit) in a row, and the offset at which each starts."""
    blocks, starts, at = [], [], 0
    for first in range(0, len(values), BLOCK):
        blocks.append(_packed(values[first : first + BLOCK]))
        starts.append(at)
        at += len(blocks[-1])
    return b"".join(blocks), starts


def unpack(data: bytes, starts: list[int]) -> np.ndarray:
    """The values of the blocks that start at `starts`."""
    return np.concatenate([_unpacked(data, start) for start in starts]) if len(starts) else np.empty(0, np.uint32)


def _packed(values: np.ndarray) -> bytes:
    least = values.min()
    distances = values - least
    width = int(np.percentile(distances, WIDTH_PERCENTILE, method="higher")).bit_length()
    large = np.flatnonzero(distances >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = np.unpackbits(distances.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - width :]
    header = np.array([(least, len(values), len(large), width)], _HEADER)
    high = (distances[large] >> np.uint32(width)).astype("<u4") if len(large) else np.empty(0, "<u4")
    return b"".join((header.tobytes(), np.packbits(bits).tobytes(), large.astype("<u2").tobytes(), high.tobytes()))


def _unpacked(data: bytes, start: int) -> np.ndarray:
    header = np.frombuffer(data, _HEADER, 1, start)[0]
    n, width, exceptions = int(header["values"]), int(header["width"]), int(header["exceptions"])
    start += _HEADER.itemsize
    size = (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    bits[:, 32 - width :] = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=n * width).reshape(n, width)
    distances = np.packbits(bits).view(">u4").astype(np.uint32)
    large = np.frombuffer(data, "<u2", exceptions, start + size)
    high = np.frombuffer(data, "<u4", exceptions, start + size + 2 * exceptions)
    distances[large] |= high << np.uint32(width)
    return distances + header["least"]
