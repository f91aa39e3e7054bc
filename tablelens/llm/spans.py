"""Words as spans of a text's bytes, found and hashed with numpy."""

from __future__ import annotations

import numpy as np

from .shingles import mix

# Bytes hashed at a time; a longer word is hashed in one go.
PART_BYTES = 1 << 20


def byte_set(members: bytes) -> np.ndarray:
    """A table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each maximal run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    return edge[::2], edge[1::2]


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, none of them empty."""
    sizes = ends - begins
    total = np.cumsum(sizes)
    hashes, at = np.empty(len(sizes), np.uint64), 0
    while at < len(sizes):
        done = int(total[at] - sizes[at])
        stop = max(at + 1, int(np.searchsorted(total, done + PART_BYTES, side="right")))
        size, first = sizes[at:stop], total[at:stop] - sizes[at:stop] - done
        place = np.arange(total[stop - 1] - done) - np.repeat(first, size)  # of each byte in its word
        values = data[np.repeat(begins[at:stop], size) + place].astype(np.uint64)
        hashes[at:stop] = np.add.reduceat(mix(values + (place.astype(np.uint64) + np.uint64(1) << np.uint64(8))), first)
        at = stop
    return mix(hashes)
