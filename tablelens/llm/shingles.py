"""Hashes of word shingles, computed with numpy over the bytes of a text."""

from __future__ import annotations

import numpy as np

WORDS = 5

BASE = 0x9E3779B97F4A7C15
PART_BYTES = 1 << 20


def _powers_of(base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(PART_BYTES, base, np.uint64)]))


# Powers of an odd base and their inverses modulo 2^64, for prefix sums of polynomial hashes.
_powers, _inverses = _powers_of(BASE), _powers_of(pow(BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, lower-cased, in order; words end at ASCII white space."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    found, at = [], 0
    while at < len(data):
        part = data[at:at + PART_BYTES]
        if at + len(part) < len(data):  # end after white space, unless a single word fills the part
            gaps = np.flatnonzero(part <= 32)
            part = part[:gaps[-1] + 1] if len(gaps) else part
        at += len(part)
        edge = np.diff(np.concatenate([[False], part > 32, [False]]).astype(np.int8))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * _powers[:len(part)])])
        found.append(mix((sums[end] - sums[begin]) * _inverses[begin]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """A hash of every run of ``words`` words, repeats included.

    A shorter text has one shingle of all its words, a text without words has none.
    """
    hashes = word_hashes(text or "")
    words = min(words, len(hashes))
    if not words:
        return hashes
    total = np.zeros(len(hashes) - words + 1, np.uint64)
    for k in range(words):
        total = total * np.uint64(BASE) + hashes[k:len(hashes) - words + 1 + k]
    return mix(total)
