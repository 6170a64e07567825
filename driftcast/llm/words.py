"""Words of a text and 64-bit hashes of words and word windows, as numpy arrays.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. ``bytes.split()`` splits on
exactly these six characters, and ``bytes.lower()`` changes A-Z only, so both run in C.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

SPACES = " \t\n\v\f\r"
SLICE_CHARS = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of ``text`` in order; with ``lower``, A-Z become a-z. None and '' have no words."""
    if not text:
        return []
    raw = text.encode("utf-8", "replace")
    return (raw.lower() if lower else raw).split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is uniform."""
    h = (h ^ (h >> _HALF)) * _MIX
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words; empty when there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i:i + n]
    return mix(total)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased ``size``-word windows of ``text``.

    A text with fewer words counts as one window; a text without words has none.
    """
    h = word_hashes(words(text, lower=True))
    return np.unique(window_hashes(h, min(size, len(h)))) if len(h) else h


def repeated_window_words(hashes: np.ndarray, size: int) -> int:
    """Words that lie in a window of ``size`` words found at least twice, first copies included."""
    w = window_hashes(hashes, size)
    if len(w) < 2:
        return 0
    _, where, count = np.unique(w, return_inverse=True, return_counts=True)
    edge = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(count[where] > 1)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edge[:-1]) > 0))


def slices(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``SLICE_CHARS`` characters, each text whole.

    Splitting a text into words takes many times its size; a task splits one slice at a time.
    """
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "") + 50
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part
