"""Word shingles of a batch of texts as sorted 64-bit fingerprints, in NumPy.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, with ASCII letters lower-cased. A text's set holds
one fingerprint per distinct run of ``size`` words; a text with fewer words has
its whole word sequence as its only shingle, and a text without words none.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One well-spread fingerprint for each ordered pair of fingerprints."""
    out = first * _MULTIPLIERS[0] + second
    out ^= out >> np.uint64(29)
    out *= _MULTIPLIERS[1]
    out ^= out >> np.uint64(32)
    return out


def word_codes(texts: Sequence[bytes], spaces: np.ndarray = SPACES,
               beginning: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of every word and the index of the text that holds it.

    ``spaces`` marks the bytes between words. With ``beginning`` a word counts by
    its first bytes only.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = ~spaces[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sizes = ends - starts
    powers = np.cumprod(np.full(int(sizes.max()), _MULTIPLIERS[0]), dtype=np.uint64)
    letters = data[inside]
    firsts = np.cumsum(sizes) - sizes
    places = np.arange(len(letters)) - np.repeat(firsts, sizes)
    letters = BYTE_CODES[letters] * powers[places]
    if beginning:
        letters[places >= beginning] = 0
        sizes = np.minimum(sizes, beginning)
    codes = np.add.reduceat(letters, firsts)
    owners = np.searchsorted(np.cumsum(lengths), starts, side="right")
    return mix(codes, sizes.astype(np.uint64)), owners


def shingle_sets(texts: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets end to end, each sorted, and the size of each set."""
    codes, owners = word_codes(texts)
    counts = np.bincount(owners, minlength=len(texts))
    whole = np.minimum(counts, size)          # words in each shingle of the text
    firsts = np.cumsum(counts) - counts
    places = np.arange(len(codes)) - firsts[owners]
    begins = np.flatnonzero(places <= (counts - whole)[owners])
    holders = owners[begins]
    marks = np.full(len(begins), 1, np.uint64)
    for step in range(size):
        there = step < whole[holders]
        marks[there] = mix(marks[there], codes[begins[there] + step])
    order = np.lexsort((marks, holders))
    marks, holders = marks[order], holders[order]
    fresh = np.ones(len(marks), bool)
    fresh[1:] = (marks[1:] != marks[:-1]) | (holders[1:] != holders[:-1])
    return marks[fresh], np.bincount(holders[fresh], minlength=len(texts))
