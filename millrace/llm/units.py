"""Texts as runs of space-separated units, each distinct unit handled once.

Natural text repeats its words, so work done per distinct unit of a batch costs a
fraction of work done per word. Everything stays in Arrow and NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 16 << 20


class Units(NamedTuple):
    """Distinct units, the unit at each place, and each text's number of places."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose ``column`` holds about ``limit`` bytes, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def split_units(texts: pa.Array, keep_space: bool = False) -> Units:
    """Units between single spaces; with ``keep_space`` each starts with its space.

    Null texts have one empty unit, as empty texts have.
    """
    texts = pc.fill_null(texts, "")
    if keep_space:
        lists = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
    else:
        lists = pc.split_pattern(texts, " ")
    encoded = lists.flatten().dictionary_encode()
    return Units(encoded.dictionary, encoded.indices.to_numpy(), pc.list_value_length(lists).to_numpy())


def gather(values: np.ndarray, counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """``values`` of the unit at each place, end to end; ``counts`` are per unit."""
    firsts = np.cumsum(counts) - counts
    lengths = counts[codes]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(firsts[codes] - ends + lengths, lengths)]


def sums(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of ``lengths`` over each text's places (every text has one at least)."""
    return np.add.reduceat(lengths, np.cumsum(counts) - counts) if len(counts) else lengths
