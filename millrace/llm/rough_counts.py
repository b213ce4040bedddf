"""Rough counts of fingerprints over a whole corpus, in a table of fixed size.

Searches for shared pieces of text use it to start from rare pieces and to leave out
those that occur only once. Pieces that share a place in the table look as frequent as
the most frequent of them, which costs time but never a result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table has 2 ** PLACE_BITS places of one byte; every worker holds it.
PLACE_BITS = 25
#: Text whose fingerprints are counted in one group.
GROUP_BYTES = 4 << 20


def group_bits(texts_df: DataFrame) -> int:
    """How many leading bits of a fingerprint name its group, from the bytes of ``text``."""
    held = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(PLACE_BITS, max(6, (held // GROUP_BYTES).bit_length()))


def level_of(levels: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """0 for fingerprints that surely occur only once, else about log2 of their count."""
    return levels[(codes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)]


def group_levels(keys: np.ndarray, counts: np.ndarray, places: int) -> np.ndarray:
    """The part of the table that belongs to one group.

    Keys are the 32 bits of a fingerprint after those that name its group.
    """
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=np.int64(-1)))
    totals = np.add.reduceat(counts, first) if len(first) else counts
    levels = np.zeros(places, np.uint8)
    spots = keys[first] * places >> 32
    np.maximum.at(levels, spots[totals > 1], np.frexp(totals[totals > 1])[1].astype(np.uint8))
    return levels


def count_roughly(texts_df: DataFrame, fingerprints: Callable[[pd.DataFrame], np.ndarray]) -> Broadcast:
    """The table for the fingerprints that ``fingerprints`` makes of each batch of rows."""
    bits = group_bits(texts_df)
    groups, places = 1 << bits, 1 << PLACE_BITS - bits

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes, counts = np.unique(fingerprints(batch), return_counts=True)
            edges = np.searchsorted(codes >> np.uint64(64 - bits), np.arange(groups + 1))
            keys = (codes >> np.uint64(32 - bits)).astype(np.uint32)
            # Most occur once in a batch; only the others need a count.
            yield pd.DataFrame([
                (group, keys[a:b][counts[a:b] == 1].tobytes(), keys[a:b][counts[a:b] > 1].tobytes(),
                 counts[a:b][counts[a:b] > 1].astype(np.uint32).tobytes())
                for group, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a],
                columns=["group", "once", "more", "counts"])

    def rated(rows: pd.DataFrame) -> pd.DataFrame:
        once, more, counts = (np.frombuffer(b"".join(rows[name]), np.uint32).astype(np.int64)
                              for name in ("once", "more", "counts"))
        levels = group_levels(np.concatenate([once, more]),
                              np.concatenate([np.ones(len(once), np.int64), counts]), places)
        return pd.DataFrame({"group": rows["group"].iloc[:1], "levels": [zlib.compress(levels.tobytes(), 1)]})

    levels = np.zeros((groups, places), np.uint8)
    # The whole table, whose size is fixed, comes to the driver part by part.
    for row in (texts_df.mapInPandas(counted, "group int, once binary, more binary, counts binary")
                .groupBy("group").applyInPandas(rated, "group int, levels binary").toLocalIterator()):
        levels[row.group] = np.frombuffer(zlib.decompress(row.levels), np.uint8)
    return texts_df.sparkSession.sparkContext.broadcast(levels.reshape(-1))
