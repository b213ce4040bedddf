"""Sketches of shingle sets, which tell unlinked sets apart.

Every shingle turns one bit of its set's sketch over, so two sketches differ in no more
bits than their sets in shingles. A sketch has about a bit for each shingle, a small part
of the text's size: a large group of candidates can be compared by sketches where its
texts would be copied too often.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import merged_components

#: Bits of the shortest sketch, a power of two like all others.
LEAST_BITS = 256
#: Sketches in one block; larger groups are compared block by block.
BLOCK_SKETCHES = 16_384
CHUNK_ROWS = 32


def sketches(codes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The sketch of each set; ``codes`` holds all sets end to end."""
    bits = np.maximum(LEAST_BITS, 1 << np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64))
    ends = np.cumsum(bits)
    places = (codes >> np.uint64(20)).astype(np.int64) % np.repeat(bits, sizes) + np.repeat(ends - bits, sizes)
    turned = np.bincount(places, minlength=int(bits.sum())).astype(np.uint8) & 1
    data = np.packbits(turned).tobytes()
    return [data[end - size:end] for end, size in zip((ends // 8).tolist(), (bits // 8).tolist(), strict=True)]


def tie_alike(held: list[bytes], sizes: np.ndarray, sides: np.ndarray, percent: int) -> np.ndarray:
    """The first row of each row's group, in which sets are tied that may be linked.

    Rows are in the order of ``sizes``; those of side 0 only meet those of side 1, while
    rows of side 2 meet each other.
    """
    labels = np.arange(len(sizes))
    lengths = np.fromiter(map(len, held), np.int64, len(held))
    tables = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        tables.append((rows, np.frombuffer(b"".join([held[row] for row in rows]), np.uint64).reshape(len(rows), -1)))
        for others, theirs in tables:
            # The longer sketch is folded to the length of the shorter.
            own = np.bitwise_xor.reduce(tables[-1][1].reshape(len(rows), -1, theirs.shape[1]), axis=1)
            for first in range(0, len(rows), CHUNK_ROWS):
                part = rows[first:first + CHUNK_ROWS]
                low, high = np.searchsorted(sizes[others], [-(-sizes[part[0]] * percent // 100),
                                                            sizes[part[-1]] * 100 // percent + 1])
                near = others[low:high]
                apart = np.zeros((len(part), len(near)), np.int32)
                for word in range(theirs.shape[1]):
                    apart += np.bitwise_count(own[first:first + CHUNK_ROWS, word][:, None] ^ theirs[low:high, word])
                able = apart * (100 + percent) <= (sizes[part][:, None] + sizes[near]) * (100 - percent)
                able &= (sides[part][:, None] == 2) | (sides[part][:, None] != sides[near])
                for row, found in zip(part, able, strict=True):
                    tied = np.unique(labels[np.append(near[found], row)])
                    if len(tied) > 1:
                        labels[np.isin(labels, tied)] = tied[0]
    return labels


def alike_sets(groups_df: DataFrame, named_df: DataFrame, percent: int) -> DataFrame:
    """Splits groups (``set, component, members``) by sketches: ``node`` and ``component``
    of the sets that may still be linked with another.

    ``named_df`` has the columns set, n_shingles and sketch.
    """
    cuts = F.ceil(F.col("members") / BLOCK_SKETCHES).cast("int")
    held_df = (named_df.join(groups_df, "set").groupBy("set", "component").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first(cuts).alias("cuts"))
        .withColumn("cut", F.pmod(F.xxhash64("set"), F.col("cuts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .withColumn("one", F.least("cut", "other")).withColumn("two", F.greatest("cut", "other")))

    def tied(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("n_shingles", ignore_index=True)
        one, two = block["one"].iloc[0], block["two"].iloc[0]
        sides = np.full(len(block), 2) if one == two else (block["cut"] == two).to_numpy().astype(int)
        labels = tie_alike(block["sketch"].tolist(), block["n_shingles"].to_numpy(), sides, percent)
        sets = block["set"].to_numpy()
        return pd.DataFrame({"one": sets, "two": sets[labels], "whole": block["cuts"] == 1})[
            labels != np.arange(len(block))]

    return merged_components(held_df.groupBy("component", "one", "two").applyInPandas(
        tied, "one long, two long, whole boolean"))
