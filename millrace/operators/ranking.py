"""Top-k with a total order.

Global top-k plans as ``TakeOrderedAndProject``: each task keeps its best k
and only those cross the shuffle. Per-group top-k plans as a window with a
rank limit, which Spark applies on both sides of the shuffle
(``WindowGroupLimit``), so a hot group ships at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order), numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """Per group, the first ``k`` rows by ``order``, numbered 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def first_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per group, the one row first by ``order``, without a rank column."""
    return top_k_per_group(df, groups, 1, order, "_first").drop("_first")
