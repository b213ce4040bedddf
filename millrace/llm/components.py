"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _both(first: tuple[Column, Column], second: tuple[Column, Column]) -> Column:
    """Two rows, ``node`` and another column, for each row; a union would read the table twice."""
    return F.inline(F.array(*[F.struct(node.alias("node"), other.alias("other")) for node, other in (first, second)]))


def _hook(edges_df: DataFrame, both_ways: bool) -> DataFrame:
    """Ties each node's neighbours to the least of them (``both_ways``: larger
    neighbours only; otherwise smaller ones and the node itself)."""
    node, least, root = F.col("node"), F.col("least"), F.col("root")
    if both_ways:
        edges_df = edges_df.select(_both((node, least), (least, node))).toDF("node", "least")
    least_df = edges_df.groupBy("node").agg(F.least(F.min("least"), F.col("node")).alias("root"))
    moved_df = edges_df.join(least_df, "node")
    if both_ways:
        moved_df = moved_df.where("least > node").select(F.col("least").alias("node"), "root")
    else:
        moved_df = moved_df.select(_both((least, root), (node, root))).toDF("node", "root")
    return moved_df.where("node != root").distinct().toDF("node", "least")


def _settled(edges_df: DataFrame) -> bool:
    """Whether every node is tied to one other, which is tied to none itself."""
    ends_df = edges_df.select(_both((F.col("node"), F.lit(1)), (F.col("least"), F.lit(0)))).toDF("node", "tied")
    return ends_df.groupBy("node").agg(F.sum("tied").alias("ties"), F.min("tied").alias("least")).where(
        "ties > 1 or ties = 1 and least = 0").agg(F.count("*")).first()[0] == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is joined to, for every node that
    has a smaller one in its component.

    ``edges_df`` has two columns of node numbers. Each round ties the neighbours of a
    node to the least of them, so long chains halve. Loops and repeated edges are fine.
    """
    one, two = edges_df.columns
    edges_df = edges_df.where(F.col(one) != F.col(two)).select(
        F.greatest(one, two).alias("node"), F.least(one, two).alias("least")).distinct().checkpoint()
    while not _settled(edges_df):
        edges_df = _hook(_hook(edges_df, True), False).checkpoint()
    return edges_df.toDF("node", "component")


def merged_components(found_df: DataFrame) -> DataFrame:
    """``node`` and ``component`` for groups of which some were searched part by part.

    ``found_df`` has a node, one that it is joined to, and ``whole``: whether the node's
    group was searched at once, so that the second column is its component already. Only
    the others have to be joined further, which takes many small jobs.
    """
    found_df = found_df.toDF("node", "component", "whole").checkpoint()
    whole_df, parts_df = (found_df.where(found).drop("whole") for found in ("whole", "not whole"))
    return whole_df if parts_df.isEmpty() else whole_df.union(connected_components(parts_df))
