"""Nearest neighbours by largest inner product, with vantage-point trees.

Vectors are dealt into shards of bounded size and each shard gets its own tree.
One added coordinate turns "largest inner product" into "smallest distance", for
which the triangle inequality tells what parts of a tree cannot hold a neighbour.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
LEAF_ROWS = 64


@dataclass
class Node:
    """A leaf's ``rows``, or a vantage point with the median distance from it."""

    rows: np.ndarray
    middle: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Splits by the distance from the row farthest from the centre."""
    if len(rows) <= LEAF_ROWS:
        return Node(rows)
    spread = np.linalg.norm(points[rows] - points[rows].mean(axis=0), axis=1)
    top = int(np.argmax(spread))
    point, rest = rows[top], np.delete(rows, top)
    away = np.linalg.norm(points[rest] - points[point], axis=1)
    middle = float(np.median(away))
    inside = away <= middle
    if inside.all():            # equal distances do not split further
        return Node(rows)
    return Node(rows[top:top + 1], middle, build_tree(points, rest[inside]),
                build_tree(points, rest[~inside]))


class Search:
    """The nearest rows found so far for a block of queries."""

    def __init__(self, points: np.ndarray, queries: np.ndarray, keep: int, factor: float):
        self.points, self.queries, self.factor = points, queries, factor
        self.squares = np.einsum("ij,ij->i", points, points)
        self.own = np.einsum("ij,ij->i", queries, queries)
        self.near = np.full((len(queries), keep), np.inf)       # squared distances
        self.rows = np.full((len(queries), keep), -1)
        self.reach = np.full(len(queries), np.inf)              # the farthest of them

    def offer(self, active: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Considers ``rows`` for the active queries; returns their distances."""
        away = np.maximum(self.own[active, None] + self.squares[rows]
                          - 2 * self.queries[active] @ self.points[rows].T, 0)
        closer = away.min(axis=1) < self.reach[active]
        better, keep = active[closer], self.near.shape[1]
        both = np.hstack([self.near[better], away[closer]])
        names = np.hstack([self.rows[better],
                           np.broadcast_to(rows, (len(better), len(rows)))])
        best = np.argpartition(both, keep - 1, axis=1)[:, :keep]
        self.near[better] = np.take_along_axis(both, best, 1)
        self.rows[better] = np.take_along_axis(names, best, 1)
        self.reach[better] = self.near[better].max(axis=1)
        return away

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        away = self.offer(active, node.rows)
        if node.inner is None:
            return
        gap = np.sqrt(away[:, 0]) - node.middle
        inside = gap <= 0
        self.visit(node.inner, active[inside])
        self.visit(node.outer, active[~inside])
        # The other side lies at least |gap| away.
        near = np.abs(gap) * self.factor <= np.sqrt(self.reach[active]) + 1e-9
        self.visit(node.outer, active[inside & near])
        self.visit(node.inner, active[~inside & near])


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, k: int, factor: float) -> pd.DataFrame:
    """The shard's ``k`` best rows for each query, scored on the original vectors."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors only the k smallest ids, and the query itself, can count.
    place = pd.Series([row.tobytes() for row in vectors]).groupby(
        lambda row: vectors[row].tobytes()).cumcount().to_numpy()
    ids, vectors = ids[place <= k], vectors[place <= k]
    squares = np.einsum("ij,ij->i", vectors, vectors)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])
    # A query's length does not change its order of rows; an equal one prunes best.
    scaled = queries * np.sqrt(squares.max()) / np.linalg.norm(queries, axis=1, keepdims=True)
    search = Search(points, np.column_stack([scaled, np.zeros(len(queries))]),
                    2 * k + 2, factor)
    search.visit(build_tree(points, np.arange(len(ids))), np.arange(len(queries)))
    query, slot = np.nonzero(search.rows >= 0)
    row = search.rows[query, slot]
    found = pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row],
                          "score": (queries[query] * vectors[row]).sum(axis=1)})
    found = found[found["query_id"] != found["vec_id"]]
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def nearest_vectors(vectors_df: DataFrame, queries_df: DataFrame, k: int = 20,
                    factor: float = 2.0) -> DataFrame:
    """The ``k`` rows of ``vectors_df`` with the largest inner product per query.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A row
    is never its own neighbour. ``factor`` relaxes the pruning: 1 visits every part
    of a tree that could hold a neighbour (exact search), larger values skip parts
    that only just could. Vectors that are null or zero, or hold a null, NaN or
    infinite component, take no part, and only vectors of equal length meet.
    Returns query_id, rank (from 1; ties to the smaller vec_id), vec_id and score.
    """
    def usable(df: DataFrame, size: int, name: str) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        sound = (F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x)
                          & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0))
        parts = max(1, -(-df.count() // size))
        return df.where(sound).select(
            "vec_id", values.alias("embedding"), F.size("embedding").alias("width"),
            # Both sides' keys need one type: equal int and long values hash differently.
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)), parts

    rows_df, shards = usable(vectors_df, SHARD_ROWS, "shard")
    asked_df, blocks = usable(queries_df, BLOCK_QUERIES, "block")
    rows_df = rows_df.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked_df = asked_df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def find(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_shard(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]),
                            asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), k, factor)

    keys = ["width", "shard", "block"]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows_df.groupBy(*keys).cogroup(asked_df.groupBy(*keys))
            .applyInPandas(find, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
