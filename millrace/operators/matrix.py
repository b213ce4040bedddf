"""Matrix algebra over coordinate cells ``(i, j, v)``.

A product joins the left cells (i, k) with the right cells (k, j) on the
inner index and sums the partial products per (i, j). The inner index has
few distinct values, so a shuffle join on it alone would crowd all work into
a handful of tasks: the right operand is broadcast when its measured cell
count is within ``broadcast_cells``; beyond that the join key is salted:
each left row goes to one of ``salts`` buckets by its row index, each right
cell is copied to every bucket, and the join on (k, bucket) has ``salts``
times as many keys. Absent cells count as zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_CELLS = 2_000_000


def cells_of(cells: DataFrame, name: str) -> DataFrame:
    """``i, j, v`` of matrix ``name`` in a ``matrix, i, j, v`` table."""
    return cells.where(F.col("matrix") == name).select("i", "j", "v")


SALTS = 64


def partial_products(left: DataFrame, right: DataFrame,
                     broadcast_cells: int = BROADCAST_CELLS, salts: int = SALTS) -> DataFrame:
    """``i, k, j, v`` with v = L[i,k] * R[k,j] for every matching pair of cells."""
    r = right.select(F.col("i").alias("k"), "j", F.col("v").alias("rv"))
    lft = left.select("i", F.col("j").alias("k"), F.col("v").alias("lv"))
    # Size check before broadcasting: a count of the right operand's cells.
    if r.count() <= broadcast_cells:
        pairs = lft.join(F.broadcast(r), "k")
    else:
        salted = lft.withColumn("salt", F.pmod(F.xxhash64("i"), F.lit(salts)))
        copies = r.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"),
                                                           F.lit(salts - 1).cast("long"))))
        pairs = salted.join(copies, ["k", "salt"])
    return pairs.select("i", "k", "j", (F.col("lv") * F.col("rv")).alias("v"))


def multiply(left: DataFrame, right: DataFrame, broadcast_cells: int = BROADCAST_CELLS,
             salts: int = SALTS) -> DataFrame:
    """``i, j, v``: C = L x R over the cells present."""
    return (partial_products(left, right, broadcast_cells, salts).groupBy("i", "j")
            .agg(F.sum("v").alias("v")))


def checked_product(left: DataFrame, right: DataFrame,
                    broadcast_cells: int = BROADCAST_CELLS) -> DataFrame:
    """``i, j, v`` of L x R, failing when L's width differs from R's row count."""
    width = left.agg(F.max("j") + 1).scalar()
    height = right.agg(F.max("i") + 1).scalar()
    product = multiply(left, right, broadcast_cells)
    return product.select("i", "j", F.when(width == height, F.col("v")).otherwise(
        F.raise_error(F.lit("matrix shapes do not match: left width != right rows"))).alias("v"))


def small_matrix(cells: DataFrame, most: int = BROADCAST_CELLS) -> np.ndarray | None:
    """The cells as one array, or None when it would have more than ``most``."""
    size = cells.agg(F.coalesce(F.max("i") + 1, F.lit(0)).alias("rows"),
                     F.coalesce(F.max("j") + 1, F.lit(0)).alias("columns"),
                     F.count(F.lit(1)).alias("cells")).first()
    if max(size["rows"] * size["columns"], size["cells"]) > most:
        return None
    found = np.zeros((size["rows"], size["columns"]))
    held = cells.select("i", "j", "v").toPandas()
    found[held["i"].to_numpy(int), held["j"].to_numpy(int)] = held["v"]
    return found


def multiply_rows(rows: DataFrame, right: np.ndarray) -> DataFrame:
    """``i, values``: whole rows of the left matrix times a small right one.

    Each batch of rows is one NumPy product, so nothing is shuffled. A row whose
    length is not the right matrix's row count fails the job.
    """
    def products(batches):
        for pdf in batches:
            if (pdf["values"].map(len) != len(right)).any():
                raise ValueError("matrix shapes do not match: left width != right rows")
            if len(pdf):
                yield pd.DataFrame({"i": pdf["i"],
                                    "values": list(np.stack(pdf["values"].to_numpy()) @ right)})

    return rows.select("i", "values").mapInPandas(products, "i long, values array<double>")


def nonzero(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("v") != 0)


def dense_rows(cells: DataFrame, n_cols, rows: DataFrame | None = None) -> DataFrame:
    """``i, values``: each row as an array of ``n_cols`` values, missing cells 0.

    ``rows`` (column ``i``) names all rows of the result, so that one without any
    cell becomes a row of zeros."""
    per_row = cells.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct("j", "v")))
                                     .alias("m"))
    if rows is not None:
        per_row = rows.select("i").distinct().join(per_row, "i", "left")
    with_cols = per_row.select("i", "m", F.sequence(F.lit(0).cast("long"),
                                                    (F.lit(n_cols) - 1).cast("long")).alias("c"))
    return with_cols.select("i", F.transform("c", lambda c: F.coalesce(
        F.col("m")[c], F.lit(0.0))).alias("values"))


def power(square: DataFrame, k: int, broadcast_cells: int = BROADCAST_CELLS) -> DataFrame:
    """``i, j, v`` of S^k (k >= 1) by repeated squaring: about 2 log2(k) products."""
    if k < 1:
        raise ValueError("k must be at least 1")
    result = None
    base = square
    while True:
        if k & 1:
            result = base if result is None else multiply(result, base, broadcast_cells)
        k >>= 1
        if not k:
            return result
        base = multiply(base, base, broadcast_cells)


def gram(rows: DataFrame) -> DataFrame:
    """``a, b, v``: G = M^T M from dense rows ``values array<double>`` of equal length.

    Each task adds the outer products of its rows with NumPy (one matrix
    product per Arrow batch, like a combiner), so only width x width partial
    sums per task reach the shuffle that adds them up.
    """
    def partial_grams(batches):
        acc = None
        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["values"].to_numpy())
                acc = x.T @ x if acc is None else acc + x.T @ x
        if acc is None:
            return
        width = acc.shape[0]
        a, b = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
        yield pd.DataFrame({"a": a.ravel(), "b": b.ravel(), "v": acc.ravel()})

    parts = rows.select("values").mapInPandas(partial_grams, "a long, b long, v double")
    return parts.groupBy("a", "b").agg(F.sum("v").alias("v"))


def principal_components(rows: DataFrame, k: int = 5) -> tuple[list[tuple[int, float, float, list[float]]], np.ndarray]:
    """The ``k`` directions in which ``rows`` (``i, values``) vary most, and the column means.

    Each direction is ``component, variance, share, loadings``, its largest loading
    positive; those with a share below 1e-9 are left out. Tasks add up their rows'
    products; the driver only gets one value for each pair of columns, and refuses
    matrices with more than ``BROADCAST_CELLS`` pairs.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    width = rows.agg(F.max(F.size("values"))).first()[0] or 0
    if width * width > BROADCAST_CELLS:
        raise ValueError(f"a matrix with {width} columns is too wide")
    columns = (rows.select(F.posexplode("values").alias("j", "v")).groupBy("j")
               .agg(F.count("v").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"),
                    F.avg("v").alias("mean")).orderBy("j").toPandas())
    # The mean of equal values may differ from them in its last digit.
    means = columns["mean"].where(columns["least"] < columns["most"], columns["least"]).to_numpy(float)
    if not width or columns["n"].max() < 2:
        return [], means
    centre = F.array(*(F.lit(float(mean)) for mean in means))
    cells = gram(rows.select(F.zip_with("values", centre, lambda v, mean: v - mean).alias("values"))).toPandas()
    products = np.zeros((width, width))
    products[cells["a"], cells["b"]] = cells["v"] / (columns["n"].max() - 1)
    total = np.trace(products)
    variances, directions = np.linalg.eigh(products)
    found = []
    for place in range(1, min(k, width) + 1):
        variance, loadings = variances[-place], directions[:, -place]
        if total <= 0 or variance / total < 1e-9:
            break
        largest = np.argmax(np.abs(loadings) >= np.abs(loadings).max() - 1e-12)
        loadings = loadings * np.sign(loadings[largest])
        found.append((place, float(variance), float(variance / total), loadings.tolist()))
    return found, means
