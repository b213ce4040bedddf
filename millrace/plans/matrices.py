"""Matrix queries over text matrix rows (tables ``matrix_lines`` and
``factor_lines``): ``m`` is dense with 64 columns and multiplies the factor
``n`` (64 x 16); ``w`` is mostly zeros with 8 columns and multiplies the
factor ``p`` (8 x 8).

The whole job multiplies two matrices given as text files.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import matrix as mx
from millrace.session import work_area
from millrace.sources.matrices import line_cells, line_values, matrix_line, write_matrix_lines
from millrace.sources.matrices import read_matrix_lines as read_text_matrix
from millrace.sources.tables import read_table


def _rows(spark, tables_dir, table, name):
    return read_table(spark, tables_dir, table).where(F.col("matrix") == name)


def _cells(spark, tables_dir, table, name):
    return line_cells(_rows(spark, tables_dir, table, name)).select("i", "j", "v")


def read_matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate cells of every matrix and factor row."""
    rows = (read_table(spark, tables_dir, "matrix_lines")
            .unionByName(read_table(spark, tables_dir, "factor_lines")))
    return line_cells(rows)


def matrix_partial_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partial product M[i,k] * N[k,j] of m with n."""
    return mx.partial_products(_cells(spark, tables_dir, "matrix_lines", "m"),
                               _cells(spark, tables_dir, "factor_lines", "n"))


def run_matrix_product(spark: SparkSession, left_rows: DataFrame, right_rows: DataFrame,
                       out_dir: str) -> DataFrame:
    """Whole product job over text rows (``matrix, row_index, line``): checks the
    shapes, writes the result cells to ``out_dir/cells`` and returns them."""
    right = line_cells(right_rows).select("i", "j", "v")
    factor = mx.small_matrix(right)
    if factor is None:
        cells = mx.checked_product(line_cells(left_rows).select("i", "j", "v"), right)
    else:
        cells = mx.multiply_rows(line_values(left_rows), factor).select(
            "i", F.posexplode("values").alias("j", "v")).withColumn("j", F.col("j").cast("long"))
    cells.write.parquet(f"{out_dir}/cells")
    return spark.read.parquet(f"{out_dir}/cells")


def run_matrix_file(spark: SparkSession, left_rows: DataFrame, right_rows: DataFrame,
                    out_dir: str) -> DataFrame:
    """Multiplies two text matrices (``matrix, row_index, line``) into a third.

    Writes the product as text files in row order (``out_dir/matrix``), rows of zeros
    included, and returns its ``row_index, line``. Shapes that do not fit fail the job."""
    right = line_cells(right_rows).select("i", "j", "v")
    factor = mx.small_matrix(right)
    if factor is None:
        left = line_cells(left_rows).select("i", "j", "v")
        rows = mx.dense_rows(mx.checked_product(left, right), right.agg(F.max("j") + 1).scalar(), rows=left)
    else:
        rows = mx.multiply_rows(line_values(left_rows), factor)
    rows.select(F.col("i").alias("row_index"), matrix_line("values").alias("line")).write.parquet(f"{out_dir}/rows")
    lines = spark.read.parquet(f"{out_dir}/rows")
    write_matrix_lines(lines, f"{out_dir}/matrix")
    return lines


def matrix_file_from_files(spark: SparkSession, left_path: str, right_path: str, out_dir: str) -> DataFrame:
    """Entry point: two text matrix files (or folders) in, their product as text files out."""
    return run_matrix_file(spark, read_text_matrix(spark, left_path, "left"),
                           read_text_matrix(spark, right_path, "right"), out_dir)


def sparse_product_matrix_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """w x p written as a matrix text file, all-zero rows included."""
    return run_matrix_file(spark, _rows(spark, tables_dir, "matrix_lines", "w"),
                           _rows(spark, tables_dir, "factor_lines", "p"),
                           out_dir or work_area(spark, "matrix-file"))


def multiply_text_files(spark: SparkSession, left_path: str, right_path: str,
                        out_dir: str) -> DataFrame:
    """Entry point: two text matrix files (or folders) in, product cells out."""
    return run_matrix_product(spark, read_text_matrix(spark, left_path, "left"),
                              read_text_matrix(spark, right_path, "right"), out_dir)


def matrix_product(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                   ) -> DataFrame:
    """Every cell of m x n, zeros included."""
    return run_matrix_product(spark, _rows(spark, tables_dir, "matrix_lines", "m"),
                              _rows(spark, tables_dir, "factor_lines", "n"),
                              out_dir or work_area(spark, "matrix-product"))


def matrix_product_dense_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """m x n as one dense array per result row."""
    n = _cells(spark, tables_dir, "factor_lines", "n")
    factor = mx.small_matrix(n)
    if factor is not None:
        return mx.multiply_rows(line_values(_rows(spark, tables_dir, "matrix_lines", "m")), factor)
    m = _cells(spark, tables_dir, "matrix_lines", "m")
    return mx.dense_rows(mx.multiply(m, n), n.agg(F.max("j") + 1).scalar(), rows=m)


def sparse_matrix_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nonzero cells of w x p; zero cells never enter the join."""
    w = mx.nonzero(_cells(spark, tables_dir, "matrix_lines", "w"))
    p = mx.nonzero(_cells(spark, tables_dir, "factor_lines", "p"))
    return mx.nonzero(mx.multiply(w, p))


def factor_matrix_power(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """p raised to the power k."""
    return mx.power(_cells(spark, tables_dir, "factor_lines", "p"), k)


def matrix_gram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """m transposed times m."""
    rows = _rows(spark, tables_dir, "matrix_lines", "m").select(
        F.transform(F.split("line", " ", -1), lambda x: x.cast("double")).alias("values"))
    return mx.gram(rows)


def run_principal_components(spark: SparkSession, rows: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """The directions in which text rows (``matrix, row_index, line``) vary most.

    Writes each row's place along them (``row_index, positions``) to ``out_dir/positions``."""
    values = line_values(rows)
    found, means = mx.principal_components(values, k)
    if found:
        loadings = np.array([loading for *_, loading in found]).T
        centre = F.array(*(F.lit(float(mean)) for mean in means))
        values = values.withColumn("values", F.zip_with("values", centre, lambda v, mean: v - mean))
        places = mx.multiply_rows(values, loadings)
    else:
        places = values.select("i", F.array().cast("array<double>").alias("values"))
    places.select(F.col("i").alias("row_index"), F.col("values").alias("positions")).write.parquet(
        f"{out_dir}/positions")
    return spark.createDataFrame(found, "component int, variance double, share double, loadings array<double>")


def principal_components_from_file(spark: SparkSession, path: str, out_dir: str, k: int = 5) -> DataFrame:
    """Entry point: a text matrix file (or folder) in, its ``k`` main directions out."""
    return run_principal_components(spark, read_text_matrix(spark, path, "matrix"), out_dir, k)


def matrix_principal_components(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five directions in which the rows of m vary most."""
    return run_principal_components(spark, _rows(spark, tables_dir, "matrix_lines", "m"),
                                    out_dir or work_area(spark, "components"))


# Reference SQL (DuckDB dialect) over ``matrix_lines`` and ``factor_lines``.
_CELLS_SQL = r"""
WITH rows AS (SELECT matrix, row_index, string_split(line, ' ') AS f FROM matrix_lines
              UNION ALL
              SELECT matrix, row_index, string_split(line, ' ') AS f FROM factor_lines),
cells AS (SELECT matrix, row_index AS i, CAST(j - 1 AS BIGINT) AS j, CAST(f[j] AS DOUBLE) AS v
          FROM rows, range(1, len(f) + 1) t(j))
"""

READ_MATRIX_LINES_SQL = _CELLS_SQL + "SELECT matrix, i, j, v FROM cells"

MATRIX_PRODUCT_SQL = _CELLS_SQL + r"""
SELECT m.i, n.j, sum(m.v * n.v) AS v
FROM cells m JOIN cells n ON m.matrix = 'm' AND n.matrix = 'n' AND m.j = n.i
GROUP BY m.i, n.j
"""

SPARSE_MATRIX_PRODUCT_SQL = _CELLS_SQL + r"""
SELECT * FROM (
    SELECT w.i, p.j, sum(w.v * p.v) AS v
    FROM cells w JOIN cells p ON w.matrix = 'w' AND p.matrix = 'p' AND w.j = p.i
    GROUP BY w.i, p.j)
WHERE v <> 0
"""

MATRIX_GRAM_SQL = _CELLS_SQL + r"""
SELECT x.j AS a, y.j AS b, sum(x.v * y.v) AS v
FROM cells x JOIN cells y ON x.matrix = 'm' AND y.matrix = 'm' AND x.i = y.i
GROUP BY x.j, y.j
"""
