"""Dense text matrices: one matrix row per line, values separated by single
spaces, the row index implied by the line's position in the file."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), text.cast("double")).otherwise(F.raise_error(
        F.concat(F.lit("matrix field is not a number: '"), text, F.lit("'"))))


def line_values(rows: DataFrame) -> DataFrame:
    """``i, values``: each text row as one array. A field that is not a number fails the job."""
    return rows.select(F.col("row_index").alias("i"),
                       F.transform(F.split("line", " ", -1), _number).alias("values"))


def line_cells(rows: DataFrame) -> DataFrame:
    """``matrix, i, j, v`` from rows ``matrix, row_index, line``.

    The field at position j of row i gives cell (i, j); zeros are kept. A
    field that is not a number fails the job.
    """
    fields = rows.select("matrix", F.col("row_index").alias("i"),
                         F.posexplode(F.split("line", " ", -1)).alias("j", "text"))
    return fields.select("matrix", "i", F.col("j").cast("long").alias("j"),
                         _number(F.col("text")).alias("v"))


def matrix_line(values: Column | str) -> Column:
    """A row's values as plain decimal numbers between single spaces.

    Each has as few digits as give the same number when read, and no exponent."""
    @F.pandas_udf("string")
    def written(rows: pd.Series) -> pd.Series:
        return rows.map(lambda row: " ".join(np.format_float_positional(value + 0.0, trim="-") for value in row))

    return written(values)


def write_matrix_lines(rows: DataFrame, path: str) -> None:
    """Writes ``line`` of ``row_index, line`` as text files whose order is the rows'."""
    rows.orderBy("row_index").select("line").write.option("lineSep", "\n").text(path)


def read_matrix_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """``matrix, row_index, line`` of a text matrix (a file, or a folder read in
    path order), numbering lines by their position.

    Lines are numbered without funnelling the file through one task: each
    split numbers its own lines (``monotonically_increasing_id`` grows by one
    per row within a partition), and a split's offset is the number of lines
    in the splits before it, computed from one small per-split aggregate.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"))
    splits = lines.groupBy("file", "block").agg(F.min("seq").alias("first"),
                                                F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per input split: a small table.
    offsets = splits.select("file", "block", "first",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = lines.join(F.broadcast(offsets), ["file", "block"])
    return numbered.select(F.lit(name).alias("matrix"),
                           (F.col("offset") + F.col("seq") - F.col("first")).alias("row_index"),
                           "line")
