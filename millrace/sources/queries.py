"""Query texts: each query is the whole content of one text file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_query_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``query_id, text``: one row per file; the id is the file's path.

    Text is taken as written: a literal backslash followed by ``n`` is not a
    line break.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("query_id"), F.col("value").alias("text"))
