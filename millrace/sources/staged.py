"""Staged corpus files: one record per line, fields separated by '§'.

Fields are quoted only where needed (see ``delimited``). Lines are split on
line feeds only, so carriage returns inside fields survive; empty strings
stay empty. Reading fails on a line that is not exactly one record, such as
a line without the separator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.delimited import decode_fields, encode_record

STAGE_SEPARATOR = "§"


def write_staged_corpus(df: DataFrame, columns: Sequence[str], path: str,
                        sep: str = STAGE_SEPARATOR) -> None:
    """Writes ``columns`` of every row as one delimited text line."""
    (df.select(encode_record([F.col(c) for c in columns], sep).alias("value"))
     .write.option("lineSep", "\n").mode("errorifexists").text(path))


def read_staged_corpus(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                       sep: str = STAGE_SEPARATOR) -> DataFrame:
    """Reads staged lines back into ``columns`` (strings)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("lineSep", "\n").text(paths)
    fields = decode_fields(F.col("value"), sep, len(columns))
    checked = F.when(fields.isNotNull(), fields).otherwise(F.raise_error(F.concat(
        F.lit("staged line is not one record: "), F.substring("value", 1, 200))))
    rows = lines.select(checked.alias("f"))
    return rows.select(*[F.col("f")[i].alias(c) for i, c in enumerate(columns)])
