"""Tab-separated title catalogue files.

A data line holds tab-separated fields: title id, title type, primary title
and more. Fields are the maximal runs of non-tab characters, so an empty field
vanishes and the later fields shift left; a line with fewer than three fields
is dropped. Header lines are not special: their type never equals a real
title type, so type filters remove them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import computed_once, tab_fields


def read_title_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of delivered TSV files: ``src_file, line``. Files split freely."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.text(paths, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("src_file"),
                    F.regexp_replace("value", r"\r\z", "").alias("line")))


def title_genres(line: Column | str) -> Column:
    """The genres of a title line, each once: its ninth field, counting empty ones, split
    at commas; an empty array if that is missing, empty or ``\\N``."""
    field = F.get(F.split(line, "\t"), F.lit(8))
    return F.when(field.isNull() | field.isin("", "\\N"), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.split(field, ",", -1)))


def parse_title_lines(lines: DataFrame, with_start_year: bool = False,
                      with_genres: bool = False) -> DataFrame:
    """``src_file, title_id, title_type, primary_title`` for lines with three
    fields, plus ``start_year`` (the sixth field, counting empty ones, when it is a
    four-digit year, else null) and ``genres`` on request."""
    fields = computed_once(lines, ["src_file", "line"], "f", tab_fields("line"))
    year = F.get(F.split("line", "\t"), F.lit(5))
    extra = [F.when(year.rlike(r"^[0-9]{4}$"), year.cast("int")).alias("start_year")] \
        if with_start_year else []
    if with_genres:
        extra.append(title_genres("line").alias("genres"))
    return (fields.where(F.size("f") >= 3)
            .select("src_file",
                    F.col("f")[0].alias("title_id"),
                    F.col("f")[1].alias("title_type"),
                    F.col("f")[2].alias("primary_title"), *extra))
