"""Paper corpora delivered as files that each hold one JSON array of objects.

Each object carries author, day, id, link, month, summary, tag, title and
year; a missing key reads as null. Only id, title and summary drive the jobs.
A file is not splittable (it is one JSON value), so each file is read by one
task; corpora arrive as many files, and ``spread`` redistributes the decoded
records when a few large files would otherwise leave most tasks idle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAPER_SCHEMA = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

PAPER_COLUMNS = [f.name for f in PAPER_SCHEMA.fields]


def parse_paper_files(files: DataFrame) -> DataFrame:
    """One row per object of whole files (``src_file, value``), with its ``position``.

    A file that does not hold a JSON array fails the job."""
    first = F.regexp_extract("value", r"^\s*(.)", 1)
    checked = F.when(first == "[", F.col("value")).otherwise(
        F.raise_error(F.concat(F.lit("not a JSON array: "), F.col("src_file"))))
    records = files.select("src_file", F.posexplode(F.from_json(
        checked, T.ArrayType(PAPER_SCHEMA), {"mode": "FAILFAST"})).alias("position", "p"))
    return records.select(*[F.col(f"p.{c}").alias(c) for c in PAPER_COLUMNS], "src_file", "position")


def read_papers_json(spark: SparkSession, paths: str | Sequence[str],
                     spread: int | None = None, keep_file: bool = False,
                     strict: bool = True) -> DataFrame:
    """One row per object of every JSON array file, repeats kept.

    ``strict`` (the default) reads each file whole and parses it as an array,
    so a file whose top-level value is not an array, or that is not valid
    JSON, fails the read; a file must then fit in one string (2 GB). With
    ``strict=False`` files are parsed as a stream, without a size limit, and a
    top-level object is accepted as one record.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if strict:
        files = spark.read.text(paths, wholetext=True).select(
            F.col("_metadata.file_path").alias("src_file"), "value")
        records = parse_paper_files(files).drop("position")
    else:
        records = (spark.read.schema(PAPER_SCHEMA).option("multiLine", True)
                   .option("mode", "FAILFAST").json(paths)
                   .withColumn("src_file", F.col("_metadata.file_path")))
    if spread:
        records = records.repartition(spread)
    return records.select(*PAPER_COLUMNS, "src_file") if keep_file else records.select(
        *PAPER_COLUMNS)
