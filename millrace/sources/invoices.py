"""Retail CSV lines.

A record has 8 comma-separated fields: invoice, stock_code, description,
quantity, invoice_date, price, customer_id, country. A field that starts with
a double quote runs to the matching closing quote, may hold commas, and has
each doubled quote decoded to one quote; other fields are taken as written.
A line decodes only when it is exactly such a record; header lines decode
like any other line and are rejected later by validation.

Decoding is two regular-expression passes inside whole-stage code
generation: one validates the shape of the whole line, the other lifts the
fields out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import computed_once
from millrace.sources.delimited import decode_fields

FIELD_NAMES = ("invoice", "stock_code", "description", "quantity", "invoice_date",
               "price", "customer_id", "country")

SEPARATOR = ","
N_FIELDS = 8


def read_invoice_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of delivered CSV files: ``src_file, loaded_at, line``.

    ``loaded_at`` is the file's modification time, taken as its landing time.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (spark.read.text(paths, lineSep="\n")
            .select(F.col("_metadata.file_path").alias("src_file"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                    .alias("loaded_at"),
                    F.regexp_replace("value", r"\r\z", "").alias("line")))


def decoded_fields(line: Column) -> Column:
    """Array of the 8 decoded fields, or null when the line is not one record."""
    return decode_fields(line, SEPARATOR, N_FIELDS)


def decode_invoice_lines(lines: DataFrame) -> DataFrame:
    """``src_file, loaded_at, <8 text fields>`` for every line that decodes."""
    fields = computed_once(lines, ["src_file", "loaded_at"], "f", decoded_fields(F.col("line")))
    return fields.where(F.col("f").isNotNull()).select(
        "src_file", "loaded_at", *[F.col("f")[i].alias(n) for i, n in enumerate(FIELD_NAMES)])
