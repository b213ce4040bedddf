"""Delimited text records with double-quote quoting, as column expressions.

A field that starts with a double quote runs to the matching closing quote,
may hold the separator, and has each doubled quote decoded to one quote;
other fields are taken as written. Encoding quotes exactly the fields that
need it. Both directions run inside whole-stage code generation, and reading
keeps every character, carriage returns included, because records are split
on line feeds only.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _field(sep: str) -> str:
    s = re.escape(sep)
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    plain = f'[^{s}"][^{s}]*+'
    return f"(?:{quoted}|{plain}|)"


def record_pattern(sep: str, n: int) -> str:
    """A whole line that is exactly one record of ``n`` fields."""
    f = _field(sep)
    return f"^{f}(?:{re.escape(sep)}{f}){{{n - 1}}}\\z"


def field_pattern(sep: str) -> str:
    """One field, preceded by the line start or a separator, followed by a
    separator or the end of the line."""
    s = re.escape(sep)
    return f"(?<=^|{s})({_field(sep)})(?:{s}|\\z)"


def unquote(field: Column) -> Column:
    """A quoted field loses its outer quotes and has doubled quotes decoded."""
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"\z', ""), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def decode_fields(line: Column, sep: str, n: int) -> Column:
    """Array of the ``n`` decoded fields, or null when the line is not one record."""
    raw = F.regexp_extract_all(line, F.lit(field_pattern(sep)), 1)
    return F.when(line.rlike(record_pattern(sep, n)), F.transform(raw, unquote))


def encode_field(value: Column, sep: str) -> Column:
    """The field as written: quoted when it holds the separator, a quote, a
    carriage return, or leading or trailing spaces; a line feed is refused."""
    needs_quotes = (value.contains(sep) | value.contains('"') | value.contains("\r")
                    | value.startswith(" ") | value.endswith(" "))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    checked = F.when(value.contains("\n"),
                     F.raise_error(F.lit("a staged field cannot hold a line feed"))
                     ).otherwise(value)
    return F.when(needs_quotes, quoted).otherwise(checked)


def encode_record(values: list[Column], sep: str) -> Column:
    return F.concat_ws(sep, *[encode_field(v, sep) for v in values])
