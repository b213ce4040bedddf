"""Tokenizers and text clean-up as native Spark column expressions.

Three text pipelines exist and they differ on purpose:

* keywords: whitespace-run tokens, ASCII letters and digits only, lower-cased,
  stop words of every language removed after lower-casing;
* search: whitespace-run tokens; paper tokens are tested against the stop
  list before lower-casing (so ``The`` survives as ``the``), query tokens
  after lower-casing;
* nearest paper: line feeds flattened, punctuation stripped, split on single
  spaces, stop words tested before lower-casing, distinct tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters that are neither Unicode white space
# nor the information separators U+001C..U+001F.
WORD_RUN = r"(?U)[^\s\x1c-\x1f]+"

# A keyword is made only of ASCII letters and digits.
ASCII_ALNUM = r"^[a-zA-Z0-9]+$"

# Characters removed from summaries: anything but a Unicode letter, a Unicode
# number, '_' or white space (including U+001C..U+001F).
NOT_WORD_OR_SPACE = r"(?U)[^\p{L}\p{N}_\s\x1c-\x1f]"

# A tab-separated field is a maximal run of non-tab characters; empty fields
# vanish and later fields shift left.
TAB_FIELD = r"[^\t]+"


def words(col: Column | str) -> Column:
    """Array of the whitespace-run tokens of ``col`` in text order (null stays null)."""
    return F.regexp_extract_all(_c(col), F.lit(WORD_RUN), 0)


def is_ascii_alnum(col: Column | str) -> Column:
    return _c(col).rlike(ASCII_ALNUM)


def flatten_line_feeds(col: Column | str) -> Column:
    """Each line feed becomes one space; carriage returns stay."""
    return F.translate(_c(col), "\n", " ")


def strip_punctuation(col: Column | str) -> Column:
    """Deletes every character that is not a letter, number, '_' or white space."""
    return F.regexp_replace(_c(col), NOT_WORD_OR_SPACE, "")


def space_tokens(col: Column | str) -> Column:
    """Split on each single space; doubled, leading or trailing spaces give ''."""
    return F.split(_c(col), " ", -1)


def tab_fields(col: Column | str) -> Column:
    return F.regexp_extract_all(_c(col), F.lit(TAB_FIELD), 0)


def json_string(col: Column | str) -> Column:
    """The value as a JSON string literal, quotes and control characters escaped."""
    return F.regexp_extract(F.to_json(F.array(_c(col))), r"(?s)^\[(.*)\]$", 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def computed_once(df, keep, name: str, expr: Column):
    """``keep`` columns plus ``name`` = ``expr``, evaluated once per row.

    A filter on a projected column is pushed below the projection by
    substituting the column's expression, so an expensive expression (a
    regular-expression decode of a whole line) would be evaluated again for
    every reference in the filter, and before any repartitioning that was
    meant to spread it. Producing the column through a one-element generator
    gives later filters nothing to substitute: the expression runs once, where
    it stands in the plan.
    """
    return df.select(*keep, F.inline(F.array(F.struct(expr.alias(name)))))
