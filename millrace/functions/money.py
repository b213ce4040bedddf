"""Retail number parsing and money formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional '.' and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

AMOUNT = "decimal(18,3)"
REVENUE = "decimal(38,6)"
QUANTITY_TOTAL = "decimal(38,3)"


def parse_amount(text: Column) -> Column:
    """``decimal(18,3)`` of a space-trimmed decimal number, rounded half away
    from zero; null for anything else (words, ``1O``, ``N/A``, ``2,5``, empty)."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(AMOUNT))


def invoice_year(invoice_date: Column) -> Column:
    """Text before the first space, then after the last '/'; not validated."""
    return F.substring_index(F.substring_index(invoice_date, " ", 1), "/", -1)


def money_text(amount: Column) -> Column:
    """Rounded half away from zero to two decimals, plain digits, '-' if negative."""
    return F.round(amount, 2).cast("string")
