"""Questions about purchases, returns and deliveries over retail CSV lines.

Each query runs over the table ``invoice_lines``; the functions named ``*_from_files``
take CSV files instead. Lines that are malformed are left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import customers, purchases
from millrace.operators import retail as rt
from millrace.sources.invoices import read_invoice_files
from millrace.sources.tables import read_table


def _valid(lines: DataFrame) -> DataFrame:
    return rt.valid_lines(rt.checked_lines(lines))


def returns_matched_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the product."""
    return purchases.returns_with_purchases(_valid(read_table(spark, tables_dir, "invoice_lines")))


def returns_from_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Entry point: retail CSV files in, returns with their purchases out."""
    return purchases.returns_with_purchases(_valid(read_invoice_files(spark, paths)))


def products_bought_together(spark: SparkSession, tables_dir: str,
                             min_share: float | Fraction = Fraction(1, 100)) -> DataFrame:
    """Pairs of products that at least a hundredth of all invoices hold together."""
    return purchases.products_bought_together(
        _valid(read_table(spark, tables_dir, "invoice_lines")), min_share)


def products_bought_together_from_files(spark: SparkSession, paths: str | Sequence[str],
                                        min_share: float | Fraction = Fraction(1, 100)) -> DataFrame:
    """Entry point: retail CSV files in, pairs of products often bought together out."""
    return purchases.products_bought_together(_valid(read_invoice_files(spark, paths)), min_share)


def customer_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers who first bought in one month buy again in each later month."""
    return purchases.customer_retention(_valid(read_table(spark, tables_dir, "invoice_lines")))


def customer_retention_from_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Entry point: retail CSV files in, retention by month of first purchase out."""
    return purchases.customer_retention(_valid(read_invoice_files(spark, paths)))


def resent_invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered again under another name, and the revenue they count twice."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    return purchases.resent_files(lines, _valid(lines))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's scores for how recently, how often and for how much they bought."""
    return customers.customer_segments(_valid(read_table(spark, tables_dir, "invoice_lines")))


def customer_segments_from_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Entry point: retail CSV files in, scored customers out."""
    return customers.customer_segments(_valid(read_invoice_files(spark, paths)))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quantity of each product to expect per week."""
    return customers.demand_forecast(_valid(read_table(spark, tables_dir, "invoice_lines")))


def demand_forecast_from_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Entry point: retail CSV files in, the quantity of each product to expect out."""
    return customers.demand_forecast(_valid(read_invoice_files(spark, paths)))
