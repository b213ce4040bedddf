"""Retail rankings: validation, revenue totals, top customers, best products.

Money stays exact: quantity and price are ``decimal(18,3)``, line revenue is
their exact product and totals are exact sums, so rankings never depend on
float rounding or on how lines are spread over files. Totals are two-phase
aggregates; a customer or stock code holding a large share of all lines
costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.money import (QUANTITY_TOTAL, REVENUE, invoice_year, money_text,
                                      parse_amount)
from millrace.functions.text import computed_once, json_string
from millrace.operators.ranking import top_k, top_k_per_group
from millrace.sources.invoices import FIELD_NAMES, decoded_fields

VALID_COLUMNS = ("src_file", "invoice", "stock_code", "description", "quantity",
                 "invoice_date", "price", "customer_id", "country")


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its decoded, typed fields and a ``valid`` flag.

    A line is valid when it decodes into 8 fields and both quantity and price
    are decimal numbers. Negative quantities (returns), negative prices and
    empty customer ids stay valid.
    """
    step = computed_once(lines, ["src_file", "loaded_at", "line"], "f",
                         decoded_fields(F.col("line")))
    amounts = computed_once(step, ["src_file", "loaded_at", "line", "f"], "a", F.struct(
        parse_amount(F.col("f")[3]).alias("quantity"),
        parse_amount(F.col("f")[5]).alias("price")))
    typed = amounts.select(
        "src_file", "loaded_at", "line",
        *[F.col("f")[i].alias(n) for i, n in enumerate(FIELD_NAMES)
          if n not in ("quantity", "price")],
        F.col("a.quantity").alias("quantity"), F.col("a.price").alias("price"))
    return typed.withColumn("valid", F.col("quantity").isNotNull() & F.col("price").isNotNull())


def valid_lines(checked: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, repeats kept."""
    return checked.where("valid").select(*VALID_COLUMNS)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """``src_file, line`` of every line that is not valid, once per occurrence."""
    return checked.where(~F.col("valid")).select("src_file", "line")


def with_product_name(valid: DataFrame) -> DataFrame:
    """Adds ``name``: the description with every comma removed."""
    return valid.withColumn("name", F.translate(F.coalesce("description", F.lit("")), ",", ""))


def line_revenue(valid: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``*keep, year, customer_id, stock_code, revenue`` per valid line."""
    return valid.select(*keep, invoice_year(F.col("invoice_date")).alias("year"),
                        F.coalesce("customer_id", F.lit("")).alias("customer_id"),
                        "stock_code",
                        (F.col("quantity") * F.col("price")).cast(REVENUE).alias("revenue"))


def _revenue_sum() -> Column:
    return F.sum((F.col("quantity") * F.col("price")).cast(REVENUE)).cast(REVENUE)


def _quantity_sum() -> Column:
    return F.sum("quantity").cast(QUANTITY_TOTAL)


def customer_year_revenue(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, year, customer_id, amount``: exact spend per customer and year."""
    rev = line_revenue(valid, by)
    return rev.groupBy(*by, "year", "customer_id").agg(
        F.sum("revenue").cast(REVENUE).alias("amount"))


def customer_revenue(valid: DataFrame) -> DataFrame:
    """``customer_id, amount``: exact spend per customer over all years."""
    rev = line_revenue(valid)
    return rev.groupBy("customer_id").agg(F.sum("revenue").cast(REVENUE).alias("amount"))


def _customer_order():
    return [F.col("amount").desc(), F.col("customer_id").asc()]


def report_line(customer_id: Column, amount: Column) -> Column:
    return F.concat(F.lit("Customer Id = "), customer_id, F.lit(" and Amount = "),
                    money_text(amount))


def top_customers_per_year(totals: DataFrame, k: int = 10) -> DataFrame:
    """``year, rank, customer_id, amount, report`` for the k best customers of each year."""
    top = top_k_per_group(totals, ["year"], k, _customer_order())
    return top.select("year", F.col("rank").cast("int"), "customer_id", "amount",
                      report_line(F.col("customer_id"), F.col("amount")).alias("report"))


def top_customers_overall(totals: DataFrame, k: int = 10) -> DataFrame:
    """``rank, customer_id, amount`` for the k best customers over all years."""
    return top_k(totals, k, _customer_order()).select(
        F.col("rank").cast("int"), "customer_id", "amount")


def customer_report_lines(top: DataFrame) -> DataFrame:
    """``year, rank, line``: JSON year, tab, JSON report."""
    return top.select("year", "rank", F.concat(json_string("year"), F.lit("\t"),
                                               json_string("report")).alias("line"))


def product_totals(valid: DataFrame, keys: Sequence[str] = ("stock_code", "name")) -> DataFrame:
    """``*keys, quantity, revenue``: exact sums per product key."""
    named = with_product_name(valid)
    return named.groupBy(*keys).agg(_quantity_sum().alias("quantity"),
                                    _revenue_sum().alias("revenue"))


def product_totals_by_code(valid: DataFrame) -> DataFrame:
    """``stock_code, name, quantity, revenue`` per stock code, name variants merged.

    ``name`` is the smallest comma-free description seen with the code.
    """
    named = with_product_name(valid)
    return named.groupBy("stock_code").agg(F.min("name").alias("name"),
                                           _quantity_sum().alias("quantity"),
                                           _revenue_sum().alias("revenue")
                                           ).select("stock_code", "name", "quantity", "revenue")


def product_metric_rows(totals: DataFrame, keys: Sequence[str] = ("stock_code", "name")) -> DataFrame:
    """Two rows per product: metric ``amount`` (quantity) and ``revenue``."""
    return totals.select(*keys, F.explode(F.array(
        F.struct(F.lit("amount").alias("metric"), F.col("quantity").cast(REVENUE).alias("value")),
        F.struct(F.lit("revenue").alias("metric"), F.col("revenue").alias("value")))).alias("m")
    ).select(*keys, "m.metric", "m.value")


def best_per_metric(totals: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``*by, metric, *keys, value``: per metric, the product with the largest
    total; ties go to the smallest keys. One aggregate, two groups per ``by``."""
    rows = product_metric_rows(totals, [*by, *keys])
    best = rows.groupBy(*by, "metric").agg(F.min(F.struct(
        (-F.col("value")).alias("neg"), *[F.col(k) for k in keys])).alias("b"))
    return best.select(*by, "metric", *[F.col("b")[k].alias(k) for k in keys],
                       (-F.col("b.neg")).cast(REVENUE).alias("value"))


def product_result_lines(best: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``metric, line``: JSON metric, tab, JSON array of keys and value."""
    value = F.to_json(F.array(*[F.col(k) for k in keys], F.col("value").cast("string")))
    return best.select("metric", F.concat(json_string("metric"), F.lit("\t"), value).alias("line"))


def product_name_variants(valid: DataFrame) -> DataFrame:
    """``stock_code, name, lines, variants`` per name seen under a code."""
    named = with_product_name(valid)
    per_name = named.groupBy("stock_code", "name").agg(F.count(F.lit(1)).alias("lines"))
    return per_name.withColumn("variants",
                               F.count(F.lit(1)).over(Window.partitionBy("stock_code")))


def product_totals_per_year(valid: DataFrame) -> DataFrame:
    """``year, stock_code, quantity, revenue``."""
    dated = valid.withColumn("year", invoice_year(F.col("invoice_date")))
    return dated.groupBy("year", "stock_code").agg(_quantity_sum().alias("quantity"),
                                                   _revenue_sum().alias("revenue"))


def approx_distinct_customers_per_year(valid: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``year, estimate``: HyperLogLog++ count of distinct customers per year."""
    rev = line_revenue(valid)
    return rev.groupBy("year").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("estimate"))


def product_totals_per_country(valid: DataFrame) -> DataFrame:
    """``country, stock_code, quantity, revenue``."""
    return valid.groupBy("country", "stock_code").agg(_quantity_sum().alias("quantity"),
                                                      _revenue_sum().alias("revenue"))


def customer_returns_per_year(valid: DataFrame) -> DataFrame:
    """``year, customer_id, return_lines, returned_quantity, returned_value``
    over lines with a negative quantity (returns); values stay negative."""
    returns = valid.where(F.col("quantity") < 0).withColumn(
        "year", invoice_year(F.col("invoice_date")))
    return returns.groupBy("year", F.coalesce("customer_id", F.lit("")).alias("customer_id")).agg(
        F.count(F.lit(1)).alias("return_lines"),
        _quantity_sum().alias("returned_quantity"),
        _revenue_sum().alias("returned_value"))
