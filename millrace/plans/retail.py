"""Retail ranking queries over delivered CSV lines (table ``invoice_lines``).

The whole jobs list the ten best customers of each year by spend, and the
best product by revenue and by quantity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import retail as rt
from millrace.session import work_area
from millrace.sources.invoices import decode_invoice_lines, read_invoice_files
from millrace.sources.results import write_result_lines
from millrace.sources.tables import read_table
from millrace.streaming.upserts import upsert_customer_year_revenue


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.valid_lines(rt.checked_lines(_lines(spark, tables_dir)))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 8 text fields of every line that decodes as one CSV record."""
    return decode_invoice_lines(_lines(spark, tables_dir))


def run_validation(spark: SparkSession, lines: DataFrame, out_dir: str
                   ) -> tuple[DataFrame, DataFrame]:
    """Validates raw lines into a typed table (``out_dir/valid``) and a quarantine of
    the rest (``out_dir/quarantine``: ``src_file, line``); returns both.

    Either table may be empty.
    """
    checked = rt.checked_lines(lines)
    tables = {"valid": rt.valid_lines(checked).select(*rt.VALID_COLUMNS),
              "quarantine": rt.rejected_lines(checked).select("src_file", "line")}
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    valid, rejected = (spark.read.schema(table.schema).parquet(f"{out_dir}/{name}")
                       for name, table in tables.items())
    return valid, rejected


def valid_invoice_lines(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Typed valid lines; the run also writes the quarantine of rejected lines."""
    valid, _ = run_validation(spark, _lines(spark, tables_dir),
                              out_dir or work_area(spark, "validated-lines"))
    return valid


def malformed_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines rejected by validation, with their file."""
    return rt.rejected_lines(rt.checked_lines(_lines(spark, tables_dir)))


def invoice_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, customer, stock code and exact revenue of every valid line."""
    return rt.line_revenue(_valid(spark, tables_dir))


def customer_year_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact spend of each customer in each year."""
    return rt.customer_year_revenue(_valid(spark, tables_dir))


def run_top_customers(spark: SparkSession, lines: DataFrame, out_dir: str, k: int = 10
                      ) -> DataFrame:
    """Whole top-customer job over raw lines: ranking table and report lines keyed by year."""
    top = rt.top_customers_per_year(rt.customer_year_revenue(rt.valid_lines(
        rt.checked_lines(lines))), k)
    top.write.parquet(f"{out_dir}/ranking")
    ranked = spark.read.parquet(f"{out_dir}/ranking")
    write_result_lines(rt.customer_report_lines(ranked), "line", ["year", "rank"],
                       f"{out_dir}/lines")
    return ranked


def top_customers_from_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str,
                             k: int = 10) -> DataFrame:
    """Entry point: retail CSV files in, ten best customers per year out."""
    return run_top_customers(spark, read_invoice_files(spark, paths), out_dir, k)


def top_customers_per_year(spark: SparkSession, tables_dir: str, k: int = 10,
                           out_dir: str | None = None) -> DataFrame:
    """The ten customers with the highest spend in each year, with report lines."""
    return run_top_customers(spark, _lines(spark, tables_dir),
                             out_dir or work_area(spark, "top-customers"), k)


def top_customers_overall(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten customers with the highest spend over all years."""
    return rt.top_customers_overall(rt.customer_revenue(_valid(spark, tables_dir)), k)


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantity and revenue per stock code and comma-free name."""
    return rt.product_totals(_valid(spark, tables_dir))


def product_totals_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantity and revenue per stock code, name variants merged."""
    return rt.product_totals_by_code(_valid(spark, tables_dir))


def product_metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals unpivoted: one row per product and measure."""
    return rt.product_metric_rows(product_totals(spark, tables_dir))


def run_best_products(spark: SparkSession, lines: DataFrame, out_dir: str,
                      by_code: bool = False) -> DataFrame:
    """Whole best-product job over raw lines: two winners, written as result lines."""
    valid = rt.valid_lines(rt.checked_lines(lines))
    if by_code:
        totals = rt.product_totals_by_code(valid)       # one name per code, so no ties by name
    else:
        totals = rt.product_totals(valid)
    best = rt.best_per_metric(totals, ["stock_code", "name"])
    best.write.parquet(f"{out_dir}/winners")
    winners = spark.read.parquet(f"{out_dir}/winners")
    write_result_lines(rt.product_result_lines(winners, ["stock_code", "name"]), "line",
                       ["metric"], f"{out_dir}/lines")
    return winners


def best_products_from_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str,
                             by_code: bool = False) -> DataFrame:
    """Entry point: retail CSV files in, best product by revenue and by quantity out."""
    return run_best_products(spark, read_invoice_files(spark, paths), out_dir, by_code)


def best_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The (stock code, name) with the highest revenue and the one with the highest quantity."""
    return run_best_products(spark, _lines(spark, tables_dir),
                             out_dir or work_area(spark, "best-products"))


def best_products_by_code(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The stock code with the highest revenue and the one with the highest quantity."""
    return run_best_products(spark, _lines(spark, tables_dir),
                             out_dir or work_area(spark, "best-products-by-code"), by_code=True)


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct comma-free names seen under each stock code, with line counts."""
    return rt.product_name_variants(_valid(spark, tables_dir))


def product_totals_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantity and revenue per stock code in each year."""
    return rt.product_totals_per_year(_valid(spark, tables_dir))


def best_products_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the stock code with the highest revenue and the one with the highest quantity."""
    totals = product_totals_per_year(spark, tables_dir)
    return rt.best_per_metric(totals, ["stock_code"], by=["year"])


def approx_distinct_customers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct customers buying in each year."""
    return rt.approx_distinct_customers_per_year(_valid(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the table ``invoice_lines``: the same
# record shape as a full-line pattern, fields lifted by capture groups.
_FIELD_SQL = r'("(?:[^"]|"")*"|[^,"][^,]*|)'
_VALID_LINES_SQL = r"""
WITH decoded AS (
    SELECT src_file, regexp_extract(line, '^' || repeat('""" + _FIELD_SQL + r""",', 7)
                                          || '""" + _FIELD_SQL + r"""$',
        ['invoice', 'stock_code', 'description', 'quantity', 'invoice_date', 'price',
         'customer_id', 'country']) AS r
    FROM invoice_lines
    WHERE regexp_full_match(line, repeat('""" + _FIELD_SQL + r""",', 7) || '""" + _FIELD_SQL + r"""')
), fields AS (
    SELECT src_file,
        CASE WHEN starts_with(r.invoice, '"') THEN replace(substr(r.invoice, 2, length(r.invoice) - 2), '""', '"') ELSE r.invoice END AS invoice,
        CASE WHEN starts_with(r.stock_code, '"') THEN replace(substr(r.stock_code, 2, length(r.stock_code) - 2), '""', '"') ELSE r.stock_code END AS stock_code,
        CASE WHEN starts_with(r.description, '"') THEN replace(substr(r.description, 2, length(r.description) - 2), '""', '"') ELSE r.description END AS description,
        CASE WHEN starts_with(r.quantity, '"') THEN replace(substr(r.quantity, 2, length(r.quantity) - 2), '""', '"') ELSE r.quantity END AS quantity,
        CASE WHEN starts_with(r.invoice_date, '"') THEN replace(substr(r.invoice_date, 2, length(r.invoice_date) - 2), '""', '"') ELSE r.invoice_date END AS invoice_date,
        CASE WHEN starts_with(r.price, '"') THEN replace(substr(r.price, 2, length(r.price) - 2), '""', '"') ELSE r.price END AS price,
        CASE WHEN starts_with(r.customer_id, '"') THEN replace(substr(r.customer_id, 2, length(r.customer_id) - 2), '""', '"') ELSE r.customer_id END AS customer_id,
        CASE WHEN starts_with(r.country, '"') THEN replace(substr(r.country, 2, length(r.country) - 2), '""', '"') ELSE r.country END AS country
    FROM decoded
), valid AS (
    SELECT *, CAST(trim(quantity, ' ') AS DECIMAL(18,3)) AS qty,
              CAST(trim(price, ' ') AS DECIMAL(18,3)) AS prc,
              string_split(split_part(invoice_date, ' ', 1), '/')[-1] AS year,
              replace(description, ',', '') AS name
    FROM fields
    WHERE regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
)
"""

CUSTOMER_YEAR_REVENUE_SQL = _VALID_LINES_SQL + r"""
SELECT year, customer_id, CAST(sum(qty * prc) AS DECIMAL(38,6)) AS amount
FROM valid GROUP BY year, customer_id
"""

TOP_CUSTOMERS_PER_YEAR_SQL = _VALID_LINES_SQL + r"""
SELECT year, rank, customer_id, amount,
       'Customer Id = ' || customer_id || ' and Amount = '
       || CAST(round(amount, 2) AS VARCHAR) AS report
FROM (SELECT year, customer_id, CAST(sum(qty * prc) AS DECIMAL(38,6)) AS amount,
             CAST(row_number() OVER (PARTITION BY year ORDER BY sum(qty * prc) DESC,
                                     customer_id) AS INTEGER) AS rank
      FROM valid GROUP BY year, customer_id)
WHERE rank <= 10
"""

PRODUCT_TOTALS_SQL = _VALID_LINES_SQL + r"""
SELECT stock_code, name, CAST(sum(qty) AS DECIMAL(38,3)) AS quantity,
       CAST(sum(qty * prc) AS DECIMAL(38,6)) AS revenue
FROM valid GROUP BY stock_code, name
"""

BEST_PRODUCTS_SQL = _VALID_LINES_SQL + r"""
, totals AS (
    SELECT stock_code, name, sum(qty) AS quantity, sum(qty * prc) AS revenue
    FROM valid GROUP BY stock_code, name
)
SELECT * FROM (
    SELECT 'revenue' AS metric, stock_code, name, CAST(revenue AS DECIMAL(38,6)) AS value
    FROM totals ORDER BY revenue DESC, stock_code, name LIMIT 1)
UNION ALL
SELECT * FROM (
    SELECT 'amount' AS metric, stock_code, name, CAST(quantity AS DECIMAL(38,6)) AS value
    FROM totals ORDER BY quantity DESC, stock_code, name LIMIT 1)
"""


def customer_year_revenue_upsert(spark: SparkSession, tables_dir: str,
                                 table_path: str | None = None) -> DataFrame:
    """Customer-year spend kept by merging the retail files one landing date
    at a time into a keyed table; returns the table after the last merge."""
    table = upsert_customer_year_revenue(spark, _lines(spark, tables_dir),
                                         table_path or work_area(spark, "customer-year-table"))
    return table.read().select("year", "customer_id", "amount")


def best_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the stock code with the highest revenue and the one with the
    highest quantity (ties to the smallest code)."""
    totals = rt.product_totals_per_country(_valid(spark, tables_dir))
    return rt.best_per_metric(totals, ["stock_code"], by=["country"])


def customer_returns_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and year, the number, quantity and value of return lines."""
    return rt.customer_returns_per_year(_valid(spark, tables_dir))


BEST_PRODUCTS_PER_COUNTRY_SQL = _VALID_LINES_SQL + r"""
, totals AS (
    SELECT country, stock_code, sum(qty) AS quantity, sum(qty * prc) AS revenue
    FROM valid GROUP BY country, stock_code
)
SELECT country, metric, stock_code, value FROM (
    SELECT country, 'revenue' AS metric, stock_code, CAST(revenue AS DECIMAL(38,6)) AS value,
           row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code) AS r
    FROM totals
    UNION ALL
    SELECT country, 'amount' AS metric, stock_code, CAST(quantity AS DECIMAL(38,6)) AS value,
           row_number() OVER (PARTITION BY country ORDER BY quantity DESC, stock_code) AS r
    FROM totals)
WHERE r = 1
"""

CUSTOMER_RETURNS_PER_YEAR_SQL = _VALID_LINES_SQL + r"""
SELECT year, customer_id, count(*) AS return_lines,
       CAST(sum(qty) AS DECIMAL(38,3)) AS returned_quantity,
       CAST(sum(qty * prc) AS DECIMAL(38,6)) AS returned_value
FROM valid WHERE qty < 0 GROUP BY year, customer_id
"""
