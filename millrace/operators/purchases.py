"""What customers buy, return and buy again, over validated retail lines.

Purchases are lines with a quantity above zero, returns those below. Customer, invoice
and stock codes compare as exact text.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.money import REVENUE
from millrace.operators.retail import line_revenue

_DAY = r"(?:([0-9]{2})/([0-9]{2})/([0-9]{4})|([0-9]{4})-([0-9]{2})-([0-9]{2}))"


def _iso_day(text: Column) -> Column:
    """A day written ``MM/dd/yyyy`` as ``yyyy-MM-dd``; other text as it is."""
    return F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2")


def sale_time(invoice_date: Column) -> Column:
    """The time of a line, written ``MM/dd/yyyy HH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss``;
    null for anything else."""
    return F.when(invoice_date.rlike(rf"^{_DAY} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"),
                  _iso_day(invoice_date).try_cast("timestamp_ntz"))


def sale_day(invoice_date: Column) -> Column:
    """The calendar day before the first space, in either form; null if there is none."""
    day = F.substring_index(invoice_date, " ", 1)
    return F.when(day.rlike(rf"^{_DAY}\z"), _iso_day(day).try_cast("date"))


def returns_with_purchases(valid: DataFrame) -> DataFrame:
    """Every return line with the customer's latest purchase of the product before it.

    ``invoice, stock_code, customer_id, quantity, returned_at, purchase_invoice,
    purchased_at``. A purchase at the same time counts, ties go to the smallest
    invoice, and returns without customer, time or purchase stay with nulls.

    Purchases and returns are sorted together within a month; what was bought in
    earlier months comes from one row per month. So returns are never multiplied, and
    a customer who buys all the time is spread over as many tasks as months.
    """
    lines = valid.select("invoice", "stock_code", "customer_id", "quantity",
                         sale_time(F.col("invoice_date")).alias("at"))
    known = (F.coalesce("customer_id", F.lit("")) != "") & F.col("at").isNotNull()
    months = ["customer_id", "stock_code", "month"]
    month = F.trunc(F.col("at").cast("date"), "month").alias("month")
    bought = (lines.where((F.col("quantity") > 0) & known)
              .groupBy("customer_id", "stock_code", "at").agg(F.min("invoice").alias("invoice"))
              .select("customer_id", "stock_code", month, "at", F.lit(0).alias("returned"),
                      F.struct("at", "invoice").alias("purchase"), F.lit(None).cast("decimal(18,3)").alias("quantity"),
                      F.lit(None).cast("string").alias("invoice")))
    returned = lines.where(F.col("quantity") < 0)
    rows = bought.unionByName(returned.where(known).select(
        "customer_id", "stock_code", month, "at", F.lit(1).alias("returned"),
        F.lit(None).cast(bought.schema["purchase"].dataType).alias("purchase"), "quantity", "invoice"))
    earlier = Window.partitionBy("customer_id", "stock_code").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (rows.groupBy(*months).agg(F.max_by("purchase", F.when(F.col("returned") == 0, F.col("at"))).alias("last"))
              .select(*months, F.last("last", ignorenulls=True).over(earlier).alias("before")))
    within = Window.partitionBy(*months).orderBy("at", "returned").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = (rows.withColumn("purchase", F.last("purchase", ignorenulls=True).over(within))
               .where("returned = 1").join(before, months)
               .withColumn("purchase", F.coalesce("purchase", "before")))
    columns = ["invoice", "stock_code", "customer_id", "quantity", F.col("at").alias("returned_at")]
    return matched.select(*columns, F.col("purchase.invoice").alias("purchase_invoice"),
                          F.col("purchase.at").alias("purchased_at")).union(
        returned.where(~known).select(*columns, F.lit(None).cast("string"), F.lit(None).cast("timestamp_ntz")))


def products_bought_together(valid: DataFrame, min_share: float | Fraction = Fraction(1, 100)) -> DataFrame:
    """Pairs of stock codes that at least ``min_share`` of all invoices hold together.

    ``code_a, code_b, baskets, confidence_a, confidence_b, lift`` with ``code_a`` the
    smaller code. Codes that are too rare on their own go first, so few pairs are formed;
    at most ``1 / min_share`` times the mean number of products per invoice are left.
    """
    share = Fraction(min_share).limit_denominator(1_000_000_000)
    if not 0 < share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    baskets = (valid.where((F.col("quantity") > 0) & (F.coalesce("invoice", F.lit("")) != ""))
               .select("invoice", "stock_code").distinct())
    total = baskets.agg(F.count_distinct("invoice").alias("total"))

    def often(count: str) -> Column:
        return (F.col(count).cast("decimal(38,0)") * share.denominator
                >= F.col("total").cast("decimal(38,0)") * share.numerator)

    codes = (baskets.groupBy("stock_code").agg(F.count("*").alias("holding"))
             .crossJoin(total).where(often("holding")))       # one row with the total
    sets = (baskets.join(codes.select("stock_code"), "stock_code").groupBy("invoice")
            .agg(F.sort_array(F.collect_list("stock_code")).alias("codes")))
    pairs = (sets.select("codes", F.posexplode("codes").alias("place", "code_a"))
             .select("code_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("code_b"))
             .groupBy("code_a", "code_b").agg(F.count("*").alias("baskets")))
    one = codes.select(F.col("stock_code").alias("code_a"), F.col("holding").alias("with_a"), "total")
    two = codes.select(F.col("stock_code").alias("code_b"), F.col("holding").alias("with_b"))
    return (pairs.join(one, "code_a").join(two, "code_b").where(often("baskets"))
            .select("code_a", "code_b", "baskets", (F.col("baskets") / F.col("with_a")).alias("confidence_a"),
                    (F.col("baskets") / F.col("with_b")).alias("confidence_b"),
                    (F.col("baskets").cast("double") * F.col("total")
                     / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift")))


def customer_retention(valid: DataFrame) -> DataFrame:
    """How many customers who first bought in one month buy again months later.

    ``cohort`` (yyyy-MM), ``months_later``, ``customers``, ``cohort_size``, ``retention``.
    A customer counts once per month, whatever the number of lines or files.
    """
    months = (valid.where((F.col("quantity") > 0) & (F.coalesce("customer_id", F.lit("")) != ""))
              .select("customer_id", F.trunc(sale_day(F.col("invoice_date")), "month").alias("month"))
              .where("month is not null").distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = ((F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")).cast("int")
    counts = (months.withColumn("first", first)
              .groupBy(F.date_format("first", "yyyy-MM").alias("cohort"), later.alias("months_later"))
              .agg(F.count("*").alias("customers")))
    # Everyone buys in the first month, so that month's count is the cohort's size.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", F.col("customers") / F.col("cohort_size"))


def resent_files(lines: DataFrame, valid: DataFrame) -> DataFrame:
    """Files whose set of lines an earlier file already has, and what they count twice.

    ``src_file, original_file, lines, revenue``. ``lines`` holds all raw lines
    (``src_file, loaded_at, line``), ``valid`` the valid ones. Order and repeats of lines
    do not matter. Sets are found by a sum over their lines' hashes and then compared
    line by line; only files that look alike are compared.
    """
    distinct = lines.groupBy("src_file", "line").agg(F.count("*").alias("times"), F.min("loaded_at").alias("loaded_at"))
    hashed = [F.sum(F.xxhash64(*seed, "line").cast("decimal(38,0)")) for seed in ([], [F.lit(1)])]
    files = distinct.groupBy("src_file").agg(
        F.struct(F.count("*").alias("size"), hashed[0].alias("one"), hashed[1].alias("two")).alias("content"),
        F.sum("times").alias("lines"), F.min("loaded_at").alias("loaded_at"))
    first = F.first("src_file").over(Window.partitionBy("content").orderBy("loaded_at", "src_file"))
    alike = (files.withColumn("original_file", first).where("src_file != original_file")
             .select("src_file", "original_file", "lines", F.col("content.size").alias("size")))
    common = (distinct.select("src_file", "line").join(alike, "src_file")
              .join(distinct.select(F.col("src_file").alias("original_file"), "line"), ["original_file", "line"])
              .groupBy("src_file").agg(F.count("*").alias("common")))
    revenue = (line_revenue(valid, ["src_file"]).join(alike.select("src_file"), "src_file", "left_semi")
               .groupBy("src_file").agg(F.sum("revenue").alias("revenue")))
    return (alike.join(common, "src_file").where("common = size").join(revenue, "src_file", "left")
            .select("src_file", "original_file", "lines",
                    F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue")))
