"""Retail decoding, validation, totals and rankings on hand-worked rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from millrace.operators import retail as rt
from millrace.plans import retail as plans
from millrace.sources.invoices import decode_invoice_lines
from tests.conftest import lines_frame

# Made-up retail lines for the test, with a header, a malformed quantity and junk.
LINES = [
    "Invoice,Code,Desc,Qty,Date,Price,Cust,Country",
    '1,P1,"MUG, ""BLUE""",10,01/05/2020 10:00:00,2.50,C1,UK',
    "2,P2,LAMP,1,02/05/2020 10:00:00,40.00,C2,UK",
    '3,P1,"MUG, ""BLUE""",-2,03/05/2020 10:00:00,2.50,C1,UK',
    "4,P1,MUG,9,04/05/2021 10:00:00,2.50,,UK",
    "5,P3,PEN,12,05/05/2021 10:00:00,0.50,C1,UK",
    "6,P4,RUG,-1,06/05/2021 10:00:00,8.00,C3,UK",
    "7,P2,LAMP,many,07/05/2021 10:00:00,40.00,C2,UK",
    "broken",
    "",
    ",,,,,,,",
    '8,P5,"unclosed,1,01/01/2020 10:00:00,1,C9,UK',
    "9,P6,X, 3 ,2019-05-18 10:00:00,2.0005,C1,UK",
    "10,P7,X,1O,01/01/2020 10:00:00,1,C1,UK",
    '11,P8,X,"2,5",01/01/2020 10:00:00,1,C1,UK',
]


def _checked(spark):
    return rt.checked_lines(lines_frame(spark, LINES))


def test_decoding_and_quarantine_account_for_every_line(spark):
    checked = _checked(spark)
    valid = rt.valid_lines(checked).collect()
    rejected = rt.rejected_lines(checked).collect()
    assert len(valid) == 7 and len(valid) + len(rejected) == len(LINES)
    names = {r.invoice: r.description for r in valid}
    assert names["1"] == 'MUG, "BLUE"'
    assert {r.line for r in rejected} >= {"broken", "", LINES[0], LINES[7]}


def test_decode_keeps_empty_fields_as_empty_strings(spark):
    rows = decode_invoice_lines(lines_frame(spark, [",,,,,,,", LINES[4]])).collect()
    assert rows[0].invoice == "" and rows[0].country == ""
    assert rows[1].customer_id == ""


def test_numbers_are_trimmed_and_rounded_half_away_from_zero(spark):
    row = [r for r in rt.valid_lines(_checked(spark)).collect() if r.invoice == "9"][0]
    assert row.quantity == Decimal("3.000") and row.price == Decimal("2.001")


def test_customer_year_totals_and_ranking(spark):
    valid = rt.valid_lines(_checked(spark))
    top = rt.top_customers_per_year(rt.customer_year_revenue(valid), 10)
    got = {(r.year, r.rank): (r.customer_id, r.amount, r.report) for r in top.collect()}
    assert got[("2020", 1)][:2] == ("C2", Decimal("40"))
    assert got[("2020", 2)][:2] == ("C1", Decimal("20"))
    assert got[("2021", 1)] == ("", Decimal("22.5"), "Customer Id =  and Amount = 22.50")
    assert got[("2021", 3)] == ("C3", Decimal("-8"), "Customer Id = C3 and Amount = -8.00")
    assert got[("2019-05-18", 1)][1] == Decimal("6.003")


def test_best_products_by_code_and_name(spark):
    valid = rt.valid_lines(_checked(spark))
    best = rt.best_per_metric(rt.product_totals(valid), ["stock_code", "name"])
    got = {r.metric: (r.stock_code, r.name, r.value) for r in best.collect()}
    assert got["revenue"] == ("P2", "LAMP", Decimal("40"))
    assert got["amount"] == ("P3", "PEN", Decimal("12"))


def test_best_products_by_code_merges_names(spark):
    valid = rt.valid_lines(_checked(spark))
    best = rt.best_per_metric(rt.product_totals_by_code(valid), ["stock_code"])
    got = {r.metric: (r.stock_code, r.value) for r in best.collect()}
    assert got == {"revenue": ("P1", Decimal("42.5")), "amount": ("P1", Decimal("17"))}


def test_name_variants(spark):
    valid = rt.valid_lines(_checked(spark))
    rows = {(r.stock_code, r.name): (r.lines, r.variants)
            for r in rt.product_name_variants(valid).collect()}
    assert rows[("P1", 'MUG "BLUE"')] == (2, 2) and rows[("P1", "MUG")] == (1, 2)


def test_totals_do_not_depend_on_file_split(spark):
    one = lines_frame(spark, LINES, "a.csv")
    two = lines_frame(spark, LINES[:7], "b.csv").unionByName(lines_frame(spark, LINES[7:], "c.csv"))
    a = sorted(rt.customer_year_revenue(rt.valid_lines(rt.checked_lines(one))).collect())
    b = sorted(rt.customer_year_revenue(rt.valid_lines(rt.checked_lines(
        two.repartition(5)))).collect())
    assert a == b


def test_validation_job_writes_both_tables(spark, sf001, scratch):
    valid = plans.valid_invoice_lines(spark, sf001, out_dir=scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    n_lines = spark.read.parquet(f"{sf001}/invoice_lines.parquet").count()
    assert quarantine.columns == ["src_file", "line"] and quarantine.count() > 0
    assert valid.count() + quarantine.count() == n_lines
    assert dict(valid.dtypes)["quantity"] == "decimal(18,3)"


def test_validation_of_no_lines_gives_two_empty_tables(spark, scratch):
    valid, rejected = plans.run_validation(spark, lines_frame(spark, []), scratch)
    assert valid.count() == 0 and rejected.count() == 0
    assert "quantity" in valid.columns and rejected.columns == ["src_file", "line"]


def test_line_revenue_and_overall_customers(spark):
    valid = rt.valid_lines(_checked(spark))
    lines = sorted((r.year, r.customer_id, r.stock_code, float(r.revenue))
                   for r in rt.line_revenue(valid).collect())
    assert lines == [("2019-05-18", "C1", "P6", 6.003), ("2020", "C1", "P1", -5.0),
                     ("2020", "C1", "P1", 25.0), ("2020", "C2", "P2", 40.0), ("2021", "", "P1", 22.5),
                     ("2021", "C1", "P3", 6.0), ("2021", "C3", "P4", -8.0)]
    top = rt.top_customers_overall(rt.customer_revenue(valid), 3).orderBy("rank").collect()
    assert [(r.rank, r.customer_id, r.amount) for r in top] == [
        (1, "C2", Decimal("40")), (2, "C1", Decimal("32.003")), (3, "", Decimal("22.5"))]


def test_products_per_year(spark):
    totals = rt.product_totals_per_year(rt.valid_lines(_checked(spark)))
    assert {(r.year, r.stock_code): (float(r.quantity), float(r.revenue)) for r in totals.collect()} == {
        ("2019-05-18", "P6"): (3, 6.003), ("2020", "P1"): (8, 20), ("2020", "P2"): (1, 40),
        ("2021", "P1"): (9, 22.5), ("2021", "P3"): (12, 6), ("2021", "P4"): (-1, -8)}
    best = rt.best_per_metric(totals, ["stock_code"], by=["year"]).where("year like '202_'")
    assert {(r.year, r.metric): r.stock_code for r in best.collect()} == {
        ("2020", "amount"): "P1", ("2020", "revenue"): "P2",
        ("2021", "amount"): "P3", ("2021", "revenue"): "P1"}


def test_best_product_by_code_carries_its_smallest_name(spark, scratch):
    best = plans.run_best_products(spark, lines_frame(spark, LINES), scratch, by_code=True)
    assert {r.metric: (r.stock_code, r.name, float(r.value)) for r in best.collect()} == {
        "amount": ("P1", "MUG", 17.0), "revenue": ("P1", "MUG", 42.5)}


def test_approx_distinct_customers_within_bound(spark, odd):
    exact = {r.year: r.n for r in rt.customer_year_revenue(plans._valid(spark, odd))
             .groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    est = {r.year: r.estimate for r in plans.approx_distinct_customers_per_year(spark, odd).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
