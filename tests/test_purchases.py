"""Returns, baskets, retention and resent files: worked answers, and a plain Python
version of each over the deliberately awkward tables."""

import datetime
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from millrace.operators import purchases
from millrace.operators import retail as rt
from millrace.plans import purchases as plans
from tests.conftest import lines_frame


def valid(spark, lines, src_file="f1.txt"):
    return rt.valid_lines(rt.checked_lines(lines_frame(spark, lines, src_file)))


def when(text):
    for form in ("%m/%d/%Y %H:%M:%S", "%Y-%m-%d %H:%M:%S"):
        try:
            return datetime.datetime.strptime(text or "", form)
        except ValueError:
            pass
    return None


@pytest.fixture(scope="module")
def odd_rows(spark, odd):
    lines = spark.read.parquet(f"{odd}/invoice_lines.parquet")
    return rt.valid_lines(rt.checked_lines(lines)).collect()


def test_returns_take_the_latest_earlier_purchase(spark):
    rows = valid(spark, [
        "1,A,x,2,01/05/2020 10:00:00,1.0,c1,UK",
        "3,A,x,1,02/05/2020 10:00:00,1.0,c1,UK", "2,A,x,1,2020-02-05 10:00:00,1.0,c1,UK",
        "C1,A,x,-1,02/05/2020 10:00:00,1.0,c1,UK",        # same time: smallest invoice
        "C2,A,x,-1,02/04/2020 10:00:00,1.0,c1,UK",        # only the January purchase
        "C2,A,x,-1,02/04/2020 10:00:00,1.0,c1,UK",        # repeats are kept
        "C3,A,x,-1,01/04/2020 10:00:00,1.0,c1,UK",        # nothing before
        "C4,A,x,-1,12/31/2020 10:00:00,1.0,,UK", "C5,A,x,-1,02/30/2020 10:00:00,1.0,c1,UK",
        "C6,B,x,-1,12/31/2020 10:00:00,1.0,c1,UK", "C7,A,x,-1,06/01/2020 00:00:00,1.0,c1,UK"])
    found = purchases.returns_with_purchases(rows).collect()
    assert Counter((row.invoice, row.purchase_invoice) for row in found) == {
        ("C1", "2"): 1, ("C2", "1"): 2, ("C3", None): 1, ("C4", None): 1, ("C5", None): 1,
        ("C6", None): 1, ("C7", "2"): 1}
    assert {row.purchased_at for row in found if row.invoice == "C7"} == {datetime.datetime(2020, 2, 5, 10)}


def test_returns_equal_a_plain_search(spark, odd, odd_rows):
    bought = defaultdict(list)
    for row in odd_rows:
        if row.quantity > 0 and row.customer_id and when(row.invoice_date):
            bought[row.customer_id, row.stock_code].append((when(row.invoice_date), row.invoice))
    wanted = Counter()
    for row in odd_rows:
        if row.quantity < 0:
            at = when(row.invoice_date)
            able = [x for x in bought[row.customer_id, row.stock_code] if at and x[0] <= at]
            last = max((x[0] for x in able), default=None)
            wanted[row.invoice, row.stock_code, row.customer_id, row.quantity, at,
                   min((x[1] for x in able if x[0] == last), default=None), last] += 1
    assert wanted
    assert Counter(map(tuple, plans.returns_matched_to_purchases(spark, odd).collect())) == wanted


def test_pairs_of_products(spark):
    rows = valid(spark, [
        "1,A,x,1,d,1,c,UK", "1,B,x,1,d,1,c,UK", "1,B,x,1,d,1,c,UK", "2,A,x,1,d,1,c,UK", "2,B,x,1,d,1,c,UK",
        "3,A,x,1,d,1,c,UK", "4,C,x,1,d,1,c,UK", "4,B,x,-1,d,1,c,UK", ",A,x,1,d,1,c,UK", "3,D,x,1,d,1,c,UK"])
    found = [tuple(row) for row in purchases.products_bought_together(rows, 0.5).collect()]
    assert found == [("A", "B", 2, 2 / 3, 1.0, 2 * 4 / (3 * 2))]
    assert purchases.products_bought_together(rows, 0.25).count() == 2
    with pytest.raises(ValueError):
        purchases.products_bought_together(rows, 0)


def test_pairs_equal_plain_counts(spark, odd, odd_rows):
    baskets = defaultdict(set)
    for row in odd_rows:
        if row.quantity > 0 and row.invoice:
            baskets[row.invoice].add(row.stock_code)
    held = Counter(code for codes in baskets.values() for code in codes)
    both = Counter(pair for codes in baskets.values() for pair in combinations(sorted(codes), 2))
    wanted = {(a, b, n, n / held[a], n / held[b]) for (a, b), n in both.items() if 100 * n >= len(baskets)}
    found = plans.products_bought_together(spark, odd).collect()
    assert {tuple(row)[:5] for row in found} == wanted and len(found) == len(wanted)
    assert all(row.lift == pytest.approx(row.baskets * len(baskets) / held[row.code_a] / held[row.code_b])
               for row in found)


def test_retention_equals_plain_counts(spark, odd, odd_rows):
    months = defaultdict(set)
    for row in odd_rows:
        at = when(f"{(row.invoice_date or '').split(' ')[0]} 00:00:00")
        if row.quantity > 0 and row.customer_id and at:
            months[row.customer_id].add(at.year * 12 + at.month - 1)
    counts = Counter((min(seen), month - min(seen)) for seen in months.values() for month in seen)
    wanted = {(f"{first // 12}-{first % 12 + 1:02}", later, n, counts[first, 0], n / counts[first, 0])
              for (first, later), n in counts.items()}
    found = plans.customer_retention_by_cohort(spark, odd).collect()
    assert {tuple(row) for row in found} == wanted and len(found) == len(wanted) > 1


def test_resent_files(spark):
    def landed(name, day, lines):
        return [(name, datetime.datetime(2020, 1, day), line) for line in lines]

    one, two = "1,A,x,2,d,1.5,c,UK", "broken"
    lines = spark.createDataFrame(
        landed("b", 1, [one, two]) + landed("a", 2, [two, one, one]) + landed("c", 2, [one, two])
        + landed("part", 3, [one]) + landed("z", 4, [two]) + landed("y", 4, [two]),
        "src_file string, loaded_at timestamp_ntz, line string")
    found = {tuple(row) for row in purchases.resent_files(lines, rt.valid_lines(rt.checked_lines(lines))).collect()}
    assert found == {("a", "b", 3, Decimal(6)), ("c", "b", 2, Decimal(3)), ("z", "y", 1, Decimal(0))}


def test_resent_files_equal_plain_sets(spark, odd):
    lines = spark.read.parquet(f"{odd}/invoice_lines.parquet").collect()
    files = defaultdict(set)
    landed = {row.src_file: row.loaded_at for row in lines}
    for row in lines:
        files[row.src_file].add(row.line)
    groups = defaultdict(list)
    for name in sorted(files, key=lambda name: (landed[name], name)):
        groups[frozenset(files[name])].append(name)
    wanted = {(name, names[0]) for names in groups.values() for name in names[1:]}
    assert {(row.src_file, row.original_file) for row in plans.resent_invoice_files(spark, odd).collect()} == wanted
