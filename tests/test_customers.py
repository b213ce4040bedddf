"""Customer scores and sales forecasts: worked answers, and a plain Python version of
each over the deliberately awkward tables."""

import datetime
from collections import defaultdict

import pytest

from millrace.operators import customers
from millrace.operators import retail as rt
from millrace.plans import purchases as plans
from tests.conftest import lines_frame


def valid(spark, lines):
    return rt.valid_lines(rt.checked_lines(lines_frame(spark, lines)))


def day_of(text):
    for form in ("%m/%d/%Y", "%Y-%m-%d"):
        try:
            return datetime.datetime.strptime((text or "").split(" ")[0], form).date()
        except ValueError:
            pass
    return None


@pytest.fixture(scope="module")
def odd_rows(spark, odd):
    lines = spark.read.parquet(f"{odd}/invoice_lines.parquet")
    return rt.valid_lines(rt.checked_lines(lines)).collect()


def test_scores_of_few_customers(spark):
    rows = valid(spark, [
        "1,A,x,2,01/05/2020 10:00:00,1.5,old,UK", "2,A,x,1,2020-01-15 10:00:00,9,new,UK",
        "3,A,x,1,01/15/2020 10:00:00,9,new,UK", "C4,A,x,-1,nonsense,8,new,UK",
        "5,A,x,1,nonsense,9,undated,UK", "6,A,x,1,01/15/2020 10:00:00,9,,UK"])
    found = {row.customer_id: tuple(row)[1:] for row in customers.customer_segments(rows).collect()}
    assert found == {"old": (10, 1, 3, 1, 1, 1), "new": (0, 2, 10, 3, 3, 3)}
    assert customers.customer_segments(rows.limit(0)).collect() == []


def test_scores_equal_plain_counts(spark, odd, odd_rows):
    days, invoices, amounts = defaultdict(list), defaultdict(set), defaultdict(int)
    for row in odd_rows:
        amounts[row.customer_id] += row.quantity * row.price
        if row.quantity > 0 and row.customer_id and day_of(row.invoice_date):
            days[row.customer_id].append(day_of(row.invoice_date))
            invoices[row.customer_id].add(row.invoice)
    latest = max(map(max, days.values()))
    measures = {who: ((latest - max(seen)).days, len(invoices[who]), amounts[who]) for who, seen in days.items()}

    def score(place, value, sign=1):
        return 1 + 5 * sum(sign * other[place] < sign * value for other in measures.values()) // len(measures)

    wanted = {(who, *m, score(0, m[0], -1), score(1, m[1]), score(2, m[2])) for who, m in measures.items()}
    found = plans.customer_segments(spark, odd).collect()
    assert {tuple(row) for row in found} == wanted and len(found) == len(wanted) > 100


def test_forecast_of_few_weeks(spark):
    rows = valid(spark, [
        "1,A,x,4,01/06/2020 10:00:00,1,c,UK", "1,A,x,4,01/12/2020 10:00:00,1,c,UK",      # one week: 8
        "2,A,x,2,2020-01-20 10:00:00,1,c,UK", "3,B,x,5,01/26/2020 10:00:00,1,c,UK",
        "4,C,x,5,01/27/2020 10:00:00,1,c,UK"])       # the last week is not over
    found = {row.stock_code: tuple(row)[1:] for row in customers.demand_forecast(rows).collect()}
    monday = datetime.date(2020, 1, 27)
    assert found["B"] == (monday, 1, 0.1, 5.0) and found.keys() == {"A", "B"}
    # 8, 0, 2: smoothing 0.7 and 0.8 err alike, (2 - 2.4)^2 and (2 - 1.6)^2, and the smaller one counts.
    assert found["A"] == (monday, 3, 0.7, pytest.approx(2.12))
    assert customers.demand_forecast(rows.limit(0)).collect() == []


def test_forecasts_equal_a_plain_loop(spark, odd, odd_rows):
    sales = [(row.stock_code, day_of(row.invoice_date), float(row.quantity)) for row in odd_rows
             if row.quantity > 0 and day_of(row.invoice_date)]
    after = max(day for _, day, _ in sales) + datetime.timedelta(1)
    after -= datetime.timedelta(after.weekday())
    weeks = defaultdict(lambda: defaultdict(float))
    for code, day, quantity in sales:
        if day < after:
            weeks[code][(after - day).days - 1] += quantity
    wanted = {}
    for code, by_day in weeks.items():
        length = max(by_day) // 7 + 1
        series = [0.0] * length
        for back, quantity in by_day.items():
            series[length - 1 - back // 7] += quantity
        tried = []
        for step in range(1, 10):
            level, error = series[0], 0.0
            for sold in series[1:]:
                error += (sold - level) ** 2
                level += step / 10 * (sold - level)
            tried.append((error, step / 10, level))
        least = min(tried)[0]
        wanted[code] = (length, *next(one[1:] for one in tried if one[0] <= least + 1e-9 * (1 + least)))
    found = plans.demand_forecast(spark, odd).collect()
    assert {row.stock_code for row in found} == set(wanted) and len(found) == len(wanted) > 100
    assert {row.week for row in found} == {after}
    for row in found:
        assert (row.weeks, row.smoothing) == wanted[row.stock_code][:2]
        assert row.forecast == pytest.approx(wanted[row.stock_code][2], rel=1e-9, abs=1e-9)
