"""How good each customer is, and how much of each product to expect per week.

Both start from validated retail lines; purchases are lines with a quantity above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.money import REVENUE
from millrace.operators.purchases import sale_day

SMOOTHINGS = [step / 10 for step in range(1, 10)]
#: Values are sorted in this many ranges at once, so that no task sorts them all.
RANGES = 200


def fifth_bounds(values: DataFrame) -> DataFrame:
    """``measure, bounds``: where each measure's fifths begin, from ``measure, value``.

    Of N values, as many bounds lie below a value as there are whole fifths of N
    among the number of smaller values; equal values are never parted.
    """
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("n"))
    splits = values.groupBy("measure").agg(
        F.count("*").alias("total"),
        F.percentile_approx("value", [step / RANGES for step in range(1, RANGES)]).alias("splits"))
    ranged = (counts.join(F.broadcast(splits), "measure")       # a row for each measure
              .withColumn("range", F.size(F.filter("splits", lambda split: split < F.col("value"))))
              .drop("splits"))
    lower = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("measure", "range").agg(F.sum("n").alias("n"))
              .select("measure", "range", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("before")))
    within = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    upto = ranged.withColumn("upto", F.sum("n").over(within)).join(F.broadcast(before), ["measure", "range"])
    most = (F.col("before") + F.col("upto")) * 5
    begun = F.filter(F.array(*map(F.lit, range(1, 5))), lambda fifth:
                     (fifth * F.col("total") > most - F.col("n") * 5) & (fifth * F.col("total") <= most))
    return (upto.select("measure", "value", F.explode(begun))
            .groupBy("measure").agg(F.collect_list("value").alias("bounds")))      # four at most


def customer_segments(valid: DataFrame) -> DataFrame:
    """Every customer with a dated purchase, scored from 1 (worst fifth) to 5.

    ``customer_id, recency_days, invoices, amount`` and a score for each of the three.
    Days count back from the latest purchase of all. The amount holds all of the
    customer's lines, returns too. Equal customers get equal scores.
    """
    day = F.when(F.col("quantity") > 0, sale_day(F.col("invoice_date")))
    customers = (valid.where(F.coalesce("customer_id", F.lit("")) != "")
                 .select("customer_id", "invoice", day.alias("day"),
                         (F.col("quantity") * F.col("price")).cast(REVENUE).alias("revenue"))
                 .groupBy("customer_id")
                 .agg(F.max("day").alias("day"),
                      F.count_distinct(F.when(F.col("day").isNotNull(), F.coalesce("invoice", F.lit(""))))
                      .alias("invoices"),
                      F.sum("revenue").cast(REVENUE).alias("amount"))
                 .where("day is not null").checkpoint())      # read once for the bounds, once for the scores
    latest = customers.agg(F.max("day").alias("latest"))
    measured = customers.crossJoin(F.broadcast(latest)).select(
        "customer_id", F.date_diff("latest", "day").alias("recency_days"), "invoices", "amount")
    worth = {"recency": -F.col("recency_days"), "frequency": F.col("invoices"), "amount": F.col("amount")}
    bounds = fifth_bounds(measured.select(F.explode(F.create_map(*(
        part for name, value in worth.items() for part in (F.lit(name), value.cast(REVENUE)))))
        .alias("measure", "value")))
    by_name = bounds.agg(F.map_from_entries(F.collect_list(F.struct("measure", "bounds"))).alias("by_name"))

    def score(name: str) -> Column:
        below = F.filter(F.col("by_name")[name], lambda bound: bound < worth[name].cast(REVENUE))
        return (F.size(below) + 1).alias(f"{name}_score")

    return measured.crossJoin(F.broadcast(by_name)).select(
        "customer_id", "recency_days", "invoices", "amount", *map(score, worth))


def demand_forecast(valid: DataFrame) -> DataFrame:
    """The quantity of each product to expect in the week after the last whole one.

    ``stock_code, week, weeks, smoothing, forecast``. Weeks run from Monday to Sunday
    and from a product's first sale on, those without sales as zero. The forecast is
    the exponentially smoothed level, with whichever of ``SMOOTHINGS`` would have
    foretold the past weeks best.
    """
    sales = (valid.where("quantity > 0")
             .select("stock_code", "quantity", sale_day(F.col("invoice_date")).alias("day"))
             .where("day is not null"))
    monday = F.to_date(F.trunc(F.date_add(F.max("day"), 1), "week"))
    weekly = (sales.groupBy("stock_code", F.trunc("day", "week").alias("from"))
              .agg(F.sum("quantity").cast("double").alias("sold"))
              .crossJoin(F.broadcast(sales.agg(monday.alias("week")))).where(F.col("from") < F.col("week")))
    # A product has one entry per week with sales, so its list is as short as its history.
    listed = weekly.groupBy("stock_code", "week").agg(
        F.sort_array(F.collect_list(F.struct("from", "sold"))).alias("sales"))

    def with_gap(sale: Column, place: Column) -> Column:
        following = F.coalesce(F.get("sales", place + 1)["from"], F.col("week"))
        empty = (F.date_diff(following, sale["from"]) / 7).cast("int") - 1
        return F.concat(F.array(sale["sold"]), F.array_repeat(F.lit(0.0), empty))

    def smoothed(smoothing: Column) -> Column:
        start = F.struct(F.col("series")[0].alias("level"), F.lit(0.0).alias("error"))
        return F.aggregate(
            F.slice("series", 2, F.size("series")), start,
            lambda state, sold: F.struct(
                (state["level"] + smoothing * (sold - state["level"])).alias("level"),
                (state["error"] + (sold - state["level"]) * (sold - state["level"])).alias("error")),
            lambda state: F.struct(smoothing.alias("smoothing"), state["level"].alias("level"),
                                   state["error"].alias("error")))

    tried = (listed.select("stock_code", "week", F.flatten(F.transform("sales", with_gap)).alias("series"))
             .withColumn("tried", F.transform(F.array(*map(F.lit, SMOOTHINGS)), smoothed)))
    least = F.array_min(F.transform("tried", lambda one: one["error"]))
    best = F.filter("tried", lambda one: one["error"] <= F.col("least") + 1e-9 * (1 + F.col("least")))[0]
    return (tried.withColumn("least", least).withColumn("best", best)
            .select("stock_code", "week", F.size("series").cast("long").alias("weeks"),
                    F.col("best.smoothing").alias("smoothing"), F.col("best.level").alias("forecast")))
