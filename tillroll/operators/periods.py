"""Customers, invoices and order values of periods: trailing days, and any range of stored days.

Distinct counts of single days can't be added up. Two ways around that are used here.
For trailing windows, each customer or invoice is followed from one active day to the
next, and only the days on which it starts or stops to count are summed. For other
periods, customers and invoices are numbered and each day keeps them as bitmaps, which
can be merged and counted exactly without reading any line again. Order values are kept as
mergeable quantile sketches in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_sum
from tillroll.operators.marts import positive_sales
from tillroll.operators.running import with_running_totals

TRAILING_DAYS = (7, 28)
# Values a quantile sketch keeps; ranks are then off by about 0.1%.
ORDER_SKETCH_SIZE = 2048


def _active_keys(facts: DataFrame) -> DataFrame:
    """(date, Country, kind, key) of every known customer and invoice with positive sales."""
    keys = F.array(
        F.struct(F.lit("customers").alias("kind"), F.col("CustomerID").alias("key")),
        F.struct(F.lit("invoices").alias("kind"), F.col("InvoiceNo").alias("key")),
    )
    rows = positive_sales(facts).select(F.col("invoice_date").alias("date"), "Country", F.inline(keys))
    return rows.where(F.col("key").isNotNull()).distinct()


def trailing_customers(facts: DataFrame, days: tuple[int, int] = TRAILING_DAYS) -> DataFrame:
    """Distinct customers and invoices of the last 7 and 28 days, for each day and country and overall.

    Overall rows have a null Country. A day and country without sales in the longest window
    has no row; days without trade between others have.
    """
    active = _active_keys(facts)
    scopes = F.array(F.struct(F.lit(False).alias("overall"), "Country"), F.struct(F.lit(True).alias("overall"), F.lit(None).cast("string").alias("Country")))
    scoped = active.select("date", "kind", "key", F.inline(scopes)).distinct()
    following = F.lead("date").over(Window.partitionBy("overall", "Country", "kind", "key").orderBy("date"))
    spans = scoped.withColumn("following", following)
    # A key counts from an active day until its next one, or until the window has passed.
    steps = [
        F.struct(F.lit(f"{{}}_{n}d").alias("name"), day.alias("date"), F.lit(step).alias("step"))
        for n in days
        for day, step in ((F.col("date"), 1), (F.least("following", F.date_add("date", n)), -1))
    ]
    changes = spans.select("overall", "Country", "kind", F.inline(F.array(*steps)))
    named = F.replace(F.col("name"), F.lit("{}"), F.col("kind"))
    columns = [f"{kind}_{n}d" for kind in ("customers", "invoices") for n in days]
    sums = [F.sum(F.when(named == name, F.col("step"))).alias(name) for name in columns]
    daily = changes.groupBy("overall", "Country", "date").agg(*sums)
    # One row for each country and day of the calendar from its first sale on.
    calendar = daily.groupBy("overall", "Country").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = calendar.select("overall", "Country", F.explode(F.sequence("first", "last")).alias("date"))
    so_far = Window.partitionBy("overall", "Country").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    every = calendar.unionByName(daily, allowMissingColumns=True).groupBy("overall", "Country", "date").agg(*[F.sum(c).alias(c) for c in columns])
    running = every.select("date", "Country", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in columns])
    last = positive_sales(facts).agg(F.max("invoice_date")).first()[0]
    return running.where((F.col("date") <= F.lit(last).cast("date")) & (F.col(f"invoices_{max(days)}d") > 0))


def daily_bitmaps(facts: DataFrame) -> DataFrame:
    """(invoice_date, Country, kind, bucket, members): each day's customers and invoices as bitmaps of their numbers.

    Numbers run from 1 in the order of the keys' texts, so they hold for this table only.
    """
    active = _active_keys(facts)
    numbers = with_running_totals(active.select("kind", "key").distinct(), [F.col("kind"), F.col("key")], number=F.lit(1))
    numbered = active.join(numbers.select("kind", "key", "number"), ["kind", "key"])
    bucket = F.bitmap_bucket_number("number").alias("bucket")
    members = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members")
    return numbered.groupBy(F.col("date").alias("invoice_date"), "Country", "kind", bucket).agg(members)


def period_summary(mart: DataFrame, bitmaps: DataFrame, period: str = "month") -> DataFrame:
    """The sales mart of each month (or week, quarter, year) and country, from stored days only.

    ``mart`` is the daily sales mart, whose sums add up; ``bitmaps`` gives the distinct
    invoices and known customers of the whole period.
    """
    start = F.trunc("invoice_date", period).alias("start_date")
    sums = mart.groupBy(start, "Country").agg(
        money_sum("total_sales_amount").cast("double").alias("total_sales_amount"), F.sum("total_quantity").alias("total_quantity")
    )
    merged = bitmaps.groupBy(start, "Country", "kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("members")).alias("n"))

    def distinct(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))

    counts = merged.groupBy("start_date", "Country").agg(
        distinct("invoices").alias("transaction_count"), distinct("customers").alias("unique_customers")
    )
    same = sums["start_date"].eqNullSafe(counts["start_date"]) & sums["Country"].eqNullSafe(counts["Country"])
    return sums.join(counts, same).select(sums["start_date"], sums["Country"], *sums.columns[2:], *counts.columns[2:])


def daily_order_values(facts: DataFrame, sketch_size: int = ORDER_SKETCH_SIZE) -> DataFrame:
    """(order_date, n_orders, amounts): each day's orders and a quantile sketch of their values.

    An order is an invoice with positive sales, dated by its earliest line.
    """
    orders = positive_sales(facts).groupBy("InvoiceNo").agg(F.min("invoice_date").alias("order_date"), F.sum("sales_amount").alias("amount"))
    return orders.groupBy("order_date").agg(
        F.count("*").alias("n_orders"), F.kll_sketch_agg_double("amount", F.lit(sketch_size)).alias("amounts")
    )


def order_value_quartiles(days: DataFrame) -> DataFrame:
    """Orders and the quartiles of their values per week, per month and overall, from ``daily_order_values``.

    Sketches of days are merged, so no line is read again. Quartiles are values of real
    orders, whose rank is off by well below 1% of the orders.
    """
    starts = [
        F.struct(F.lit(name).alias("period"), start.alias("start_date"))
        for name, start in (("week", F.trunc("order_date", "week")), ("month", F.trunc("order_date", "month")), ("all", F.lit(None).cast("date")))
    ]
    periods = days.select("order_date", "n_orders", "amounts", F.inline(F.array(*starts)))
    merged = periods.groupBy("period", "start_date").agg(
        F.min("order_date").alias("first"), F.sum("n_orders").alias("n_orders"), F.kll_merge_agg_double("amounts").alias("merged")
    )
    quartiles = [F.kll_sketch_get_quantile_double("merged", F.lit(q / 100)).alias(f"q{q}") for q in (25, 50, 75)]
    return merged.select("period", F.coalesce("start_date", "first").alias("start_date"), "n_orders", *quartiles)
