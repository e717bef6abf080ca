"""Sales marts and the reports built on them.

Both marts read the fact table and keep only rows with a positive sales
amount; money is summed as an exact DECIMAL, so totals and their rounding do
not depend on how rows are partitioned: zero and negative amounts are out, while a negative quantity times a
negative price stays. Sums count repeated rows each time; distinct counts
count them once. Spark plans the two distinct counts of the daily mart as an
``Expand`` with map-side partial aggregation on (date, country, value), so a
hot country's rows are deduplicated before any exchange instead of meeting in
one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money, money_sum, round_half_away, weekday_name, weekday_number

# Size (log2 of K) of the HLL sketches behind approximate distinct counts. Small groups are
# counted near exactly (list and set modes); large ones with about 0.8% relative error.
APPROX_SKETCH_LG_K = 14

DAILY_SUMMARY_COLUMNS = (
    "invoice_date",
    "Country",
    "total_sales_amount",
    "total_quantity",
    "transaction_count",
    "unique_customers",
)


def positive_sales(facts: DataFrame) -> DataFrame:
    """Fact rows with ``sales_amount > 0``."""
    return facts.where(F.col("sales_amount") > 0)


def daily_summary(facts: DataFrame, ordered: bool = True, sketch_lg_k: int | None = None) -> DataFrame:
    """Per invoice date and country: sales, quantity, distinct invoices and known customers.

    ``sketch_lg_k`` switches both distinct counts to mergeable HLL sketches
    of that size, for dashboards over very large tables: each task ships one
    small sketch per group instead of its distinct keys, and sums stay exact.
    """
    def distinct(c: str):
        if sketch_lg_k is None:
            return F.count_distinct(F.col(c))
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), sketch_lg_k))

    out = (
        positive_sales(facts)
        .groupBy(F.to_date("InvoiceDate").alias("invoice_date"), F.col("Country"))
        .agg(
            money_sum("sales_amount").cast("double").alias("total_sales_amount"),
            F.sum("Quantity").cast("bigint").alias("total_quantity"),
            distinct("InvoiceNo").cast("bigint").alias("transaction_count"),
            distinct("CustomerID").cast("bigint").alias("unique_customers"),
        )
    )
    return out.orderBy("invoice_date", F.desc("total_sales_amount")) if ordered else out


def daily_summary_range(facts: DataFrame, start_date: date | str, end_date: date | str, ordered: bool = True) -> DataFrame:
    """The daily mart for dates in [start_date, end_date] only.

    The range is applied to the stored ``invoice_date`` partition column, so a
    day-partitioned table is pruned to the requested directories before any
    file is opened.
    """
    start = F.lit(start_date).cast("date")
    end = F.lit(end_date).cast("date")
    return daily_summary(facts.where(F.col("invoice_date").between(start, end)), ordered=ordered)


def weekday_pattern(facts: DataFrame) -> DataFrame:
    """Per weekday: sales and distinct invoices of that weekday's rows, Sunday first."""
    return (
        positive_sales(facts)
        .groupBy(weekday_name("InvoiceDate").alias("day_of_week"), weekday_number("InvoiceDate").alias("day_num"))
        .agg(
            money_sum("sales_amount").cast("double").alias("total_sales_amount"),
            F.count_distinct("InvoiceNo").cast("bigint").alias("transaction_count"),
        )
        .orderBy("day_num")
    )


def daily_totals(summary: DataFrame) -> DataFrame:
    """From the daily mart: countries with positive sales and total sales per date."""
    return (
        summary.groupBy("invoice_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("country_count"),
            round_half_away(money_sum("total_sales_amount"), 2).cast("double").alias("daily_total"),
        )
        .orderBy("invoice_date")
    )


def top_countries(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest total sales, with summed daily invoice counts.

    Ties on the rounded total are broken by country text. The top-k is a
    ``TakeOrderedAndProject``: each task keeps only its best ``n`` rows.
    """
    totals = summary.groupBy("Country").agg(
        round_half_away(money_sum("total_sales_amount"), 2).cast("double").alias("country_total"),
        F.sum("transaction_count").cast("bigint").alias("transactions"),
    )
    top = totals.orderBy(F.desc("country_total"), F.asc("Country")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("country_total"), F.asc("Country")))
    return top.select(rank.cast("int").alias("rank"), "Country", "country_total", "transactions")


def weekday_report(pattern: DataFrame) -> DataFrame:
    """From the weekday mart: sales rounded to cents, in weekday-number order."""
    return pattern.select(
        "day_of_week",
        "day_num",
        round_half_away(money("total_sales_amount"), 2).cast("double").alias("sales"),
        "transaction_count",
    ).orderBy("day_num")


def chart_series(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """The data behind three charts as (chart, position, label, value) rows.

    ``daily``: sales per date in date order; ``weekday``: sales per weekday,
    position 1 for Sunday; ``country``: the top countries by sales. All three come from
    one scan, and only their sums are put in order.
    """
    day, number, name = F.to_date("InvoiceDate"), weekday_number("InvoiceDate"), weekday_name("InvoiceDate")
    sales = positive_sales(facts).select(day.alias("day"), number.alias("number"), name.alias("name"), "Country", "sales_amount")
    columns = ("day", "number", "name", "Country")
    sums = sales.groupingSets([["day"], ["number", "name"], ["Country"]], *columns).agg(
        F.grouping("day").alias("no_day"), F.grouping("number").alias("no_weekday"), money_sum("sales_amount").alias("total")
    )
    chart = F.when(F.col("no_day") == 0, "daily").when(F.col("no_weekday") == 0, "weekday").otherwise("country")
    label = F.when(chart == "daily", F.date_format("day", "yyyy-MM-dd")).when(chart == "weekday", F.col("name")).otherwise(F.col("Country"))
    series = sums.select(chart.alias("chart"), "number", label.alias("label"), round_half_away("total", 2).cast("double").alias("value"))
    largest_first = F.when(F.col("chart") == "country", -F.col("value"))
    place = F.row_number().over(Window.partitionBy("chart").orderBy(largest_first, "number", "label"))
    placed = series.select("chart", place.cast("int").alias("place"), "number", "label", "value")
    shown = placed.where((F.col("chart") != "country") | (F.col("place") <= top_n))
    position = F.when(F.col("chart") == "weekday", F.col("number").cast("int")).otherwise(F.col("place")).alias("position")
    return shown.select("chart", position, "label", "value")
