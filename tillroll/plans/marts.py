"""Publishing the sales marts as views over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import money_sum, weekday_number
from tillroll.operators.marts import chart_series
from tillroll.sources.warehouse import FactTable

# View definitions by SQL text: a view stored as text is re-resolved on each
# query, so it sees rows inserted into the fact table after it was created.
DAILY_SUMMARY_VIEW = """
SELECT CAST(InvoiceDate AS DATE)            AS invoice_date,
       Country,
       CAST(SUM(CAST(sales_amount AS DECIMAL(28,10))) AS DOUBLE) AS total_sales_amount,
       CAST(SUM(Quantity) AS BIGINT)        AS total_quantity,
       COUNT(DISTINCT InvoiceNo)            AS transaction_count,
       COUNT(DISTINCT CustomerID)           AS unique_customers
FROM {facts}
WHERE sales_amount > 0
GROUP BY CAST(InvoiceDate AS DATE), Country
ORDER BY invoice_date, total_sales_amount DESC
"""

WEEKDAY_PATTERN_VIEW = """
SELECT date_format(InvoiceDate, 'EEEE')     AS day_of_week,
       CAST(dayofweek(InvoiceDate) AS BIGINT) AS day_num,
       CAST(SUM(CAST(sales_amount AS DECIMAL(28,10))) AS DOUBLE) AS total_sales_amount,
       COUNT(DISTINCT InvoiceNo)            AS transaction_count
FROM {facts}
WHERE sales_amount > 0
GROUP BY date_format(InvoiceDate, 'EEEE'), CAST(dayofweek(InvoiceDate) AS BIGINT)
ORDER BY day_num
"""


def register_mart_views(facts: FactTable, daily_view: str = "v_daily_summary", weekday_view: str = "v_weekday_pattern") -> None:
    """Creates or replaces the two mart views over the fact table."""
    register_mart_views_over(facts.spark, facts.name, daily_view, weekday_view)


def register_mart_views_over(spark, source: str, daily_view: str = "v_daily_summary", weekday_view: str = "v_weekday_pattern") -> None:
    """Creates or replaces the two mart views over a table name or a ``parquet.`path``` source."""
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {daily_view} AS {DAILY_SUMMARY_VIEW.format(facts=source)}")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {weekday_view} AS {WEEKDAY_PATTERN_VIEW.format(facts=source)}")


def store_mart_views(facts: FactTable) -> None:
    """Stores both marts as lasting views over the fact table, for every session of the catalog."""
    for name, text in (("v_daily_summary", DAILY_SUMMARY_VIEW), ("v_weekday_pattern", WEEKDAY_PATTERN_VIEW)):
        facts.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text.format(facts=facts.name)}")


def compare_mart_views(spark: SparkSession) -> DataFrame:
    """Per weekday, the sales that the stored weekday view gives beside those of the daily view."""
    daily = (
        spark.table("v_daily_summary")
        .groupBy(weekday_number("invoice_date").alias("day_num"))
        .agg(F.count_distinct("invoice_date").alias("n_dates"), money_sum("total_sales_amount").cast("double").alias("daily_sales"))
    )
    weekdays = spark.table("v_weekday_pattern").withColumnRenamed("total_sales_amount", "weekday_sales")
    columns = ("day_num", "day_of_week", "weekday_sales", "transaction_count", "n_dates", "daily_sales")
    return weekdays.join(daily, "day_num", "left").select(*columns).orderBy("day_num")


def publish_marts(facts: FactTable, top_n: int = 10) -> DataFrame:
    """Registers the mart views and returns the three chart series (daily, weekday, country)."""
    facts.create_if_absent()
    register_mart_views(facts)
    return chart_series(facts.read(), top_n=top_n)
