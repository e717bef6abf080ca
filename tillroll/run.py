"""Named jobs over a folder of tables: one function per job, each taking (spark, data_dir).

``data_dir`` holds ``invoice_lines.parquet`` (landed lines), ``loaded_lines.parquet``
(the fact table), ``sheet_rows.parquet`` (the decoded workbook),
``landing_listing.parquet`` and ``load_requests.parquet``. Jobs that write files
(master lists, quarantine, landed days) write under a fresh folder below the
session's ``spark.checkpoint.dir``. Every function returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, marts, masters, periods, profiling, quality, shopping
from tillroll.plans import landing as landing_plans
from tillroll.session import new_work_folder, use_utc
from tillroll.sources import landing as landing_io
from tillroll.sources import tables

# The range a user asks of the daily mart in ``daily_summary_range``.
RANGE_START = "2010-11-15"
RANGE_END = "2010-12-05"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.invoice_lines(spark, data_dir)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.loaded_lines(spark, data_dir)


def _sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.sheet_rows(spark, data_dir)


# Cleaning -------------------------------------------------------------------

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines cleaned into typed fact rows."""
    return cleaning.clean_transactions(_lines(spark, data_dir))


def validate_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows the fact table would reject, with the rule each breaks."""
    return cleaning.validate_fact_rows(_lines(spark, data_dir))


def cancellation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines of cancelled invoices."""
    return cleaning.select_cancellations(_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines cleaning drops, with their first reason, written to a quarantine table and read back."""
    from tillroll.plans.loading import quarantine_rejected
    from tillroll.sources.warehouse import Warehouse

    warehouse = Warehouse(spark, new_work_folder(spark, "quarantine"))
    return quarantine_rejected(warehouse, _lines(spark, data_dir))


# Workbook period and masters -------------------------------------------------

def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows of the working period (midnight end)."""
    return masters.filter_period(_sheet(spark, data_dir))


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product master of the working period, also written as CSV."""
    master = masters.product_master(masters.filter_period(_sheet(spark, data_dir)))
    landing_io.write_master_csv(master, new_work_folder(spark, "landing"), landing_io.PRODUCTS_PATH)
    return master


def country_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country master of the working period, also written as CSV."""
    master = masters.country_master(masters.filter_period(_sheet(spark, data_dir)))
    landing_io.write_master_csv(master, new_work_folder(spark, "landing"), landing_io.COUNTRIES_PATH)
    return master


def split_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the workbook into landed day files and masters; returns the summary."""
    return landing_plans.split_and_land(_sheet(spark, data_dir), new_work_folder(spark, "landing"))


def workbook_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook to landed files to an empty fact table to the daily mart."""
    return landing_plans.workbook_to_marts(_sheet(spark, data_dir), new_work_folder(spark, "workbook-to-marts"))


# Profiles -------------------------------------------------------------------

def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows, data columns and the first and last invoice time of the landed lines."""
    return profiling.dataset_overview(_lines(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type each landed column's text would be read as; a single bad value makes it text."""
    return profiling.schema_profile(_lines(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of Quantity and UnitPrice."""
    return profiling.describe_numeric(_lines(spark, data_dir))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric with quartiles from a mergeable sketch, for very large columns."""
    return profiling.describe_numeric_approx(_lines(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing and distinct counts and the most frequent value of the five text columns."""
    return profiling.describe_categorical(_lines(spark, data_dir))


def top_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values holding at least 1% of a text column, with counts off by at most 0.1% of rows."""
    return profiling.top_values_approx(_lines(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per landed column and their share of rows, highest share first."""
    return profiling.missing_profile(_lines(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a negative quantity, a non-positive price, and cancellations."""
    return profiling.anomaly_counts(_lines(spark, data_dir))


def cancel_negative_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far negative quantities coincide with cancellations."""
    return profiling.cancel_negative_overlap(_lines(spark, data_dir))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines per calendar date of the invoice time."""
    return profiling.daily_counts(_lines(spark, data_dir))


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines per weekday, Monday first, null for a weekday without lines."""
    return profiling.weekday_counts(_lines(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines per calendar month of the invoice time."""
    return profiling.monthly_counts(_lines(spark, data_dir))


def fact_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality figures of the fact table itself, to monitor what loads put there."""
    return profiling.fact_quality_summary(_facts(spark, data_dir))


# Data-quality checks ----------------------------------------------------------

def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines that occur more than once, with their number of copies."""
    return quality.duplicate_lines(_lines(spark, data_dir))


def product_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes landed with more than one description text, with each variant's lines."""
    return quality.product_code_variants(_lines(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country texts that differ only in case or surrounding spaces."""
    return quality.country_name_variants(_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines landed in a later day's file than their own invoice date."""
    return quality.late_lines(_lines(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: raw = cancelled + invalid + loaded lines, and lines loaded into earlier dates."""
    return quality.load_reconciliation(_lines(spark, data_dir), tables.landing_listing(spark, data_dir))


def landing_vs_sheet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per working-period date: workbook lines against lines landed in that date's file."""
    period = masters.filter_period(_sheet(spark, data_dir))
    return quality.landing_vs_sheet_counts(period, _lines(spark, data_dir))


def fact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact-table date: rows, distinct rows and surplus copies, which show double loads."""
    return quality.fact_duplicate_rows(_facts(spark, data_dir))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed landing object classified, with daily files' dates; fails without both masters."""
    use_utc(spark)
    return landing_io.landing_manifest(tables.landing_listing(spark, data_dir))


# Marts and reports ------------------------------------------------------------

def _register_views(spark: SparkSession, data_dir: str) -> None:
    from tillroll.plans.marts import register_mart_views_over

    register_mart_views_over(spark, f"parquet.`{data_dir.rstrip('/')}/loaded_lines.parquet`")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily country sales mart over the fact table; also registered as view v_daily_summary."""
    facts = _facts(spark, data_dir)
    _register_views(spark, data_dir)
    return marts.daily_summary(facts)


def daily_summary_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart for one date range, pruned to that range's partitions."""
    return marts.daily_summary_range(_facts(spark, data_dir), RANGE_START, RANGE_END)


def daily_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart with sketched distinct counts."""
    return marts.daily_summary(_facts(spark, data_dir), sketch_lg_k=marts.APPROX_SKETCH_LG_K)


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday sales mart over the fact table; also registered as view v_weekday_pattern."""
    facts = _facts(spark, data_dir)
    _register_views(spark, data_dir)
    return marts.weekday_pattern(facts)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with positive sales and total sales per date, from the daily mart."""
    return marts.daily_totals(marts.daily_summary(_facts(spark, data_dir), ordered=False))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the highest sales, with their summed daily invoice counts."""
    return marts.top_countries(marts.daily_summary(_facts(spark, data_dir), ordered=False))


def weekday_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday sales rounded to cents, in weekday-number order, from the weekday mart."""
    return marts.weekday_report(marts.weekday_pattern(_facts(spark, data_dir)))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """How recently, how often and for how much each known customer buys, scored from 1 to 5."""
    return shopping.customer_rfm(_facts(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase, how many of its customers buy again in each later month."""
    return shopping.customer_retention(_sheet(spark, data_dir))


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes under their usual names, with sales, rank and cumulative share."""
    return shopping.product_sales_ranking(_facts(spark, data_dir))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought together, as association rules over all invoices."""
    return shopping.basket_rules(_facts(spark, data_dir))


def trailing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and invoices active in the last 7 and 28 days, per day and country and overall."""
    return periods.trailing_customers(_facts(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales mart per month and country, merged from stored days: daily sums and bitmaps of who bought."""
    facts, folder = _facts(spark, data_dir), new_work_folder(spark, "stored-days")
    marts.daily_summary(facts, ordered=False).write.parquet(f"{folder}/sums")
    periods.daily_bitmaps(facts).write.parquet(f"{folder}/bitmaps")
    return periods.period_summary(spark.read.parquet(f"{folder}/sums"), spark.read.parquet(f"{folder}/bitmaps"))


def order_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large orders are per week, per month and overall, from stored daily sketches."""
    folder = new_work_folder(spark, "order-values")
    periods.daily_order_values(_facts(spark, data_dir)).write.parquet(folder)
    return periods.order_value_quartiles(spark.read.parquet(folder))


def trace_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cancelled item with the customer's latest earlier purchase of that product."""
    return shopping.trace_cancellations(_lines(spark, data_dir))


def net_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sold item with the quantity that was cancelled later, and the sales that remain."""
    return shopping.net_purchases(_lines(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data-quality report row over the landed lines."""
    return profiling.quality_summary(_lines(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, weekday name and weekday number of every landed line."""
    return profiling.calendar_parts(_lines(spark, data_dir))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and UnitPrice text of every landed line with the numbers they parse to."""
    return profiling.coerce_numbers(_lines(spark, data_dir))


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """InvoiceDate text of every landed line with the time it parses to."""
    return profiling.coerce_times(_lines(spark, data_dir))


def normalize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """CustomerID text of every landed line with its integer text."""
    return profiling.normalize_customer_ids(_lines(spark, data_dir))




def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook rows loaded, rows in the working period, its first and last date, days, products and countries."""
    return masters.split_summary(_sheet(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data behind the three sales charts: by date, by weekday and for the top ten countries."""
    return marts.chart_series(_facts(spark, data_dir))


JOBS = {
    name: fn
    for name, fn in dict(globals()).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == __name__
}
