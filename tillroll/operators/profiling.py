"""Profiles of landed invoice lines (and of the fact table).

Each profile is one aggregation pass over the table: many statistics share a
single ``agg`` so the scan happens once, and every aggregate is partial on the
map side. Profiles that need a fixed set of output rows (one per column, one
per weekday) build that small frame of labels and join the statistics to it,
so absent values appear as nulls instead of missing rows.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    WEEKDAYS_MONDAY_FIRST,
    is_cancellation,
    is_missing,
    null_if_missing,
    parse_decimal,
    parse_invoice_time,
    percent_text,
)
from tillroll.operators.running import with_running_totals
from tillroll.sources.tables import RAW_COLUMNS

# Text and identifier columns described as categories.
CATEGORICAL_COLUMNS = ("InvoiceNo", "StockCode", "Description", "CustomerID", "Country")
# Numeric columns described with moments and quartiles.
NUMERIC_COLUMNS = ("Quantity", "UnitPrice")
QUARTILES = (0.25, 0.5, 0.75)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def _labels(spark: SparkSession, names: tuple[str, ...], column: str = "column_name") -> DataFrame:
    """A small frame of labels with their 1-based position."""
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], f"position int, {column} string")


def _long(df: DataFrame, columns: tuple[str, ...], value: dict[str, Column] | None = None) -> DataFrame:
    """Unpivots the columns into (column_name, value) rows."""
    value = value or {c: F.col(c) for c in columns}
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), value[c].alias("value")) for c in columns])
    )
    return df.select(pairs.alias("p")).select("p.column_name", "p.value")


def dataset_overview(raw: DataFrame, data_columns: int = len(RAW_COLUMNS)) -> DataFrame:
    """Files, rows, data columns and the earliest and latest parsed invoice time.

    Rows are first aggregated per source file (files are few), so the
    distinct-file count needs no second distinct pass over the lines.
    """
    ts = parse_invoice_time(null_if_missing("InvoiceDate"))
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )
    return per_file.agg(
        F.count("source_file").cast("bigint").alias("n_files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(data_columns).cast("int").alias("n_columns"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def schema_profile(raw: DataFrame, columns: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """The type each text column would be inferred as, from all of its non-missing values.

    ``bigint`` when every value is a whole number, else ``double`` when every
    value is a decimal number, else ``timestamp`` when every value is an
    invoice time, else ``string`` (also for a column with no values).
    """
    aggs = []
    for c in columns:
        v = null_if_missing(c)
        present = v.isNotNull()
        aggs += [
            F.count_if(present).alias(f"{c}__n"),
            F.count_if(present & ~v.rlike(INTEGER_PATTERN)).alias(f"{c}__not_int"),
            F.count_if(present & ~v.rlike(DECIMAL_PATTERN)).alias(f"{c}__not_dec"),
            F.count_if(present & parse_invoice_time(v).isNull()).alias(f"{c}__not_ts"),
        ]
    stats = raw.agg(*aggs)
    rows = []
    for i, c in enumerate(columns):
        inferred = (
            F.when(F.col(f"{c}__n") == 0, F.lit("string"))
            .when(F.col(f"{c}__not_int") == 0, F.lit("bigint"))
            .when(F.col(f"{c}__not_dec") == 0, F.lit("double"))
            .when(F.col(f"{c}__not_ts") == 0, F.lit("timestamp"))
            .otherwise(F.lit("string"))
        )
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), inferred.alias("inferred_type")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def missing_profile(raw: DataFrame, columns: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Missing values per column, their share of all rows and that share as text, highest first."""
    stats = raw.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(is_missing(c)).alias(c) for c in columns])
    rows = [F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing_count")) for i, c in enumerate(columns)]
    out = stats.select("_n", F.explode(F.array(*rows)).alias("r")).select("_n", "r.*")
    rate = F.when(F.col("_n") > 0, F.col("missing_count") / F.col("_n"))
    return (
        out.withColumn("missing_rate", rate)
        .withColumn("missing_pct", percent_text("missing_rate", 1))
        .orderBy(F.desc_nulls_last("missing_rate"), "_pos")
        .select("column_name", "missing_count", "missing_rate", "missing_pct")
    )


def anomaly_counts(raw: DataFrame) -> DataFrame:
    """Lines with a negative quantity, a non-positive price, and cancellations (may overlap)."""
    qty = parse_decimal(null_if_missing("Quantity"))
    price = parse_decimal(null_if_missing("UnitPrice"))
    return raw.agg(
        F.count_if(qty < 0).cast("bigint").alias("n_quantity_negative"),
        F.count_if(price <= 0).cast("bigint").alias("n_price_nonpositive"),
        F.count_if(is_cancellation("InvoiceNo")).cast("bigint").alias("n_cancellations"),
    )


def cancel_negative_overlap(raw: DataFrame) -> DataFrame:
    """How far negative quantities coincide with cancellations."""
    negative = F.coalesce(parse_decimal(null_if_missing("Quantity")) < 0, F.lit(False))
    cancel = is_cancellation("InvoiceNo")
    return raw.agg(
        F.count_if(cancel).cast("bigint").alias("n_cancellations"),
        F.count_if(cancel & negative).cast("bigint").alias("n_cancel_negative"),
        F.count_if(~cancel & negative).cast("bigint").alias("n_negative_not_cancel"),
    )


def _line_dates(raw: DataFrame) -> DataFrame:
    ts = parse_invoice_time(null_if_missing("InvoiceDate"))
    return raw.select(ts.alias("ts")).where(F.col("ts").isNotNull())


def daily_counts(raw: DataFrame) -> DataFrame:
    """Lines (not invoices) per calendar date of the invoice time, in date order."""
    return (
        _line_dates(raw)
        .groupBy(F.to_date("ts").alias("invoice_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
        .orderBy("invoice_date")
    )


def monthly_counts(raw: DataFrame) -> DataFrame:
    """Lines per calendar month (the month's first day) of the invoice time."""
    return (
        _line_dates(raw)
        .groupBy(F.trunc(F.to_date("ts"), "month").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
        .orderBy("month")
    )


def weekday_counts(raw: DataFrame) -> DataFrame:
    """Lines per weekday: always seven rows, Monday first, null for a weekday without lines."""
    counts = (
        _line_dates(raw)
        .groupBy((F.weekday("ts") + 1).alias("position"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    )
    days = _labels(_spark(raw), WEEKDAYS_MONDAY_FIRST, "day_of_week")
    return days.join(F.broadcast(counts), "position", "left").select("position", "day_of_week", "line_count").orderBy("position")


def describe_categorical(raw: DataFrame, columns: tuple[str, ...] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Per text column: non-missing count, distinct count, most frequent value and its count.

    Ties for the most frequent value go to the smallest value in code-point
    order. Value counts are partial on the map side; the per-column pick is a
    ``min`` over (−count, value) structs, itself partial.
    """
    values = _long(raw, columns, {c: null_if_missing(c) for c in columns}).where(F.col("value").isNotNull())
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per_column = counts.groupBy("column_name").agg(
        F.sum("cnt").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value"))).alias("best"),
    )
    labels = _labels(_spark(raw), columns)
    return (
        labels.join(F.broadcast(per_column), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
            F.col("best.value").alias("top"),
            F.coalesce(-F.col("best.neg"), F.lit(0)).cast("bigint").alias("freq"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def _numeric_long(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return _long(raw, columns, {c: parse_decimal(null_if_missing(c)) for c in columns}).where(F.col("value").isNotNull())


def _describe_frame(raw: DataFrame, columns: tuple[str, ...], stats: DataFrame) -> DataFrame:
    labels = _labels(_spark(raw), columns)
    return (
        labels.join(F.broadcast(stats), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "mean",
            F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
            "min",
            "q25",
            "q50",
            "q75",
            "max",
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def value_counts(values: DataFrame) -> DataFrame:
    """(column_name, value, cnt): how often each distinct value occurs, counted map-side first."""
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def exact_quantiles(values: DataFrame, probabilities: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Exact quantiles of (column_name, value) rows; see ``quantiles_from_counts``."""
    return quantiles_from_counts(value_counts(values), probabilities)


def quantiles_from_counts(counts: DataFrame, probabilities: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Exact interpolated quantiles per ``column_name`` from (column_name, value, cnt) rows.

    The p-quantile sits at position p·(n − 1) of the ascending values, interpolating
    linearly between neighbours. Running totals give every distinct value the ranks it
    spans. Returns column_name and one ``q<percent>`` column per probability.
    """
    ranked = with_running_totals(counts, [F.col("column_name"), F.col("value")], upto="cnt")
    earlier = Window.orderBy("column_name").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("column_name").agg(F.sum("cnt").alias("n"))
    sizes = sizes.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    spans = ranked.join(F.broadcast(sizes), "column_name").withColumn("end", F.col("upto") - F.col("start"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("end") - F.col("cnt") <= rank) & (rank < F.col("end")), F.col("value")))

    found, quantiles = [], []
    for p in probabilities:
        name = f"q{round(p * 100)}"
        place = p * (F.col("n") - 1)
        found += [value_at(F.floor(place)).alias(f"low_{name}"), value_at(F.ceil(place)).alias(f"high_{name}")]
        low, high = F.col(f"low_{name}"), F.col(f"high_{name}")
        quantiles.append((low + (high - low) * (place - F.floor(place))).alias(name))
    return spans.groupBy("column_name", "n").agg(*found).select("column_name", *quantiles)


def moments_from_counts(counts: DataFrame) -> DataFrame:
    """n, mean, sample standard deviation, min and max per column from value counts.

    The variance is a second pass over the counts around the mean, which
    keeps it accurate where a sum of squares would cancel.
    """
    first = counts.groupBy("column_name").agg(
        F.sum("cnt").cast("bigint").alias("n"),
        (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    spread = (
        counts.join(F.broadcast(first.select("column_name", "mean")), "column_name")
        .groupBy("column_name")
        .agg(F.sum(F.col("cnt") * (F.col("value") - F.col("mean")) ** 2).alias("ss"))
    )
    return first.join(spread, "column_name").select(
        "column_name", "n", "mean", F.when(F.col("n") >= 2, F.sqrt(F.col("ss") / (F.col("n") - 1))).alias("stddev"), "min", "max"
    )


def describe_numeric(raw: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max per numeric column.

    The lines are read once: their distinct values are counted and the
    counts checkpointed (they are far smaller than the lines), and every
    statistic is computed from the counts.
    """
    from tillroll.session import checkpoint_root

    checkpoint_root(raw.sparkSession)
    counts = value_counts(_numeric_long(raw, columns)).checkpoint()
    stats = moments_from_counts(counts).join(quantiles_from_counts(counts), "column_name", "left")
    return _describe_frame(raw, columns, stats)


def describe_numeric_approx(raw: DataFrame, columns: tuple[str, ...] = NUMERIC_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """As ``describe_numeric``, with quartiles from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them;
    each quartile is an actual value whose rank is within n/``accuracy`` of
    the exact position.
    """
    values = _numeric_long(raw, columns)
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("qs"),
    )
    stats = stats.select("*", *[F.col("qs")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)]).drop("qs")
    return _describe_frame(raw, columns, stats)


def top_values_approx(raw: DataFrame, columns: tuple[str, ...] = CATEGORICAL_COLUMNS, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Frequent values per text column, with counts off by at most ``error`` of the column's n values.

    One pass with a mergeable frequent-items sketch per column. Every value with a share
    of ``support`` or more is returned, and none below ``support`` − ``error``.
    """
    # The sketch is off by at most 3.5 / tracked; a missing value may take one place.
    tracked, k = ceil(3.5 / error), ceil(1 / (support - error)) + 1
    values = raw.select(*[null_if_missing(c).alias(c) for c in columns])
    sketches = values.agg(
        *[
            F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"), F.expr(f"approx_top_k({c}, {k}, {tracked})").alias("top")).alias(c)
            for c in columns
        ]
    )
    each = sketches.select(F.explode(F.array(*columns)).alias("c")).select("c.column_name", "c.n", F.explode("c.top").alias("t"))
    return (
        each.where(F.col("t.item").isNotNull() & (F.col("t.count") >= (support - error / 2) * F.col("n")))
        .select("column_name", F.col("t.item").alias("value"), F.col("t.count").cast("bigint").alias("est_count"))
        .orderBy("column_name", F.desc("est_count"), "value")
    )


def fact_quality_summary(facts: DataFrame) -> DataFrame:
    """One row of data-quality figures for the fact table itself.

    Rows are first aggregated per partition date (days are few), then the
    day-level figures are combined, so counting days needs no distinct pass.
    """
    per_day = facts.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("InvoiceDate").alias("first_ts"),
        F.max("InvoiceDate").alias("last_ts"),
        F.count_if(F.col("CustomerID").isNull()).alias("no_customer"),
        F.count_if(F.col("Description").isNull()).alias("no_description"),
        F.count_if(F.col("Quantity") < 0).alias("neg_qty"),
        F.count_if(F.col("UnitPrice") <= 0).alias("nonpos_price"),
        F.count_if(F.col("sales_amount") <= 0).alias("nonpos_sales"),
        F.count_if(~F.coalesce(F.col("InvoiceNo").rlike("^[0-9]"), F.lit(False))).alias("prefixed"),
    )
    n = F.sum("n")

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_day.agg(
        F.to_date(F.min("first_ts")).alias("first_date"),
        F.to_date(F.max("last_ts")).alias("last_date"),
        F.count("invoice_date").cast("bigint").alias("n_days"),
        F.count_if(F.dayofweek("invoice_date").isin(1, 7)).cast("bigint").alias("n_weekend_days"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_rows"),
        F.try_divide(F.sum("no_customer"), n).alias("customer_missing_rate"),
        F.try_divide(F.sum("no_description"), n).alias("description_missing_rate"),
        total("neg_qty").alias("n_quantity_negative"),
        total("nonpos_price").alias("n_price_nonpositive"),
        total("nonpos_sales").alias("n_sales_nonpositive"),
        total("prefixed").alias("n_prefixed"),
    )


def quality_summary(raw: DataFrame, columns: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """One report row on landed lines: period, days, weekend days, size, missing rates and anomalies.

    Weekend days and the missing rate of the columns other than CustomerID
    are computed from the data rather than assumed. Lines are first
    aggregated per invoice date (days are few), then combined.
    """
    day = F.to_date(parse_invoice_time(null_if_missing("InvoiceDate")))
    qty = parse_decimal(null_if_missing("Quantity"))
    price = parse_decimal(null_if_missing("UnitPrice"))
    per_day = raw.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(is_missing(c)).alias(f"missing_{c}") for c in columns],
        F.count_if(qty < 0).alias("neg_qty"),
        F.count_if(price <= 0).alias("nonpos_price"),
        F.count_if(is_cancellation("InvoiceNo")).alias("cancel"),
    )
    n = F.sum("n")
    others = [c for c in columns if c != "CustomerID"]

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_day.agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("day").cast("bigint").alias("n_days"),
        F.count_if(F.dayofweek("day").isin(1, 7)).cast("bigint").alias("n_weekend_days"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_rows"),
        F.lit(len(columns)).cast("int").alias("n_columns"),
        F.try_divide(F.sum("missing_CustomerID"), n).alias("customer_missing_rate"),
        F.greatest(*[F.try_divide(F.sum(f"missing_{c}"), n) for c in others]).alias("max_other_missing_rate"),
        total("neg_qty").alias("n_quantity_negative"),
        total("nonpos_price").alias("n_price_nonpositive"),
        total("cancel").alias("n_cancellations"),
    )


def calendar_parts(raw: DataFrame) -> DataFrame:
    """Each landed line's parsed invoice time with its date, weekday name and weekday number (Sunday 1)."""
    from tillroll.functions import weekday_name, weekday_number

    ts = parse_invoice_time(null_if_missing("InvoiceDate"))
    return raw.select(
        "InvoiceDate",
        ts.alias("invoice_time"),
        F.to_date(ts).alias("invoice_date"),
        weekday_name(ts).alias("day_of_week"),
        weekday_number(ts).alias("day_num"),
        "source_file",
    )


def coerce_numbers(raw: DataFrame) -> DataFrame:
    """Each landed line's Quantity and UnitPrice text with the number it parses to (null when it does not)."""
    return raw.select(
        "Quantity",
        parse_decimal(null_if_missing("Quantity")).alias("quantity_value"),
        "UnitPrice",
        parse_decimal(null_if_missing("UnitPrice")).alias("unit_price_value"),
        "source_file",
    )


def coerce_times(raw: DataFrame) -> DataFrame:
    """Each landed line's InvoiceDate text with the time it parses to (null when it does not)."""
    return raw.select("InvoiceDate", parse_invoice_time(null_if_missing("InvoiceDate")).alias("invoice_time"), "source_file")


def normalize_customer_ids(raw: DataFrame) -> DataFrame:
    """Each landed line's CustomerID text with its integer text (guests stay null; other text fails)."""
    from tillroll.functions import customer_id_text

    return raw.select("CustomerID", customer_id_text("CustomerID").alias("customer_id"), "source_file")
