"""Cleaning landed invoice lines into fact rows.

Rules, applied in this order to each landed line:

1. Missing-value tokens become null in every data column.
2. A line whose invoice number starts with upper-case ``C`` is a cancellation
   and is dropped (a null invoice number is not a cancellation).
3. Quantity and UnitPrice must be decimal numbers; InvoiceDate must be a real
   calendar time as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``. A line failing
   one of these is dropped; the first failing rule is its reject reason.
4. Kept lines get ``sales_amount = Quantity * UnitPrice`` (unrounded) and
   their customer number as integer text.

Nothing is trimmed, deduplicated or range-filtered: repeats, guests, zero
prices and negative quantities stay. Every step is a narrow projection or
filter, so cleaning never shuffles and runs inside one code-generated stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions import (
    MISSING_TOKENS,
    customer_id_text,
    customer_number,
    is_cancellation,
    null_if_missing,
    parse_decimal,
    parse_invoice_time,
    whole_quantity,
)
from tillroll.sources.tables import FACT_DATA_SCHEMA, RAW_COLUMNS

# Reject reasons, in the order the rules are checked.
REJECT_REASONS = ("cancellation", "bad_quantity", "bad_price", "bad_date")
# Fact-table rules, in the order they are checked.
VIOLATION_REASONS = ("null_InvoiceNo", "null_StockCode", "null_Country", "fractional_Quantity")


def _parsed(raw: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Landed lines with missing tokens nulled and the three typed values parsed."""
    nulled = [null_if_missing(F.col(c), tokens).alias(c) for c in RAW_COLUMNS]
    extra = [F.col(c) for c in raw.columns if c not in RAW_COLUMNS]
    df = raw.select(*nulled, *extra)
    return df.withColumns(
        {
            "_qty": parse_decimal("Quantity"),
            "_price": parse_decimal("UnitPrice"),
            "_ts": parse_invoice_time("InvoiceDate"),
        }
    )


def reject_reason(cancel_prefix: str = "C", invoice: str = "InvoiceNo") -> Column:
    """The first cleaning rule a parsed line fails, or null when it is kept.

    Reads the nulled invoice number from ``invoice`` and the parsed values
    from ``_qty``, ``_price`` and ``_ts``.
    """
    return (
        F.when(is_cancellation(invoice, cancel_prefix), F.lit("cancellation"))
        .when(F.col("_qty").isNull(), F.lit("bad_quantity"))
        .when(F.col("_price").isNull(), F.lit("bad_price"))
        .when(F.col("_ts").isNull(), F.lit("bad_date"))
    )


def with_reject_reason(raw: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Landed lines, columns unchanged, plus ``reason`` (null for lines cleaning keeps).

    The reason is computed on the nulled and parsed values; the returned
    columns are the landed text as given.
    """
    cols = [F.col(c) for c in raw.columns]
    checked = ("InvoiceNo", "Quantity", "UnitPrice", "InvoiceDate")
    df = raw.select(*cols, *[null_if_missing(F.col(c)).alias(f"_n_{c}") for c in checked])
    df = df.withColumns(
        {
            "_qty": parse_decimal("_n_Quantity"),
            "_price": parse_decimal("_n_UnitPrice"),
            "_ts": parse_invoice_time("_n_InvoiceDate"),
        }
    )
    return df.select(*cols, reject_reason(cancel_prefix, invoice="_n_InvoiceNo").alias("reason"))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every landed line cleaning drops, all columns as given, with its first reject reason."""
    return with_reject_reason(raw).where(F.col("reason").isNotNull())


def _kept(
    raw: DataFrame,
    cancel_prefix: str = "C",
    observation: Observation | str | None = None,
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Parsed lines that cleaning keeps, counting lines read and kept on the way.

    The counts are an observation (pass an ``Observation`` to read them after
    the action). Spark keeps a filter above an observation, so each line's
    values are parsed once, in the projection, instead of a second time in
    a filter pushed below it.
    """
    parsed = _parsed(raw, tokens).withColumn("_reason", reject_reason(cancel_prefix))
    name = observation if observation is not None else f"cleaning_{uuid.uuid4().hex[:12]}"
    observed = parsed.observe(
        name,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_reason").isNull()).alias("kept"),
    )
    return observed.where(F.col("_reason").isNull())


def _fact_columns(quantity: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> list[Column]:
    return [
        F.col("InvoiceNo"),
        F.col("StockCode"),
        F.col("Description"),
        quantity.alias("Quantity"),
        F.col("_ts").alias("InvoiceDate"),
        F.col("_price").alias("UnitPrice"),
        customer_id_text("CustomerID", tokens).alias("CustomerID"),
        F.col("Country"),
        (F.col("_qty") * F.col("_price")).alias("sales_amount"),
    ]


def clean_transactions(
    raw: DataFrame,
    keep: tuple[str, ...] = (),
    cancel_prefix: str = "C",
    observation: Observation | str | None = None,
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Typed fact rows from landed lines (nine columns; ``keep`` adds raw columns such as source_file).

    ``observation`` receives the number of lines read (``lines``) and kept
    (``kept``) once an action has run. ``tokens`` are the texts that mean a missing value.
    """
    kept = _kept(raw, cancel_prefix, observation, tokens)
    return kept.select(*_fact_columns(whole_quantity(F.col("_qty")), tokens), *[F.col(k) for k in keep])


def clean_lenient(raw: DataFrame, keep: tuple[str, ...] = (), cancel_prefix: str = "C") -> DataFrame:
    """As ``clean_transactions``, but Quantity stays a DOUBLE instead of failing when fractional."""
    kept = _kept(raw, cancel_prefix)
    return kept.select(*_fact_columns(F.col("_qty")), *[F.col(k) for k in keep])


def violation_reason() -> Column:
    """The first fact-table rule a leniently cleaned row breaks, or null."""
    return (
        F.when(F.col("InvoiceNo").isNull(), F.lit("null_InvoiceNo"))
        .when(F.col("StockCode").isNull(), F.lit("null_StockCode"))
        .when(F.col("Country").isNull(), F.lit("null_Country"))
        .when(F.col("Quantity") != F.floor(F.col("Quantity")), F.lit("fractional_Quantity"))
    )


def outcomes(lines: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Every landed line in fact-table shape, with what becomes of it; nothing is dropped and nothing fails.

    Beside the fact columns stand ``source_file``, ``dropped`` (the first cleaning rule the
    line fails, null when it is kept) and ``violation`` (the ``fault`` that a line already
    has, else the first fact-table rule a kept line breaks). Only kept lines have an
    ``invoice_date``.
    """
    if "fault" not in lines.columns:
        lines = lines.withColumn("fault", F.lit(None).cast("string"))
    parsed = _parsed(lines, tokens).withColumn("dropped", reject_reason())
    kept, number = F.col("dropped").isNull(), customer_number("CustomerID")
    typed = parsed.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        F.when(F.col("_qty") == F.floor("_qty"), F.col("_qty").cast("bigint")).alias("Quantity"),
        F.col("_ts").alias("InvoiceDate"),
        F.col("_price").alias("UnitPrice"),
        number.alias("CustomerID"),
        "Country",
        (F.col("_qty") * F.col("_price")).alias("sales_amount"),
        F.when(kept, F.to_date("_ts")).alias("invoice_date"),
        "source_file",
        "dropped",
        "fault",
        (F.col("CustomerID").isNotNull() & number.isNull()).alias("_no_number"),
    )
    broken = (
        F.when(F.col("InvoiceNo").isNull(), F.lit("null_InvoiceNo"))
        .when(F.col("StockCode").isNull(), F.lit("null_StockCode"))
        .when(F.col("Country").isNull(), F.lit("null_Country"))
        .when(F.col("Quantity").isNull(), F.lit("fractional_Quantity"))
        .when(F.col("_no_number"), F.lit("bad_CustomerID"))
    )
    return typed.withColumn("violation", F.coalesce("fault", F.when(F.col("dropped").isNull(), broken))).drop("fault", "_no_number")


def validate_fact_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows the fact table must reject, with the first rule each breaks."""
    lenient = clean_lenient(raw)
    return lenient.withColumn("reason", violation_reason()).where(F.col("reason").isNotNull())


def enforce_fact_schema(clean: DataFrame) -> DataFrame:
    """Fact rows in table order, failing the job on a null required column.

    Parquet tables do not enforce NOT NULL, so the check is part of the plan:
    a violating row raises inside the task and nothing is committed.
    """
    required = {"InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "Country", "sales_amount"}
    cols = []
    for field in FACT_DATA_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType)
        if field.name in required:
            c = F.coalesce(c, F.raise_error(F.lit(f"{field.name} is null in a fact row")).cast(field.dataType))
        cols.append(c.alias(field.name))
    extra = [F.col(c) for c in clean.columns if c not in {f.name for f in FACT_DATA_SCHEMA.fields}]
    return clean.select(*cols, *extra)


def with_partition_date(clean: DataFrame) -> DataFrame:
    """Adds ``invoice_date``, the date of InvoiceDate, used as the fact-table partition."""
    return clean.withColumn("invoice_date", F.to_date("InvoiceDate"))


def select_cancellations(raw: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Landed lines of cancelled invoices, unchanged."""
    return raw.where(is_cancellation("InvoiceNo", cancel_prefix))


def drop_cancellations(raw: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Landed lines that are not cancellations (a null invoice number stays)."""
    return raw.where(~is_cancellation("InvoiceNo", cancel_prefix))
