"""Data-quality checks across landed lines, files and the fact table.

Each check is a grouped aggregation, partial on the map side; whole rows are
counted batch by batch there, as they take much memory. Checks that
compare two sources (files against lines, workbook against landing) join two
small per-date or per-file aggregates, never the row-level tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import daily_file_date, null_if_missing, parse_invoice_time
from tillroll.operators.cleaning import with_reject_reason
from tillroll.sources.landing import daily_files


def _count_within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different row of a batch once, with its number of copies in that batch."""
    for batch in batches:
        names = batch.schema.names
        counted = pa.Table.from_batches([batch]).group_by(names, use_threads=False).aggregate([([], "count_all")])
        yield from counted.select([*names, "count_all"]).rename_columns([*names, "copies"]).to_batches()


def _pieces(rows: DataFrame) -> int:
    """How many parts to deal rows out to: several for each task that reads them, or the session's number if larger.

    Files of landed lines pack millions of rows into few megabytes, so the size of a
    shuffle says little about the memory its rows take. Above 200 parts Spark sorts
    the dealt rows in memory, so only the session's own setting goes beyond.
    """
    session = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(session, min(200, 16 * rows.rdd.getNumPartitions()))


def _copies(rows: DataFrame) -> DataFrame:
    """Each different row (null equal to null) with its number of copies.

    Copies are counted batch by batch before the shuffle, so a row that is repeated very
    often never meets in one task, and a task that reads many different rows keeps only
    one batch of them. Rows are dealt out by their columns and only then grouped; floating
    columns take no part in the dealing, as 0.0 and -0.0 are the same value.
    """
    counted = rows.mapInArrow(_count_within_batches, T.StructType([*rows.schema.fields, T.StructField("copies", T.LongType())]))
    dealt = counted.repartition(_pieces(rows), *[f.name for f in rows.schema if not isinstance(f.dataType, (T.FloatType, T.DoubleType))])
    return dealt.groupBy(*rows.columns).agg(F.sum("copies").cast("bigint").alias("copies"))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines occurring at least twice (all columns equal, null equal to null), with their copies."""
    return _copies(raw).where(F.col("copies") >= 2)


def product_code_variants(raw: DataFrame) -> DataFrame:
    """Stock codes seen with two or more description texts: each variant and its line count.

    Variants per code are counted with a map-side partial aggregate and
    joined back, so no single task gathers all of a busy code's pairs.
    """
    pairs = (
        raw.select(F.col("StockCode"), null_if_missing("Description").alias("Description"))
        .where(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
    )
    variants = (
        pairs.groupBy("StockCode")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_variants"))
        .where(F.col("n_variants") >= 2)
    )
    return pairs.join(variants, "StockCode").select("StockCode", "Description", "line_count", "n_variants")


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Country texts that differ only in case or surrounding white space, with their line counts."""
    texts = (
        raw.select(null_if_missing("Country").alias("Country"))
        .where(F.col("Country").isNotNull())
        .groupBy("Country")
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
        .withColumn("country_key", F.lower(F.regexp_replace("Country", r"(?U)^\s+|\s+$", "")))
    )
    shared = texts.groupBy("country_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return texts.join(shared, "country_key", "left_semi").select("country_key", "Country", "line_count")


def late_lines(raw: DataFrame) -> DataFrame:
    """Lines landed in a file dated differently from their own invoice date, per (file date, line date)."""
    df = raw.select(
        daily_file_date("source_file", whole_path=False).alias("file_date"),
        F.to_date(parse_invoice_time(null_if_missing("InvoiceDate"))).alias("line_date"),
        "InvoiceNo",
    ).where(F.col("file_date").isNotNull() & F.col("line_date").isNotNull() & (F.col("file_date") != F.col("line_date")))
    return df.groupBy("file_date", "line_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_distinct("InvoiceNo").cast("bigint").alias("invoice_count"),
    )


def load_reconciliation(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Per landed file: raw = cancelled + invalid + loaded lines, and loaded lines dated before the file.

    Lines are aggregated per source file first (one small row per file); the
    landed-file list is then joined to those rows, so a header-only file
    shows zeros.
    """
    marked = with_reject_reason(raw.select("InvoiceNo", "Quantity", "UnitPrice", "InvoiceDate", "source_file"))
    line_day = F.to_date(parse_invoice_time(null_if_missing("InvoiceDate")))
    per_file = marked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_raw"),
        F.count_if(F.col("reason") == "cancellation").alias("rows_cancelled"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "cancellation")).alias("rows_invalid"),
        F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
        F.count_if(F.col("reason").isNull() & (line_day < daily_file_date("source_file", whole_path=False))).alias("rows_late"),
    )
    files = daily_files(listing).select(F.col("path").alias("source_file"), F.col("file_date"))
    out = files.join(per_file, "source_file", "left")
    return out.select(
        "file_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_raw", "rows_cancelled", "rows_invalid", "rows_loaded", "rows_late")],
    ).orderBy("file_date")


def landing_vs_sheet_counts(period_rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Per date: workbook lines of the working period against lines landed in that date's file."""
    sheet = period_rows.groupBy(F.to_date("InvoiceDate").alias("invoice_date")).agg(F.count(F.lit(1)).alias("sheet_count"))
    landed = (
        raw.select(daily_file_date("source_file", whole_path=True).alias("invoice_date"))
        .where(F.col("invoice_date").isNotNull())
        .groupBy("invoice_date")
        .agg(F.count(F.lit(1)).alias("landed_count"))
    )
    out = sheet.join(landed, "invoice_date", "full_outer")
    s = F.coalesce("sheet_count", F.lit(0)).cast("bigint")
    l = F.coalesce("landed_count", F.lit(0)).cast("bigint")
    return out.select("invoice_date", s.alias("sheet_count"), l.alias("landed_count"), (l - s).alias("diff")).orderBy("invoice_date")


def fact_duplicate_rows(facts: DataFrame) -> DataFrame:
    """Per partition date: rows, distinct rows and surplus copies (double loads show here)."""
    totals = _copies(facts).groupBy("invoice_date").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    )
    return totals.withColumn("n_surplus", F.col("n_rows") - F.col("n_distinct")).orderBy("invoice_date")
