"""The folder of Parquet tables a job reads.

A table folder holds one ``<name>.parquet`` per table. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed invoice lines: the eight data columns as text, plus the file they came from.
RAW_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
LANDED_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])

# Decoded workbook rows: typed cells.
SHEET_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType(), True),
        T.StructField("StockCode", T.StringType(), True),
        T.StructField("Description", T.StringType(), True),
        T.StructField("Quantity", T.LongType(), True),
        T.StructField("InvoiceDate", T.TimestampNTZType(), True),
        T.StructField("UnitPrice", T.DoubleType(), True),
        T.StructField("CustomerID", T.DoubleType(), True),
        T.StructField("Country", T.StringType(), True),
    ]
)

# The fact table: nine data columns and the day partition.
FACT_DATA_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType(), True),
        T.StructField("StockCode", T.StringType(), True),
        T.StructField("Description", T.StringType(), True),
        T.StructField("Quantity", T.LongType(), True),
        T.StructField("InvoiceDate", T.TimestampNTZType(), True),
        T.StructField("UnitPrice", T.DoubleType(), True),
        T.StructField("CustomerID", T.StringType(), True),
        T.StructField("Country", T.StringType(), True),
        T.StructField("sales_amount", T.DoubleType(), True),
    ]
)
FACT_SCHEMA = T.StructType(FACT_DATA_SCHEMA.fields + [T.StructField("invoice_date", T.DateType(), True)])
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loaded_lines")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def landing_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_listing")


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_requests")
