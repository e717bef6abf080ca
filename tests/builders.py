"""Small input tables built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import FACT_SCHEMA, LANDED_SCHEMA, SHEET_SCHEMA

# Invented invoice lines covering the cleaning rules; none is real data.
EDGE_LINES = [
    ("900001", "10001", "RED MUG", "6", "2010-12-01 08:26:00", "2.5", "12001.0", "United Kingdom"),
    ("900001", "10002A", '7" FRAME, OAK', "2", "2010-12-01 08:26:00", "4.25", "12001.0", "United Kingdom"),
    ("900001", "10001", "RED MUG", "6", "2010-12-01 08:26:00", "2.5", "12001.0", "United Kingdom"),
    ("900002", "10001", "RED MUG", "4", "2010-12-01 09:00:00", "2.5", None, "France"),
    ("C900003", "10001", "RED MUG", "-1", "2010-12-01 10:00:00", "2.5", "12001.0", "United Kingdom"),
    ("900004", "10003", None, "-5", "2010-12-01 11:00:00", "0.0", None, "United Kingdom"),
    ("900005", "10001", "MUG RED ", "oops", "2010-12-02 09:00:00", "2.5", "12002.0", "Germany"),
    ("900006", "POST", "POSTAGE", "1", "not-a-date", "18.0", "12002.0", "Germany"),
    ("900007", "POST", "POSTAGE", "1", "2010-12-02 12:00:00", "NaN", "12002.0", "Germany"),
    ("c900008", "10001", "RED MUG", "1", "2010-12-05 10:00:00", "2.5", "12003.0", "France"),
    ("A900009", "B", "ADJUSTMENT", "1", "2010-12-05 11:00:00", "-10.0", None, "United Kingdom"),
    ("900010", "10003", "LAMP", "-2", "2010-12-05 12:00:00", "-3.0", "12003.0", "France"),
    ("900011", "10003", "LAMP", "1", "2011-02-28 00:00:00", "3.0", "12004.0", "Spain"),
    ("900012", "10003", "LAMP", "1", "2011-02-28 09:00:00", "3.0", "12004.0", "Spain"),
]


def daily_file(day: str) -> str:
    return f"raw/transactions/transactions_{day}.csv"


def lines_frame(spark: SparkSession, rows, source_file: str | None = None) -> DataFrame:
    """Landed lines from 8-tuples (plus a shared source file) or 9-tuples."""
    data = [tuple(r) + ((source_file,) if len(r) == 8 else ()) for r in rows]
    return spark.createDataFrame(data, LANDED_SCHEMA)


def listing_frame(spark: SparkSession, paths) -> DataFrame:
    stamp = dt.datetime(2011, 3, 1, 7, 30)
    return spark.createDataFrame([(p, 100, stamp) for p in paths], "path string, size_bytes bigint, modified_at timestamp_ntz")


def facts_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FACT_SCHEMA)


def sheet_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def fact_row(invoice: str, qty: int, price: float, when: str, country: str = "Norvale", customer: str | None = "10001", stock: str = "31470", description: str | None = "MUG"):
    ts = dt.datetime.fromisoformat(when)
    return (invoice, stock, description, qty, ts, price, customer, country, qty * price, ts.date())
