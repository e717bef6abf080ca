"""Cleaning rules, reject reasons and fact-table validation on small invented lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tillroll.operators import cleaning, marts
from tests.builders import EDGE_LINES, daily_file, lines_frame


@pytest.fixture()
def edge(spark):
    return lines_frame(spark, EDGE_LINES, daily_file("2010-12-01"))


def test_clean_keeps_repeats_guests_and_negatives(spark, edge):
    clean = cleaning.clean_transactions(edge).collect()
    assert len(clean) == 10
    assert sum(1 for r in clean if r.sales_amount > 0) == 8
    assert {r.InvoiceNo for r in clean} >= {"900001", "900002", "900004", "c900008", "A900009", "900010"}
    guest = [r for r in clean if r.InvoiceNo == "900002"][0]
    assert guest.CustomerID is None and guest.Quantity == 4
    assert [r for r in clean if r.InvoiceNo == "900001" and r.StockCode == "10001"][0].CustomerID == "12001"
    frame = [r for r in clean if r.StockCode == "10002A"][0]
    assert frame.Description == '7" FRAME, OAK'
    assert frame.InvoiceDate == dt.datetime(2010, 12, 1, 8, 26)


def test_every_line_is_kept_or_rejected_once(spark, edge):
    rejected = cleaning.rejected_lines(edge).collect()
    kept = cleaning.clean_transactions(edge).count()
    assert len(rejected) + kept == edge.count()
    assert sorted((r.InvoiceNo, r.reason) for r in rejected) == [
        ("900005", "bad_quantity"),
        ("900006", "bad_date"),
        ("900007", "bad_price"),
        ("C900003", "cancellation"),
    ]


def test_first_reason_wins(spark):
    df = lines_frame(spark, [("C1", "1", "X", "bad", "bad", "bad", None, "N")], "f")
    assert cleaning.rejected_lines(df).first().reason == "cancellation"


def test_missing_tokens_become_null(spark):
    rows = [("1", "10", tok, "1", "2010-12-01", "1.0", tok, "N") for tok in ("NA", "N/A", "NULL", "nan", "", "#N/A", "None", "<NA>")]
    clean = cleaning.clean_transactions(lines_frame(spark, rows, "f")).collect()
    assert len(clean) == len(rows)
    assert all(r.Description is None and r.CustomerID is None for r in clean)
    assert all(r.InvoiceDate == dt.datetime(2010, 12, 1) for r in clean)


@pytest.mark.parametrize(
    "text,expected",
    [("2.95", 2.95), ("-1.25", -1.25), ("1e3", 1000.0), ("+5", 5.0), (".5", 0.5), ("1,000", None), ("1d", None), ("NaN", None), ("free", None), ("2..5", None), (" 5", None), ("Infinity", None), ("1e999", None)],
)
def test_decimal_parsing(spark, text, expected):
    from tillroll.functions import parse_decimal

    got = spark.createDataFrame([(text,)], "s string").select(parse_decimal("s").alias("v")).first().v
    assert got == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2010-12-01 10:00:00", dt.datetime(2010, 12, 1, 10)),
        ("2010-12-07", dt.datetime(2010, 12, 7)),
        ("2010-12-32 10:00:00", None),
        ("2011-02-29", None),
        ("2010-12-01 24:00:00", None),
        ("2010-12-01T10:00:00", None),
        ("2010-12-1", None),
        ("TBD", None),
    ],
)
def test_time_parsing(spark, text, expected):
    from tillroll.functions import parse_invoice_time

    got = spark.createDataFrame([(text,)], "s string").select(parse_invoice_time("s").alias("v")).first().v
    assert got == expected


def test_customer_numbers_truncate_toward_zero(spark):
    from tillroll.functions import customer_id_text

    df = spark.createDataFrame([("12345.9",), ("10023.0",), ("-0.5",), (None,), ("NaN",)], "s string")
    assert [r.v for r in df.select(customer_id_text("s").alias("v")).collect()] == ["12345", "10023", "0", None, None]


def test_bad_customer_number_fails_the_job(spark):
    df = lines_frame(spark, [("1", "10", "X", "1", "2010-12-01", "1.0", "abc", "N")], "f")
    with pytest.raises(PySparkException):
        cleaning.clean_transactions(df).collect()


def test_fractional_quantity_fails_clean_and_shows_in_validation(spark):
    df = lines_frame(spark, [("1", "10", "X", "1.5", "2010-12-01", "1.0", None, "N")], "f")
    with pytest.raises(PySparkException):
        cleaning.clean_transactions(df).collect()
    assert [r.reason for r in cleaning.validate_fact_rows(df).collect()] == ["fractional_Quantity"]


def test_validation_reasons_in_order(spark):
    rows = [
        (None, None, "X", "1", "2010-12-01", "1.0", None, None),
        ("NA", "10", "X", "1", "2010-12-01", "1.0", None, "N"),
        ("1", None, "X", "1", "2010-12-01", "1.0", None, None),
        ("1", "10", "X", "1", "2010-12-01", "1.0", None, "NULL"),
        ("1", "10", "X", "2.0", "2010-12-01", "1.0", None, "N"),
    ]
    got = sorted(r.reason for r in cleaning.validate_fact_rows(lines_frame(spark, rows, "f")).collect())
    assert got == ["null_Country", "null_InvoiceNo", "null_InvoiceNo", "null_StockCode"]


def test_text_is_kept_exactly(spark):
    rows = [("00123", "00123", "  Café  ", "1", "2010-12-01", "1.0", None, "Norvale ")]
    r = cleaning.clean_transactions(lines_frame(spark, rows, "f")).first()
    assert (r.InvoiceNo, r.StockCode, r.Description, r.Country) == ("00123", "00123", "  Café  ", "Norvale ")


def test_edge_marts(spark, edge):
    facts = cleaning.with_partition_date(cleaning.clean_transactions(edge))
    daily = {(str(r.invoice_date), r.Country): tuple(r)[2:] for r in marts.daily_summary(facts).collect()}
    assert daily == {
        ("2010-12-01", "United Kingdom"): (38.5, 14, 1, 1),
        ("2010-12-01", "France"): (10.0, 4, 1, 0),
        ("2010-12-05", "France"): (8.5, -1, 2, 1),
        ("2011-02-28", "Spain"): (6.0, 2, 2, 1),
    }
    weekday = [tuple(r) for r in marts.weekday_pattern(facts).collect()]
    assert weekday == [("Sunday", 1, 8.5, 2), ("Monday", 2, 6.0, 2), ("Wednesday", 4, 48.5, 2)]
    top = [tuple(r) for r in marts.top_countries(marts.daily_summary(facts, ordered=False)).collect()]
    assert top == [(1, "United Kingdom", 38.5, 1), (2, "France", 18.5, 3), (3, "Spain", 6.0, 2)]


def test_daily_summary_sorted_by_date_then_sales(spark, edge):
    facts = cleaning.with_partition_date(cleaning.clean_transactions(edge))
    rows = marts.daily_summary(facts).collect()
    keys = [(r.invoice_date, -r.total_sales_amount) for r in rows]
    assert keys == sorted(keys)


def test_cleaning_plan_has_no_shuffle_and_no_python(spark, edge):
    plan = cleaning.clean_transactions(edge)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_mart_reads_only_needed_columns(spark, data_root):
    from tillroll.sources import tables

    plan = marts.daily_summary(tables.loaded_lines(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Description" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "GreaterThan(sales_amount,0.0)" in plan


def test_observation_counts_lines_read_and_kept(spark, edge):
    from pyspark.sql import Observation

    seen = Observation("edge_cleaning")
    assert cleaning.clean_transactions(edge, observation=seen).count() == 10
    assert seen.get == {"lines": 14, "kept": 10}


def test_top_countries_keeps_only_the_best_rows_per_task(spark, data_root):
    from tillroll.sources import tables

    summary = marts.daily_summary(tables.loaded_lines(spark, f"{data_root}/sf0.001"), ordered=False)
    plan = marts.top_countries(summary)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
