"""Landed CSV files, master lists and the landing listing."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tillroll.sources import landing
from tests.builders import daily_file, lines_frame, listing_frame


def _sheet_rows():
    t = dt.datetime
    # Invented workbook rows; texts exercise quoting, commas, spaces and newlines.
    return [
        ("1", "00123", 'SAY "HI", MUG', 2, t(2010, 12, 1, 8, 0), 2.5, 10001.0, "Norvale"),
        ("1", "00123", "  two spaces  ", 1, t(2010, 12, 1, 8, 0), 2.5, 10001.0, "Norvale "),
        ("2", "44", "line one\nline two", 3, t(2010, 12, 2, 9, 0), 1.0, None, "Estmark"),
        ("3", "44", None, None, t(2011, 2, 28, 0, 0), 0.0, None, "Estmark"),
        ("4", "44", "late day", 1, t(2011, 2, 28, 9, 0), 1.0, None, "Estmark"),
        ("5", "44", "before", 1, t(2010, 11, 30, 9, 0), 1.0, None, "Estmark"),
        ("6", "44", "undated", 1, None, 1.0, None, "Estmark"),
    ]


def test_listing_is_classified(spark):
    paths = [
        "raw/transactions/transactions_2010-12-01.csv",
        "raw/transactions/transactions_2010-12-07.csv.tmp",
        "raw/transactions/transactions_2010-12-15 (1).csv",
        "raw/transactions/transactions_2011-02-29.csv",
        "raw/transactions/.keep",
        "raw/products.csv",
        "raw/countries.csv",
        "RAW/transactions/transactions_2010-12-01.csv",
    ]
    out = {r.path: (r.kind, r.file_date) for r in landing.landing_manifest(listing_frame(spark, paths)).collect()}
    assert out["raw/transactions/transactions_2010-12-01.csv"] == ("daily", dt.date(2010, 12, 1))
    assert out["raw/products.csv"] == ("master", None)
    assert all(out[p] == ("other", None) for p in paths[1:5] + paths[7:])


def test_missing_master_fails(spark):
    with pytest.raises(FileNotFoundError):
        landing.landing_manifest(listing_frame(spark, ["raw/products.csv"]))


def test_union_days_matches_columns_by_name(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "InvoiceNo string, Country string")
    b = spark.createDataFrame([("y", "2", "d")], "Country string, InvoiceNo string, Description string")
    rows = sorted(tuple(r) for r in landing.union_days([a, b]).collect())
    assert rows == [("1", "x", None), ("1", "x", None), ("2", "y", "d")]


def test_edge_lines_read_from_csv_text_clean_as_expected(spark, workdir):
    import os

    from tillroll.operators import cleaning

    # Invented lines written as landed CSV text, with a doubled quote and an embedded comma.
    text = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
900001,10001,RED MUG,6,2010-12-01 08:26:00,2.5,12001.0,United Kingdom
900001,10002A,"7"" FRAME, OAK",2,2010-12-01 08:26:00,4.25,12001.0,United Kingdom
900002,10001,RED MUG,4,2010-12-01 09:00:00,2.5,,France
C900003,10001,RED MUG,-1,2010-12-01 10:00:00,2.5,12001.0,United Kingdom
900005,10001,MUG RED ,oops,2010-12-02 09:00:00,2.5,12002.0,Germany
"""
    day = os.path.join(workdir, "raw", "transactions", "invoice_date=2010-12-01")
    os.makedirs(day)
    with open(os.path.join(day, "part-0.csv"), "w") as fh:
        fh.write(text)
    raw = landing.read_landed_day(spark, workdir, "2010-12-01")
    assert [r.Description for r in raw.collect()][1] == '7" FRAME, OAK'
    clean = cleaning.clean_transactions(raw).collect()
    assert sorted((r.InvoiceNo, r.StockCode, r.Quantity) for r in clean) == [("900001", "10001", 6), ("900001", "10002A", 2), ("900002", "10001", 4)]
    assert [r.CustomerID for r in clean if r.InvoiceNo == "900002"] == [None]


def _land_both_ways(spark, root):
    # Made-up lines: one flat day, one day folder, and a flat day with a fractional quantity.
    def line(invoice, text, quantity, at):
        return (invoice, "007", text, quantity, at, "1.5", "5.0", "Norvale")

    flat = [line("1", 'a "b",\nc ', "2", "2010-12-01 09:00:00"), line("C2", "x", "-1", "2010-12-01 09:00:00")]
    bad = [line("3", "x", "1.5", "2010-12-02 09:00:00"), line("4", "x", "1", "2010-12-02 09:00:00")]
    folder = [line("5", " é", "1", "2011-01-04 09:00:00"), line("6", "late", "1", "2011-01-03 09:00:00")]
    for rows, day in ((flat, "2010-12-01"), (bad, "2010-12-02")):
        landing.write_flat_csv(lines_frame(spark, rows, "").drop("source_file"), root, daily_file(day))
    landing.write_landed_lines(lines_frame(spark, folder, daily_file("2011-01-04")), root)


def test_flat_files_are_replaced_and_listed_with_their_records(spark, workdir):
    _land_both_ways(spark, workdir)
    one = lines_frame(spark, [("9", "1", "two\nlines", "1", "2010-12-02", "1", None, "N")], "").drop("source_file")
    landing.write_flat_csv(one, workdir, daily_file("2010-12-02"))
    landing.write_flat_csv(one.select("Country"), workdir, landing.COUNTRIES_PATH)
    counts = {r.path: r.n_lines for r in landing.line_counts(spark, workdir).collect()}
    assert counts[daily_file("2010-12-01")] == 2 and counts[daily_file("2010-12-02")] == 1 and counts[landing.COUNTRIES_PATH] == 1
    sizes = {r.path: r.size_bytes for r in landing.list_landing(spark, workdir).collect()}
    assert sizes[landing.COUNTRIES_PATH] == len("Country\nN\n")
    assert landing.read_landed_day(spark, workdir, "2010-12-02").first().Description == "two\nlines"


def test_flat_files_stay_whole_and_empty_lists_get_a_header(spark, workdir):
    rows = spark.range(7).select(F.col("id").cast("string").alias("InvoiceNo"), F.lit("a/b c.csv").alias("_file"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "2")
    try:
        landing.write_flat_csv(rows, workdir, F.col("_file"))
        landing.write_flat_csv(rows.drop("_file"), workdir, "list.csv", ("InvoiceNo",))
        landing.write_flat_csv(rows.drop("_file").where("false"), workdir, "none.csv", ("InvoiceNo",))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    texts = [Path(workdir, name).read_text() for name in ("a/b c.csv", "list.csv", "none.csv")]
    assert sorted(texts[0].split()) == sorted(["InvoiceNo", *"0123456"])
    assert texts[1:] == ["InvoiceNo\n0\n1\n2\n3\n4\n5\n6\n", "InvoiceNo\n"]
