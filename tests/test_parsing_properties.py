"""The number and time parsers agree with plain Python definitions on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions import parse_decimal, parse_invoice_time

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_decimal(text: str):
    if not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def python_time(text: str):
    for layout, size in (("%Y-%m-%d %H:%M:%S", 19), ("%Y-%m-%d", 10)):
        if len(text) == size and re.fullmatch(r"[0-9-: ]+", text):
            try:
                return dt.datetime.strptime(text, layout)
            except ValueError:
                return None
    return None


number_text = st.text(alphabet="0123456789+-.eE ,x\n", min_size=0, max_size=8)
time_text = st.one_of(
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.builds(
        lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1900, 2100), st.integers(1, 12), st.integers(1, 31), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    ),
    st.text(alphabet="0123456789-: T\n", max_size=20),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_text, min_size=1, max_size=200))
def test_decimal_parser(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select("s", parse_decimal("s").alias("v")).collect()
    for r in rows:
        assert r.v == python_decimal(r.s), r.s


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_text, min_size=1, max_size=200))
def test_time_parser(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select("s", parse_invoice_time("s").alias("v")).collect()
    for r in rows:
        assert r.v == python_time(r.s), r.s


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=-1e12, max_value=1e12, allow_nan=False), min_size=1, max_size=100))
def test_customer_numbers_truncate_like_python(spark, numbers):
    from tillroll.functions import customer_id_text

    texts = [repr(x) for x in numbers]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select("s", customer_id_text("s").alias("v")).collect()
    for r in rows:
        assert r.v == str(int(float(r.s))), r.s


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-(10**20), 10**20), st.sampled_from(["", ".", ".0", ".99"])), min_size=1, max_size=100))
def test_long_customer_numbers_keep_every_digit(spark, numbers):
    from tillroll.functions import customer_id_text

    rows = spark.createDataFrame([(f"{n}{rest}", str(n)) for n, rest in numbers], "s string, want string")
    assert all(r.v == r.want for r in rows.select("want", customer_id_text("s").alias("v")).collect())


def test_dates_come_from_whole_file_names(spark):
    from tillroll.functions import daily_file_date

    names = ["a/transactions_2010-12-01.csv", "transactions_2010-12-01.csv", "a/old_transactions_2010-12-01.csv", "transactions_2010-12-01.csv\n"]
    frame = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in frame.select(daily_file_date("s", whole_path=False)).collect()]
    assert got == [dt.date(2010, 12, 1)] * 2 + [None] * 2
