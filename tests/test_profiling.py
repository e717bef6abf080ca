"""Profiles checked against brute-force answers computed in the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillroll.operators import marts, profiling, quality
from tests.builders import fact_row, facts_frame, lines_frame


def _values(spark, data: dict[str, list[float]]):
    rows = [(name, float(v)) for name, vals in data.items() for v in vals]
    return spark.createDataFrame(rows, "column_name string, value double")


def test_exact_quartiles_interpolate(spark):
    q = profiling.exact_quantiles(_values(spark, {"a": [1, 2, 3, 10]})).first()
    assert (q.q25, q.q50, q.q75) == (1.75, 2.5, 4.75)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quartiles_match_numpy(spark, seed):
    rng = random.Random(seed)
    data = {
        "skewed": [rng.choice([1, 1, 1, 2, 3]) * rng.choice([1, 10]) for _ in range(3000)] + [rng.uniform(-5, 5) for _ in range(500)],
        "spread": [rng.gauss(0, 100) for _ in range(2500)],
        "single": [7.0],
    }
    got = {r.column_name: (r.q25, r.q50, r.q75) for r in profiling.exact_quantiles(_values(spark, data)).collect()}
    for name, vals in data.items():
        want = tuple(np.quantile(np.array(vals), [0.25, 0.5, 0.75], method="linear"))
        assert got[name] == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_describe_numeric_handles_no_values(spark):
    rows = [("1", "10", "X", "x", "2010-12-01", "NaN", None, "N")]
    out = {r.column_name: r for r in profiling.describe_numeric(lines_frame(spark, rows, "f")).collect()}
    assert out["Quantity"].n == 0 and out["Quantity"].mean is None and out["Quantity"].q50 is None
    assert out["UnitPrice"].n == 0


def test_describe_categorical_breaks_ties_by_smallest_value(spark):
    rows = [(inv, "B", "x", "1", "2010-12-01", "1", None, "N") for inv in ("2", "2", "1", "1", "NA")]
    out = {r.column_name: r for r in profiling.describe_categorical(lines_frame(spark, rows, "f")).collect()}
    assert (out["InvoiceNo"].n, out["InvoiceNo"].n_distinct, out["InvoiceNo"].top, out["InvoiceNo"].freq) == (4, 2, "1", 2)
    assert (out["CustomerID"].n, out["CustomerID"].top, out["CustomerID"].freq) == (0, None, 0)


def test_weekday_counts_always_has_seven_rows(spark):
    rows = [("1", "1", "x", "1", d, "1", None, "N") for d in ("2010-12-06 10:00:00", "2010-12-07", "2010-12-07", "bad")]
    out = [tuple(r) for r in profiling.weekday_counts(lines_frame(spark, rows, "f")).collect()]
    assert out == [(1, "Monday", 1), (2, "Tuesday", 2), (3, "Wednesday", None), (4, "Thursday", None), (5, "Friday", None), (6, "Saturday", None), (7, "Sunday", None)]


def test_top_values_bounds(spark):
    rng = random.Random(7)
    stock = ["31470"] * 3000 + [f"{rng.randint(0, 400):05d}" for _ in range(7000)]
    countries = ["Norvale"] * 6000 + [rng.choice(["Estmark", "Valdoria", "Dunmere"]) for _ in range(3950)] + [f"Rare{i}" for i in range(50)]
    rows = [(str(i // 20), s, "d", "1", "2010-12-01", "1", None, c) for i, (s, c) in enumerate(zip(stock, countries))]
    df = lines_frame(spark, rows, "f").repartition(6)
    got = {(r.column_name, r.value): r.est_count for r in profiling.top_values_approx(df).collect()}
    for col, vals in (("StockCode", stock), ("Country", countries)):
        exact = Counter(vals)
        n = len(vals)
        for value, count in exact.items():
            if count >= 0.01 * n:
                assert (col, value) in got
            if (col, value) in got:
                assert count >= 0.005 * n
                assert abs(got[(col, value)] - count) <= 0.005 * n


def test_daily_summary_approx_within_bounds(spark):
    rng = random.Random(3)
    rows = [fact_row(str(rng.randint(0, 3000)), 1, 2.0, f"2010-12-0{rng.randint(1, 3)} 10:00:00", rng.choice(["Norvale", "Estmark"]), str(rng.randint(0, 500)) if rng.random() < 0.7 else None) for _ in range(20000)]
    facts = facts_frame(spark, rows)
    exact = {(r.invoice_date, r.Country): r for r in marts.daily_summary(facts).collect()}
    approx = {(r.invoice_date, r.Country): r for r in marts.daily_summary(facts, sketch_lg_k=marts.APPROX_SKETCH_LG_K).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.total_sales_amount, a.total_quantity) == (e.total_sales_amount, e.total_quantity)
        for col in ("transaction_count", "unique_customers"):
            x, y = getattr(e, col), getattr(a, col)
            assert abs(x - y) <= (1 if x < 20 else round(0.05 * x))


def test_duplicates_count_nulls_as_equal(spark):
    row = ("1", "10", None, "1", "2010-12-01", "1", None, "N", "f")
    out = quality.duplicate_lines(lines_frame(spark, [row, row, row]))
    assert [r.copies for r in out.collect()] == [3]


def test_whole_rows_are_dealt_out_before_they_are_grouped(spark):
    # Grouping them where they are read would keep every different row of a file in memory.
    rows = [(str(i), "10", "MUG", "1", "2010-12-01", "1", None, "N", "f") for i in range(20)]
    facts = facts_frame(spark, [fact_row("1", 1, 2.0, "2010-12-01 10:00:00")])
    for out in (quality.duplicate_lines(lines_frame(spark, rows)), quality.fact_duplicate_rows(facts)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_a_very_common_line_is_counted_before_and_after_the_shuffle(spark):
    common = ("1", "10", None, "1", "2010-12-01", "1", None, "N", "f")
    rows = [common if i % 2 else (str(i), *common[1:]) for i in range(30_000)]
    lines = lines_frame(spark, rows).repartition(3)
    assert [tuple(r) for r in quality.duplicate_lines(lines).collect()] == [(*common, 15_000)]
    columns = {name: [r[i] for r in rows] for i, name in enumerate(lines.columns)}
    (batch,) = quality._count_within_batches([pa.RecordBatch.from_pydict(columns)])
    assert batch.num_rows == 15_001 and max(batch["copies"].to_pylist()) == 15_000


def test_positive_and_negative_zero_are_copies(spark):
    row = fact_row("1", 0, 2.0, "2010-12-01 10:00:00")
    negative = (*row[:8], -0.0, row[9])
    out = quality.fact_duplicate_rows(facts_frame(spark, [row, negative] * 2).repartition(4)).collect()
    assert [(r.n_rows, r.n_distinct, r.n_surplus) for r in out] == [(4, 1, 3)]


def test_fact_duplicate_rows_match_brute_force(spark):
    base = [
        fact_row("1", 1, 2.0, "2010-12-01 10:00:00", customer=None),
        fact_row("1", 1, 2.0, "2010-12-01 10:00:00", customer=None, description=None),
        fact_row("2", 3, 1.0, "2010-12-01 11:00:00"),
        fact_row("3", 1, 1.0, "2010-12-02 11:00:00"),
    ]
    rows = base + [base[0], base[0], base[2], base[3]]
    got = {str(r.invoice_date): (r.n_rows, r.n_distinct, r.n_surplus) for r in quality.fact_duplicate_rows(facts_frame(spark, rows)).collect()}
    want = {}
    for day in {str(r[-1]) for r in rows}:
        day_rows = [r for r in rows if str(r[-1]) == day]
        want[day] = (len(day_rows), len(set(day_rows)), len(day_rows) - len(set(day_rows)))
    assert got == want


def test_every_landed_line_is_cancelled_invalid_or_loaded(spark, data_root):
    from tillroll.sources import tables

    sf = f"{data_root}/sf0.01"
    rows = quality.load_reconciliation(tables.invoice_lines(spark, sf), tables.landing_listing(spark, sf)).collect()
    assert rows and all(r.rows_raw == r.rows_cancelled + r.rows_invalid + r.rows_loaded for r in rows)
    assert all(0 <= r.rows_late <= r.rows_loaded for r in rows)


def test_daily_summary_approx_within_bounds_on_real_tables(spark, data_root):
    from tillroll import run

    exact = {(r.invoice_date, r.Country): r for r in run.daily_summary(spark, f"{data_root}/sf0.1").collect()}
    approx = {(r.invoice_date, r.Country): r for r in run.daily_summary_approx(spark, f"{data_root}/sf0.1").collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for col in ("transaction_count", "unique_customers"):
            x, y = getattr(e, col), getattr(approx[k], col)
            assert abs(x - y) <= (1 if x < 20 else round(0.05 * x)), (k, col, x, y)


def test_top_values_bounds_on_real_tables(spark, data_root):
    from pyspark.sql import functions as F

    from tillroll.functions import null_if_missing
    from tillroll.sources import tables

    lines = tables.invoice_lines(spark, f"{data_root}/sf0.1")
    got = {(r.column_name, r.value): r.est_count for r in profiling.top_values_approx(lines).collect()}
    for col in profiling.CATEGORICAL_COLUMNS:
        values = lines.select(null_if_missing(col).alias("v")).where(F.col("v").isNotNull())
        n = values.count()
        exact = {r.v: r["count"] for r in values.groupBy("v").count().where(F.col("count") >= 0.005 * n).collect()}
        for value, count in exact.items():
            if count >= 0.01 * n:
                assert (col, value) in got
        for (c, value), est in got.items():
            if c == col:
                assert value in exact and abs(est - exact[value]) <= 0.005 * n
