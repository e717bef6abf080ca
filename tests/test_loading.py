"""Loading jobs: appends, validation before writing, reruns and request replay."""

from __future__ import annotations

from pathlib import Path

import pytest

from tillroll.operators import marts
from tillroll.plans import loading
from tillroll.plans.marts import publish_marts
from tillroll.sources.landing import MASTER_PATHS
from tillroll.sources.warehouse import Warehouse
from tests.builders import daily_file, fact_row, facts_frame, lines_frame, listing_frame

DAY1, DAY2, DAY3 = "2010-12-01", "2010-12-02", "2010-12-03"


def _lines(spark):
    # Invoice lines made up for these tests.
    rows = [
        ("1", "10", "MUG", "2", f"{DAY1} 09:00:00", "1.5", "10001.0", "Norvale", daily_file(DAY1)),
        ("1", "10", "MUG", "2", f"{DAY1} 09:00:00", "1.5", "10001.0", "Norvale", daily_file(DAY1)),
        ("C2", "11", "LAMP", "-1", f"{DAY1} 10:00:00", "3.0", None, "Norvale", daily_file(DAY1)),
        ("3", "12", "JUG", "x", f"{DAY2} 10:00:00", "3.0", None, "Estmark", daily_file(DAY2)),
        ("4", "12", "JUG", "1", f"{DAY2} 11:00:00", "3.0", None, "Estmark", daily_file(DAY2)),
        # a late line: dated the day before the file it landed in
        ("5", "13", "CUP", "3", f"{DAY1} 23:00:00", "2.0", "10002.0", "Estmark", daily_file(DAY2)),
        ("6", "13", "CUP", "1", f"{DAY3} 08:00:00", "2.0", None, "Norvale", daily_file(DAY3)),
        ("7", "13", "CUP", "1", f"{DAY3} 08:00:00", "2.0", None, "Norvale", "raw/transactions/transactions_2010-12-03 (1).csv"),
    ]
    return lines_frame(spark, rows)


def _listing(spark, *extra):
    return listing_frame(spark, [daily_file(DAY1), daily_file(DAY2), daily_file(DAY3), daily_file("2010-12-04"), *MASTER_PATHS, "raw/transactions/transactions_2010-12-03 (1).csv", *extra])


def _warehouse(spark, workdir, seed_rows=()):
    wh = Warehouse(spark, f"{workdir}/wh")
    wh.facts.create_if_absent()
    if seed_rows:
        wh.facts.append(facts_frame(spark, list(seed_rows)))
    return wh


def _table(wh):
    return sorted(tuple(r) for r in wh.facts.read().collect())


def test_load_day_appends_and_doubles_on_reload(spark, workdir):
    wh = _warehouse(spark, workdir)
    reply = loading.load_day(wh, _lines(spark), _listing(spark), DAY2).first()
    assert (reply.load_date, reply.rows_raw, reply.rows_loaded) == (DAY2, 3, 2)
    first = _table(wh)
    assert sorted(str(r[-1]) for r in first) == [DAY1, DAY2]
    loading.load_day(wh, _lines(spark), _listing(spark), DAY2)
    assert _table(wh) == sorted(first + first)


def test_load_day_needs_a_listed_file(spark, workdir):
    wh = _warehouse(spark, workdir)
    with pytest.raises(ValueError):
        loading.load_day(wh, _lines(spark), _listing(spark), None)
    with pytest.raises(FileNotFoundError):
        loading.load_day(wh, _lines(spark), _listing(spark), "2010-12-11")
    reply = loading.load_day(wh, _lines(spark), _listing(spark), "2010-12-04").first()
    assert (reply.rows_raw, reply.rows_loaded) == (0, 0)
    assert _table(wh) == []


def test_a_violation_fails_the_load_and_writes_nothing(spark, workdir):
    seed = [fact_row("9", 1, 1.0, f"{DAY1} 08:00:00")]
    wh = _warehouse(spark, workdir, seed)
    bad = _lines(spark).unionByName(lines_frame(spark, [(None, "10", "X", "1", f"{DAY3} 09:00:00", "1.0", None, "N", daily_file(DAY3))]))
    with pytest.raises(loading.LoadRejected):
        loading.backfill(wh, bad, _listing(spark))
    with pytest.raises(loading.LoadRejected):
        loading.full_refresh(wh, bad, _listing(spark))
    assert len(_table(wh)) == 1


def test_backfill_reports_every_landed_file_and_ignores_strays(spark, workdir):
    wh = _warehouse(spark, workdir)
    report = [tuple(r) for r in loading.backfill(wh, _lines(spark), _listing(spark)).collect()]
    assert [(str(d), raw, kept) for d, raw, kept in report] == [(DAY1, 3, 2), (DAY2, 3, 2), (DAY3, 1, 1), ("2010-12-04", 0, 0)]
    assert len(_table(wh)) == 5


def test_full_refresh_is_repeatable(spark, workdir):
    wh = _warehouse(spark, workdir, [fact_row("9", 1, 1.0, "2010-11-01 08:00:00")])
    once = sorted(tuple(r) for r in loading.full_refresh(wh, _lines(spark), _listing(spark)).collect())
    twice = sorted(tuple(r) for r in loading.full_refresh(wh, _lines(spark), _listing(spark)).collect())
    assert once == twice
    assert len(once) == 5 and all(r[0] != "9" for r in once)


def test_restart_backfill_skips_done_dates_and_second_run_appends_nothing(spark, workdir):
    wh = _warehouse(spark, workdir, [fact_row("9", 1, 1.0, f"{DAY1} 08:00:00")])
    loading.restart_backfill(wh, _lines(spark), _listing(spark))
    after = _table(wh)
    assert sorted(r[0] for r in after) == ["4", "5", "6", "9"]
    again = sorted(tuple(r) for r in loading.restart_backfill(wh, _lines(spark), _listing(spark)).collect())
    assert again == after


def test_reload_day_replaces_the_partition_and_is_repeatable(spark, workdir):
    seed = [fact_row("4", 1, 3.0, f"{DAY2} 11:00:00", "Estmark", None)] * 2 + [fact_row("8", 1, 1.0, f"{DAY1} 07:00:00")]
    wh = _warehouse(spark, workdir, seed)
    once = sorted(tuple(r) for r in loading.reload_day(wh, _lines(spark), _listing(spark), DAY2).collect())
    assert sorted(r[0] for r in once) == ["4", "5", "8"]
    twice = sorted(tuple(r) for r in loading.reload_day(wh, _lines(spark), _listing(spark), DAY2).collect())
    assert twice == once


def test_requests_are_answered_and_repeated_dates_loaded_twice(spark, workdir):
    wh = _warehouse(spark, workdir)
    # Request bodies made up for the test, including malformed ones.
    bodies = [
        (1, f'{{"date": "{DAY1}"}}'),
        (2, ""),
        (3, "{}"),
        (4, "not json"),
        (5, '{"day": "2010-12-01"}'),
        (6, '{"date": null}'),
        (7, '{ "date" : "2010-12-02" , "force": true }'),
        (8, '{"date": "2010/12/02"}'),
        (9, '{"date": "2010-12-11"}'),
        (10, f'{{"date": "{DAY1}"}}'),
    ]
    requests = spark.createDataFrame([(i, None, b) for i, b in bodies], "request_id bigint, received_at timestamp_ntz, body string")
    answers = [tuple(r) for r in loading.serve_load_requests(wh, requests, _lines(spark), _listing(spark)).collect()]
    assert answers == [
        (1, DAY1, 200, 3, 2),
        (2, None, 400, None, None),
        (3, None, 400, None, None),
        (4, None, 400, None, None),
        (5, None, 400, None, None),
        (6, None, 500, None, None),
        (7, DAY2, 200, 3, 2),
        (8, "2010/12/02", 500, None, None),
        (9, "2010-12-11", 500, None, None),
        (10, DAY1, 200, 3, 2),
    ]
    assert sorted(r[0] for r in _table(wh)) == ["1", "1", "1", "1", "4", "5"]


def test_materialized_mart_rewrites_only_touched_dates(spark, workdir):
    old = fact_row("8", 2, 5.0, "2010-11-30 07:00:00")
    wh = _warehouse(spark, workdir, [old])
    wh.daily_mart.create_if_absent().append(marts.daily_summary(wh.facts.read(), ordered=False))
    mart = loading.materialize_daily_summary(wh, _lines(spark), _listing(spark))
    got = {(str(r.invoice_date), r.Country): tuple(r)[2:] for r in mart.collect()}
    want = {(str(r.invoice_date), r.Country): tuple(r)[2:] for r in marts.daily_summary(wh.facts.read()).collect()}
    assert got == want
    assert got[("2010-11-30", "Norvale")] == (10.0, 2, 1, 1)


def test_views_see_rows_appended_later(spark, workdir):
    wh = _warehouse(spark, workdir, [fact_row("1", 1, 2.0, f"{DAY1} 08:00:00")])
    charts = publish_marts(wh.facts).collect()
    assert ("country", 1, "Norvale", 2.0) in [tuple(r) for r in charts]
    before = spark.table("v_daily_summary").collect()[0].total_sales_amount
    wh.facts.append(facts_frame(spark, [fact_row("2", 1, 3.0, f"{DAY1} 09:00:00")]))
    assert spark.table("v_daily_summary").collect()[0].total_sales_amount == before + 3.0
    assert spark.table("v_weekday_pattern").collect()[0].transaction_count == 2


def test_date_range_mart_prunes_partitions(spark, workdir):
    rows = [fact_row(str(i), 1, 2.0, f"2010-12-0{d} 10:00:00") for i, d in enumerate([1, 2, 3, 4, 5, 6])]
    wh = _warehouse(spark, workdir, rows)
    ranged = marts.daily_summary_range(wh.facts.read(), "2010-12-02", "2010-12-04")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(invoice_date" in plan
    assert sorted(str(r.invoice_date) for r in ranged.collect()) == ["2010-12-02", "2010-12-03", "2010-12-04"]
    assert marts.daily_summary_range(wh.facts.read(), "2010-12-05", "2010-12-02").count() == 0


def test_both_marts_total_the_same_sales(spark, data_root):
    from tillroll.sources import tables

    facts = tables.loaded_lines(spark, f"{data_root}/sf0.01")
    daily = marts.daily_summary(facts, ordered=False).agg({"total_sales_amount": "sum"}).first()[0]
    weekly = marts.weekday_pattern(facts).agg({"total_sales_amount": "sum"}).first()[0]
    assert daily == pytest.approx(weekly, rel=1e-12)


def test_reload_after_a_stop_half_way_does_not_double(spark, workdir):
    wh = _warehouse(spark, workdir, [fact_row("8", 1, 1.0, f"{DAY1} 07:00:00")])
    # The earlier run stopped after it had replaced the day and before it added the late line.
    lines = _lines(spark)
    on_time = lines.where("InvoiceNo <> '5'")
    loading.reload_day(wh, on_time, _listing(spark), DAY2)
    once = sorted(map(tuple, loading.reload_day(wh, lines, _listing(spark), DAY2).collect()))
    assert [r[0] for r in once] == ["4", "5", "8"]
    assert sorted(map(tuple, loading.reload_day(wh, lines, _listing(spark), DAY2).collect())) == once


def test_reload_of_a_corrected_file_replaces_its_late_lines(spark, workdir):
    wh = _warehouse(spark, workdir, [fact_row("8", 1, 1.0, f"{DAY1} 07:00:00")])
    loading.reload_day(wh, _lines(spark), _listing(spark), DAY2)
    late = [(n, "13", "CUP", "1", f"{day} 22:00:00", "2.0", None, "Estmark", daily_file(DAY2)) for n, day in (("51", DAY1), ("52", "2010-11-30"))]
    corrected = _lines(spark).where("InvoiceNo <> '5'").unionByName(lines_frame(spark, late))
    got = loading.reload_day(wh, corrected, _listing(spark), DAY2).collect()
    assert sorted(r.InvoiceNo for r in got) == ["4", "51", "52", "8"]
    got = loading.reload_day(wh, _lines(spark).where("InvoiceNo <> '5'"), _listing(spark), DAY2).collect()
    assert sorted(r.InvoiceNo for r in got) == ["4", "8"]


def test_restart_loads_a_file_with_only_late_lines_once(spark, workdir):
    wh = _warehouse(spark, workdir, [fact_row("8", 1, 1.0, f"{DAY1} 07:00:00")])
    lines = _lines(spark).where("InvoiceNo = '5'")
    once = sorted(map(tuple, loading.restart_backfill(wh, lines, _listing(spark)).collect()))
    assert [r[0] for r in once] == ["5", "8"]
    assert sorted(map(tuple, loading.restart_backfill(wh, lines, _listing(spark)).collect())) == once


def test_full_refresh_empties_old_dates_whatever_the_session_overwrites(spark, workdir):
    wh = _warehouse(spark, workdir, [fact_row("8", 1, 1.0, "2010-11-01 07:00:00")])
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    try:
        got = loading.full_refresh(wh, _lines(spark), _listing(spark)).collect()
    finally:
        spark.conf.unset(key)
    assert sorted(r.InvoiceNo for r in got) == ["1", "1", "4", "5", "6"]


def test_a_new_mart_covers_dates_loaded_before_it(spark, workdir):
    wh = _warehouse(spark, workdir, [fact_row("8", 1, 1.0, "2010-11-01 07:00:00")])
    got = loading.materialize_daily_summary(wh, _lines(spark), _listing(spark)).collect()
    assert {str(r.invoice_date) for r in got} == {"2010-11-01", DAY1, DAY2, DAY3}


def test_quarantine_without_rejected_lines_is_empty(spark, workdir):
    wh = _warehouse(spark, workdir)
    assert loading.quarantine_rejected(wh, _lines(spark).where("InvoiceNo = '1'")).collect() == []


def test_requests_must_be_one_json_object(spark):
    # Made-up request bodies.
    bodies = ['{"date": "2010-12-01"}', ' {"a": 1, "date": null} ', "{'date': '2010-12-01'}", '{"date": "2010-12-01"} junk', '{"date": "x"}, {}', "[]", "", None]
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    parsed = loading.parse_request()
    got = frame.select(parsed["has_date"].alias("h"), parsed["requested_date"].alias("d")).collect()
    assert [tuple(r) for r in got] == [(True, "2010-12-01"), (True, None)] + [(False, None)] * 6


def test_marts_sum_tiny_and_very_large_amounts(spark):
    rows = [fact_row(str(i), 1, 0.00004, f"{DAY1} 08:00:00") for i in range(4)] + [fact_row("9", 1, 2e14, f"{DAY2} 08:00:00")]
    got = {str(r.invoice_date): r.total_sales_amount for r in marts.daily_summary(facts_frame(spark, rows)).collect()}
    assert got == {DAY1: pytest.approx(0.00016), DAY2: 2e14}


def test_a_load_reads_its_lines_once_and_leaves_no_stage(spark, workdir):
    wh = _warehouse(spark, workdir)
    path = f"{workdir}/lines"
    _lines(spark).write.parquet(path)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    lines = spark.read.parquet(path)
    loading.backfill(wh, lines.mapInArrow(counted, lines.schema), _listing(spark)).collect()
    assert reads.value == lines.count()
    assert [p.name for p in Path(f"{workdir}/wh/transactions_staged").iterdir()] == []
    assert Warehouse(spark, f"{workdir}/wh").facts.create_if_absent().read().count() == 5


def test_a_rejected_load_changes_nothing(spark, workdir):
    wh = _warehouse(spark, workdir, [fact_row("1", 1, 1.0, f"{DAY1} 08:00:00")])
    before = _table(wh)
    bad = lines_frame(spark, [("9", None, "MUG", "1", f"{DAY1} 09:00:00", "1.5", None, "Norvale", daily_file(DAY1))])
    for load in (loading.backfill, loading.full_refresh):
        with pytest.raises(loading.LoadRejected):
            load(wh, _lines(spark).unionByName(bad), _listing(spark))
    assert _table(wh) == before
    assert [p.name for p in Path(f"{workdir}/wh/transactions_staged").iterdir()] == []
