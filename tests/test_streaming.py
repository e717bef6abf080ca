"""Streams give the batch answers and survive a stop and restart without loss or doubling."""

from __future__ import annotations

import pytest

from tillroll.operators import cleaning, marts
from tillroll.streaming import jobs
from tillroll.sources.warehouse import Warehouse
from tests.builders import daily_file, fact_row, facts_frame, lines_frame, listing_frame

DAYS = ["2010-12-01", "2010-12-02", "2010-12-03", "2010-12-05"]


def _day_lines(spark, day, late_from=None):
    # Lines made up for the test: five sales, a cancellation, a bad quantity, a repeat.
    rows = [
        (f"{day[-2:]}{i}", "31470", "MUG", str(i + 1), f"{day} 0{i}:00:00", "2.5", f"{10000 + i}.0" if i % 2 else None, "Norvale", daily_file(day))
        for i in range(5)
    ]
    rows.append(("C9", "1", "X", "-1", f"{day} 09:00:00", "1.0", None, "Norvale", daily_file(day)))
    rows.append(("99", "1", "X", "oops", f"{day} 09:00:00", "1.0", None, "Estmark", daily_file(day)))
    rows.append(rows[0])
    if late_from:
        rows.append(("77", "5", "LATE", "2", f"{late_from} 22:00:00", "4.0", "10009.0", "Estmark", daily_file(day)))
    return lines_frame(spark, rows)


def _arrive(spark, folder, day, late_from=None):
    _day_lines(spark, day, late_from).coalesce(1).write.mode("append").parquet(folder)


def _all_lines(spark):
    out = None
    for i, day in enumerate(DAYS):
        df = _day_lines(spark, day, DAYS[0] if i == 3 else None)
        out = df if out is None else out.unionByName(df)
    return out


def _feed_in_two_runs(spark, workdir, start):
    src = f"{workdir}/incoming"
    for i, day in enumerate(DAYS[:2]):
        _arrive(spark, src, day)
    start(jobs.landed_line_stream(spark, src, files_per_trigger=1)).awaitTermination()
    for i, day in enumerate(DAYS[2:], start=2):
        _arrive(spark, src, day, DAYS[0] if i == 3 else None)
    start(jobs.landed_line_stream(spark, src, files_per_trigger=1)).awaitTermination()


def test_ingest_resumes_without_loss_or_doubling(spark, workdir):
    warehouse, ckpt = Warehouse(spark, f"{workdir}/warehouse"), f"{workdir}/ckpt"
    _feed_in_two_runs(spark, workdir, lambda s: jobs.ingest_lines(warehouse, s, ckpt))
    got = sorted(tuple(r) for r in warehouse.facts.read().collect())
    want = sorted(tuple(r) for r in cleaning.with_partition_date(cleaning.clean_transactions(_all_lines(spark))).collect())
    assert got == want
    late = [r for r in got if r[0] == "77"]
    assert late and str(late[0][-1]) == DAYS[0]


def test_ingest_stops_on_a_rule_break(spark, workdir):
    src = f"{workdir}/incoming"
    lines_frame(spark, [(None, "1", "X", "1", "2010-12-01", "1.0", None, "N", daily_file("2010-12-01"))]).write.parquet(src)
    warehouse = Warehouse(spark, f"{workdir}/warehouse")
    query = jobs.ingest_lines(warehouse, jobs.landed_line_stream(spark, src), f"{workdir}/ckpt")
    with pytest.raises(Exception):
        query.awaitTermination()
    assert warehouse.facts.read().count() == 0


def test_a_replayed_batch_adds_only_what_is_missing(spark, workdir):
    src, warehouse = f"{workdir}/incoming", Warehouse(spark, f"{workdir}/warehouse")
    _arrive(spark, src, DAYS[1], late_from=DAYS[0])

    def ingest(checkpoint):
        # A new checkpoint numbers the batch as before, like a stop before the batch was noted.
        jobs.ingest_lines(warehouse, jobs.landed_line_stream(spark, src), f"{workdir}/{checkpoint}").awaitTermination()
        return sorted(map(tuple, warehouse.facts.read().collect()))

    whole = ingest("first")
    assert len(whole) == 7
    assert ingest("replay") == whole
    warehouse.facts._overwrite(f"invoice_date = DATE'{DAYS[0]}', load_id", facts_frame(spark, []))
    assert len(warehouse.facts.read().collect()) == 6
    assert ingest("replay of a batch stopped half-way") == whole
    warehouse.facts.append(warehouse.facts.read())
    warehouse.facts.merge_loads()
    assert ingest("replay after a merge") == sorted(whole + whole)


def test_daily_sales_resumes_and_updates_late_dates(spark, workdir):
    state, ckpt = f"{workdir}/state", f"{workdir}/ckpt"
    _feed_in_two_runs(spark, workdir, lambda s: jobs.daily_sales(s, state, ckpt))
    got = sorted(tuple(r) for r in jobs.read_daily_sales(spark, state).collect())
    facts = cleaning.with_partition_date(cleaning.clean_transactions(_all_lines(spark)))
    want = sorted(tuple(r) for r in marts.daily_summary(facts, ordered=False).collect())
    assert got == want


def test_anomaly_counts_per_file(spark, workdir):
    src, out = f"{workdir}/incoming", f"{workdir}/counts"
    for day in DAYS:
        _arrive(spark, src, day)
    jobs.anomaly_counts(jobs.landed_line_stream(spark, src, files_per_trigger=2), out, f"{workdir}/ckpt").awaitTermination()
    got = {r.source_file: tuple(r)[1:] for r in spark.read.parquet(out).collect()}
    assert got == {daily_file(d): (8, 1, 0, 1, 2) for d in DAYS}


def test_requests_stream_answers_once_across_restarts(spark, workdir):
    lines = _all_lines(spark)
    listing = listing_frame(spark, [daily_file(d) for d in DAYS])
    req_dir = f"{workdir}/requests"

    def arrive(rows):
        spark.createDataFrame([(i, None, b) for i, b in rows], "request_id bigint, received_at timestamp_ntz, body string").coalesce(1).write.mode("append").parquet(req_dir)

    # A file that nobody may load: its quantity is fractional. Made up, as are all lines here.
    bad = lines_frame(spark, [("1", "10", "MUG", "1.5", "2010-12-05 09:00:00", "1.0", None, "Norvale", daily_file("2010-12-05"))])
    lines = lines.unionByName(bad)
    listing = listing.unionByName(listing_frame(spark, [daily_file("2010-12-05")]))
    warehouse = Warehouse(spark, f"{workdir}/warehouse")
    warehouse.facts.create_if_absent().append(facts_frame(spark, [fact_row("9", 1, 1.0, "2010-12-01 08:00:00")]))

    def run(checkpoint="ckpt"):
        stream = jobs.request_stream(spark, req_dir)
        jobs.serve_requests(warehouse, stream, lines, listing, f"{workdir}/answers", f"{workdir}/{checkpoint}").awaitTermination()

    arrive([(1, '{"date": "2010-12-01"}'), (2, "{}")])
    run()
    arrive([(3, '{"date": "2010-12-01"}'), (4, '{"date": "2010-12-04"}'), (5, '{"date": "2010-12-05"}')])
    run()
    run()
    answers = sorted(tuple(r) for r in jobs.read_answers(spark, f"{workdir}/answers").collect())
    assert answers == [(1, "2010-12-01", 200, 8, 6), (2, None, 400, None, None), (3, "2010-12-01", 200, 8, 6), (4, "2010-12-04", 500, None, None), (5, "2010-12-05", 500, None, None)]
    assert warehouse.facts.read().count() == 13


def test_anomaly_counts_resume_across_restarts(spark, workdir):
    src, out, ckpt = f"{workdir}/incoming", f"{workdir}/counts", f"{workdir}/ckpt"
    for day in DAYS[:2]:
        _arrive(spark, src, day)
    jobs.anomaly_counts(jobs.landed_line_stream(spark, src, files_per_trigger=1), out, ckpt).awaitTermination()
    for day in DAYS[2:]:
        _arrive(spark, src, day)
    jobs.anomaly_counts(jobs.landed_line_stream(spark, src, files_per_trigger=1), out, ckpt).awaitTermination()
    got = {r.source_file: tuple(r)[1:] for r in spark.read.parquet(out).collect()}
    assert got == {daily_file(d): (8, 1, 0, 1, 2) for d in DAYS}
