"""The fact table and its mart follow the landed files; a second run changes nothing."""

from __future__ import annotations

import pytest

from tests.builders import daily_file, fact_row, facts_frame, lines_frame, listing_frame
from tillroll.operators.marts import daily_summary
from tillroll.plans import upkeep
from tillroll.plans.loading import LoadRejected, backfill
from tillroll.sources.warehouse import Warehouse

DAYS = [f"2010-12-0{d}" for d in range(1, 7)]


def _line(invoice, day, file_day, price="2.0"):
    return (invoice, "31470", "MUG", "1", f"{day} 08:00:00", price, "10001", "Norvale", daily_file(file_day))


def _lines(spark):
    # Lines made up for the test: a repeated one, and two late ones for a day without a file.
    rows = [_line(str(i), day, day) for i, day in enumerate(DAYS[1:5])]
    return lines_frame(spark, [*rows, rows[1], _line("late", DAYS[0], DAYS[1]), _line("late", DAYS[0], DAYS[1])])


def _listing(spark):
    return listing_frame(spark, [daily_file(day) for day in DAYS[1:]])


def _rows(frame):
    return sorted(map(str, map(tuple, frame.collect())))


def _report(frame):
    return {str(r.invoice_date): tuple(r)[1:] for r in frame.collect()}


@pytest.fixture()
def warehouse(spark, workdir):
    held = Warehouse(spark, f"{workdir}/wh")
    held.facts.create_if_absent()
    backfill(held, _lines(spark).where("InvoiceNo in ('0', '1')"), _listing(spark))
    # Made up: the first day twice, one late line, a day whose file is now empty, an outdated day.
    extra = [("0", 1, 2.0, DAYS[1]), ("late", 1, 2.0, DAYS[0]), ("own", 1, 2.0, DAYS[0]), ("gone", 1, 2.0, DAYS[5]), ("3", 1, 9.0, DAYS[4])]
    held.facts.append(facts_frame(spark, [fact_row(i, q, p, f"{day} 08:00:00") for i, q, p, day in extra]))
    held.daily_mart.create_if_absent().append(daily_summary(held.facts.read(), ordered=False))
    return held


def test_dates_with_files_are_put_right_and_others_only_completed(spark, warehouse):
    report = _report(upkeep.sync_fact_table(warehouse, _lines(spark), _listing(spark)))
    assert report == {
        DAYS[0]: (2, 0, 1, 3),
        DAYS[1]: (2, 1, 0, 1),
        DAYS[2]: (2, 0, 0, 2),
        DAYS[3]: (0, 0, 1, 1),
        DAYS[4]: (1, 1, 1, 1),
        DAYS[5]: (1, 1, 0, 0),
    }
    assert sorted(r.InvoiceNo for r in warehouse.facts.read().collect()) == ["0", "1", "1", "2", "3", "late", "late", "own"]
    assert _rows(warehouse.daily_mart.read()) == _rows(daily_summary(warehouse.facts.read()))
    rows = _rows(warehouse.facts.read())
    again = _report(upkeep.sync_fact_table(warehouse, _lines(spark), _listing(spark)))
    assert all(before == after and not removed and not added for before, removed, added, after in again.values())
    assert _rows(warehouse.facts.read()) == rows


def test_a_stop_before_the_mart_follows_is_made_good(spark, warehouse, monkeypatch):
    def stopped(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(upkeep, "refresh_daily_mart", stopped)
        with pytest.raises(OSError):
            upkeep.sync_fact_table(warehouse, _lines(spark), _listing(spark))
    upkeep.sync_fact_table(warehouse, _lines(spark), _listing(spark))
    assert _rows(warehouse.daily_mart.read()) == _rows(daily_summary(warehouse.facts.read()))


def test_a_bad_landed_line_changes_nothing(spark, warehouse):
    rows = _rows(warehouse.facts.read())
    bad = _lines(spark).unionByName(lines_frame(spark, [_line(None, DAYS[3], DAYS[3])]))
    with pytest.raises(LoadRejected):
        upkeep.sync_fact_table(warehouse, bad, _listing(spark))
    assert _rows(warehouse.facts.read()) == rows


def test_compaction_reports_files_per_date(spark, warehouse):
    rows = _rows(warehouse.facts.read())
    report = _report(upkeep.compact_fact_table(warehouse))
    assert report[DAYS[1]] == (2, 2, 1) and report[DAYS[5]] == (1, 1, 1)
    assert _rows(warehouse.facts.read()) == rows
