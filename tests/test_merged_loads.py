"""Merging the files of many loads keeps all rows, survives a stop and leaves each load replaceable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import fact_row, facts_frame
from tillroll.sources.files import Files
from tillroll.sources.warehouse import Warehouse

DAY1, DAY2 = "2010-12-01", "2010-12-02"


def _load(spark, number: int, *days: str):
    # Invoice lines made up for these tests.
    rows = facts_frame(spark, [fact_row(f"{number}-{day}", 1, 2.0, f"{day} 08:00:00") for day in days])
    return rows.withColumn("load_id", F.lit(f"load-{number}"))


@pytest.fixture()
def facts(spark, workdir):
    table = Warehouse(spark, f"{workdir}/wh").facts.create_if_absent()
    for number in range(4):
        table.append(_load(spark, number, DAY1, DAY2) if number else _load(spark, number, DAY1))
    table.append(_load(spark, 3, DAY1))
    return table


def _invoices(table):
    return sorted(r.InvoiceNo for r in table.read().collect())


def _files(table):
    return {str(r.invoice_date): (r.n_rows, r.n_files) for r in table.data_files().collect()}


def test_merging_keeps_all_rows_in_one_file_a_date(facts):
    rows, loads = _invoices(facts), sorted(map(tuple, facts.loads().collect()))
    assert _files(facts) == {DAY1: (5, 5), DAY2: (3, 3)}
    facts.merge_loads()
    assert _files(facts) == {DAY1: (5, 1), DAY2: (3, 1)}
    assert _invoices(facts) == rows
    assert sorted(map(tuple, facts.loads().collect())) == loads
    names = {f for r in facts.spark.table(facts.name).select("_metadata.file_path").distinct().collect() for f in r}
    facts.merge_loads()
    assert {f for r in facts.spark.table(facts.name).select("_metadata.file_path").distinct().collect() for f in r} == names


def test_large_dates_keep_several_files(facts):
    rows = _invoices(facts)
    facts.merge_loads(rows_per_file=2)
    assert _files(facts)[DAY1][1] <= 3 and _files(facts)[DAY2][1] <= 2
    assert _invoices(facts) == rows


def test_merged_loads_can_be_replaced_and_merged_again(spark, facts):
    facts.merge_loads()
    facts.replace_load("load-1", _load(spark, 9, DAY2))
    kept = [f"{n}-{DAY1}" for n in (0, 2, 3, 3)] + [f"{n}-{DAY2}" for n in (2, 3, 9)]
    assert _invoices(facts) == sorted(kept)
    facts.merge_loads()
    assert _invoices(facts) == sorted(kept) and {n for _, n in _files(facts).values()} == {1}
    for number in range(4):
        facts.replace_load(f"load-{number}", _load(spark, number, DAY1).limit(0))
    assert _invoices(facts) == []


def test_a_day_is_replaced_with_its_merged_loads(spark, facts):
    facts.merge_loads()
    for _ in range(2):
        facts.replace_day(DAY1, _load(spark, 7, DAY1, DAY2), "reload")
        assert _invoices(facts) == sorted([f"7-{DAY1}", f"7-{DAY2}"] + [f"{n}-{DAY2}" for n in (1, 2, 3)])


@pytest.mark.parametrize("moves", range(7))
def test_a_stop_at_any_move_loses_and_doubles_nothing(spark, facts, monkeypatch, moves):
    rows, move, done = _invoices(facts), Files.move, []

    def stopping(self, source, target):
        if len(done) == moves:
            raise OSError("stopped for the test")
        done.append(target)
        move(self, source, target)

    with monkeypatch.context() as patched:
        patched.setattr(Files, "move", stopping)
        if moves < 6:
            with pytest.raises(OSError):
                facts.merge_loads()
        else:
            facts.merge_loads()
    again = Warehouse(spark, facts.location.rpartition("/")[0]).facts.create_if_absent()
    assert _invoices(again) == rows
    again.merge_loads()
    assert _invoices(again) == rows and {n for _, n in _files(again).values()} == {1}
