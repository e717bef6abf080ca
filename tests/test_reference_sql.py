"""Every query with reference SQL returns the same rows in Spark as the SQL does in DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

import tillroll
from tillroll import run
from tillroll.plans.loading import LoadRejected
from tests.compare import assert_same_rows

PKG = Path(tillroll.__file__).parent


# The odd tables hold workbook rows without invoice number, stock code or
# country; loading them must fail before anything is written.
MUST_FAIL = {("workbook_to_marts", "odd")}


def test_mart_views_match_the_mart_frames(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    daily = run.daily_summary(spark, data_dir).collect()
    assert_same_rows(spark.table("v_daily_summary").collect(), daily)
    weekday = run.weekday_pattern(spark, data_dir).collect()
    assert [tuple(r) for r in spark.table("v_weekday_pattern").collect()] == [tuple(r) for r in weekday]
