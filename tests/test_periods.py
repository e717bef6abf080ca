"""Order values, bitmaps and trailing counts of periods against plain versions."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from tests.builders import fact_row, facts_frame
from tillroll import run
from tillroll.operators import periods
from tillroll.sources import tables


def test_quartiles_are_orders_of_about_the_right_rank(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    orders: dict[str, list] = {}
    for row in tables.loaded_lines(spark, data_dir).where("sales_amount > 0").collect():
        date, amount = orders.get(row.InvoiceNo, (row.invoice_date, 0.0))
        orders[row.InvoiceNo] = [min(date, row.invoice_date), amount + row.sales_amount]
    groups = defaultdict(list)
    for date, amount in orders.values():
        groups["week", date - timedelta(days=date.weekday())].append(amount)
        groups["month", date.replace(day=1)].append(amount)
        groups["all", min(d for d, _ in orders.values())].append(amount)
    found = run.order_value_quartiles(spark, data_dir).collect()
    assert {(r.period, r.start_date): r.n_orders for r in found} == {key: len(values) for key, values in groups.items()}
    for row in found:
        values = sorted(groups[row.period, row.start_date])
        for share, value in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            low, high = bisect_left(values, value * (1 - 1e-9)), bisect_right(values, value * (1 + 1e-9)) - 1
            assert low <= high
            wanted, room = share * (len(values) - 1), 1 + 0.01 * len(values)
            assert low - room <= wanted <= high + room


def test_periods_of_repeated_rows_and_of_no_rows(spark):
    # Made-up lines: a guest, a customer in two countries, a repeated line and a gap of 40 days.
    rows = [
        fact_row("1", 1, 2.0, "2010-11-01 09:00:00"),
        fact_row("1", 1, 2.0, "2010-11-01 09:00:00"),
        fact_row("2", 1, 2.0, "2010-11-05 09:00:00", "Estmark"),
        fact_row("3", 1, 2.0, "2010-12-15 09:00:00", customer=None),
        fact_row("4", -1, 2.0, "2010-12-20 09:00:00"),
    ]
    found = {(str(r.date), r.Country): tuple(r)[2:] for r in periods.trailing_customers(facts_frame(spark, rows)).collect()}
    assert found["2010-11-05", None] == (1, 1, 2, 2)
    assert found["2010-11-08", None] == (1, 1, 1, 2)
    assert found["2010-11-28", "Norvale"] == (0, 1, 0, 1)
    assert ("2010-11-29", "Norvale") not in found and ("2010-12-03", None) not in found
    assert found["2010-12-15", "Norvale"] == (0, 0, 1, 1)
    assert max(date for date, _ in found) == "2010-12-15"
    none = facts_frame(spark, [])
    assert periods.trailing_customers(none).isEmpty()
    assert periods.daily_bitmaps(none).isEmpty()
    assert periods.order_value_quartiles(periods.daily_order_values(none)).isEmpty()
