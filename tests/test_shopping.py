"""Customer and product marts on a few invented rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tests.builders import fact_row, facts_frame, lines_frame
from tillroll.operators import shopping
from tillroll.operators.running import with_running_totals


def test_running_totals_follow_the_order(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 AS amount").repartition(5)
    got = with_running_totals(rows, [rows["id"]], upto="amount").collect()
    want = 0
    for row in sorted(got):
        want += row.id % 7
        assert (row.upto, row.all_upto) == (want, sum(i % 7 for i in range(1000)))


def test_equal_customers_score_the_same(spark):
    rows = [fact_row(str(i), 1, price, "2010-12-01 09:00:00", customer=c) for i, (c, price) in enumerate([("a", 10.0), ("b", 20.0), ("c", 20.0), ("d", 40.0)])]
    got = {r.CustomerID: r.monetary_score for r in shopping.customer_rfm(facts_frame(spark, rows)).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4}


def test_marts_of_an_empty_table_are_empty(spark):
    empty = facts_frame(spark, [])
    for mart in (shopping.customer_rfm, shopping.product_sales_ranking, shopping.basket_rules):
        assert mart(empty).collect() == []


def test_a_cancellation_finds_the_latest_earlier_purchase(spark):
    def line(invoice, quantity, at, customer="5.0"):
        return (invoice, "10", "MUG", quantity, at, "1.0", customer, "Norvale")

    rows = [
        line("2", "3", "2010-12-01 09:00:00"),
        line("1", "4", "2010-12-01 09:00:00"),
        line("3", "9", "2010-12-03 10:00:00"),
        line("C4", "-1", "2010-12-03 10:00:00"),
        line("C4", "-1", "2010-12-03 10:00:00"),
        line("C5", "-1", "2010-12-03 10:00:01"),
        line("C6", "-1", "2010-12-03 11:00:00", None),
        line("C7", "-1", "2010-11-30 11:00:00"),
    ]
    got = shopping.trace_cancellations(lines_frame(spark, rows, "x")).collect()
    told = {r.InvoiceNo: (r.quantity_cancelled, r.purchase_invoice, r.purchased_at, r.quantity_purchased) for r in got}
    assert told == {
        "C4": (2, "1", dt.datetime(2010, 12, 1, 9), 4),
        "C5": (1, "3", dt.datetime(2010, 12, 3, 10), 9),
        "C6": (1, None, None, None),
        "C7": (1, None, None, None),
    }


def test_unknown_customers_and_products_trace_to_no_purchase(spark):
    # Sales and cancellations made up for the test, some without a product or customer.
    who = [("10", "5.0"), ("10", None), (None, "5.0"), (None, None), ("NA", "5"), ("10", "nan")]
    rows = [
        (invoice, stock, "MUG", quantity, f"2010-12-0{day} 09:00:00", "1.0", customer, "Norvale")
        for stock, customer in who
        for invoice, quantity, day in [("1", "2", 1), ("1", "2", 1), ("2", "3", 2), ("C3", "-1", 2), ("C4", "-1", 4)]
    ]
    got = shopping.trace_cancellations(lines_frame(spark, rows, "x")).collect()
    told = {(r.InvoiceNo, r.StockCode, r.CustomerID): (r.quantity_cancelled, r.purchase_invoice, r.quantity_purchased) for r in got}
    assert len(got) == len(told) == 8
    assert told.pop(("C3", "10", "5")) == (1, "1", 4)
    assert told.pop(("C4", "10", "5")) == (1, "2", 3)
    # Nulls and texts that mean none are alike, so such lines add up to one item.
    assert set(told.values()) == {(1, None, None), (2, None, None)}
    assert shopping.trace_cancellations(lines_frame(spark, [], "x")).collect() == []


def test_tracing_reads_lines_once_and_moves_them_twice(spark):
    plan = shopping.trace_cancellations(lines_frame(spark, [], "x"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ") == 1 and plan.count("Exchange ") == 2 and "Join" not in plan


def test_returns_settle_like_taking_them_one_by_one(spark):
    # Sales and cancellations made up at random: few times, so that many fall together.
    draw, rows = random.Random(7), []
    for n in range(900):
        at = dt.datetime(2010, 12, draw.randint(1, 4), draw.randint(9, 11))
        cancelled = draw.random() < 0.45
        quantity = draw.randint(-6, 1) if cancelled else draw.randint(1, 5)
        rows.append((f"{'C' * cancelled}{draw.randint(1, 400)}", draw.choice("ab"), "MUG", str(quantity), str(at), "1.5", draw.choice(["1", "2", "3", None]), "Norvale"))
    items = Counter()
    for invoice, stock, _, quantity, at, _, customer, _ in rows:
        items[invoice, stock, customer, at] += int(quantity)
    left = {item: n for item, n in items.items() if item[0][0] != "C"}
    for invoice, stock, customer, at in sorted((i for i in items if i[0][0] == "C"), key=lambda i: (i[3], i[0])):
        due = -items[invoice, stock, customer, at]
        earlier = sorted(i for i in left if customer and i[1:3] == (stock, customer) and i[3] < at)
        for item in sorted(earlier, key=lambda i: i[3], reverse=True):
            taken = max(0, min(due, left[item]))
            left[item] -= taken
            due -= taken
    got = shopping.net_purchases(lines_frame(spark, rows, "x")).collect()
    told = {(r.InvoiceNo, r.StockCode, r.CustomerID, str(r.purchased_at)): (r.quantity_sold, r.quantity_sold - r.quantity_returned) for r in got}
    assert told == {item: (items[item], n) for item, n in left.items()} and len(got) == len(left)
    assert all(r.gross_sales == 1.5 * r.quantity_sold and abs(r.net_sales - 1.5 * (r.quantity_sold - r.quantity_returned)) < 1e-9 for r in got)
    assert shopping.net_purchases(lines_frame(spark, [], "x")).collect() == []


def test_nothing_comes_back_of_unknown_customers_and_products(spark):
    # Sales and cancellations made up for the test, some without a product or customer.
    who = [("10", "5.0"), ("10", None), (None, "5.0"), (None, None)]
    rows = [
        (invoice, stock, "MUG", quantity, f"2010-12-0{day} 09:00:00", "2.0", customer, "Norvale")
        for stock, customer in who
        for invoice, quantity, day in [("1", "2", 1), ("1", "2", 1), ("2", "3", 2), ("C3", "-4", 3)]
    ]
    got = shopping.net_purchases(lines_frame(spark, rows, "x")).collect()
    told = {(r.InvoiceNo, r.StockCode, r.CustomerID): (r.quantity_sold, r.quantity_returned, r.net_sales) for r in got}
    assert len(got) == len(told) == 8
    assert (told.pop(("1", "10", "5")), told.pop(("2", "10", "5"))) == ((4, 1, 6.0), (3, 3, 0.0))
    assert set(told.values()) == {(4, 0, 8.0), (3, 0, 6.0)}


def test_settling_shuffles_lines_once_for_items_and_once_for_days(spark):
    plan = shopping.net_purchases(lines_frame(spark, [], "x"))._jdf.queryExecution().executedPlan().toString()
    # The other two carry totals of days.
    assert plan.count("Scan ") == 2 and plan.count("Exchange ") == 4


def test_basket_rules_match_counting_every_set(spark):
    baskets = ["abc", "abc", "abc", "ab", "bd", "ad", "d", "abd"]
    rows = [fact_row(str(i), 1, 1.0, "2010-12-01 09:00:00", stock=s) for i, b in enumerate(baskets) for s in b + b[0]]
    want = set()
    for size in (2, 3):
        for items in combinations("abcd", size):
            together = sum(set(items) <= set(b) for b in baskets)
            if together >= 3:
                for last in items:
                    rest = tuple(x for x in items if x != last)
                    confidence = together / sum(set(rest) <= set(b) for b in baskets)
                    lift = confidence / (sum(last in b for b in baskets) / len(baskets))
                    want.add((rest, last, together, round(confidence, 9), round(lift, 9)))
    got = shopping.basket_rules(facts_frame(spark, rows)).collect()
    assert {(tuple(r[0]), r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in got} == want
    assert len(got) == len(want)


def test_basket_rules_read_their_lines_once_and_leave_nothing_cached(spark):
    read, cached = spark.sparkContext.accumulator(0), spark.sparkContext._jsc.getPersistentRDDs().size()

    @F.udf("string")
    def counted(stock):
        read.add(1)
        return stock

    rows = [fact_row(str(i), 1, 1.0, "2010-12-01 09:00:00", stock=s) for i in range(4) for s in "ab"]
    rules = shopping.basket_rules(facts_frame(spark, rows).withColumn("StockCode", counted("StockCode")))
    assert sorted((r.antecedent, r.consequent, r.n_together) for r in rules.collect()) == [(["a"], "b", 4), (["b"], "a", 4)]
    assert read.value == len(rows)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
