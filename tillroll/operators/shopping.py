"""Marts on who buys, what sells, what is bought together and what comes back."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    customer_id_text,
    is_cancellation,
    is_missing,
    money_sum,
    null_if_missing,
    parse_decimal,
    parse_invoice_time,
    round_half_away,
    whole_quantity,
)
from tillroll.operators.marts import positive_sales
from tillroll.operators.running import with_running_totals
from tillroll.session import checkpoint_root

SCORES = 5


def _scores(customers: DataFrame, n: int, figures: dict[str, Column]) -> dict[str, Column]:
    """For each figure a score from 1 to 5 by the share of customers with a lower value."""
    pairs = [F.struct(F.lit(i).alias("figure"), c.cast("double").alias("value")) for i, c in enumerate(figures.values())]
    values = customers.select(F.explode(F.array(*pairs)).alias("v")).groupBy("v.figure", "v.value").agg(F.count("*").alias("same"))
    ranked = with_running_totals(values, [F.col("figure"), F.col("value")], upto="same")
    lower = F.col("upto") - F.col("same") - F.col("figure") * n
    starts = ranked.groupBy("figure", (1 + F.floor(SCORES * lower / n)).alias("score")).agg(F.min("value").alias("start"))
    # At most one row per figure and score.
    rows = sorted(starts.collect(), key=lambda r: r["score"])
    out = {}
    for i, (name, value) in enumerate(figures.items()):
        out[name] = F.lit(1)
        for row in rows:
            if row["figure"] == i:
                out[name] = F.when(value.cast("double") >= row["start"], row["score"]).otherwise(out[name])
    return {name: score.cast("int") for name, score in out.items()}


def customer_rfm(facts: DataFrame) -> DataFrame:
    """How recently, how often and for how much each known customer buys, each scored from 1 to 5.

    A score is 1 plus the number of whole fifths of all customers that are strictly
    worse, so equal figures score the same and the worst scores 1.
    """
    checkpoint_root(facts.sparkSession)
    customers = (
        positive_sales(facts)
        .where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.count_distinct("InvoiceNo").alias("frequency"),
            round_half_away(money_sum("sales_amount")).cast("double").alias("monetary"),
        )
        .checkpoint()
    )
    latest, n = customers.agg(F.max("last_purchase"), F.count("*")).first()
    customers = customers.withColumn("recency_days", F.date_diff(F.lit(latest).cast("date"), "last_purchase"))
    figures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    columns = ("CustomerID", "last_purchase", "recency_days", "frequency", "monetary")
    return customers.withColumns(_scores(customers, n, figures)).select(*columns, *figures)


def product_sales_ranking(facts: DataFrame) -> DataFrame:
    """Each stock code under its most frequent name, with its sales, rank and cumulative share of all sales."""
    sales = positive_sales(facts)
    names = (
        sales.where(F.col("Description").isNotNull())
        .groupBy("StockCode", "Description")
        .agg(F.count("*").alias("lines"))
        .groupBy("StockCode")
        .agg(F.min(F.struct(-F.col("lines"), F.col("Description").alias("name")))["name"].alias("product_name"))
    )
    totals = sales.groupBy("StockCode").agg(
        round_half_away(money_sum("sales_amount")).alias("sales"),
        F.sum("Quantity").alias("total_quantity"),
        F.count_distinct("InvoiceNo").alias("transaction_count"),
    )
    ranked = with_running_totals(
        totals.join(names, "StockCode", "left"), [F.desc("sales"), F.asc("StockCode")], sales_rank=F.lit(1), reached="sales"
    )
    return ranked.select(
        "StockCode",
        "product_name",
        F.col("sales").cast("double").alias("total_sales"),
        "total_quantity",
        "transaction_count",
        "sales_rank",
        F.try_divide(F.col("reached").cast("double"), F.col("all_reached").cast("double")).alias("cumulative_share"),
    )


def customer_retention(sheet: DataFrame) -> DataFrame:
    """Per month of first purchase, how many of its customers buy again in each later month."""
    number, price = (F.nanvl(c, F.lit(None).cast("double")) for c in ("CustomerID", "UnitPrice"))
    bought = (F.col("Quantity") * price > 0) & ~is_cancellation("InvoiceNo") & F.col("InvoiceDate").isNotNull()
    month = F.trunc(F.to_date("InvoiceDate"), "month")
    # A customer's months are few, whatever the number of purchases.
    customers = (
        sheet.where(bought & number.isNotNull())
        .groupBy((number - number % 1).alias("customer"))
        .agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    )
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = (
        customers.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
    )
    # All customers of a cohort are active in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active_customers") / F.col("cohort_size"))


ITEM = ("InvoiceNo", "StockCode", "CustomerID", "at")
# A customer's items of one product and day; those without a known customer or product by invoice.
TOGETHER = ("StockCode", "CustomerID", "unmatched", "day")


def traded_items(raw: DataFrame) -> DataFrame:
    """Sold and cancelled items with their quantity and gross amount.

    Equal invoice, product, customer and time make one item. ``unmatched`` is the invoice of an
    item without a known customer or product, and empty for all others.

    Lines are shuffled and sorted once; windows over ``TOGETHER``, ordered by ``at`` and
    ``sold``, need neither again.
    """
    lines = raw.select(
        null_if_missing("InvoiceNo").alias("InvoiceNo"),
        null_if_missing("StockCode").alias("StockCode"),
        "CustomerID",
        parse_invoice_time(null_if_missing("InvoiceDate")).alias("at"),
        parse_decimal(null_if_missing("Quantity")).alias("quantity"),
        parse_decimal(null_if_missing("UnitPrice")).alias("price"),
    )
    # Any quantity counts when cancelled, a positive one when sold. In one comparison, as Spark parses the
    # text again for each mention of a value here, and Java leaves too long a loop uncompiled.
    above = F.when(is_cancellation("InvoiceNo"), float("-inf")).when(F.col("InvoiceNo").isNotNull(), 0.0)
    unknown = F.col("StockCode").isNull() | F.col("CustomerID").isNull()
    item = Window.partitionBy(*TOGETHER, "at", "sold", "InvoiceNo").orderBy(F.lit(1))
    all_lines = item.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gross = money_sum(F.col("quantity") * F.col("price"))
    return (
        lines.where((F.col("quantity") > above) & F.col("price").isNotNull() & F.col("at").isNotNull())
        .withColumn("CustomerID", null_if_missing("CustomerID"))
        .withColumns({"unmatched": F.when(unknown, F.col("InvoiceNo")).otherwise(""), "day": F.to_date("at")})
        .withColumns({"CustomerID": customer_id_text("CustomerID", ()), "quantity": whole_quantity(F.col("quantity"))})
        .repartition(*TOGETHER)
        .withColumn("sold", ~is_cancellation("InvoiceNo"))
        .select(
            *ITEM,
            "unmatched",
            "day",
            "sold",
            F.sum("quantity").over(all_lines).alias("quantity"),
            gross.over(all_lines).cast("double").alias("gross"),
            F.row_number().over(item).alias("line"),
        )
        .where(F.col("line") == 1)
        .drop("line")
    )


def trace_cancellations(raw: DataFrame) -> DataFrame:
    """Each cancelled item with the customer's latest earlier purchase of that product, if there is one.

    Of purchases at the same time, that with the smallest invoice number counts. Purchases are
    looked up within a day first and then among the last ones of earlier days, so that a
    customer who buys one product very often is spread over days.
    """
    # Sales without a known customer or product are never looked for.
    known = ~(is_missing("StockCode") | is_missing("CustomerID"))
    items, sold = traded_items(raw.where(is_cancellation("InvoiceNo") | known)), F.col("sold")
    # The smallest of these is the latest sale. A sale comes last of its time, after cancellations.
    age = -F.unix_timestamp(F.col("at").cast("timestamp"))
    sale = F.when(sold, F.struct(age, "InvoiceNo", "at", "quantity"))
    day = Window.partitionBy(*TOGETHER).orderBy("at", "sold")
    so_far = F.min(sale).over(day.rowsBetween(Window.unboundedPreceding, 0))
    last = F.min(sale).over(day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = F.col("found").isNotNull()
    candidates = (
        items.withColumns({"found": so_far, "last": last})
        .where(~sold | (F.col("InvoiceNo") == F.col("last.InvoiceNo")) & (F.col("at") == F.col("last.at")))
        .select(
            "StockCode",
            "CustomerID",
            # A cancellation that has found its sale needs no place among the customer's days.
            F.when(~sold & found, F.col("InvoiceNo")).otherwise(F.col("unmatched")).alias("unmatched"),
            F.unix_date("day").alias("day"),
            F.when(~sold, F.struct("InvoiceNo", "at", "quantity")).alias("cancelled"),
            F.when(found, F.struct("found.at", "found.InvoiceNo", "found.quantity")).alias("sale"),
        )
    )
    earlier_days = Window.partitionBy("StockCode", "CustomerID", "unmatched").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    return (
        candidates.withColumn("sale", F.coalesce("sale", F.max("sale").over(earlier_days)))
        .where(F.col("cancelled").isNotNull())
        .select(
            "cancelled.InvoiceNo",
            "StockCode",
            "CustomerID",
            F.col("cancelled.at").alias("cancelled_at"),
            (-F.col("cancelled.quantity")).alias("quantity_cancelled"),
            F.col("sale.InvoiceNo").alias("purchase_invoice"),
            F.col("sale.at").alias("purchased_at"),
            F.col("sale.quantity").alias("quantity_purchased"),
        )
    )


def net_purchases(raw: DataFrame) -> DataFrame:
    """Each sold item with what came back of it, and the sales that remain.

    A cancellation takes its quantity back from the customer's earlier purchases of the
    product, the latest first (of those at one time, the smallest invoice number first).
    What finds no purchase is ignored.

    A customer's purchases of a product thus form a stack: buying piles items up and
    cancelling takes them off the top. Of an item lying between two heights, there remains
    what the stack never sinks below afterwards, so running sums and minima settle all
    cancellations at once. They run within days, and then over the few totals of days, which
    spreads a customer who buys one product very often.
    """
    items, sold, nothing = traded_items(raw), F.col("sold"), F.lit(0)
    # A purchase can be cancelled only later than it was made, so it comes last of its time.
    within = Window.partitionBy(*TOGETHER)
    so_far = within.orderBy("at", "sold", F.desc("InvoiceNo")).rowsBetween(Window.unboundedPreceding, 0)
    from_here = within.orderBy(F.desc("at"), F.desc("sold"), "InvoiceNo").rowsBetween(Window.unboundedPreceding, 0)
    moves = (
        items.withColumn("move", F.when(sold, F.col("quantity")).otherwise(F.least("quantity", nothing)))
        .withColumn("moved", F.sum("move").over(so_far))
        .withColumn("dip", F.least(nothing, F.min("moved").over(so_far)))
    )
    dealings = Window.partitionBy("StockCode", "CustomerID")
    earlier = dealings.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = dealings.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        moves.where(F.col("unmatched") == "")
        .groupBy(*TOGETHER)
        .agg(F.sum("move").alias("total"), F.min("dip").alias("day_dip"), F.bool_and("sold").alias("kept"))
        # Where nothing was ever cancelled, nothing comes back.
        .withColumn("kept", F.bool_and("kept").over(dealings))
        .where(~F.col("kept"))
        .withColumn("before", F.coalesce(F.sum("total").over(earlier), nothing))
        # The stack never sinks below the ground: what is cancelled beyond it is ignored.
        .withColumn("start", F.col("before") - F.least(nothing, F.min(F.col("before") + F.col("day_dip")).over(earlier)))
        .withColumn("later_low", F.min(F.greatest(nothing, F.col("start") + F.col("day_dip"))).over(later))
        .select(*TOGETHER, "start", "later_low")
    )
    return (
        moves.join(days, list(TOGETHER), "left")
        .withColumn("start", F.coalesce("start", nothing))
        .withColumn("height", F.col("start") + F.col("moved") - F.least(nothing, F.col("start") + F.col("dip")))
        .withColumn("low", F.least(F.min("height").over(from_here), "later_low"))
        .where(sold)
        .withColumn("returned", F.least("quantity", F.col("height") - F.col("low")))
        .select(
            "InvoiceNo",
            "StockCode",
            "CustomerID",
            F.col("at").alias("purchased_at"),
            F.col("quantity").alias("quantity_sold"),
            F.col("returned").alias("quantity_returned"),
            F.col("gross").alias("gross_sales"),
            (F.col("gross") * (F.col("quantity") - F.col("returned")) / F.col("quantity")).alias("net_sales"),
        )
    )


def basket_rules(facts: DataFrame, least_share: float = 0.02, least_invoices: int = 3) -> DataFrame:
    """Association rules: which product is bought with which set of others, by frequent-pattern growth.

    A rule's products occur together in at least ``least_share`` of all invoices and in at
    least ``least_invoices``.
    """
    checkpoint_root(facts.sparkSession)
    baskets = positive_sales(facts).groupBy("InvoiceNo").agg(F.collect_set("StockCode").alias("items")).checkpoint()
    n = baskets.count()
    needed = max(least_invoices, -int(-round(least_share * n, 6) // 1))
    # Half an invoice less, so that rounding cannot raise the bound.
    model = FPGrowth(minSupport=min((needed - 0.5) / max(n, 1), 1.0), minConfidence=0.0).fit(baskets)
    # The rules use the frequent sets twice and would grow the patterns anew each time. They are
    # filled in first, as both uses run side by side.
    frequent = model.freqItemsets.persist()
    frequent.count()
    rules = model.associationRules.where(F.round(F.col("support") * n) >= needed).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * n).cast("bigint").alias("n_together"),
        "confidence",
        "lift",
    )
    rules = rules.checkpoint()
    frequent.unpersist()
    return rules
