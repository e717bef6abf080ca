"""Loading landed lines into the day-partitioned fact table.

A load reads and parses its lines once:

1. **Stage.** All lines are cleaned and written beside the fact table, each with what
   becomes of it: kept, dropped by a cleaning rule, or breaking a fact-table rule.
2. **Check.** A small table (files x dates) is counted from the staged columns. The job
   fails here, with the fact table untouched, when a kept line breaks a rule.
3. **Publish.** The staged partitions are moved into the table, a late line's to its own,
   earlier day. Loads that replace others write the staged rows instead.

Reports (per file, per request) are built from the small check table, never
by collecting fact rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    MISSING_TOKENS,
    customer_number,
    daily_file_date,
    is_cancellation,
    money_sum,
    null_if_missing,
    parse_decimal,
    parse_invoice_time,
)
from tillroll.operators.cleaning import clean_transactions, enforce_fact_schema, outcomes, rejected_lines, with_partition_date
from tillroll.sources.landing import daily_files, daily_path
from tillroll.sources.warehouse import StagedLoad, Warehouse


class LoadRejected(ValueError):
    """A load found cleaned rows that the fact table must reject; nothing was written."""


def check_lines(lines: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Per (source_file, line_date): raw, kept and violating lines, in one aggregation pass.

    ``line_date`` is the date of a kept line (null for dropped lines), so the
    rows of one file sum to its raw count. Violations are fact-table rule
    breaks plus customer numbers that are not numbers; either fails a load.
    """
    nulled = {c: null_if_missing(c, tokens) for c in ("InvoiceNo", "StockCode", "Country", "CustomerID")}
    qty = parse_decimal(null_if_missing("Quantity", tokens))
    price = parse_decimal(null_if_missing("UnitPrice", tokens))
    ts = parse_invoice_time(null_if_missing("InvoiceDate", tokens))
    kept = ~is_cancellation(nulled["InvoiceNo"]) & qty.isNotNull() & price.isNotNull() & ts.isNotNull()
    breaks = (
        nulled["InvoiceNo"].isNull()
        | nulled["StockCode"].isNull()
        | nulled["Country"].isNull()
        | (qty != F.floor(qty))
        | (nulled["CustomerID"].isNotNull() & customer_number(nulled["CustomerID"]).isNull())
    )
    marked = lines.select(
        "source_file",
        kept.alias("kept"),
        F.when(kept, F.to_date(ts)).alias("line_date"),
        (kept & breaks).alias("violates"),
    )
    return marked.groupBy("source_file", "line_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_raw"),
        F.count_if("kept").cast("bigint").alias("rows_loaded"),
        F.count_if("violates").cast("bigint").alias("violations"),
    )


def stage_lines(
    warehouse: Warehouse, lines: DataFrame, load_id: Column | None = None, tokens: tuple[str, ...] = MISSING_TOKENS
) -> tuple[StagedLoad, DataFrame]:
    """Cleans and stages lines, and counts them per (source_file, line_date) from the stage.

    ``line_date`` is null for dropped lines. Lines may carry a ``fault`` found on reading
    them, which counts as a violation. Without a ``load_id`` they make one new load.
    """
    facts = warehouse.facts.create_if_absent()
    typed = outcomes(lines, tokens)
    load = F.lit(f"load-{uuid.uuid4().hex[:12]}") if load_id is None else load_id
    staged = facts.stage(typed.withColumn("load_id", load))
    counts = staged.read().groupBy("source_file", F.col("invoice_date").alias("line_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_raw"),
        F.count_if(F.col("dropped").isNull()).cast("bigint").alias("rows_loaded"),
        F.count("violation").cast("bigint").alias("violations"),
        F.min("violation").alias("reason"),
        money_sum(F.when(F.col("dropped").isNull(), F.col("sales_amount"))).alias("sales"),
    )
    path = work_path_for(warehouse, "load-checks")
    counts.write.parquet(path)
    return staged, warehouse.spark.read.schema(counts.schema).parquet(path)


def check_whole(staged: StagedLoad, checks: DataFrame, what: str) -> None:
    """Drops the stage and fails if any staged line breaks a fact-table rule."""
    try:
        fail_on_violations(checks, what)
    except LoadRejected:
        staged.drop()
        raise


def publish_whole(staged: StagedLoad, checks: DataFrame, what: str) -> None:
    """Publishes a staged load, or fails with the table unchanged if a line breaks a fact-table rule."""
    check_whole(staged, checks, what)
    staged.publish()


def store_checks(lines: DataFrame, work_path: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """The check pass, stored as a small table so reports and validation read it, not the lines."""
    check_lines(lines, tokens).write.parquet(work_path)
    return lines.sparkSession.read.parquet(work_path)


def fail_on_violations(checks: DataFrame, what: str) -> None:
    total = checks.agg(F.sum("violations").alias("v")).first()["v"] or 0
    if total:
        raise LoadRejected(f"{what}: {total} cleaned row(s) break fact-table rules; nothing was written")


def _per_file(checks: DataFrame) -> DataFrame:
    return checks.groupBy("source_file").agg(
        F.sum("rows_raw").cast("bigint").alias("rows_raw"),
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.sum("violations").cast("bigint").alias("violations"),
    )


def landed_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Lines whose source file is a landed daily file; strays and unknown files are ignored."""
    files = daily_files(listing).select(F.col("path").alias("source_file"))
    return lines.join(files, "source_file", "left_semi")


def quarantine_rejected(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Appends the lines cleaning drops, with their first reason, to the warehouse's quarantine table.

    The quarantine is partitioned by reason; the returned frame reads it back.
    """
    rejected = rejected_lines(lines)
    rejected.write.mode("append").partitionBy("reason").parquet(warehouse.quarantine_path)
    return lines.sparkSession.read.schema(rejected.schema).parquet(warehouse.quarantine_path).select(*rejected.columns)


def work_path_for(warehouse: Warehouse, purpose: str) -> str:
    return f"{warehouse.root}/_work/{purpose}-{uuid.uuid4().hex[:12]}"


def backfill(warehouse: Warehouse, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Loads every landed daily file in one job; reports raw and loaded lines per file date.

    Existing rows stay, so dates loaded before are doubled. All files are
    validated before any row is appended.
    """
    staged, checks = stage_lines(warehouse, landed_lines(lines, listing))
    publish_whole(staged, checks, "backfill")
    files = daily_files(listing).select(F.col("path").alias("source_file"), F.col("file_date").alias("load_date"))
    report = files.join(_per_file(checks), "source_file", "left")
    return report.select(
        "load_date",
        F.coalesce("rows_raw", F.lit(0)).cast("bigint").alias("rows_raw"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
    ).orderBy("load_date")


def load_day(warehouse: Warehouse, lines: DataFrame, listing: DataFrame, load_date: str | None) -> DataFrame:
    """Cleans one landed day's file and appends it; replies with raw and loaded counts.

    Fails (writing nothing) when the date is absent, the file is not in the
    listing, or a cleaned row breaks a fact-table rule.
    """
    if not load_date:
        raise ValueError("load_day needs a load_date such as '2010-12-09'")
    spark = lines.sparkSession
    path = daily_path(load_date)
    if listing.where(F.col("path") == path).limit(1).count() == 0:
        raise FileNotFoundError(f"no landed file {path}")
    staged, checks = stage_lines(warehouse, lines.where(F.col("source_file") == path))
    publish_whole(staged, checks, f"load of {load_date}")
    totals = checks.agg(F.sum("rows_raw").alias("r"), F.sum("rows_loaded").alias("l")).first()
    return spark.createDataFrame(
        [(load_date, int(totals["r"] or 0), int(totals["l"] or 0))],
        "load_date string, rows_raw bigint, rows_loaded bigint",
    )


def full_refresh(warehouse: Warehouse, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Empties the fact table (schema kept) and loads every landed file; a rerun gives the same table.

    Validation runs before anything is deleted. The overwrite is a single
    insert that replaces all partitions.
    """
    staged, checks = stage_lines(warehouse, landed_lines(lines, listing))
    check_whole(staged, checks, "full refresh")
    warehouse.facts.overwrite_all(staged.rows())
    staged.drop()
    return warehouse.facts.read()


def restart_backfill(warehouse: Warehouse, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Loads only landed files whose date has no rows in the fact table yet; existing rows stay.

    What is done comes from the fact table's partitions, read without touching any
    data column: dates with rows, and files that an earlier run loaded, which may
    have left rows on earlier dates only.
    """
    facts = warehouse.facts.create_if_absent()
    loads, prefix = facts.loads(), "resumed-"
    loaded = loads.where(F.col("load_id").startswith(prefix)).select(F.substring("load_id", len(prefix) + 1, 10).cast("date"))
    done = loads.select(F.col("invoice_date").alias("file_date")).union(loaded).distinct()
    pending = daily_files(listing).join(done, "file_date", "left_anti").select(F.col("path").alias("source_file"))
    todo = lines.join(pending, "source_file", "left_semi")
    staged, checks = stage_lines(warehouse, todo, F.concat(F.lit(prefix), daily_file_date("source_file").cast("string")))
    check_whole(staged, checks, "restarted backfill")
    facts.append(staged.rows())
    staged.drop()
    return facts.read()


def reload_day(warehouse: Warehouse, lines: DataFrame, listing: DataFrame, load_date: str) -> DataFrame:
    """Replaces one date's partition with the cleaned lines of that date's file.

    Rows of other dates stay. The file's late lines (dated earlier) go to their own
    dates, where they take the place of those that an earlier reload of this date
    added; running the reload again leaves the table unchanged.
    """
    path = daily_path(load_date)
    if listing.where(F.col("path") == path).limit(1).count() == 0:
        raise FileNotFoundError(f"no landed file {path}")
    staged, checks = stage_lines(warehouse, lines.where(F.col("source_file") == path))
    check_whole(staged, checks, f"reload of {load_date}")
    warehouse.facts.replace_day(load_date, staged.rows(), f"reload-{load_date}")
    staged.drop()
    return warehouse.facts.read()


def parse_request(body_col: str = "body") -> dict:
    """Columns describing a loader request body: whether it names a date, and the date text."""
    # In brackets, a body with anything before or after its object is no valid array of one object.
    listed = F.concat(F.lit("["), F.col(body_col), F.lit("]"))
    bodies = F.from_json(listed, "array<map<string,string>>", {"allowSingleQuotes": "false"})
    body = F.when(F.size(bodies) == 1, F.get(bodies, F.lit(0)))
    has_date = F.coalesce(F.map_contains_key(body, "date"), F.lit(False))
    return {"has_date": has_date, "requested_date": F.when(has_date, body["date"])}


def request_answers(requests: DataFrame, listing: DataFrame, per_file: DataFrame) -> DataFrame:
    """Answers loader requests from per-file counts; works on batch and streaming requests alike.

    Status 400 for a body without a ``date`` key, 500 when no landed file
    exists for the date or its rows fail validation, else 200 with the
    file's raw and loaded counts. ``per_file`` holds source_file, rows_raw,
    rows_loaded and violations.
    """
    p = parse_request()
    asked = requests.select("request_id", p["has_date"].alias("has_date"), p["requested_date"].alias("requested_date"))
    asked = asked.withColumn(
        "source_file",
        F.when(F.col("requested_date").isNotNull(), F.concat(F.lit("raw/transactions/transactions_"), F.col("requested_date"), F.lit(".csv"))),
    )
    listed = listing.select(F.col("path").alias("source_file")).distinct().withColumn("listed", F.lit(True))
    joined = asked.join(listed, "source_file", "left").join(per_file, "source_file", "left")
    ok = F.coalesce(F.col("listed"), F.lit(False)) & (F.coalesce(F.col("violations"), F.lit(0)) == 0)
    status = F.when(~F.col("has_date"), F.lit(400)).when(ok, F.lit(200)).otherwise(F.lit(500)).cast("int")
    return joined.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        "requested_date",
        status.alias("status"),
        F.when(status == 200, F.coalesce("rows_raw", F.lit(0))).cast("bigint").alias("rows_raw"),
        F.when(status == 200, F.coalesce("rows_loaded", F.lit(0))).cast("bigint").alias("rows_loaded"),
    )


def served_files(answers: DataFrame) -> DataFrame:
    """(request_id, source_file) of every successful request."""
    return answers.where(F.col("status") == 200).select(
        "request_id", F.concat(F.lit("raw/transactions/transactions_"), F.col("requested_date"), F.lit(".csv")).alias("source_file")
    )


def serve_load_requests(
    warehouse: Warehouse, requests: DataFrame, lines: DataFrame, listing: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Replays the loader's request log: one answer per request and one append per successful request.

    The whole log is served by one check pass over the requested files and
    one insert: each file's cleaned rows are joined to the successful
    requests for it, so a date requested twice is appended twice. Appends
    commute, so the table equals the one a request-by-request replay in
    ``request_id`` order gives. With a ``load_id``, serving the same requests again
    replaces what they loaded.
    """
    spark = lines.sparkSession
    facts = warehouse.facts.create_if_absent()
    p = parse_request()
    wanted = (
        requests.select(p["requested_date"].alias("d"))
        .where(F.col("d").isNotNull())
        .select(F.concat(F.lit("raw/transactions/transactions_"), F.col("d"), F.lit(".csv")).alias("source_file"))
        .distinct()
    )
    checks = _per_file(store_checks(lines.join(wanted, "source_file", "left_semi"), work_path_for(warehouse, "request-checks")))
    answers_path = work_path_for(warehouse, "answers")
    request_answers(requests, listing, checks).write.parquet(answers_path)
    answers = spark.read.parquet(answers_path)
    served = served_files(answers)
    cleaned = clean_transactions(lines.join(served.select("source_file").distinct(), "source_file", "left_semi"), keep=("source_file",))
    repeated = cleaned.join(served, "source_file").drop("request_id", "source_file")
    rows = with_partition_date(enforce_fact_schema(repeated))
    if load_id:
        facts.replace_load(load_id, rows)
    else:
        facts.append(rows)
    return answers.orderBy("request_id")


def _touched_dates(checks: DataFrame) -> list[str]:
    """Dates that receive rows; bounded by the calendar, so collected as control values."""
    rows = checks.where((F.col("rows_loaded") > 0) & F.col("line_date").isNotNull()).select("line_date").distinct().collect()
    return sorted(r["line_date"].isoformat() for r in rows)


def materialize_daily_summary(warehouse: Warehouse, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Appends every landed file and refreshes the stored daily mart for the dates that got rows.

    The mart is recomputed only for touched dates: the fact table is read
    with a partition filter on those dates, and the mart's partitions for
    them are overwritten; other dates keep their stored rows. A mart without
    rows is built for all dates.
    """
    from tillroll.operators.marts import daily_summary

    facts = warehouse.facts.create_if_absent()
    mart = warehouse.daily_mart.create_if_absent()
    staged, checks = stage_lines(warehouse, landed_lines(lines, listing))
    publish_whole(staged, checks, "load before mart refresh")
    touched = _touched_dates(checks)
    if mart.read().isEmpty():
        mart.overwrite_all(daily_summary(facts.read(), ordered=False))
    elif touched:
        fresh = facts.read().where(F.col("invoice_date").isin(*[F.lit(d).cast("date") for d in touched]))
        mart.overwrite_partitions(daily_summary(fresh, ordered=False))
    return mart.read()
