"""Upkeep of the fact table: merging files, and bringing table and mart in line with the landed files."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.marts import daily_summary
from tillroll.plans.loading import check_whole, landed_lines, stage_lines, work_path_for
from tillroll.sources.files import Files
from tillroll.sources.landing import daily_files
from tillroll.sources.warehouse import Warehouse, dates_of


def compact_fact_table(warehouse: Warehouse, rows_per_file: int = 1_000_000) -> DataFrame:
    """Merges the small files that many loads leave on each date; rows stay as they are.

    Returns invoice_date, n_rows, n_files_before and n_files_after per date. A second run
    changes no file, and each load can still be replaced.
    """
    facts = warehouse.facts.create_if_absent()
    files = facts.data_files().withColumnRenamed("n_files", "n_files_before")
    # One row per date, kept as the files it counts are about to go.
    before = warehouse.spark.createDataFrame(files.collect(), files.schema)
    facts.merge_loads(rows_per_file)
    after = facts.data_files().select("invoice_date", F.col("n_files").alias("n_files_after"))
    return before.join(after, "invoice_date").orderBy("invoice_date")


def _digests(rows: DataFrame, prefix: str) -> DataFrame:
    """Per date: the number of rows, and two sums of row hashes that tell one bag of rows from another."""
    columns = sorted(rows.columns)
    sums = [F.sum(F.xxhash64(F.lit(salt), *columns).cast("decimal(20,0)")) for salt in (0, 1)]
    digest = F.struct(F.count(F.lit(1)), *sums)
    return rows.groupBy("invoice_date").agg(F.count(F.lit(1)).alias(f"n_{prefix}"), digest.alias(f"digest_{prefix}"))


def _differing_rows(held: DataFrame, wanted: DataFrame, landed: list[datetime.date]) -> DataFrame:
    """Different rows with the copies that the table has too many (``removed``) or lacks (``added``)."""
    columns = held.columns
    sides = held.withColumns({"held": F.lit(1), "wanted": F.lit(0)}).unionByName(wanted.withColumns({"held": F.lit(0), "wanted": F.lit(1)}))
    copies = sides.groupBy(*columns).agg(F.sum("held").alias("held"), F.sum("wanted").alias("wanted"))
    surplus = F.when(F.col("invoice_date").isin(landed), F.greatest(F.col("held") - F.col("wanted"), F.lit(0))).otherwise(0)
    counted = copies.select(*columns, surplus.alias("removed"), F.greatest(F.col("wanted") - F.col("held"), F.lit(0)).alias("added"))
    return counted.where((F.col("removed") > 0) | (F.col("added") > 0))


def refresh_daily_mart(warehouse: Warehouse, dates: list[datetime.date]) -> None:
    """Brings the stored daily mart up to date for these dates; a mart without rows is built for all."""
    facts, mart = warehouse.facts.read(), warehouse.daily_mart
    if mart.read().isEmpty():
        mart.overwrite_all(daily_summary(facts, ordered=False))
    elif dates:
        touched = F.col("invoice_date").isin(dates)
        sold = dates_of(facts.where(touched & (F.col("sales_amount") > 0)))
        mart.clear_dates(set(dates_of(mart.read().where(touched))) - set(sold))
        mart.overwrite_partitions(daily_summary(facts.where(touched), ordered=False))


def sync_fact_table(warehouse: Warehouse, lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Makes the fact table hold what the landed files say, and its stored daily mart follow.

    A date with a landed file gets exactly the landed lines of that date: days loaded twice,
    missing days and outdated ones are put right. On other dates nothing is removed, and late
    lines are added as far as the table holds fewer copies of them. Returns, per date,
    rows_before, rows_removed, rows_added and rows_after. A second run changes nothing, and a
    run that stopped is put right by the next.

    All lines are checked before anything changes. Dates are compared by count and hash sums
    first, so that only those that differ are compared row by row and rewritten.
    """
    spark, facts, mart = warehouse.spark, warehouse.facts, warehouse.daily_mart.create_if_absent()
    staged, checks = stage_lines(warehouse, landed_lines(lines, listing))
    check_whole(staged, checks, "synchronisation")
    wanted = staged.rows().select(*facts.columns)
    files = daily_files(listing).select(F.col("file_date").alias("invoice_date"), F.lit(True).alias("landed")).distinct()
    dates = _digests(facts.read(), "held").join(_digests(wanted, "wanted"), "invoice_date", "full").join(files, "invoice_date", "left")
    differs = F.when(F.col("landed"), ~F.col("digest_held").eqNullSafe(F.col("digest_wanted"))).otherwise(F.col("n_wanted").isNotNull())
    # From here on dates are control values, bounded by the calendar.
    compared = dates.select("invoice_date", "landed", F.coalesce("n_held", F.lit(0)).alias("rows_before"), differs.alias("differs")).collect()
    suspects = [r.invoice_date for r in compared if r.differs]
    landed = [r.invoice_date for r in compared if r.differs and r.landed]

    among = F.col("invoice_date").isin(suspects)
    path = work_path_for(warehouse, "differences")
    _differing_rows(facts.read().where(among), wanted.where(among), landed).write.parquet(path)
    differences = spark.read.parquet(path)
    sums = differences.groupBy("invoice_date").agg(F.sum("removed").alias("rows_removed"), F.sum("added").alias("rows_added")).collect()
    changed = {r.invoice_date: (r.rows_removed, r.rows_added) for r in sums}

    # Noted before the table changes, so that a stop before the mart follows is made good.
    pending = f"{warehouse.root}/mart_dates_pending"
    stale = set(changed)
    if Files(spark, pending).exists(f"{pending}/_SUCCESS"):
        stale |= set(dates_of(spark.read.schema("invoice_date date").parquet(pending)))
    spark.createDataFrame([(day,) for day in stale], "invoice_date date").write.mode("overwrite").parquet(pending)

    replaced = set(landed) & set(changed)
    filled = set(dates_of(wanted.where(F.col("invoice_date").isin(list(replaced)))))
    late = differences.where(~F.col("invoice_date").isin(list(replaced)))
    if set(changed) - replaced:
        facts.append(late.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("added")))))
    facts.clear_dates(replaced - filled)
    if filled:
        facts.exchange_dates(staged.folder, filled)
    staged.drop()
    refresh_daily_mart(warehouse, sorted(stale))
    spark.createDataFrame([], "invoice_date date").write.mode("overwrite").parquet(pending)

    report = [(r.invoice_date, r.rows_before, *changed.get(r.invoice_date, (0, 0))) for r in compared]
    columns = "invoice_date date, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint"
    return spark.createDataFrame([(*r, r[1] - r[2] + r[3]) for r in report], columns).orderBy("invoice_date")
