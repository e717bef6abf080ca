"""The day-partitioned fact table and the stored daily mart.

Both are Parquet tables registered in the session catalog with an explicit
location, partitioned by ``invoice_date``. Writes go through the catalog
(``insertInto`` / ``INSERT OVERWRITE``) so the catalog's partition list stays
in step with the files, and views defined over the table by SQL text see rows
appended later. Opening a table whose files already exist re-registers its
partitions, so a new session (or a restarted job) sees the data.

Below each date the fact table keeps one partition per load. A job that has to be
repeatable names its load, and a repeat then replaces that load's rows and no others.
Merging puts the loads of a date into one partition, whose rows remember their load.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
from collections.abc import Collection, Iterable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.files import Files
from tillroll.sources.tables import FACT_SCHEMA

# The partition that holds a date's merged loads, and the column that tells them apart there.
MERGED = "merged"
MERGED_LOAD = T.StructField("merged_load", T.StringType(), True)

DAILY_MART_SCHEMA = T.StructType(
    [
        T.StructField("Country", T.StringType(), True),
        T.StructField("total_sales_amount", T.DoubleType(), True),
        T.StructField("total_quantity", T.LongType(), True),
        T.StructField("transaction_count", T.LongType(), True),
        T.StructField("unique_customers", T.LongType(), True),
        T.StructField("invoice_date", T.DateType(), True),
    ]
)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


@contextmanager
def _partition_overwrite(spark: SparkSession, mode: str):
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "STATIC")
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwriting insert replaces only the partitions it writes."""
    return _partition_overwrite(spark, "DYNAMIC")


def static_partition_overwrite(spark: SparkSession):
    """Within the block, an overwriting insert replaces all partitions it names, whatever it writes."""
    return _partition_overwrite(spark, "STATIC")


class PartitionedTable:
    """A Parquet table partitioned by ``invoice_date`` at a fixed location."""

    kind = "table"
    levels = (T.StructField("invoice_date", T.DateType(), True),)

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, name: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        digest = hashlib.sha1(self.location.encode()).hexdigest()[:12]
        self.name = name or f"tillroll_{self.kind}_{digest}"
        self.columns = tuple(f.name for f in schema.fields)
        self.level_names = tuple(f.name for f in self.levels)
        # Columns as stored: partition columns last.
        self.stored = T.StructType([f for f in schema.fields if f.name not in self.level_names] + list(self.levels))

    def create_if_absent(self) -> "PartitionedTable":
        """Creates the table (or re-attaches existing files) and registers its partitions.

        An empty append of the table's schema first makes sure the folder
        exists; it adds no rows to an existing table.
        """
        empty = self.spark.createDataFrame([], self.stored)
        empty.write.mode("append").partitionBy(*self.level_names).parquet(self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.stored)}) USING parquet "
            f"PARTITIONED BY ({', '.join(self.level_names)}) LOCATION '{self.location}'"
        )
        self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
        return self

    def read(self) -> DataFrame:
        """The table's rows, as of the time the returned DataFrame is evaluated."""
        return self.spark.table(self.name).select(*self.columns)

    def _ordered(self, rows: DataFrame) -> DataFrame:
        """Rows in table column order, rebalanced on the partition column before writing.

        Without the rebalance every task writes a file into every date it
        holds (tasks × dates files). The rebalance hint groups rows by date,
        and adaptive execution splits a busy date over several tasks and
        packs quiet dates together.
        """
        ordered = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.stored.fields])
        return ordered.hint("rebalance", "invoice_date")

    def append(self, rows: DataFrame) -> None:
        """Appends rows, each to the partition of its own ``invoice_date``."""
        self._ordered(rows).write.insertInto(self.name, overwrite=False)

    def overwrite_all(self, rows: DataFrame) -> None:
        """Replaces every partition with ``rows`` (no rows leaves the table empty, schema kept)."""
        with static_partition_overwrite(self.spark):
            self._ordered(rows).write.insertInto(self.name, overwrite=True)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Replaces only the partitions present in ``rows``; others stay."""
        with dynamic_partition_overwrite(self.spark):
            self._ordered(rows).write.insertInto(self.name, overwrite=True)

    def _overwrite(self, partition: str, rows: DataFrame) -> None:
        """Replaces all that ``partition`` names, a date or one load of a date, with ``rows``."""
        view = f"tillroll_stage_{uuid.uuid4().hex[:12]}"
        self._ordered(rows).createOrReplaceTempView(view)
        columns = [f"`{f.name}`" for f in self.stored.fields if f"{f.name} =" not in partition]
        try:
            with static_partition_overwrite(self.spark):
                self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({partition}) SELECT {', '.join(columns)} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def clear_dates(self, dates: Iterable[datetime.date]) -> None:
        """Removes all rows of these dates."""
        none = self.spark.createDataFrame([], self.stored)
        for day in dates:
            self._overwrite(", ".join([f"invoice_date = DATE'{day}'", *self.level_names[1:]]), none)


def _with_merged_load(rows: DataFrame) -> DataFrame:
    """Rows with the column that names their load where it is merged with others: null for a load of its own."""
    return rows if "merged_load" in rows.columns else rows.withColumn("merged_load", F.lit(None).cast("string"))


def dates_of(rows: DataFrame) -> list[datetime.date]:
    """The dates with rows: few, as the calendar bounds them."""
    return [r[0] for r in rows.select("invoice_date").distinct().collect()]


class FactTable(PartitionedTable):
    """The fact table: nine data columns, the ``invoice_date`` partition and, unseen by readers, the load."""

    kind = "facts"
    levels = (*PartitionedTable.levels, T.StructField("load_id", T.StringType(), True))

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        super().__init__(spark, location, FACT_SCHEMA, name)
        own = [f for f in self.stored.fields if f.name not in self.level_names]
        self.stored = T.StructType([*own, MERGED_LOAD, *self.levels])

    def create_if_absent(self) -> "FactTable":
        """As for any table; an exchange of dates that stopped half-way is settled first."""
        self._settle_exchanges()
        return super().create_if_absent()

    def _ordered(self, rows: DataFrame) -> DataFrame:
        """As for any table; rows that name no load belong to a new one."""
        if "load_id" not in rows.columns:
            rows = rows.withColumn("load_id", F.lit(f"load-{uuid.uuid4().hex[:12]}"))
        return super()._ordered(_with_merged_load(rows))

    def loads(self) -> DataFrame:
        """(invoice_date, load_id) of every load with rows, on every date where it has some."""
        table = self.spark.table(self.name)
        alone = table.where(F.col("load_id") != MERGED).select(*self.level_names)
        merged = table.where(F.col("load_id") == MERGED).select("invoice_date", F.col("merged_load").alias("load_id"))
        return alone.distinct().unionByName(merged.distinct())

    def replace_day(self, day: str, rows: DataFrame, load_id: str) -> None:
        """Replaces all rows of a date by those of ``rows`` dated so, and this load's rows of other dates by the rest.

        Repeating the call with the same ``load_id`` leaves the table as it is, also after a
        stop half-way.
        """
        own = F.col("invoice_date") == F.lit(day).cast("date")
        self._overwrite(f"invoice_date = DATE'{day}', load_id", rows.where(own).withColumn("load_id", F.lit(load_id)))
        self.replace_load(load_id, rows.where(~own), ~own)

    def replace_load(self, load_id: str, rows: DataFrame, among: Column | None = None) -> None:
        """Replaces the rows of one load by ``rows``, also where it was merged with others.

        ``among`` limits the dates on which the load's old rows go. A call that stopped
        half-way is put right by repeating it.
        """
        rows = _with_merged_load(rows.withColumn("load_id", F.lit(load_id)))
        none = self.spark.createDataFrame([], rows.schema)
        table = self.spark.table(self.name)
        if among is not None:
            table = table.where(among)
        # A load touches few dates, so they are handled as control values.
        alone = table.where(F.col("load_id") == load_id).select("invoice_date").distinct()
        emptied = [(r[0], load_id) for r in alone.join(rows, "invoice_date", "left_anti").collect()]
        merged = table.where(F.col("load_id") == MERGED)
        mixed = dates_of(merged.where(F.col("merged_load") == load_id))
        if mixed:
            others = merged.where(F.col("invoice_date").isin(mixed) & (F.col("merged_load") != load_id))
            emptied += [(day, MERGED) for day in set(mixed) - set(dates_of(others))]
            rows = rows.unionByName(others)
        for day, partition in emptied:
            self._overwrite(f"invoice_date = DATE'{day}', load_id = '{partition}'", none)
        self.overwrite_partitions(rows)

    def data_files(self) -> DataFrame:
        """Per date: its rows and the data files that hold them, read without any data column."""
        rows = self.spark.table(self.name).select("invoice_date", F.col("_metadata.file_path").alias("file"))
        files = rows.groupBy("invoice_date", "file").agg(F.count(F.lit(1)).alias("n"))
        return files.groupBy("invoice_date").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))

    def merge_loads(self, rows_per_file: int = 1_000_000) -> None:
        """Merges the files of each date into at most one per started ``rows_per_file`` rows.

        Rows stay as they are and keep their load, so a load can still be replaced. Dates
        with few enough files are left alone. All merged files are written beside the table
        first; then each date's folder is exchanged for its merged one. A stop between the
        two moves leaves the old folder aside, and opening the table puts it back. No other
        job may write to the table meanwhile.

        The files replaced are kept in a folder beside the table that ends in ``_replaced``.
        Nothing reads them again, so they can be deleted.
        """
        wanted = F.ceil(F.col("n_rows") / rows_per_file)
        # One row per date with too many files: bounded by the calendar.
        todo = self.data_files().where(F.col("invoice_date").isNotNull() & (F.col("n_files") > wanted))
        todo = todo.select("invoice_date", wanted.alias("pieces")).collect()
        if not todo:
            return
        staged = f"{self.location}_staged/{uuid.uuid4().hex[:12]}"
        pieces = self.spark.createDataFrame(todo, "invoice_date date, pieces bigint")
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        rows = self.spark.table(self.name).where(F.col("invoice_date").isin([r[0] for r in todo])).withColumn("place", place)
        rows = rows.withColumn("merged_load", F.when(F.col("load_id") == MERGED, F.col("merged_load")).otherwise(F.col("load_id")))
        dealt = rows.join(F.broadcast(pieces), "invoice_date").withColumn("load_id", F.lit(MERGED))
        dealt = dealt.repartition("invoice_date", F.pmod("place", "pieces")).select(*self.stored.fieldNames())
        dealt.write.option("maxRecordsPerFile", 0).partitionBy(*self.level_names).parquet(staged)
        self.exchange_dates(staged)
        Files(self.spark, staged).delete(staged)

    def exchange_dates(self, staged: str, dates: Collection[datetime.date] | None = None) -> None:
        """Puts the dates staged in a folder, or those of ``dates`` only, in the place of the table's own.

        Each date changes as a whole. What it held is kept as ``merge_loads`` describes.
        """
        files, run = Files(self.spark, self.location), staged.rpartition("/")[2]
        for folder in files.folders(staged):
            day = folder.rpartition("/")[2]
            if dates is not None and day not in {f"invoice_date={date}" for date in dates}:
                continue
            home, aside = f"{self.location}/{day}", f"{self.location}_aside/{run}/{day}"
            held = files.exists(home)
            if held:
                files.move(home, aside)
            files.move(folder, home)
            if held:
                files.move(aside, f"{self.location}_replaced/{run}/{day}")
        # Empty by now.
        files.delete(f"{self.location}_aside/{run}")
        self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def _settle_exchanges(self) -> None:
        """Puts back the folder of a date that a stopped exchange moved aside, unless the new one is in place."""
        files = Files(self.spark, self.location)
        for run in files.folders(f"{self.location}_aside"):
            for aside in files.folders(run):
                day = aside.rpartition("/")[2]
                home = f"{self.location}/{day}"
                files.move(aside, f"{self.location}_replaced/{run.rpartition('/')[2]}/{day}" if files.exists(home) else home)

    def stage(self, rows: DataFrame) -> "StagedLoad":
        """Writes ``rows`` beside the table, laid out like it, where readers of the table don't see them.

        Columns the table lacks are kept in the stage. Rows without an ``invoice_date`` are
        staged too, but never get into the table.
        """
        folder = f"{self.location}_staged/{uuid.uuid4().hex[:12]}"
        rows = _with_merged_load(rows)
        own = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.stored.fields]
        extra = [c for c in rows.columns if c not in self.stored.fieldNames()]
        staged = rows.select(*extra, *own).hint("rebalance", "invoice_date")
        staged.write.partitionBy(*self.level_names).parquet(folder)
        return StagedLoad(self, folder, T.StructType([rows.schema[c] for c in extra] + self.stored.fields))


class StagedLoad:
    """Rows written once and checked before they become part of the fact table."""

    def __init__(self, table: FactTable, folder: str, schema: T.StructType):
        self.table, self.folder, self.schema = table, folder, schema

    def read(self) -> DataFrame:
        """All staged rows, with the columns that the table lacks."""
        return self.table.spark.read.schema(self.schema).parquet(self.folder)

    def rows(self) -> DataFrame:
        """The staged rows that belong in the table, with their load."""
        return self.read().where(F.col("invoice_date").isNotNull()).select(*self.table.stored.fieldNames())

    def publish(self, loads: set[str] | None = None, resume: bool = False) -> None:
        """Moves the staged partitions into the table, those of ``loads`` only if given, and drops the rest.

        Files are moved, not written again. Each partition appears in the table as a whole.
        The loads must be new to the table. With ``resume`` they may be there in part, from
        an earlier try with the same rows: then only the dates they lack are added.
        """
        files, added = Files(self.table.spark, self.folder), []
        there = self._there() if resume else set()
        for day in files.folders(self.folder):
            date = day.rpartition("=")[2]
            for folder in files.folders(day) if date[0].isdigit() else ():
                load = folder.rpartition("=")[2]
                if (loads is None or load in loads) and (date, load) not in there:
                    files.move(folder, f"{self.table.location}/invoice_date={date}/load_id={load}")
                    added.append(f"PARTITION (invoice_date = DATE'{date}', load_id = '{load}')")
        if added:
            self.table.spark.sql(f"ALTER TABLE {self.table.name} ADD IF NOT EXISTS {' '.join(added)}")
            self.table.spark.catalog.refreshTable(self.table.name)
        self.drop()

    def _there(self) -> set[tuple[str, str]]:
        """(date, load) of the staged partitions that the table has already, alone or merged."""
        staged = self.rows().select(*self.table.level_names).distinct()
        dates = dates_of(staged)
        loads = self.table.loads().where(F.col("invoice_date").isin(dates))
        return {(str(r[0]), r[1]) for r in loads.join(staged, list(self.table.level_names), "left_semi").collect()}

    def drop(self) -> None:
        """Deletes the stage; the table stays as it is."""
        Files(self.table.spark, self.folder).delete(self.folder)


class DailyMartTable(PartitionedTable):
    """The stored daily sales mart, partitioned by ``invoice_date``."""

    kind = "daily_mart"

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        super().__init__(spark, location, DAILY_MART_SCHEMA, name)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select("invoice_date", "Country", "total_sales_amount", "total_quantity", "transaction_count", "unique_customers")
        )


class Warehouse:
    """The tables one deployment keeps under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.facts = FactTable(spark, f"{self.root}/transactions")
        self.daily_mart = DailyMartTable(spark, f"{self.root}/daily_summary")
        self.quarantine_path = f"{self.root}/rejected_lines"
