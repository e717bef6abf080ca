"""The landing folder: daily CSV files of invoice lines and the two master lists.

Layout written by this library under a landing root::

    raw/transactions/invoice_date=YYYY-MM-DD/part-*.csv   one folder per calendar day
    raw/products.csv/part-*.csv                         product master
    raw/countries.csv/part-*.csv                        country master

A day is a folder of part files rather than one file so that a large day is
written and read by many tasks. Readers also take flat days, one
``raw/transactions/transactions_YYYY-MM-DD.csv`` each, and both kinds may lie in
one landing folder; ``write_flat_csv`` writes such files for stores that need them.

CSV options keep text exact both ways: doubled quotes as the escape, quoted
fields may hold newlines, and white space is never trimmed.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import daily_file_date
from tillroll.sources.files import Files
from tillroll.sources.tables import LANDED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA

TRANSACTIONS_DIR = "raw/transactions"
PRODUCTS_PATH = "raw/products.csv"
COUNTRIES_PATH = "raw/countries.csv"
MASTER_PATHS = (PRODUCTS_PATH, COUNTRIES_PATH)
# Columns that a landed file may lack.
OPTIONAL_COLUMNS = ("Description",)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}


def classify_listing(listing: DataFrame) -> DataFrame:
    """Each listed object with its kind ('daily', 'master', 'other') and, for daily files, its date."""
    day = daily_file_date("path", whole_path=True)
    kind = F.when(day.isNotNull(), F.lit("daily")).when(F.col("path").isin(*MASTER_PATHS), F.lit("master")).otherwise(F.lit("other"))
    return listing.select("path", kind.alias("kind"), day.alias("file_date"), F.col("size_bytes").cast("bigint").alias("size_bytes"))


def daily_files(listing: DataFrame) -> DataFrame:
    """Landed daily files: (path, file_date) for exact daily paths with a real date."""
    return classify_listing(listing).where(F.col("kind") == "daily").select("path", "file_date")


def daily_path(load_date: str) -> str:
    """The landing path of one day's file."""
    return f"{TRANSACTIONS_DIR}/transactions_{load_date}.csv"


def landing_manifest(listing: DataFrame) -> DataFrame:
    """The classified listing; fails when a master list is missing.

    The check is one small aggregate over the listing, run before the
    manifest is returned.
    """
    found = listing.agg(*[F.count_if(F.col("path") == p).alias(f"m{i}") for i, p in enumerate(MASTER_PATHS)]).first()
    missing = [p for i, p in enumerate(MASTER_PATHS) if not found[f"m{i}"]]
    if missing:
        raise FileNotFoundError(f"landing is missing master list(s): {', '.join(missing)}")
    return classify_listing(listing).orderBy("path")


def _landed_date(path: Column) -> Column:
    """The day of a landed file, from its own name or from its folder's; null for other files."""
    flat = daily_file_date(path, whole_path=False)
    folder = F.regexp_extract(path, r"/invoice_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\z", 1)
    return F.coalesce(flat, F.when(folder != "", folder).try_cast("date"))


def read_landed_days(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed day, flat or a folder, as raw text lines plus ``source_file`` and ``file_date``.

    CSV files without a real date in their path are no landed days and are left out.
    """
    root = f"{landing_root.rstrip('/')}/{TRANSACTIONS_DIR}"
    reader = spark.read.options(**READ_OPTIONS, recursiveFileLookup="true", pathGlobFilter="{part-,transactions_}*.csv")
    df = reader.schema(RAW_SCHEMA).csv(root).withColumn("source_file", F.col("_metadata.file_path"))
    return df.withColumn("file_date", _landed_date(F.col("source_file"))).where(F.col("file_date").isNotNull())


def read_landed_day(spark: SparkSession, landing_root: str, load_date: str) -> DataFrame:
    """One landed day's lines, read from its own file or folder only; a missing day is an error."""
    root = landing_root.rstrip("/")
    for path in (f"{root}/{daily_path(load_date)}", f"{root}/{TRANSACTIONS_DIR}/invoice_date={load_date}"):
        try:
            df = spark.read.options(**READ_OPTIONS).schema(RAW_SCHEMA).csv(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            return df.withColumn("source_file", F.col("_metadata.file_path"))
    raise FileNotFoundError(f"no landed day {load_date} below {root}")


def _headers(spark: SparkSession, *paths: str) -> DataFrame:
    """(source_file, header) with the first line of every landed CSV file."""
    reader = spark.read.options(recursiveFileLookup="true", pathGlobFilter="{part-,transactions_}*.csv")
    lines = reader.text(list(paths)).where(F.col("_metadata.file_block_start") == 0)
    placed = lines.select(F.col("_metadata.file_path").alias("source_file"), "value", F.monotonically_increasing_id().alias("place"))
    return placed.groupBy("source_file").agg(F.min_by("value", "place").alias("header"))


def _lines_under(spark: SparkSession, names: list[str], paths: list[str]) -> DataFrame:
    """The lines of files that share a header, with the first fault each file or line has."""
    places = [f"_{i}" for i in range(len(names))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*places, "_malformed")])
    options = READ_OPTIONS | {"enforceSchema": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}
    lines = spark.read.options(**options).schema(schema).csv(paths)
    # A record with too few values is malformed to Spark too; here its last columns are null.
    values = 1 + F.regexp_count(F.regexp_replace("_malformed", '"[^"]*"', ""), F.lit(","))
    fault = F.when(F.col("_malformed").isNotNull() & (values > len(names)), F.lit("more_values_than_columns"))
    columns = [F.col(f"_{names.index(c)}") if c in names else F.lit(None).cast("string") for c in RAW_COLUMNS]
    return lines.select(
        *[column.alias(name) for column, name in zip(columns, RAW_COLUMNS, strict=True)],
        F.col("_metadata.file_path").alias("source_file"),
        fault.alias("fault"),
    )


def read_uneven_days(spark: SparkSession, landing_root: str, load_date: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The landed files and their lines, each file read by its own header; nothing here fails a read.

    Files come as (source_file, file_date, fault), also those without lines; lines as raw
    text with source_file, file_date and fault. Columns may stand in any order and others
    may stand among them. Only ``OPTIONAL_COLUMNS`` may be absent, and are null then. Files
    that share a header are read in one scan. A ``load_date`` reads that day alone and is an
    error if it was not landed.
    """
    root = f"{landing_root.rstrip('/')}/{TRANSACTIONS_DIR}"
    # One row for each file, like Spark's own listing of them.
    found = (_headers(spark, *_day_paths(spark, landing_root, load_date)) if load_date else _headers(spark, root)).collect()
    sharing: dict[str, list[str]] = {}
    for row in found:
        sharing.setdefault(row["header"].lstrip("\ufeff").rstrip("\r"), []).append(row["source_file"])
    files, lines = [], [spark.createDataFrame([], T.StructType(LANDED_SCHEMA.fields + [T.StructField("fault", T.StringType())]))]
    for header, paths in sharing.items():
        names = [name.strip('"') for name in header.split(",")]
        lacking = [c for c in RAW_COLUMNS if c not in names and c not in OPTIONAL_COLUMNS]
        fault = f"no_{lacking[0]}" if lacking else None
        files += [(path, fault) for path in paths]
        lines.append(_lines_under(spark, names, paths).withColumn("fault", F.coalesce(F.lit(fault), "fault")))
    listed = spark.createDataFrame(files, "source_file string, fault string")
    dated = [frame.withColumn("file_date", _landed_date(F.col("source_file"))) for frame in (listed, union_days(lines))]
    return dated[0].where(F.col("file_date").isNotNull()), dated[1].where(F.col("file_date").isNotNull())


def _day_paths(spark: SparkSession, landing_root: str, load_date: str) -> list[str]:
    root = landing_root.rstrip("/")
    places = (f"{root}/{daily_path(load_date)}", f"{root}/{TRANSACTIONS_DIR}/invoice_date={load_date}")
    files = Files(spark, root)
    if found := [path for path in places if files.exists(path)]:
        return found[:1]
    raise FileNotFoundError(f"no landed day {load_date} below {root}")


def list_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """(path, size_bytes, modified_at) of every file of a landing folder, paths from ``raw/`` on.

    Only the listing is read, no content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{landing_root.rstrip('/')}/raw")
    return files.select(
        _below_root(F.col("path")).alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at")
    )


def _below_root(path: Column) -> Column:
    """A file's path from its last ``/raw/`` on."""
    return F.concat(F.lit("raw/"), F.substring_index(path, "/raw/", -1))


def line_counts(spark: SparkSession, landing_root: str) -> DataFrame:
    """(path, n_lines) of every landed CSV file with records; a line break inside a text starts none."""
    options = READ_OPTIONS | {"enforceSchema": "true", "mode": "PERMISSIVE"}
    reader = spark.read.options(**options, recursiveFileLookup="true", pathGlobFilter="*.csv")
    lines = reader.schema(RAW_SCHEMA).csv(f"{landing_root.rstrip('/')}/raw")
    return lines.groupBy(_below_root(F.col("_metadata.file_path")).alias("path")).agg(F.count("*").alias("n_lines"))


def write_flat_csv(rows: DataFrame, landing_root: str, path: Column | str, order: tuple[str, ...] = ()) -> None:
    """Writes ``rows`` as flat CSV files with a header, each row to the file that ``path`` names.

    A column called ``_file`` may hold the path; it is not written. A path given as text
    gets a file even if there are no rows.
    A file that is there already is replaced, others stay. Each file is written by one
    task, as its format demands, sorted by ``order`` with nulls last. Files are written
    apart first and then moved, so readers never see half a file.
    """
    spark, root = rows.sparkSession, landing_root.rstrip("/")
    stage = f"{root}/_stage-{uuid.uuid4().hex[:12]}"
    sorting = [F.asc_nulls_last(c) for c in order]
    # A file must not be split, whatever the session says of large ones.
    options = CSV_OPTIONS | {"maxRecordsPerFile": "0"}
    files = Files(spark, root)
    if isinstance(path, str):
        one = rows.repartition(1)
        (one.sortWithinPartitions(*sorting) if order else one).write.options(**options).csv(stage)
        written = {path: stage}
    else:
        named = rows.withColumn("_file", path).repartition("_file").sortWithinPartitions("_file", *sorting)
        named.write.options(**options).partitionBy("_file").csv(stage)
        written = {unquote(folder.rpartition("/_file=")[2]): folder for folder in files.folders(stage)}
    for name, folder in written.items():
        (part,) = files.parts(folder)
        files.replace(part, f"{root}/{name}")
    files.delete(stage)


def _spread_by_day(out: DataFrame, files_per_day: int | None) -> DataFrame:
    """Groups rows by day before a partitioned write.

    By default a ``rebalance`` hint groups each day's rows while adaptive
    execution splits a busy day into several part files and packs quiet
    days together. ``files_per_day`` instead fixes the number of part files
    per day, spreading rows by a hash of the whole row.
    """
    if not files_per_day:
        return out.hint("rebalance", "invoice_date")
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in out.columns if c != "invoice_date"]), F.lit(files_per_day))
    return out.repartition("invoice_date", spread)


def write_daily_csv(rows: DataFrame, landing_root: str, files_per_day: int | None = None) -> None:
    """Writes one folder per calendar day of InvoiceDate, replacing only the days written.

    Days not in ``rows`` are left as they are (dynamic partition overwrite).
    """
    out = _spread_by_day(rows.withColumn("invoice_date", F.to_date("InvoiceDate")), files_per_day)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("invoice_date")
        .csv(f"{landing_root.rstrip('/')}/{TRANSACTIONS_DIR}")
    )


def write_landed_lines(lines: DataFrame, landing_root: str, files_per_day: int | None = None) -> None:
    """Lands raw text lines as one CSV folder per landed day, the day taken from ``source_file``.

    This is the upload step for lines that already carry their landed file's
    name; days not in ``lines`` are left as they are.
    """
    day = daily_file_date("source_file", whole_path=False)
    out = lines.select(*RAW_SCHEMA.fieldNames(), day.alias("invoice_date")).where(F.col("invoice_date").isNotNull())
    (
        _spread_by_day(out, files_per_day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("invoice_date")
        .csv(f"{landing_root.rstrip('/')}/{TRANSACTIONS_DIR}")
    )


def write_master_csv(master: DataFrame, landing_root: str, relative_path: str) -> None:
    """Writes a sorted master list as one CSV with a header, replacing the old one.

    A master holds one row per distinct key, so a single ordered file is
    kept, which one task writes.
    """
    master.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{landing_root.rstrip('/')}/{relative_path}")


def read_master_csv(spark: SparkSession, landing_root: str, relative_path: str, schema: str) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(f"{landing_root.rstrip('/')}/{relative_path}")


def union_days(frames: list[DataFrame]) -> DataFrame:
    """Stacks frames of landed lines by column name, keeping every row.

    A column missing from one frame is null there. For files in one landing
    folder, ``read_landed_days`` reads them all in a single scan instead.
    """
    if not frames:
        raise ValueError("union_days needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
