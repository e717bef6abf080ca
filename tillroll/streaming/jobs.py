"""Streaming ingestion, marts, counts and request serving."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import MONEY_SUM_TYPE, is_cancellation, money_sum, null_if_missing, parse_decimal
from tillroll.operators.cleaning import clean_transactions, with_reject_reason
from tillroll.plans.loading import check_whole, serve_load_requests, stage_lines
from tillroll.sources.tables import LANDED_SCHEMA
from tillroll.sources.warehouse import DAILY_MART_SCHEMA, Warehouse, dynamic_partition_overwrite

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
ANSWER_SCHEMA = "request_id bigint, requested_date string, status int, rows_raw bigint, rows_loaded bigint"


def landed_line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines arriving as Parquet files in ``source_dir``."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_lines(
    warehouse: Warehouse, stream: DataFrame, checkpoint: str, available_now: bool = True, name: str = "lines"
) -> StreamingQuery:
    """Cleans arriving lines and appends them to the fact table, exactly once.

    Each micro-batch is one load: it is staged, checked and then moved into the table, where
    marts and views see it. A batch that is replayed after a stop adds only the dates that
    it had not got to. A row breaking a fact-table rule stops the query with nothing of its
    batch in the table. No watermark: a late line goes to its own date whenever it arrives.
    ``name`` tells apart streams that load into one table.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        staged, checks = stage_lines(warehouse, batch, F.lit(f"{name}-{batch_id}"))
        check_whole(staged, checks, f"batch {batch_id} of {name}")
        staged.publish(resume=True)

    warehouse.facts.create_if_absent()
    return _start(stream.writeStream.foreachBatch(load), checkpoint, available_now)


def _daily_sales_batch(state_root: str):
    """Per micro-batch: store partial sums and distinct keys, then refresh the mart's touched dates."""
    state_path = f"{state_root}/partials"
    mart_path = f"{state_root}/mart"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch feeds three aggregates; keep it rather than reading and cleaning it three times.
        rows = (
            batch.where(F.col("sales_amount") > 0)
            .select(F.to_date("InvoiceDate").alias("invoice_date"), "Country", "InvoiceNo", "CustomerID", "sales_amount", "Quantity")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        day_country = ["invoice_date", "Country"]
        sums = rows.groupBy(*day_country).agg(money_sum("sales_amount").alias("sales"), F.sum("Quantity").alias("quantity"))
        partials = (
            sums.select(*day_country, F.lit("sum").alias("kind"), F.lit(None).cast("string").alias("key"), "sales", "quantity")
            .unionByName(
                rows.select(*day_country, F.lit("invoice").alias("kind"), F.col("InvoiceNo").alias("key"))
                .distinct()
                .select("*", F.lit(None).cast(MONEY_SUM_TYPE).alias("sales"), F.lit(None).cast("bigint").alias("quantity"))
            )
            .unionByName(
                rows.where(F.col("CustomerID").isNotNull())
                .select(*day_country, F.lit("customer").alias("kind"), F.col("CustomerID").alias("key"))
                .distinct()
                .select("*", F.lit(None).cast(MONEY_SUM_TYPE).alias("sales"), F.lit(None).cast("bigint").alias("quantity"))
            )
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        try:
            with dynamic_partition_overwrite(spark):
                partials.write.mode("overwrite").partitionBy("invoice_date", "batch_id").parquet(state_path)
        finally:
            rows.unpersist()
        state = spark.read.schema(partials.schema).parquet(state_path)
        touched = state.where(F.col("batch_id") == batch_id).select("invoice_date").distinct()
        current = state.join(touched, "invoice_date", "left_semi")
        mart = current.groupBy(*day_country).agg(
            F.sum("sales").cast("double").alias("total_sales_amount"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count_distinct(F.when(F.col("kind") == "invoice", F.col("key"))).cast("bigint").alias("transaction_count"),
            F.count_distinct(F.when(F.col("kind") == "customer", F.col("key"))).cast("bigint").alias("unique_customers"),
        )
        with dynamic_partition_overwrite(spark):
            mart.select(*[f.name for f in DAILY_MART_SCHEMA.fields]).write.mode("overwrite").partitionBy("invoice_date").parquet(mart_path)

    return run


def daily_sales(stream: DataFrame, state_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintains the daily country sales mart from arriving lines.

    Each micro-batch stores its partial sums and its distinct invoice and
    customer keys under (invoice_date, batch_id); a replayed batch overwrites
    its own partitions, so nothing is counted twice. The mart is then
    recomputed from the stored partials for the dates the batch touched, so
    a late line updates its own date however late it is.
    """
    cleaned = clean_transactions(stream)
    writer = cleaned.writeStream.foreachBatch(_daily_sales_batch(state_root.rstrip("/")))
    return _start(writer, checkpoint, available_now)


def read_daily_sales(spark: SparkSession, state_root: str) -> DataFrame:
    """The streamed daily mart as stored."""
    return spark.read.schema(DAILY_MART_SCHEMA).parquet(f"{state_root.rstrip('/')}/mart").select(
        "invoice_date", "Country", "total_sales_amount", "total_quantity", "transaction_count", "unique_customers"
    )


def anomaly_count_columns(lines: DataFrame) -> DataFrame:
    """Per-line flags for the running per-file counts."""
    marked = with_reject_reason(lines)
    qty = parse_decimal(null_if_missing("Quantity"))
    price = parse_decimal(null_if_missing("UnitPrice"))
    return marked.select(
        "source_file",
        F.coalesce(qty < 0, F.lit(False)).alias("neg"),
        F.coalesce(price <= 0, F.lit(False)).alias("nonpos"),
        is_cancellation("InvoiceNo").alias("cancel"),
        F.col("reason").isNotNull().alias("rejected"),
    )


def per_file_anomaly_counts(flags: DataFrame) -> DataFrame:
    return flags.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if("neg").cast("bigint").alias("n_quantity_negative"),
        F.count_if("nonpos").cast("bigint").alias("n_price_nonpositive"),
        F.count_if("cancel").cast("bigint").alias("n_cancellations"),
        F.count_if("rejected").cast("bigint").alias("n_rejected"),
    )


def anomaly_counts(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running per-file counts of lines needing treatment.

    A streaming aggregation keeps one state row per source file in the
    checkpoint; each micro-batch's complete result replaces the output table,
    so a replayed batch writes the same table again.
    """
    counts = per_file_anomaly_counts(anomaly_count_columns(stream))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def serve_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    lines: DataFrame,
    listing: DataFrame,
    answers_path: str,
    checkpoint: str,
    available_now: bool = True,
    name: str = "requests",
) -> StreamingQuery:
    """Answers arriving load requests and appends each successful request's rows to the fact table.

    Each micro-batch reads and checks only the files it asks for. Its answers and its rows
    are kept under its number, so a batch that is replayed after a stop replaces them and
    nothing is answered or loaded twice. A file that breaks a rule gets status 500 and does
    not stop the others. ``name`` tells apart streams that load into one table.
    """

    def serve(batch: DataFrame, batch_id: int) -> None:
        answers = serve_load_requests(warehouse, batch, lines, listing, load_id=f"{name}-{batch_id}")
        with dynamic_partition_overwrite(warehouse.spark):
            answers.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id").parquet(answers_path)

    return _start(requests.writeStream.foreachBatch(serve), checkpoint, available_now)


def request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Load requests as they arrive as Parquet files in ``folder``."""
    return spark.readStream.schema(REQUEST_SCHEMA).parquet(folder)


def read_answers(spark: SparkSession, answers_path: str) -> DataFrame:
    """All answers given so far."""
    return spark.read.schema(ANSWER_SCHEMA).parquet(answers_path).drop("batch_id")
