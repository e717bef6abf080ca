"""Small helpers the operators share: reading a table, storing a step, Arrow output."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tillroll.session import checkpoint_root, new_work_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once to the shared work folder and read back.

    Later steps neither repeat its work nor depend on the executors that did it.
    """
    spark = frame.sparkSession
    checkpoint_root(spark)
    path = new_work_folder(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_columns(frame: DataFrame, added: str) -> StructType:
    """The schema of ``frame`` and, after it, the columns that ``added`` declares."""
    return StructType([*frame.schema.fields, *DataType.fromDDL(added).fields])


def map_batches(
    frame: DataFrame, change: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """Apply ``change`` to each Arrow batch of ``frame``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from change(batch)

    return frame.mapInArrow(run, schema)
