"""Running totals over a global order, without one task that sorts everything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def with_running_totals(rows: DataFrame, order: list[Column], **amounts: Column | str) -> DataFrame:
    """``rows`` with, for each named amount, its sum over all rows up to and including this one.

    ``order`` must tell all rows apart. A column ``all_<name>`` holds the sum over all rows.
    Rows are dealt out by ranges of the order and checkpointed, so that each keeps its
    range; the few range totals then say what comes before each range.
    """
    checkpoint_root(rows.sparkSession)
    columns = rows.columns
    rows = rows.withColumns({f"_{name}": F.col(a) if isinstance(a, str) else a for name, a in amounts.items()})
    placed = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = placed.groupBy("_range").agg(*[F.sum(f"_{name}").alias(f"total_{name}") for name in amounts])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"total_{name}").over(earlier), F.lit(0)).alias(f"before_{name}") for name in amounts],
        *[F.sum(f"total_{name}").over(every).alias(f"all_{name}") for name in amounts],
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(F.broadcast(offsets), "_range").select(
        *columns,
        *[(F.col(f"before_{name}") + F.sum(f"_{name}").over(within)).alias(name) for name in amounts],
        *[f"all_{name}" for name in amounts],
    )
