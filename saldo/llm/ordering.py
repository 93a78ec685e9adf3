"""Running totals that no single task has to compute for a whole group.

A plain window puts all rows of a group into one task.  Both helpers cut the
order into stretches, sum each stretch, and add the totals of the earlier
stretches to a window inside each stretch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stretches_for(rows: int) -> int:
    """How many stretches keep both a stretch and the list of stretches near the square root of ``rows``."""
    return max(1, math.isqrt(max(0, rows)))


def running_totals(
    rows: DataFrame, group: list[str], stretch: Column, order: list[str], value: Column, into: str
) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``stretch`` (an integer), then by ``order``.  ``rows``
    is read twice, so pass a checkpointed or cheap frame.  Null group values
    form a group of their own.
    """
    cut = rows.withColumns({"_stretch": stretch, "_value": value})
    earlier = Window.partitionBy(*group).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy(*group, "_stretch")
        .agg(F.sum("_value").alias("_total"))
        .select(
            *[F.col(g).alias(f"_of_{g}") for g in group],
            F.col("_stretch").alias("_of_stretch"),
            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"),
        )
    )
    same = F.col("_stretch") == F.col("_of_stretch")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    inside = Window.partitionBy(*group, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(offsets, same)
        .withColumn(into, F.col("_offset") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_stretch", "_value", "_offset", "_of_stretch", *[f"_of_{g}" for g in group])
    )


def running_in_order(rows: DataFrame, order: list[Column], value: Column, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over all earlier rows in the given total order.

    The rows are dealt out by ranges of the order and checkpointed, so a range
    keeps its rows when a task is repeated.
    """
    ranged = (
        rows.withColumn("_value", value)
        .repartitionByRange(*order)
        .withColumn("_stretch", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_stretch")
        .agg(F.sum("_value").alias("_total"))
        .select("_stretch", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy("_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(offsets, "_stretch")
        .withColumn(into, F.col("_offset") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_stretch", "_value", "_offset")
    )
