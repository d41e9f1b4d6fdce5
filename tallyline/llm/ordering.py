"""Repeatable random order and running totals that never put a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096


def uniform(seed: int, *columns: str) -> Column:
    """A repeatable number strictly between 0 and 1 for each row, from a hash of ``columns``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def running_total(rows: DataFrame, group: str, order: str, ties: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the earlier rows of the same ``group``.

    ``order`` lies in [0, 1) and spreads a group's rows over ``BINS`` bins. Rows are summed inside
    each bin, and the bins' own totals are summed on the side, so a group of any share of the table
    is dealt to many tasks. ``group`` must not be null.
    """
    binned = rows.withColumn("_bin", F.floor(F.col(order) * BINS).cast("int")).withColumn("_value", value)
    earlier_bins = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        binned.groupBy(group, "_bin")
        .agg(F.sum("_value").alias("_sum"))
        .select(group, "_bin", F.coalesce(F.sum("_sum").over(earlier_bins), F.lit(0)).alias("_bins_before"))
    )
    earlier_rows = Window.partitionBy(group, "_bin").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        binned.withColumn("_inside", F.coalesce(F.sum("_value").over(earlier_rows), F.lit(0)))
        .join(bins, [group, "_bin"])
        .withColumn(name, F.col("_bins_before") + F.col("_inside"))
        .drop("_bin", "_value", "_inside", "_bins_before")
    )
