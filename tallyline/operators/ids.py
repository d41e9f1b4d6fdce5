"""Fresh, unique and repeatable transaction ids without moving the rows.

Every record of the downloads has a number of its own: the records of all files before its file,
runs in load order and files by name, plus its place in the file. Added to the largest stored id it
gives an id that depends on the data alone. Ids have gaps, and later runs do not move earlier ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def file_offsets(files: DataFrame) -> DataFrame:
    """``(source_file, records_before)`` from ``source_file, loaded_at, load_id, n_records``.

    Runs are summed first, so that only one row per run meets in a single task.
    """
    earlier_runs = Window.orderBy("loaded_at", "load_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier_files = Window.partitionBy("load_id").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        files.groupBy("load_id")
        .agg(F.min("loaded_at").alias("loaded_at"), F.sum("n_records").alias("n"))
        .select("load_id", F.coalesce(F.sum("n").over(earlier_runs), F.lit(0)).alias("before_run"))
    )
    inside = files.select(
        "load_id", "source_file", F.coalesce(F.sum("n_records").over(earlier_files), F.lit(0)).alias("before_file")
    )
    return inside.join(runs, "load_id").select(
        "source_file", (F.col("before_run") + F.col("before_file")).alias("records_before")
    )


def assign_ids(rows: DataFrame, start: int, files: DataFrame) -> DataFrame:
    """``rows`` (``source_file, record_no``) with ``transaction_id`` above ``start``."""
    number = F.lit(start).cast("long") + F.col("records_before") + F.col("record_no")
    return rows.join(file_offsets(files), "source_file").withColumn("transaction_id", number).drop("records_before")
