"""Payments that an account makes or receives at steady intervals: subscriptions, bills, income.

Entries with the same account, payee and direction form a group, whatever their amounts. The step from
one payment day of a group to the next has a period when its length fits one of ``PERIODS``. A series is
a longest unbroken run of at least two steps with the same period; a day may end one series and begin the
next one.

Entries are summed by day first, so what has to meet in one task is bounded by the days of a calendar,
however many entries an account has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.labels import payee
from tallyline.schemas import TOTAL

GROUP = ["account_id", "payee", "direction"]
# Fewest and most days from one payment to the next, for each period.
PERIODS = {"week": (6, 8), "two weeks": (13, 15), "month": (25, 34), "year": (358, 373)}


def payments(entries: DataFrame) -> DataFrame:
    """Entries that move money from or to a known payee, with ``payee`` and ``direction``."""
    direction = F.when(F.col("amount") > 0, "in").when(F.col("amount") < 0, "out")
    return entries.select(
        "account_id", payee().alias("payee"), direction.alias("direction"), "transaction_date", "amount"
    ).where("payee != '' and direction is not null")


def period_of(days: Column) -> Column:
    """Name of the period that a step of ``days`` fits, else NULL."""
    return F.coalesce(*(F.when(days.between(*span), F.lit(name)) for name, span in PERIODS.items()))


def longest_step(period: Column) -> Column:
    """Most days that a step of ``period`` may take."""
    return F.coalesce(*(F.when(period == name, F.lit(most)) for name, (_, most) in PERIODS.items()))


def payment_series(days: DataFrame) -> DataFrame:
    """All series of ``days``: one row for each group and payment day, with its ``total``.

    ``next_date`` is the group's first payment day after the series, if there is one.
    """
    in_order = Window.partitionBy(*GROUP).orderBy("transaction_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (
        days.withColumn("start", F.lag("transaction_date").over(in_order))
        .withColumn("start_total", F.lag("total").over(in_order))
        .withColumn("next_date", F.lead("transaction_date").over(in_order))
        .withColumn("period", period_of(F.date_diff("transaction_date", "start")))
        .withColumn("turn", ~F.col("period").eqNullSafe(F.lag("period").over(in_order)))
        .withColumn("run", F.sum(F.col("turn").cast("int")).over(so_far))
    )
    series = (
        steps.where(F.col("period").isNotNull())
        .groupBy(*GROUP, "period", "run")
        .agg(
            F.min("start").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            (F.count(F.lit(1)) + 1).alias("n_payments"),
            (F.sum("total") + F.min_by("start_total", "start")).cast(TOTAL).alias("total"),
            F.max_by("next_date", "transaction_date").alias("next_date"),
        )
        .where(F.col("n_payments") > 2)
    )
    return series.withColumn("due_by", F.date_add("last_date", longest_step(F.col("period"))))


def recurring_payments(entries: DataFrame) -> DataFrame:
    """Every series of payments, with the day by which the next one is due."""
    days = payments(entries).groupBy(*GROUP, "transaction_date").agg(F.sum("amount").alias("total"))
    return payment_series(days).select(
        "account_id", "payee", "direction", "period", "first_date", "last_date", "n_payments", "total", "due_by"
    )
