"""Charges that a user should look at: billed again within days, or far above what is usual."""

from __future__ import annotations

import bisect
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.labels import payee, report_label
from tallyline.schemas import AMOUNT

REPEAT_DAYS = 5
USUAL_DAYS = 90
LEAST_EARLIER = 5
TIMES_TYPICAL = 3


def double_charges(entries: DataFrame, within: int = REPEAT_DAYS) -> DataFrame:
    """Charges that repeat an earlier one of the same account, payee and amount within ``within`` days.

    Of two charges on one day, the one with the smaller id is the earlier. Each row names the latest-dated
    earlier charge (of several on that day the one with the smallest id) and counts all of them.
    """
    charges = (
        entries.where("amount < 0")
        .select("transaction_id", "account_id", "transaction_date", "amount", payee().alias("payee"))
        .where("payee != ''")
        .withColumn("day", F.unix_date("transaction_date"))
    )
    alike = ["account_id", "payee", "amount"]
    # All windows share one shuffle and one sort: by day, then by id.
    in_day = Window.partitionBy(*alike, "day").orderBy("transaction_id")
    days_before = Window.partitionBy(*alike).orderBy("day").rangeBetween(-within, -1)
    seen = (
        charges.withColumn("place", F.row_number().over(in_day))
        .withColumn("first_id", F.first("transaction_id").over(in_day))
        .withColumn("n_before", F.count(F.lit(1)).over(days_before))
        .withColumn("before", F.max(F.struct("day", F.col("first_id").alias("id"))).over(days_before))
    )
    again_today = F.col("place") > 1
    return seen.where(again_today | (F.col("n_before") > 0)).select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "amount",
        F.when(again_today, F.col("first_id")).otherwise(F.col("before.id")).alias("earlier_transaction_id"),
        F.when(again_today, F.lit(0)).otherwise(F.col("day") - F.col("before.day")).alias("days_apart"),
        (F.col("n_before") + F.col("place") - 1).alias("n_earlier"),
    )


def _far_above_usual(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Charges above ``TIMES_TYPICAL`` times the median of the ``USUAL_DAYS`` days before them.

    Rows come sorted by part and day. The cents of the charges in the window are kept in order.
    """
    part, window, today, cents_in_order = None, deque(), [], []
    for batch in batches:
        found = []
        for number, (*key, day, cents, listed) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:6]))):
            if key != part:
                part, window, today, cents_in_order = key, deque(), [], []
            if today and today[0][0] != day:
                for charge in today:
                    window.append(charge)
                    bisect.insort(cents_in_order, charge[1])
                today = []
            while window and window[0][0] < day - USUAL_DAYS:
                del cents_in_order[bisect.bisect_left(cents_in_order, window.popleft()[1])]
            today.append((day, cents))
            n = len(cents_in_order)
            if listed and n >= LEAST_EARLIER and cents > TIMES_TYPICAL * cents_in_order[(n - 1) // 2]:
                found.append((number, cents_in_order[(n - 1) // 2], n))
        rows, typical, earlier = (pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ())))
        ids = batch.column(6).take(rows)
        yield pa.RecordBatch.from_arrays([ids, typical, earlier], names=["transaction_id", "typical", "n_earlier"])


def unusual_charges(entries: DataFrame) -> DataFrame:
    """Charges far above what the account paid under the same label in the 90 days before.

    A label of an account is cut into parts of ``USUAL_DAYS`` days, and each part also gets the charges of
    the part before it. So a busy account is dealt to many tasks, and a task holds two parts at most.
    """
    charges = entries.where("amount < 0").withColumn("label", report_label()).where("label is not null")
    day = F.unix_date("transaction_date")
    own = F.floor(day / USUAL_DAYS).cast("long")
    parts = F.explode(F.array(*(F.struct((own + k).alias("part"), F.lit(k == 0).alias("listed")) for k in (0, 1))))
    dealt = charges.select(
        "account_id", "label", day.alias("day"), (-F.col("amount") * 100).cast("long").alias("cents"), parts.alias("p"), "transaction_id"
    ).select("account_id", "label", "p.part", "day", "cents", "p.listed", "transaction_id")
    dealt = dealt.repartition("account_id", "label", "part").sortWithinPartitions("account_id", "label", "part", "day")
    found = dealt.mapInArrow(_far_above_usual, "transaction_id long, typical long, n_earlier long")
    return charges.join(found, "transaction_id").select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "label",
        "amount",
        (F.col("typical") / F.lit(100).cast("decimal(3,0)")).cast(AMOUNT).alias("typical_amount"),
        "n_earlier",
    )
