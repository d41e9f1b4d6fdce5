"""Which purchases each payment to a credit card settles, the oldest purchases first.

All charges of a card, in order, lie end to end on a line of money, and so do all its credits (payments
and refunds). Where a charge and a credit overlap, the credit settles that part of the charge. A credit
above what is owed settles later charges; charges beyond all credits are still open.

Days are laid on the line first, so what has to meet in one task is bounded by the days of a calendar;
then the entries of each pair of overlapping days. So a card with very many entries is dealt to many tasks.

Defined cases: entries without account, date or amount are left out, as are zero amounts; entries of one
day are ordered by ``transaction_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.households import TRANSFER_WORDS
from tallyline.schemas import AMOUNT

CARD = "Credit Card"
DAYS = ["account_id", "charge_date", "credit_date"]


def _on_the_line(entries: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """The days and the entries of one side, each with the stretch ``since`` to ``upto`` it takes."""
    day = f"{side}_date"
    by_day = Window.partitionBy("account_id").orderBy(day)
    in_day = Window.partitionBy("account_id", day).orderBy("transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    own = entries.withColumnRenamed("transaction_date", day)
    days = own.groupBy("account_id", day).agg(F.sum("cents").alias("total")).withColumn("upto", F.sum("total").over(by_day))
    starts = days.select("account_id", day, (F.col("upto") - F.col("total")).alias("day_start"))
    placed = (
        own.withColumn("upto", F.sum("cents").over(in_day))
        .join(starts, ["account_id", day])
        .withColumn("upto", F.col("upto") + F.col("day_start"))
        .select("account_id", day, (F.col("upto") - F.col("cents")).alias("since"), "upto", F.struct("transaction_id", "payment").alias(side))
    )
    return days.select("account_id", "upto", F.col(day).alias(side)), placed


def _overlaps(charges: DataFrame, credits: DataFrame, within: list[str], start: Column) -> DataFrame:
    """Every stretch of the line that one charge and one credit share; both sides name where theirs end."""
    down = Window.partitionBy(*within).orderBy(F.desc("upto"))
    ends = charges.unionByName(credits, allowMissingColumns=True).groupBy(*within, "upto").agg(
        F.max("charge").alias("charge"), F.max("credit").alias("credit")
    )
    return ends.select(
        *within,
        F.coalesce(F.lead("upto").over(down), start).alias("since"),
        "upto",
        *(F.last(side, ignorenulls=True).over(down).alias(side) for side in ("charge", "credit")),
    ).where("charge is not null and credit is not null")


def settled_purchases(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(payment_id, purchase_id, account_id, payment_date, purchase_date, amount)`` for every part settled."""
    words = [F.contains(F.upper("description"), F.lit(word)) for word in TRANSFER_WORDS]
    rows = (
        entries.join(accounts.where(F.col("account_type") == CARD), "account_id", "left_semi")
        .where("transaction_date is not null and amount != 0")
        .select(
            "account_id",
            "transaction_date",
            "transaction_id",
            "amount",
            F.abs(F.col("amount") * 100).cast("long").alias("cents"),
            F.coalesce(words[0] | words[1], F.lit(False)).alias("payment"),
        )
    )
    charge_days, charges = _on_the_line(rows.where("amount < 0"), "charge")
    credit_days, credits = _on_the_line(rows.where("amount > 0"), "credit")
    days = _overlaps(charge_days, credit_days, ["account_id"], F.lit(0)).select(
        "account_id",
        F.col("charge").alias("charge_date"),
        F.col("credit").alias("credit_date"),
        F.col("since").alias("day_since"),
        F.col("upto").alias("day_upto"),
    )

    def cut(placed: DataFrame, side: str) -> DataFrame:
        met = placed.join(days, ["account_id", f"{side}_date"]).where("since < day_upto and upto > day_since")
        return met.select(*DAYS, "day_since", F.least("upto", "day_upto").alias("upto"), side)

    parts = _overlaps(cut(charges, "charge"), cut(credits, "credit"), [*DAYS, "day_since"], F.col("day_since"))
    return parts.where("credit.payment").select(
        F.col("credit.transaction_id").alias("payment_id"),
        F.col("charge.transaction_id").alias("purchase_id"),
        "account_id",
        F.col("credit_date").alias("payment_date"),
        F.col("charge_date").alias("purchase_date"),
        ((F.col("upto") - F.col("since")).cast("decimal(14,0)") / F.lit(100).cast("decimal(3,0)")).cast(AMOUNT).alias("amount"),
    )
