"""One-to-one matching of outgoing and incoming transfers between own accounts.

An outgoing transfer (amount < 0) is matched with an incoming transfer (amount > 0) of the same
absolute amount on the same date in a different account; descriptions must contain TRANSFER or
PAYMENT. No row is used twice, and each (date, amount) group gets as many pairs as it allows.

Within a group, outgoing rows are numbered by ascending account and incoming rows by descending
account, and the k-th outgoing row meets the k-th incoming row. One side ascends and the other
descends, so they can meet in the same account only in one unbroken run of numbers, and in one
account ``c``. The rows of that run get other partners: first the rows left without a partner, then
pairs that do not touch ``c``, which are split up. Both lie in unbroken runs of numbers too, so a
few sums per group give every row its new partner's number, and all joins are on equal numbers.

Numbering is two-level (a running offset per account, then a position inside the account), so a date
and amount shared by very many rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.households import transfer_rows
from tallyline.session import materialize

GROUP = ["transaction_date", "size"]
PAIR = ["out_transaction_id", "in_transaction_id", "out_account_id", "in_account_id"]


def _numbered(rows: DataFrame, account_ascending: bool) -> DataFrame:
    acct_order = F.col("account_id").asc() if account_ascending else F.col("account_id").desc()
    per_account = rows.groupBy(*GROUP, "account_id").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_account.withColumn(
        "offset",
        F.coalesce(
            F.sum("n").over(
                Window.partitionBy(*GROUP).orderBy(acct_order).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*GROUP, "account_id", "offset")
    local = rows.withColumn(
        "pos", F.row_number().over(Window.partitionBy(*GROUP, "account_id").orderBy("transaction_id"))
    )
    return local.join(offsets, [*GROUP, "account_id"]).withColumn("k", F.col("offset") + F.col("pos"))


def _repaired(aligned: DataFrame) -> DataFrame:
    """The aligned rows of groups where an account met itself, paired anew."""
    same = F.col("out_account_id") == F.col("in_account_id")
    clashes = aligned.where(same).groupBy(*GROUP).agg(
        F.max("out_account_id").alias("c"), F.min("k").alias("first_clash"), F.count(F.lit(1)).alias("n_clashes")
    )
    rows = aligned.join(clashes, GROUP)
    # A missing side does not touch c.
    free = ~F.col("out_account_id").eqNullSafe(F.col("c")) & ~F.col("in_account_id").eqNullSafe(F.col("c"))
    single = F.col("out_account_id").isNull() | F.col("in_account_id").isNull()
    kind = (
        F.when(same, "clash")
        .when(free & single, "single")
        .when(free & (F.col("k") < F.col("first_clash")), "before")
        .when(free, "after")
    )
    rows = rows.withColumn("kind", kind)
    runs = rows.groupBy(*GROUP).agg(
        *[F.min(F.when(F.col("kind") == k, F.col("k"))).alias(f"{k}_start") for k in ("single", "before", "after")],
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{k}") for k in ("single", "before")],
    )
    helper = (
        F.when(F.col("kind") == "single", F.col("k") - F.col("single_start"))
        .when(F.col("kind") == "before", F.col("n_single") + F.col("k") - F.col("before_start"))
        .when(F.col("kind") == "after", F.col("n_single") + F.col("n_before") + F.col("k") - F.col("after_start"))
    )
    rows = rows.join(runs, GROUP).withColumn("helper", helper)
    clash = rows.where(F.col("kind") == "clash").select(
        *GROUP,
        (F.col("k") - F.col("first_clash")).alias("helper"),
        *[F.col(c).alias(f"c_{c}") for c in PAIR],
    )
    helped = rows.where(F.coalesce("kind", F.lit("")) != "clash").join(clash, [*GROUP, "helper"], "left")
    as_it_is = F.struct(*PAIR)
    takes_in = F.struct(
        "out_transaction_id",
        F.col("c_in_transaction_id").alias("in_transaction_id"),
        "out_account_id",
        F.col("c_in_account_id").alias("in_account_id"),
    )
    takes_out = F.struct(
        F.col("c_out_transaction_id").alias("out_transaction_id"),
        "in_transaction_id",
        F.col("c_out_account_id").alias("out_account_id"),
        "in_account_id",
    )
    pairs = F.when(F.col("c_out_transaction_id").isNull(), F.array(as_it_is)).otherwise(F.array(takes_in, takes_out))
    return helped.select(*GROUP, F.inline(pairs))


def match_transfers(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Pairs ``(out_transaction_id, in_transaction_id, ...)`` of transfers between ``accounts``."""
    rows = (
        transfer_rows(entries)
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .select("transaction_id", "account_id", "transaction_date", "amount", F.abs(F.col("amount")).alias("size"))
    )
    outs = _numbered(rows.where(F.col("amount") < 0), True).select(
        *GROUP, "k", F.col("transaction_id").alias("out_transaction_id"), F.col("account_id").alias("out_account_id")
    )
    ins = _numbered(rows.where(F.col("amount") > 0), False).select(
        *GROUP, "k", F.col("transaction_id").alias("in_transaction_id"), F.col("account_id").alias("in_account_id")
    )
    aligned = materialize(outs.join(ins, [*GROUP, "k"], "full"), "aligned_transfers")
    clashing = aligned.where(F.col("out_account_id") == F.col("in_account_id")).select(*GROUP).distinct()
    pairs = aligned.join(clashing, GROUP, "left_anti").select(*GROUP, *PAIR).unionByName(_repaired(aligned))
    return pairs.where(F.col("out_account_id").isNotNull() & F.col("in_account_id").isNotNull()).select(
        *PAIR, "transaction_date", F.col("size").cast("decimal(12,2)").alias("amount")
    )
