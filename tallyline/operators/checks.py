"""Data-quality checks: unique keys, required values and account references.

Each check returns the offending rows, so an empty result means clean. A load runs them before
writing anything and stops when any of them returns a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that may hold NULL; every other column of these tables is required.
NULLABLE = {
    "ledger_accounts": set(),
    "ledger_entries": {"description", "merchant_tag"},
    "download_files": {"layout"},
}


def duplicate_keys(df: DataFrame, key: str, check_name: str) -> DataFrame:
    """``(check_name, key_value, n)`` for non-NULL key values occurring more than once."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(check_name).alias("check_name"),
            F.col(key).cast("string").alias("key_value"),
            F.col("n").cast("long").alias("n"),
        )
    )


def duplicate_run_accounts(delivered_files: DataFrame) -> DataFrame:
    """Account ids listed by more than one delivered file of the same run (``load_id/account_id``)."""
    return (
        delivered_files.where(F.col("account_id").isNotNull() & F.col("load_id").isNotNull())
        .groupBy("load_id", "account_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit("run_account").alias("check_name"),
            F.concat_ws("/", F.col("load_id").cast("string"), F.col("account_id").cast("string")).alias(
                "key_value"
            ),
            F.col("n").cast("long").alias("n"),
        )
    )


def null_required(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, row_key, column_name)`` for every required cell holding NULL.

    ``row_key`` is the row's first column as text. One pass over the table: each row emits the
    names of its NULL required columns, usually none.
    """
    nullable = NULLABLE.get(table_name, set())
    required = [c for c in df.columns if c not in nullable]
    first = df.columns[0]
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
        lambda x: x.isNotNull(),
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(first).cast("string").alias("row_key"),
        F.explode(missing).alias("column_name"),
    )


def null_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row with the number ``v`` of cells that :func:`null_required` lists."""
    required = [c for c in df.columns if c not in NULLABLE.get(table_name, set())]
    in_row = reduce(Column.__add__, [F.col(c).isNull().cast("long") for c in required])
    return df.agg(F.coalesce(F.sum(in_row), F.lit(0)).alias("v"))


def orphan_transactions(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Entries whose account_id has no equal account (NULL account_id counts as missing)."""
    return entries.select("transaction_id", "account_id").join(
        accounts.select("account_id").where(F.col("account_id").isNotNull()),
        "account_id",
        "left_anti",
    ).select("transaction_id", "account_id")


def ledger_audit(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Four rows, one per check, with the number of violating rows or cells (0 when clean)."""
    dup_acct = duplicate_keys(accounts, "account_id", "duplicate_account_id").agg(
        F.sum("n").alias("v")
    )
    dup_txn = duplicate_keys(entries, "transaction_id", "duplicate_transaction_id").agg(
        F.sum("n").alias("v")
    )
    nulls = null_count(accounts, "ledger_accounts").unionByName(null_count(entries, "ledger_entries")).agg(F.sum("v").alias("v"))
    orphans = orphan_transactions(entries, accounts).agg(F.count(F.lit(1)).alias("v"))
    parts = [
        dup_acct.select(F.lit("duplicate_account_id").alias("check_name"), "v"),
        dup_txn.select(F.lit("duplicate_transaction_id").alias("check_name"), "v"),
        nulls.select(F.lit("null_required").alias("check_name"), "v"),
        orphans.select(F.lit("orphan_transaction").alias("check_name"), "v"),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "check_name", F.coalesce("v", F.lit(0)).cast("long").alias("violations")
    )


def assert_clean(audit: DataFrame) -> None:
    """Raise when any audit check reports a violation (the four-row audit is tiny)."""
    bad = [r for r in audit.collect() if r.violations]
    if bad:
        detail = ", ".join(f"{r.check_name}={r.violations}" for r in bad)
        raise ValueError(f"ledger integrity checks failed: {detail}")
