"""Insert stage tables into relational database tables over JDBC.

Connection settings are arguments (URL, user, password, driver class, ...), never prompts.
Accounts are written before transactions, so a database that enforces the foreign key from
transactions to accounts accepts the rows; rows are sent in batches of ``batch_size``.
Each executor partition writes in its own transaction, so a failure can leave part of a table
written: load into empty stage tables and truncate them before a retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyline.sinks.staging import STAGE_ACCOUNT_COLUMNS, STAGE_TRANSACTION_COLUMNS


def write_stage_jdbc(
    accounts: DataFrame,
    transactions: DataFrame,
    url: str,
    properties: dict[str, str],
    accounts_table: str = "accounts_stage",
    transactions_table: str = "transactions_stage",
    batch_size: int = 1000,
    write_partitions: int | None = None,
) -> None:
    """Append the stage accounts, then the stage transactions, to existing database tables."""
    opts = dict(properties)
    opts["batchsize"] = str(batch_size)
    for df, table, cols in (
        (accounts, accounts_table, STAGE_ACCOUNT_COLUMNS),
        (transactions, transactions_table, STAGE_TRANSACTION_COLUMNS),
    ):
        out = df.select(*cols)
        if write_partitions:
            out = out.coalesce(write_partitions)
        out.write.mode("append").jdbc(url, table, properties=opts)


def read_table_jdbc(spark, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a database table back over JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties))
