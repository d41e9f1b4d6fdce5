"""Fixed schemas of every table the engine reads or writes.

Inputs are always read with these schemas (never inferred), so a file with an unexpected
column type fails at read time instead of silently changing a result.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)

DOWNLOAD_FILES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("load_id", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("account_id", LongType()),
        StructField("institution", StringType()),
        StructField("account_name", StringType()),
        StructField("account_type", StringType()),
        StructField("skip_before_header", IntegerType()),
        StructField("layout", StringType()),
    ]
)

DOWNLOAD_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

DOWNLOAD_TOTALS = StructType(
    [
        StructField("load_id", LongType()),
        StructField("n_files", LongType()),
        StructField("n_lines", LongType()),
    ]
)

LEDGER_ACCOUNTS = StructType(
    [
        StructField("account_id", LongType()),
        StructField("institution", StringType()),
        StructField("account_name", StringType()),
        StructField("account_type", StringType()),
        StructField("source_file", StringType()),
    ]
)

LEDGER_ENTRIES = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("account_id", LongType()),
        StructField("transaction_date", DateType()),
        StructField("amount", AMOUNT),
        StructField("transaction_type", StringType()),
        StructField("description", StringType()),
        StructField("merchant_tag", StringType()),
    ]
)

TAG_RULES = StructType(
    [
        StructField("priority", IntegerType()),
        StructField("tag", StringType()),
        StructField("pattern", StringType()),
        StructField("sign", StringType()),
    ]
)

TABLES = {
    "download_files": DOWNLOAD_FILES,
    "download_lines": DOWNLOAD_LINES,
    "download_totals": DOWNLOAD_TOTALS,
    "ledger_accounts": LEDGER_ACCOUNTS,
    "ledger_entries": LEDGER_ENTRIES,
    "tag_rules": TAG_RULES,
}

# A parsed CSV record of a download file.
RECORDS = StructType(
    [
        StructField("source_file", StringType()),
        StructField("account_id", LongType()),
        StructField("record_no", IntegerType()),
        StructField("cells", ArrayType(StringType())),
    ]
)

# The canonical batch row produced by normalization (one per data record that yields money).
BATCH_COLUMNS = [
    "load_id",
    "source_file",
    "record_no",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "description",
]

LEDGER_COLUMNS = [f.name for f in LEDGER_ENTRIES.fields]
ACCOUNT_COLUMNS = [f.name for f in LEDGER_ACCOUNTS.fields]

__all__ = [
    "AMOUNT",
    "TOTAL",
    "DOWNLOAD_FILES",
    "DOWNLOAD_LINES",
    "DOWNLOAD_TOTALS",
    "LEDGER_ACCOUNTS",
    "LEDGER_ENTRIES",
    "TAG_RULES",
    "TABLES",
    "RECORDS",
    "BATCH_COLUMNS",
    "LEDGER_COLUMNS",
    "ACCOUNT_COLUMNS",
]
