"""Download layouts and the spec-driven normalizer that turns data records into ledger rows.

Each layout names the header columns that hold the date, the money and the text, and how the
sign is set. Header names are compared after trimming and lower-casing, in any order; extra
columns are ignored and a repeated name resolves to its last column.

One normalizer serves all layouts: every per-layout choice becomes a CASE over the file's
``layout`` column, so records of all layouts are normalized in a single projection.

Reading a record happens in steps, and the first failing step is the record's ``reason``:
the date; then the amounts (and, in flag layouts, the flag); the description comes after them,
except in the layouts that read it before the amounts. Records without money effect are skipped once
their amounts are known, so only a description that is read after them may be missing. Reasons: ``missing_column`` (header lacks the column or the record is too
short), ``bad_date``, ``bad_amount`` and ``amount_overflow`` (more than ten integer digits).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.amounts import with_amount_value, with_cents
from tallyline.functions.dates import with_download_date
from tallyline.functions.text import is_blank
from tallyline.sources.downloads import cell_at, column_index, data_records, header_names, record_cells

SPLIT = "split"  # separate debit and credit columns; blank counts as 0
FLAG = "flag"  # one amount column, a flag equal to 'debit' (lower-cased) makes it negative
SIGNED = "signed"  # one amount column, sign as exported


@dataclass(frozen=True)
class Layout:
    date: str
    description: str
    mode: str
    amount: str | None = None
    debit: str | None = None
    credit: str | None = None
    flag: str | None = None
    description_first: bool = False

    @property
    def required(self) -> list[str]:
        names = [self.date, self.description, self.amount, self.debit, self.credit, self.flag]
        return sorted({n for n in names if n})

    @property
    def amount_columns(self) -> list[str]:
        return [self.debit, self.credit] if self.mode == SPLIT else [self.amount]


# The eight download layouts: header names (after trimming and lower-casing) of the date,
# description and money columns, and how the sign is set.
LAYOUTS: dict[str, Layout] = {
    "L1": Layout(date="date", debit="amount debit", credit="amount credit", description="memo", mode=SPLIT),
    "L2": Layout(date="date", amount="amount", flag="type", description="description", mode=FLAG),
    "L3": Layout(date="date", amount="amount", description="description", mode=SIGNED),
    "L4": Layout(
        date="processed date", amount="amount", flag="credit or debit", description="description", mode=FLAG
    ),
    "L5": Layout(date="posting date", amount="amount", description="description", mode=SIGNED, description_first=True),
    "L6": Layout(date="date", amount="amount", description="name", mode=SIGNED, description_first=True),
    "L7": Layout(
        date="date", debit="debit", credit="credit", description="description", mode=SPLIT, description_first=True
    ),
    "L8": Layout(date="transaction date", amount="amount", description="description", mode=SIGNED),
}

MISSING_COLUMN = "missing_column"
BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"
AMOUNT_OVERFLOW = "amount_overflow"


def _by_layout(value, layouts: dict[str, Layout] = LAYOUTS) -> Column:
    """CASE WHEN layout IN ('L1', ...) THEN value ... END (NULL for layouts where value is None)."""
    same: dict[str, tuple] = {}
    for name, spec in layouts.items():
        v = value(spec)
        if v is not None:
            same.setdefault(str(v), (v, []))[1].append(name)
    expr = None
    for v, names in same.values():
        v = v if isinstance(v, Column) else F.lit(v)
        cond = F.col("layout").isin(names)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr if expr is not None else F.lit(None)


def known_layout() -> Column:
    return F.col("layout").isin(list(LAYOUTS))


_ROLES = {
    "date_text": lambda s: s.date,
    "amount_text": lambda s: s.amount,
    "debit_text": lambda s: s.debit,
    "credit_text": lambda s: s.credit,
    "flag_text": lambda s: s.flag,
    "description_text": lambda s: s.description,
}


def cell_places(records: DataFrame) -> DataFrame:
    """For each known ``layout`` and ``header`` text, the positions of the cells to read, one column for each role.

    Banks write the same header into all files of a kind, so this is small even for very many files.
    """
    forms = records.where(known_layout() & F.col("header").isNotNull()).select("layout", "header").distinct()
    names = forms.withColumn("names", header_names(record_cells(F.col("header"))))
    places = [column_index(F.col("names"), _by_layout(name)).alias(f"_idx_{role}") for role, name in _ROLES.items()]
    return names.select("layout", "header", *places)


def read_cells(records: DataFrame, places: DataFrame) -> DataFrame:
    """Data records of known-layout files with the cells each layout reads, by role.

    ``places`` are the :func:`cell_places` of the records.

    Adds ``date_text``, ``amount_text`` (single-amount layouts), ``debit_text`` and
    ``credit_text`` (split layouts), ``flag_text`` and ``description_text``; NULL when the
    header lacks the column or the record is too short for it.
    """
    recs = data_records(records).where(known_layout()).join(places, ["layout", "header"], "left").drop("header")
    recs = recs.withColumn("mode", _by_layout(lambda s: s.mode)).withColumn(
        "description_first", _by_layout(lambda s: s.description_first)
    )
    recs = recs.withColumns({role: cell_at(F.col("cells"), F.col(f"_idx_{role}")) for role in _ROLES})
    return recs.drop(*[f"_idx_{r}" for r in _ROLES])


def interpret(cells: DataFrame) -> DataFrame:
    """Add the parsed date, the signed amount, money effect and the first failing reason.

    Input is :func:`read_cells`. Adds ``transaction_date``, ``signed_value`` (DOUBLE, before
    rounding), ``amount`` (DECIMAL(12,2)), ``has_effect`` and ``reason`` (NULL for good records).
    Every intermediate value is its own column, so no large expression is repeated.
    """
    is_split = F.col("_split")
    df = with_download_date(cells.withColumn("_split", F.col("mode") == F.lit(SPLIT)), "date_text", "transaction_date")
    # A record holds one amount or a debit and a credit, so two cells are parsed.
    df = df.withColumn("_first_text", F.when(is_split, F.col("debit_text")).otherwise(F.col("amount_text")))
    df = with_amount_value(df, "_first_text", "_first")
    df = with_amount_value(df, "credit_text", "_second")

    def blank_as_zero(value: str, text: str) -> Column:
        return F.coalesce(F.col(value), F.when(is_blank(F.col(text)), F.lit(0.0)))

    # Split layouts: a blank debit or credit counts as 0.
    df = df.withColumns(
        {
            "_single": F.when(is_split, blank_as_zero("_first", "_first_text")).otherwise(F.col("_first")),
            "_credit": blank_as_zero("_second", "credit_text"),
        }
    )
    is_flag = F.col("mode") == F.lit(FLAG)
    debit, credit, single = F.col("_single"), F.col("_credit"), F.col("_single")
    split_signed = F.when(debit != 0, -F.abs(debit)).when(credit != 0, F.abs(credit))
    flag_signed = F.when(F.lower(F.col("flag_text")) == F.lit("debit"), -F.abs(single)).otherwise(single)
    df = df.withColumn(
        "signed_value", F.when(is_split, split_signed).when(is_flag, flag_signed).otherwise(single)
    ).withColumn(
        "_amounts_missing",
        F.when(is_split, F.col("debit_text").isNull() | F.col("credit_text").isNull()).otherwise(
            F.col("amount_text").isNull()
        ),
    ).withColumn(
        "_amounts_bad", F.when(is_split, debit.isNull() | credit.isNull()).otherwise(single.isNull())
    )
    ok = ~F.col("_amounts_missing") & ~F.col("_amounts_bad")
    df = df.withColumn("has_effect", ~(is_split & ok & (debit == 0) & (credit == 0)))
    df = with_cents(df, "signed_value", "amount")

    effect = F.col("has_effect")
    desc_missing = F.col("description_text").isNull()
    desc_first = F.col("description_first")
    reason = (
        F.when(F.col("date_text").isNull(), F.lit(MISSING_COLUMN))
        .when(F.col("transaction_date").isNull(), F.lit(BAD_DATE))
        .when(desc_first & desc_missing, F.lit(MISSING_COLUMN))
        .when(F.col("_amounts_missing"), F.lit(MISSING_COLUMN))
        .when(F.col("_amounts_bad"), F.lit(BAD_AMOUNT))
        .when(is_flag & F.col("flag_text").isNull(), F.lit(MISSING_COLUMN))
        .when(~desc_first & effect & desc_missing, F.lit(MISSING_COLUMN))
        .when(effect & F.col("amount").isNull(), F.lit(AMOUNT_OVERFLOW))
    )
    return df.withColumn("reason", reason).drop(
        "_split", "_first_text", "_first", "_second", "_single", "_credit", "_amounts_missing", "_amounts_bad", "cells"
    )


# What bad records and canonical rows are made of.
INTERPRETED_COLUMNS = [
    "load_id",
    "loaded_at",
    "source_file",
    "record_no",
    "account_id",
    "account_type",
    "transaction_date",
    "amount",
    "description_text",
    "has_effect",
    "reason",
]


def canonical_rows(interpreted: DataFrame) -> DataFrame:
    """Good records with money effect as canonical batch rows."""
    return interpreted.where(F.col("reason").isNull() & F.col("has_effect")).select(
        "load_id",
        "loaded_at",
        "source_file",
        "record_no",
        "account_id",
        "transaction_date",
        "amount",
        F.col("account_type").alias("transaction_type"),
        F.col("description_text").alias("description"),
    )


def amount_cells(cells: DataFrame) -> DataFrame:
    """One row per data record and amount column its layout reads, where the cell exists."""
    per_col = F.when(
        F.col("mode") == F.lit(SPLIT),
        F.array(
            F.struct(_by_layout(lambda s: s.debit).alias("column_name"), F.col("debit_text").alias("text")),
            F.struct(_by_layout(lambda s: s.credit).alias("column_name"), F.col("credit_text").alias("text")),
        ),
    ).otherwise(
        F.array(F.struct(_by_layout(lambda s: s.amount).alias("column_name"), F.col("amount_text").alias("text")))
    )
    exploded = (
        cells.select("source_file", "record_no", F.explode(per_col).alias("c"))
        .where(F.col("c.text").isNotNull())
        .select("source_file", "record_no", F.col("c.column_name").alias("column_name"), F.col("c.text").alias("amount_text"))
    )
    valued = with_cents(with_amount_value(exploded, "amount_text", "amount_value"), "amount_value", "amount_cents")
    return valued.select(
        "source_file",
        "record_no",
        "column_name",
        "amount_text",
        "amount_value",
        "amount_cents",
        is_blank(F.col("amount_text")).alias("blank"),
    )


def missing_required(header: Column) -> Column:
    """Sorted required names of the file's layout that its header lacks (all if no header)."""
    required = _by_layout(lambda s: F.array(*[F.lit(n) for n in s.required]))
    lacking = F.filter(required, lambda n: ~F.array_contains(F.coalesce(header, F.array().cast("array<string>")), n))
    return F.when(header.isNull(), F.array_sort(required)).otherwise(F.array_sort(lacking))


__all__ = [
    "LAYOUTS",
    "Layout",
    "cell_places",
    "read_cells",
    "interpret",
    "canonical_rows",
    "amount_cells",
    "missing_required",
    "known_layout",
]
