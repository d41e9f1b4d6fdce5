"""Strict parsing of money cells and rounding to cents.

A cell is cleaned by removing every '$' and ',' and then surrounding white space. What remains
must be an optional sign, digits with at most one decimal point (at least one digit) and an
optional exponent. The value is read as a binary double, like the spreadsheet and CSV tools the
downloads come from, and rounded to cents half-to-even on the exact binary value: 2.675 is
stored as 2.67499999... and becomes 2.67, while 0.125 is an exact tie and becomes 0.12.

The helpers come in two forms: column expressions for simple use, and ``with_*`` DataFrame
steps that materialize intermediate columns. The steps keep the expression tree linear when
the value itself is a large expression, so Catalyst never duplicates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import strip_space

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Amounts are stored as DECIMAL(12,2): at most ten integer digits.
_LIMIT = 1e10


def clean_amount_text(col: Column) -> Column:
    """The cell without '$', ',' and surrounding white space."""
    return strip_space(F.translate(col, "$,", ""))


def number_from_clean_text(clean: Column) -> Column:
    """DOUBLE of an already cleaned text, NULL when it is not a number."""
    return F.when(clean.rlike(NUMBER), clean.try_cast("double"))


def parse_amount(col: Column) -> Column:
    """The cell's value as DOUBLE, or NULL when the text is not a number."""
    return number_from_clean_text(clean_amount_text(col))


def with_amount_value(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` = the DOUBLE value of cell column ``text`` (NULL when not a number)."""
    tmp = f"_{out}_clean"
    return (
        df.withColumn(tmp, clean_amount_text(F.col(text)))
        .withColumn(out, number_from_clean_text(F.col(tmp)))
        .drop(tmp)
    )


def with_cents(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = DECIMAL(12,2) of DOUBLE column ``value``, half-to-even on its binary value.

    The product p = 100x is rounded to the nearest whole number. Multiplying rounds as well, which matters
    only if p lies exactly between two whole numbers. Then the sign of the product's error decides. It is
    found without rounding by splitting x into two 26-bit halves (Veltkamp), whose products are exact.
    NULL when the value is NULL, not finite, or needs more than ten integer digits.
    """
    x, name = F.col(value), f"_{out}_"
    p, c, hi, k = (F.col(name + n) for n in ("p", "c", "hi", "k"))
    staged = (
        df.withColumns({name + "p": F.when(F.abs(x) < F.lit(_LIMIT * 2), x * F.lit(100.0)), name + "c": x * F.lit(134217729.0)})
        .withColumns({name + "hi": c - (c - x), name + "k": F.rint(p)})
        .withColumn(name + "error", (hi * F.lit(100.0) - p) + (x - hi) * F.lit(100.0))
    )
    error = F.col(name + "error")
    cents = k + F.when((p - k == 0.5) & (error > 0), 1.0).when((p - k == -0.5) & (error < 0), -1.0).otherwise(0.0)
    amount = cents.cast("long").cast("decimal(13,0)") * F.lit(0.01).cast("decimal(2,2)")
    return staged.withColumn(out, amount.try_cast("decimal(12,2)")).drop(*[name + n for n in ("p", "c", "hi", "k", "error")])


def round_cents(value: Column) -> Column:
    """Column form of :func:`with_cents`; use it only on a plain column reference."""
    x = value
    s = F.when(x.isNotNull() & (F.abs(x) < F.lit(_LIMIT * 2)), x.try_cast("decimal(38,18)"))
    n = s * F.lit(200)
    y = x * F.lit(8.0)
    c = y * F.lit(134217729.0)
    hi = c - (c - y)
    lo = y - hi
    diff = (hi * F.lit(25.0) - n.cast("double")) + lo * F.lit(25.0)
    is_tie = (n == F.floor(n)) & (F.abs(F.floor(n)) % 2 == 1)
    half = F.lit(0.005).cast("decimal(4,3)")
    rounded = F.when(is_tie & (diff > 0), s + half).when(is_tie & (diff < 0), s - half).otherwise(F.bround(s, 2))
    return rounded.try_cast("decimal(12,2)")
