import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.functions.amounts import with_amount_value, with_cents
from tallyline.functions.dates import with_download_date
from tallyline.functions.text import like_to_regex, strip_space


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3/4/2025", dt.date(2025, 3, 4)),
        ("03/04/25", dt.date(2025, 3, 4)),
        ("2025-3-4", dt.date(2025, 3, 4)),
        ("\t3/4/2025 ", dt.date(2025, 3, 4)),
        ("1/1/68", dt.date(2068, 1, 1)),
        ("1/1/69", dt.date(1969, 1, 1)),
        ("1/1/2069", dt.date(2069, 1, 1)),
        ("12/31/99", dt.date(1999, 12, 31)),
        ("2/29/2024", dt.date(2024, 2, 29)),
        ("2/30/2025", None),
        ("25/12/2025", None),
        ("2025-03-04 10:00", None),
        ("0000-01-01", None),
        ("", None),
        ("not a date", None),
        (None, None),
    ],
)
def test_download_dates(spark, text, expected):
    df = with_download_date(_one_col(spark, [text]), "v", "d")
    assert df.first().d == expected


@pytest.mark.parametrize(
    "text, value, cents",
    [
        ("-$1,234.50", -1234.5, Decimal("-1234.50")),
        ("+.5", 0.5, Decimal("0.50")),
        ("1e3", 1000.0, Decimal("1000.00")),
        (" 2.665 ", 2.665, Decimal("2.67")),
        ("0.125", 0.125, Decimal("0.12")),  # exact binary tie: half to even
        ("2.675", 2.675, Decimal("2.67")),  # binary value is just below the tie
        ("1.005", 1.005, Decimal("1.00")),
        ("0.375", 0.375, Decimal("0.38")),
        ("-2.675", -2.675, Decimal("-2.67")),
        ("0.004", 0.004, Decimal("0.00")),
        ("9999999999.99", 9999999999.99, Decimal("9999999999.99")),
        ("10000000000", 1e10, None),
        ("(5.00)", None, None),
        ("abc", None, None),
        ("", None, None),
        ("nan", None, None),
        ("inf", None, None),
        ("1_000", None, None),
        ("$", None, None),
    ],
)
def test_amounts_match_binary_rounding(spark, text, value, cents):
    df = with_cents(with_amount_value(_one_col(spark, [text]), "v", "x"), "x", "c")
    row = df.first()
    assert row.x == value
    assert row.c == cents
    if value is not None and cents is not None:
        assert Decimal(repr(round(value, 2))).quantize(Decimal("0.01")) == cents


def test_dates_need_one_regular_expression(spark):
    plan = with_download_date(_one_col(spark, ["1/2/24"]), "v", "d")._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike") <= 1 and "regexp" not in plan


def test_strip_space_removes_unicode_white_space(spark):
    df = _one_col(spark, ["\t a  ", " ", " x　"]).select(strip_space(F.col("v")).alias("s"))
    assert [r.s for r in df.collect()] == ["a", "", "x"]


def test_like_regex_keeps_literals():
    import re

    rx = like_to_regex("A.B*%C_")
    java_to_py = rx.replace("(?s)", "").replace(r"\z", "$").replace(r"\Q", "").replace(r"\E", "")
    assert "A.B*" in java_to_py
    assert re.match(r"\(\?s\)\^", rx)
