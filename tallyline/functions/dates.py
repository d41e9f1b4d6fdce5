"""Strict parsing of download dates.

Accepted forms after removing surrounding white space: M/D/YYYY, M/D/YY and YYYY-M-D, month
and day with one or two digits. Two-digit years 69-99 mean 1969-1999 and 00-68 mean 2000-2068
(the POSIX ``%y`` pivot). Impossible dates, year 0000, trailing times and anything else give
NULL, which callers report as a bad date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import strip_space

_DATE = r"^(?:[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{4}|[0-9]{2})|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\z"


def _date_from_clean(t: Column) -> Column:
    # The pattern fixes the form, so the parts are put in order without another regular expression.
    year = F.when(t.contains("/"), F.substring_index(t, "/", -1)).otherwise(F.substring_index(t, "-", 1))
    century = F.when(F.length(year) == 4, F.lit("")).when(year >= F.lit("69"), F.lit("19")).otherwise(F.lit("20"))
    day = F.when(t.contains("/"), F.translate(F.substring_index(t, "/", 2), "/", "-")).otherwise(F.substring_index(t, "-", -2))
    return F.when(t.rlike(_DATE) & (year != F.lit("0000")), F.concat(century, year, F.lit("-"), day).try_cast("date"))


def with_download_date(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out`` = the DATE parsed from cell column ``text`` (NULL when not accepted)."""
    tmp = f"_{out}_clean"
    return df.withColumn(tmp, strip_space(F.col(text))).withColumn(out, _date_from_clean(F.col(tmp))).drop(tmp)


def parse_download_date(col: Column) -> Column:
    """Column form of :func:`with_download_date`; use it only on a plain column reference."""
    return _date_from_clean(strip_space(col))
