"""Report labels and yearly buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def report_label(tag: str = "merchant_tag", description: str = "description") -> Column:
    """The report label: the tag when present, else the raw description (NULL when both are)."""
    return F.coalesce(F.col(tag), F.col(description))


def report_year(date: str = "transaction_date") -> Column:
    """Calendar year of the transaction date, as INT."""
    return F.year(F.col(date)).cast("int")


def dedupe_description(description: str = "description") -> Column:
    """Description as used by the duplicate key: NULL counts as the empty string."""
    return F.coalesce(F.col(description), F.lit(""))


def payee(description: str = "description") -> Column:
    """Who a payment went to or came from: the upper-cased description without digits and outer blanks."""
    return F.trim(F.translate(F.upper(F.col(description)), "0123456789", ""))
