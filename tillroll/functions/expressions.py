"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and push down where the scan allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Store format codes of the two sales channels and their report labels.
CHANNEL_LABELS = {"S": "Offline", "O": "Online"}

MICROS_PER_DAY = 86_400_000_000


def as_date(value: str | dt.date) -> dt.date:
    """Parse an ISO date string; dates pass through."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: str | dt.date) -> Column:
    """A typed DATE literal, so date filters reach the Parquet scan."""
    return F.lit(as_date(value))


def in_closed_range(col: str | Column, start, end) -> Column:
    """``start <= col <= end``; NULL dates never qualify."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= date_lit(start)) & (c <= date_lit(end))


def in_half_open_range(col: str | Column, start, end) -> Column:
    """``start <= col < end``; NULL dates never qualify."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= date_lit(start)) & (c < date_lit(end))


def has_loyalty_card(col: str = "loyalty_card_no") -> Column:
    """A card is present unless NULL or the empty string; blanks count as cards."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def recode_channel(col: str = "financial_unit_format_dk") -> Column:
    """Format code to channel label: S is Offline, O is Online, others NULL."""
    c = F.col(col)
    return F.when(c == "S", F.lit(CHANNEL_LABELS["S"])).when(c == "O", F.lit(CHANNEL_LABELS["O"]))


def iso_week(col: str = "rtl_txn_dt") -> Column:
    """ISO-8601 week number (1-53) without the year: 2019-12-30 is week 1."""
    return F.weekofyear(F.col(col))


def week_start(col: str = "rtl_txn_dt") -> Column:
    """Monday of the ISO week holding the date; orders weeks across year ends."""
    return F.date_trunc("week", F.col(col)).cast("date")


def month_of(col: str = "rtl_txn_dt") -> Column:
    """Calendar month 1-12."""
    return F.month(F.col(col))


def weekday_sunday_first(col: str = "rtl_txn_dt") -> Column:
    """Weekday from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(F.col(col))


def line_margin(revenue: str = "turnover_no_vat_amt",
                cost: str = "prime_cost_no_vat_amt") -> Column:
    """Revenue minus cost; NULL when the cost is NULL."""
    return F.col(revenue) - F.col(cost)


def contains_keyword(col: str, keyword: str) -> Column:
    """Literal substring test with both sides lower-cased; NULL never matches."""
    return F.coalesce(F.lower(F.col(col)).contains(keyword.lower()), F.lit(False))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def utc_date(col: str = "load_ts") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(MICROS_PER_DAY)).cast("int"))
