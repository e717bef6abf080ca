"""Calendar parts, landed file names and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import _col

# English weekday names, Monday first, as shown in line-count profiles.
WEEKDAYS_MONDAY_FIRST = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# A landed daily file: raw/transactions/transactions_YYYY-MM-DD.csv, matched on the whole path.
DAILY_FILE_PATTERN = r"^raw/transactions/transactions_([0-9]{4})-([0-9]{2})-([0-9]{2})\.csv\z"
# The date inside a daily file's name, wherever the file sits.
FILE_NAME_DATE_PATTERN = r"(^|/)transactions_([0-9]{4})-([0-9]{2})-([0-9]{2})\.csv\z"


def _date_from(c: Column, pattern: str) -> Column:
    # Both patterns end in 'YYYY-MM-DD.csv', so the date sits 14 characters from the end.
    return F.when(c.rlike(pattern), F.substring(c, -14, 10).try_cast("date"))


def daily_file_date(path: Column | str, whole_path: bool = True) -> Column:
    """The real calendar date of a daily landed file, else null.

    With ``whole_path`` the path must be exactly the landing layout; otherwise
    only the file name's ``transactions_YYYY-MM-DD.csv`` ending is read.
    """
    return _date_from(_col(path), DAILY_FILE_PATTERN if whole_path else FILE_NAME_DATE_PATTERN)


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name ('Sunday', 'Monday', ...)."""
    return F.date_format(_col(ts), "EEEE")


def weekday_number(ts: Column | str) -> Column:
    """Weekday number, Sunday 1 to Saturday 7, as BIGINT."""
    return F.dayofweek(_col(ts)).cast("bigint")


# Money is summed as a wide DECIMAL: exact for cent prices times whole quantities, room for
# tiny and very large amounts, and the same whichever way the rows are partitioned.
MONEY_TYPE = "decimal(28,10)"
MONEY_SUM_TYPE = "decimal(38,10)"


def money(c: Column | str) -> Column:
    """An amount in the type that money is summed in."""
    return _col(c).cast(MONEY_TYPE)


def money_sum(c: Column | str) -> Column:
    """The exact DECIMAL sum of an amount column."""
    return F.sum(money(c))


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero (Spark's HALF_UP)."""
    return F.round(_col(c), places)


def percent_text(rate: Column | str, decimals: int = 1) -> Column:
    """A rate as a percentage text with fixed decimals, such as '34.2%'."""
    r = _col(rate)
    return F.when(r.isNotNull(), F.concat(F.format_number(F.round(r * 100, decimals), decimals), F.lit("%")))
