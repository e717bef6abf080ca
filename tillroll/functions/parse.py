"""Parsing of landed text into typed values.

All parsers are native Spark expressions (no Python UDF), so they run inside
whole-stage code generation. Each is gated by a regular expression first:
with ANSI mode on, a bare ``try_cast`` accepts texts such as ``'NaN'``,
``'1d'`` or ``'2010'`` that must count as bad values here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import MISSING_TOKENS, _col, null_if_missing

# Decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole number: optional sign and a run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Invoice time: 'yyyy-MM-dd HH:mm:ss' or the date alone, meaning midnight.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def parse_decimal(c: Column | str) -> Column:
    """Text to DOUBLE; anything that is not a plain decimal number gives null.

    A number too large for a DOUBLE (such as '1e999') also gives null.
    """
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def matches_invoice_time(c: Column | str) -> Column:
    """True when the text has one of the two invoice-time layouts (not checked for calendar)."""
    return F.coalesce(_col(c).rlike(TIMESTAMP_PATTERN), F.lit(False))


def parse_invoice_time(c: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ for real calendar times in the two layouts, else null.

    The regular expression admits only the two layouts; Spark's own cast to
    TIMESTAMP_NTZ then rejects impossible dates and times (month 13, day 32,
    hour 24, 29 February outside leap years) and never consults the session
    time zone.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_cancellation(c: Column | str, prefix: str = "C") -> Column:
    """True when the invoice number starts with the (case-sensitive) prefix; null is false."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))


def customer_number(c: Column | str) -> Column:
    """The number a text holds, as integer text truncated toward zero; null when it is no number.

    Digits are cut as text, so numbers of any length keep all of them.
    """
    c = _col(c)
    before_point = F.ltrim(F.substring_index(c, ".", 1), F.lit("+-"))
    # With an exponent, the point moves by so many places.
    exponent = F.regexp_extract(c, r"[eE](.+)", 1).try_cast("int")
    mantissa = F.ltrim(F.regexp_extract(c, r"^([^eE]+)", 1), F.lit("+-"))
    places = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    moved = F.when(places > 0, F.rpad(F.replace(mantissa, F.lit(".")), places, F.lit("0"))).otherwise(F.lit(""))
    finite = F.abs(c.try_cast("double")) < F.lit(float("inf"))
    digits = F.ltrim(F.when(~c.rlike("[eE]"), before_point).when(finite, moved), F.lit("0"))
    signed = F.when(digits == "", F.lit("0")).when(c.startswith("-"), F.concat(F.lit("-"), digits)).otherwise(digits)
    return F.when(c.rlike(DECIMAL_PATTERN), signed)


def customer_id_text(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Customer number as integer text, truncated toward zero ('10023.0' -> '10023').

    Missing values stay null. Text that is not a number raises, so a bad identifier never
    turns into a guest silently.
    """
    c = null_if_missing(_col(c), tokens)
    wrong = F.raise_error(F.concat(F.lit("CustomerID is not a number: "), c)).cast("string")
    return F.when(c.isNotNull(), F.coalesce(customer_number(c), wrong))


def whole_quantity(qty: Column) -> Column:
    """BIGINT quantity; a fractional value fails the job."""
    return F.when(qty == F.floor(qty), qty.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("Quantity is not whole: "), qty.cast("string")))
    )
