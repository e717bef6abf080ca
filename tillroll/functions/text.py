"""Missing-value handling for landed text columns.

Landed CSV files are read with every column as text. Spreadsheet exports and
pandas-style writers spell a missing value in several ways; these tokens are
treated as missing in every column, compared exactly (no trimming, case
matters).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" in landed files, compared exactly.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


# Files that this library wrote itself spell a missing value only as an empty field.
OWN_MISSING_TOKENS: tuple[str, ...] = ("",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the text is null or one of the missing tokens; never null."""
    c = _col(c)
    return c.isNull() | F.coalesce(c.isin(*MISSING_TOKENS), F.lit(False))


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The text itself, or null when it is missing."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)
