"""Parsing of text cells: integers, decimals, dates and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a spreadsheet reader treats as a missing value, matched
# exactly (pandas' default NA tokens).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
_DECIMAL = r"^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*$"
_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: str | Column) -> Column:
    """The signed 64-bit integer written in ``c``, or NULL.

    Surrounding white space is allowed, then an optional sign and ASCII
    digits; ``'007'`` is 7, while ``'12.0'``, ``'X12'`` and out-of-range
    values give NULL.
    """
    digits = F.regexp_extract(_c(c), _INTEGER, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def decimal_text(c: str | Column) -> Column:
    """The double written in ``c`` (sign, digits, optional '.' and digits, optional
    exponent), or NULL.

    Locale forms such as ``'12,50'``, currency signs or units are refused.
    """
    number = F.regexp_extract(_c(c), _DECIMAL, 1)
    return F.when(number != "", number.try_cast("double"))


def parse_timestamp_text(c: str | Column) -> Column:
    """``'YYYY-MM-DD HH:MM:SS'`` or ``'YYYY-MM-DD'`` (midnight), or NULL."""
    col = _c(c)
    return F.when(col.rlike(_DATE_TIME) | col.rlike(_DATE_ONLY), col.try_cast("timestamp_ntz"))


def missing_to_null(c: str | Column) -> Column:
    """A cell equal to one of :data:`MISSING_TOKENS` becomes NULL."""
    col = _c(c)
    return F.when(~col.isin(MISSING_TOKENS), col)
