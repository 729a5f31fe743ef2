"""Cleaning rules applied while staging lines are normalised."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = _dt.datetime(1970, 1, 1, 0, 0, 0)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; ``' '`` and other text stay."""
    return F.nullif(_c(c), F.lit(""))


def placeholder_to_null(c: str | Column) -> Column:
    """Blank or exactly ``'N/A'`` becomes NULL (category levels 2 and 3)."""
    return F.nullif(F.nullif(_c(c), F.lit("")), F.lit("N/A"))


def zero_to_null(c: str | Column) -> Column:
    """A number equal to 0 (either sign) becomes NULL."""
    return F.nullif(_c(c), F.lit(0.0))


def ntz_literal(value: _dt.datetime | str) -> Column:
    """A zone-less timestamp literal, independent of session and host zones."""
    if isinstance(value, _dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch_to_null(c: str | Column) -> Column:
    """The placeholder date 1970-01-01 00:00:00 becomes NULL."""
    return F.nullif(_c(c), ntz_literal(EPOCH))


def whole_second(c: str | Column) -> Column:
    """Cuts a zone-less timestamp to the whole second."""
    col = _c(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.minute(col), F.second(col))


def start_of_day(c: str | Column) -> Column:
    """Midnight of a zone-less timestamp's day, as a zone-less timestamp."""
    return F.to_date(_c(c)).cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """Midnight of the first day of the timestamp's month."""
    return F.trunc(F.to_date(_c(c)), "month").cast("timestamp_ntz")
