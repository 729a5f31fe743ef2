"""Integrity checks: each returns its violating rows; ``require_*`` raises."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(RuntimeError):
    """A load would break a key, reference or length rule; nothing is written."""


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (all parts non-NULL) held by more than one row, with the count."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame,
                      parent_column: str | None = None) -> DataFrame:
    """Distinct non-NULL references of ``child`` that have no parent row.

    References are reduced to distinct values map-side before the anti-join,
    so a large child table shuffles one row per referenced key per task.
    """
    parent_column = parent_column or column
    p = parent.select(F.col(parent_column).alias("_kf_ref")).distinct()
    c = child.where(F.col(column).isNotNull()).select(column).distinct()
    return c.join(p, c[column] == p["_kf_ref"], "left_anti")


def check_length(df: DataFrame, column: str, max_chars: int = 1) -> DataFrame:
    """Rows whose text, without trailing spaces, is longer than ``max_chars``."""
    return df.where(F.char_length(F.rtrim(F.col(column))) > max_chars)


def require_empty(violations: DataFrame, message: str) -> None:
    """Raises :class:`IntegrityError` with a sample when ``violations`` has rows."""
    sample = violations.limit(5).collect()
    if sample:
        raise IntegrityError(f"{message}: {[r.asDict() for r in sample]}")
