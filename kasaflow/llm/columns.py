"""Columns that an operator adds beside those a table already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front while ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def set_aside(docs: DataFrame, *needed: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns except ``needed`` packed into one, and what selects them all again.

    So an operator may use any name for what it computes on the way.
    """
    others = [c for c in docs.columns if c not in needed]
    packed = [F.struct(*(F.col(f"`{c}`") for c in others)).alias("_others")] if others else []
    return docs.select(*needed, *packed), [F.col(c) if c in needed else F.col(f"_others.`{c}`").alias(c) for c in docs.columns]
