"""Parquet tables: reading staging and the workbook folder, writing results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasaflow.schemas import STAGING, STAGING_COLUMNS, STAGING_TYPES
from kasaflow.session import path_exists


def table_path(folder: str, name: str) -> str:
    """The Parquet location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was completed.

    Spark marks a completed write with a ``_SUCCESS`` file; a folder without
    it is what a stopped write left behind.
    """
    return path_exists(spark, f"{path}/_SUCCESS")


def read_if_exists(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Reads table ``name`` when it has been written completely, else ``None``."""
    path = table_path(folder, name)
    if not is_written(spark, path):
        return None
    return spark.read.parquet(path)


def conform_staging(df: DataFrame) -> DataFrame:
    """The 26 staging columns by name, in staging order and types."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for c in STAGING_COLUMNS:
        if c in present:
            cols.append(F.col(f"`{present[c]}`").cast(STAGING_TYPES[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(STAGING_TYPES[c]).alias(c))
    return df.select(*cols)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Reads a staging table (a Parquet folder or file) with the staging schema."""
    return conform_staging(spark.read.schema(STAGING).parquet(path))


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite") -> None:
    """Writes ``df`` range-partitioned and sorted on ``keys``.

    Files then hold disjoint, ordered key ranges, so readers filtering on the
    leading key skip files by their min/max statistics.
    """
    cols = [F.col(k).asc_nulls_last() for k in keys]
    df.repartitionByRange(*cols).sortWithinPartitions(*cols).write.mode(mode).parquet(path)


def create_tables(spark: SparkSession, warehouse: str, schemas: dict) -> list[str]:
    """Creates each missing table of ``schemas`` (name to schema) as an empty table.

    Returns the names created; existing tables are left as they are.
    """
    created = []
    for name, schema in schemas.items():
        path = table_path(warehouse, name)
        if not is_written(spark, path):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
            created.append(name)
    return created


def append_by_name(df: DataFrame, path: str, schema, defaults: dict | None = None) -> None:
    """Appends ``df`` to the table at ``path`` by column name.

    Columns of ``schema`` that ``df`` lacks take ``defaults[name]`` (a
    column expression, such as a random UUID for an id) or NULL; columns
    are cast to the table's types and written in the table's order.
    """
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            cols.append(defaults[f.name].cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    df.select(*cols).write.mode("append").parquet(path)
