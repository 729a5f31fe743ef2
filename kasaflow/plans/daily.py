"""Purchases and daily marts kept up to date batch by batch.

Purchases lie in folders by month and batch, the marts in folders by month.  A
batch adds its own purchases and replaces only the days on which it has any,
late ones included: these days are summed up again from all their purchases,
so the order of batches makes no difference.  Rows of other days stay as
stored, and months without a change are neither read nor written.

A run that stopped is repaired by running it again with the same batch name,
as that replaces what the first attempt left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasaflow.functions import start_of_day
from kasaflow.operators import marts as M
from kasaflow.operators import workbook as W
from kasaflow.schemas import DATE_PURCHASES, DATE_PURCHASES_BY_GENDER, PURCHASES
from kasaflow.session import materialize, path_exists, scratch_scope
from kasaflow.sources.tables import conform_staging, table_path

MARTS = {"date_purchases": (M.date_purchases, DATE_PURCHASES),
         "date_purchases_by_gender": (M.date_purchases_by_gender, DATE_PURCHASES_BY_GENDER)}


def month_number(ts: str) -> Column:
    """Year and month as one number, such as 202405."""
    return (100 * F.year(ts) + F.month(ts)).cast("int")


def read_daily(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A table of this layout; empty before the first batch."""
    schema = PURCHASES if name == "purchases" else MARTS[name][1]
    path, full = table_path(warehouse, name), type(schema)(schema.fields[:]).add("month", "integer")
    if name == "purchases":
        full = full.add("batch", "string")
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)


def _replace_folders(df: DataFrame, warehouse: str, name: str, folders: list[str], order: list[str]) -> None:
    """Writes ``df`` sorted and replaces only the folders that it has rows for."""
    (df.repartitionByRange("month", *order).sortWithinPartitions(*folders, *order)
     .write.partitionBy(*folders).option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .parquet(table_path(warehouse, name)))


def add_lines(lines: DataFrame, warehouse: str, batch: str, run_ts=None) -> DataFrame:
    """Adds the purchases of staged ``lines`` and returns the days that changed.

    Lines that are no purchases are recorded in ``purchase_rejects``.
    """
    spark = lines.sparkSession
    (M.purchase_rejects(lines).withColumn("batch", F.lit(batch)).write.partitionBy("batch")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table_path(warehouse, "purchase_rejects")))
    with scratch_scope(spark):
        added = materialize(M.build_purchases(lines, run_ts)
                            .withColumns({"month": month_number("timestamp"), "batch": F.lit(batch)}), "purchases")
        _replace_folders(added, warehouse, "purchases", ["month", "batch"], ["timestamp", "id"])
        # One row for each day of the calendar at most.
        days = [(r.day, r.month) for r in added.select(start_of_day("timestamp").alias("day"), "month").distinct().collect()]
        changed = spark.createDataFrame(days, "day timestamp_ntz, month int")
        months, day = sorted({month for _, month in days}), F.broadcast(changed.select("day"))
        bought = (read_daily(spark, warehouse, "purchases").where(F.col("month").isin(months))
                  .withColumn("day", start_of_day("timestamp")).join(day, "day", "left_semi"))
        for name, (build, _) in MARTS.items():
            stored = read_daily(spark, warehouse, name).where(F.col("month").isin(months)).join(day, "day", "left_anti")
            rows = build(bought).withColumn("month", month_number("day")).unionByName(stored)
            _replace_folders(materialize(rows, name), warehouse, name, ["month"],
                             ["day", "gender"] if "gender" in rows.columns else ["day"])
    return changed.select("day")


def add_workbooks(files: DataFrame, rows: DataFrame, warehouse: str, batch: str, run_ts=None) -> DataFrame:
    """Adds the valid rows of a workbook folder; the mart by gender, with the days that ``changed``.

    Fails and changes nothing when no row is valid.
    """
    spark = files.sparkSession
    with scratch_scope(spark):
        classified = materialize(W.classify_rows(files, rows), "classified")
        lenient = W.coerce_lenient(classified)
        W.require_rows(lenient)
        (W.workbook_rejects(files, classified).withColumn("batch", F.lit(batch)).write.partitionBy("batch")
         .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table_path(warehouse, "rejected_rows")))
        changed = add_lines(conform_staging(lenient), warehouse, batch, run_ts).withColumn("changed", F.lit(True))
    return (read_daily(spark, warehouse, "date_purchases_by_gender").join(F.broadcast(changed), "day", "left")
            .select("day", "gender", "date_amount", "date_price", "average_price",
                    F.coalesce("changed", F.lit(False)).alias("changed")))


# Reference SQL (DuckDB, over views ``temp_data``, ``workbook_files`` and
# ``workbook_rows``): the mart over staging and the batch together.
MARTS_NEW_BATCH_SQL = f"""
WITH batch AS ({W.COERCE_LENIENT_SQL}), added AS (SELECT * FROM ({M.PURCHASES_SQL.replace("temp_data", "batch")})),
staged AS (FROM temp_data UNION ALL BY NAME SELECT * EXCLUDE (file_name, row_nr) FROM batch)
SELECT day, gender, date_amount, date_price, average_price,
       day IN (SELECT date_trunc('day', "timestamp") FROM added) AS changed
FROM ({M.DATE_PURCHASES_BY_GENDER_SQL.replace("temp_data", "staged")})
"""
