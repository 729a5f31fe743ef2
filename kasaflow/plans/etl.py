"""The daily job: validate the workbook folder, stage, normalise, refresh marts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kasaflow.operators import workbook as W
from kasaflow.plans.ingest import append_to_staging
from kasaflow.plans.marts import MART_TABLES, refresh_marts
from kasaflow.plans.normalize import normalize
from kasaflow.schemas import NORMALIZED_ORDER
from kasaflow.session import materialize, scratch_scope
from kasaflow.sources.tables import conform_staging, is_written, read_staging, read_table, table_path


def retail_etl(files: DataFrame, rows: DataFrame, staging_path: str, warehouse: str,
               run_ts=None) -> DataFrame:
    """Runs the whole daily flow in one Spark application.

    1. Classify the folder's rows; fail before writing when none is valid.
    2. Normalise staging and the valid rows together into the eight tables.
       All checks (stores, keys, references, genders) come before the first
       write, so a batch that fails one leaves every table as it was.
    3. Append the valid rows to staging and write the rejected ones.
    4. Replace purchases and both daily marts, recording the lines the
       purchases build skips in ``purchase_rejects``.

    Returns one row per written table with its row count.  Running it again
    with the same folder appends the batch again.  Unknown store coordinates
    (for instance of a workbook without these columns) take the known value
    of the store's other lines.
    """
    spark = files.sparkSession
    with scratch_scope(spark):
        classified = materialize(W.classify_rows(files, rows), "classified")
        lenient = W.coerce_lenient(classified)
        W.require_rows(lenient)
        lines = conform_staging(lenient)
        if is_written(spark, staging_path):
            lines = read_staging(spark, staging_path).unionByName(lines)
        normalize(lines, warehouse, fill_coordinates=True)
        W.workbook_rejects(files, classified).write.mode("overwrite").parquet(table_path(warehouse, "rejected_rows"))
        append_to_staging(lenient, staging_path)
    staging = read_staging(spark, staging_path)
    refresh_marts(staging, warehouse, run_ts, table_path(warehouse, "purchase_rejects"))
    counts = [("temp_data", staging.count()),
              ("rejected_rows", read_table(spark, warehouse, "rejected_rows").count())]
    for t in NORMALIZED_ORDER + MART_TABLES:
        counts.append((t, read_table(spark, warehouse, t).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
