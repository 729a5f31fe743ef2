"""Workbook ingestion: validate a folder of workbooks and append to staging.

The folder is given as its two tables (files and decoded rows, see
:mod:`kasaflow.sources.workbooks`).  Rows are classified once and stored, so
the staged rows, the rejected rows and the per-file summary all come from
the same classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from kasaflow.operators import workbook as W
from kasaflow.plans.normalize import normalize, table_counts
from kasaflow.schemas import NORMALIZED_ORDER, STAGING, STAGING_COLUMNS
from kasaflow.session import fresh_dir, materialize, scratch_scope
from kasaflow.sources.releases import latest_release, new_release, publish
from kasaflow.sources.tables import conform_staging, create_tables, read_staging, table_path
from kasaflow.sources.workbooks import decode_table, split_decoded


def append_to_staging(lenient: DataFrame, staging_path: str) -> None:
    """Appends validated rows to the staging table with the staging types."""
    conform_staging(lenient).write.mode("append").parquet(staging_path)


def stage_valid_rows(files: DataFrame, rows: DataFrame, staging_path: str, rejects_path: str) -> DataFrame:
    """Appends the folder's valid rows to staging, writes the others with reasons; the classified rows.

    Fails before writing when no row is valid.  Call it inside a
    :func:`~kasaflow.session.scratch_scope`, with which the result ends.
    """
    classified = materialize(W.classify_rows(files, rows), "classified")
    lenient = W.coerce_lenient(classified)
    W.require_rows(lenient)
    W.workbook_rejects(files, classified).write.mode("overwrite").parquet(rejects_path)
    append_to_staging(lenient, staging_path)
    return classified


def workbook_ingest(files: DataFrame, rows: DataFrame, staging_path: str,
                    rejects_path: str) -> DataFrame:
    """Validates the folder, appends valid rows to staging and writes rejects.

    Fails before writing when no row is valid.  Returns one row per file with
    its status and row counts.  Files are matched by name only, so a re-sent
    copy under a new name is staged again.
    """
    spark = files.sparkSession
    summary_path = fresh_dir(spark, "ingest_summary")
    with scratch_scope(spark):
        classified = stage_valid_rows(files, rows, staging_path, rejects_path)
        W.ingest_summary(files, classified).write.parquet(summary_path)
    return spark.read.parquet(summary_path)


def xlsx_ingest(raw: DataFrame, staging_path: str, rejects_path: str) -> DataFrame:
    """Decodes a table of ``.xlsx`` files once and stages their valid rows.

    ``raw`` has ``file_name``, ``received_at`` and ``content``.  An unreadable
    file is recorded among the rejects and stops nothing.  Fails before writing
    when no row is valid.  Returns the staged rows with file name and row number.
    """
    spark = raw.sparkSession
    staged_path = fresh_dir(spark, "staged_rows")
    with scratch_scope(spark):
        files, rows = split_decoded(materialize(decode_table(raw), "workbooks"))
        classified = stage_valid_rows(files, rows, staging_path, rejects_path)
        W.coerce_lenient(classified).write.parquet(staged_path)
    return spark.read.parquet(staged_path)


def load_if_empty(files: DataFrame, rows: DataFrame, staging_path: str,
                  rejects_path: str) -> DataFrame:
    """Loads the folder only into an empty staging table.

    Returns one row: whether it loaded, and the staging row count afterwards.
    """
    spark = files.sparkSession
    staging = read_staging(spark, staging_path)
    if not staging.isEmpty():
        loaded = False
    else:
        workbook_ingest(files, rows, staging_path, rejects_path)
        loaded = True
    n = read_staging(spark, staging_path).count()
    return spark.createDataFrame([(loaded, n)], "loaded boolean, staging_rows bigint")


INITIAL_TABLES = ["temp_data", "rejected_rows", *NORMALIZED_ORDER]


def initial_load(files: DataFrame, rows: DataFrame, root: str) -> DataFrame:
    """First load of a new system: staging and the eight normalised tables from a workbook folder.

    All tables are written as one release of ``root`` and published together, so
    a folder without a valid row or with conflicting stores leaves nothing to be
    read.  If the published staging table holds a row, nothing changes.  Returns
    one row per table with its row count.
    """
    spark = files.sparkSession
    release = latest_release(spark, root)
    if release is None or read_staging(spark, table_path(release, "temp_data")).isEmpty():
        release = new_release(spark, root)
        create_tables(spark, release, {"temp_data": STAGING})
        with scratch_scope(spark):
            stage_valid_rows(files, rows, table_path(release, "temp_data"), table_path(release, "rejected_rows"))
        normalize(read_staging(spark, table_path(release, "temp_data")), release, fill_coordinates=True)
        publish(spark, release)
    return table_counts(spark, release, INITIAL_TABLES)


def staged_batch(files: DataFrame, rows: DataFrame) -> DataFrame:
    """The validated rows of the folder with the 26 staging columns."""
    return conform_staging(W.coerce_lenient(W.classify_rows(files, rows)))


# Reference SQL (DuckDB, over views ``temp_data``, ``workbook_files`` and
# ``workbook_rows``) for the staged batch and the per-file summary.
STAGING_APPEND_SQL = (
    f"SELECT {', '.join(STAGING_COLUMNS)} FROM temp_data UNION ALL "
    f"SELECT {', '.join(STAGING_COLUMNS)} FROM ({W.COERCE_LENIENT_SQL})")

WORKBOOK_INGEST_SQL = f"""
WITH c AS ({W.CLASSIFIED_ROWS_SQL}),
per_file AS (SELECT file_name, count(*) AS rows_read,
                    count(*) FILTER (WHERE outcome = 'staged') AS rows_staged,
                    max(CASE WHEN outcome IN ('missing_columns', 'bad_value') THEN outcome END)
                      AS file_reason
             FROM c GROUP BY 1),
req AS ({W.REQUIRED_COLUMNS_SQL})
SELECT req.file_name,
       CASE WHEN NOT req.readable THEN 'unreadable' WHEN NOT req.ok THEN 'missing_columns'
            WHEN p.file_reason = 'bad_value' THEN 'bad_value' ELSE 'loaded' END AS status,
       coalesce(p.rows_read, 0) AS rows_read, coalesce(p.rows_staged, 0) AS rows_staged,
       coalesce(p.rows_read, 0) - coalesce(p.rows_staged, 0) AS rows_rejected
FROM req LEFT JOIN per_file p USING (file_name)
"""

LOAD_IF_EMPTY_SQL = f"""
SELECT count(*) = 0 AS loaded,
       CASE WHEN count(*) = 0 THEN (SELECT count(*) FROM ({W.COERCE_LENIENT_SQL}))
            ELSE count(*) END AS staging_rows
FROM temp_data
"""
