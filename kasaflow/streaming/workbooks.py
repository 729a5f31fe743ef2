"""Continuous workbook ingestion: each arriving file staged once.

Arrivals are ``workbook_files`` rows landing as Parquet files (in arrival
order); the decoded rows are looked up in the rows table.  Every micro-batch
writes its staged rows, rejects and per-file summary below ``batch_id=N``
folders, replacing them if the batch is replayed after a restart, and skips
file names that an earlier batch already recorded in the summary ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kasaflow.operators import workbook as W
from kasaflow.operators.keys import broadcast_if_small, first_per_key
from kasaflow.session import materialize, path_exists, scratch_scope
from kasaflow.sources.tables import conform_staging
from kasaflow.sources.workbooks import decode_records, split_decoded

FILE_EVENT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("n_bytes", T.LongType()),
])

# Columns of Spark's binaryFile source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def file_events_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Workbook arrivals as a stream of Parquet files below ``source``."""
    reader = spark.readStream.schema(FILE_EVENT).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _processed_before(spark: SparkSession, ledger: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, ledger):
        return None
    return (spark.read.parquet(ledger).where(F.col("batch_id") < batch_id)
            .select("file_name").distinct())


def ingest_batch(files: DataFrame, rows: DataFrame, batch_id: int, staging_out: str,
                 rejects_out: str, ledger: str) -> None:
    """Ingests one micro-batch of arrivals; replaying ``batch_id`` rewrites the same output."""
    spark = files.sparkSession
    events = first_per_key(files, ["file_name"], ["received_at"],
                           ["sheet_name", "header", "n_bytes", "received_at"])
    seen = _processed_before(spark, ledger, batch_id)
    if seen is not None:
        events = events.join(broadcast_if_small(seen), "file_name", "left_anti")
    with scratch_scope(spark):
        events = materialize(events.select("file_name", "received_at", "sheet_name", "header",
                                           "n_bytes"), "arrivals")
        batch_rows = rows.join(broadcast_if_small(events.select("file_name")), "file_name",
                               "left_semi")
        classified = materialize(W.classify_rows(events, batch_rows), "classified")
        part = f"batch_id={batch_id}"
        conform_staging(W.coerce_lenient(classified)).write.mode("overwrite").parquet(
            f"{staging_out}/{part}")
        W.workbook_rejects(events, classified).write.mode("overwrite").parquet(
            f"{rejects_out}/{part}")
        W.ingest_summary(events, classified).write.mode("overwrite").parquet(f"{ledger}/{part}")


def start_workbook_ingest(arrivals: DataFrame, rows: DataFrame, staging_out: str,
                          rejects_out: str, ledger: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Starts the continuous ingestion of ``arrivals``."""
    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, rows, batch_id, staging_out, rejects_out, ledger)

    return (arrivals.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(process).trigger(**(trigger or {"availableNow": True})).start())


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All batch outputs below ``folder`` without the ``batch_id`` column."""
    return spark.read.parquet(folder).drop("batch_id")


def start_folder_ingest(spark: SparkSession, folder: str, staging_out: str, rejects_out: str,
                        ledger: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Ingests ``.xlsx`` files as they land in ``folder``, each file once.

    The stream source remembers which files it has read; every batch is
    decoded on the executors and ingested as in :func:`ingest_batch`.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("pathGlobFilter", "*.xlsx")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            files, rows = split_decoded(materialize(decode_records(batch), "workbooks"))
            ingest_batch(files, rows, batch_id, staging_out, rejects_out, ledger)

    return (reader.load(folder).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(process).trigger(**(trigger or {"availableNow": True})).start())
