"""Streams over arriving staging lines: purchases, the gender mart, daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kasaflow.functions import ieee_divide, start_of_day
from kasaflow.operators import marts as M
from kasaflow.schemas import STAGING

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def staging_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Staging lines as a stream of Parquet files arriving below ``source``."""
    reader = spark.readStream.schema(STAGING).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_purchases(lines: DataFrame, sink: str, rejects_sink: str, checkpoint: str,
                    run_ts=None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Appends purchases (without id) and rejected lines to two file sinks.

    The file sink commits each batch once in its log, so readers of ``sink``
    see every line exactly once even across restarts.
    """
    q1 = _start(M.purchase_rows(lines, run_ts).writeStream.format("parquet")
                .option("checkpointLocation", f"{checkpoint}/purchases")
                .option("path", sink).outputMode("append"), trigger)
    q2 = _start(M.purchase_rejects(lines).writeStream.format("parquet")
                .option("checkpointLocation", f"{checkpoint}/rejects")
                .option("path", rejects_sink).outputMode("append"), trigger)
    return [q1, q2]


def gender_mart_totals(lines: DataFrame, run_ts=None) -> DataFrame:
    """Running per-day, per-gender sums of the purchases of ``lines``."""
    p = M.purchase_rows(lines, run_ts)
    return (p.groupBy(start_of_day("timestamp").alias("day"), "gender")
            .agg(F.sum("amount").alias("date_amount"), F.sum("price").alias("date_price")))


def start_gender_mart(lines: DataFrame, sink: str, checkpoint: str, run_ts=None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keeps the per-day, per-gender mart current in ``sink``.

    No day is ever closed: the state holds one row per (day, gender), a
    calendar-sized table, and late lines update their old day.  Each batch
    replaces the sink with the complete current mart.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("gender", "day", "date_amount", "date_price",
                      ieee_divide(F.col("date_price"), F.col("date_amount")).alias("average_price"))
         .write.mode("overwrite").parquet(sink))

    return _start(gender_mart_totals(lines, run_ts).writeStream.outputMode("complete")
                  .option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def _as_instant(ntz_col: str):
    """A zone-less wall time as the UTC instant with the same wall time."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {ntz_col})"))


def _as_wall_time(instant):
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH_NTZ})")


def daily_line_counts(lines: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Lines per day, each day closed ``lateness_days`` after the latest date seen.

    Lines arriving for a closed day are dropped by the watermark; lines
    without a date cannot be placed and are not counted.
    """
    t = lines.where(F.col("date_").isNotNull()).select(_as_instant("date_").alias("event_time"))
    return (t.withWatermark("event_time", f"{int(lateness_days)} days")
            .groupBy(F.window("event_time", "1 day"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(_as_wall_time("window.start").alias("day"), "lines"))


def start_daily_line_counts(lines: DataFrame, sink: str, checkpoint: str, lateness_days: int = 2,
                            trigger: dict | None = None) -> StreamingQuery:
    """Appends each closed day's line count to a file sink."""
    return _start(daily_line_counts(lines, lateness_days).writeStream.format("parquet")
                  .option("checkpointLocation", checkpoint).option("path", sink)
                  .outputMode("append"), trigger)
