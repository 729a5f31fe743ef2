"""Running totals within groups of any size.

The rows of a group are cut into blocks by their place in a hashed order.  A
window adds up within each block, and the few totals of whole blocks give
each block what stands before it, so a group that holds a large share of all
rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1_000


def blocks_for(rows: int, block_rows: int = BLOCK_ROWS) -> int:
    """Blocks per group such that none exceeds about ``block_rows`` rows."""
    return max(1, -(-rows // block_rows))


def block_of(order: Column | str, blocks: int) -> Column:
    """The block (from 0) of a 64-bit hash; blocks follow the order of the hashes."""
    order = F.col(order) if isinstance(order, str) else order
    part = order.cast("double") / F.lit(2.0**64) + 0.5
    return F.least(F.floor(part * blocks), F.lit(blocks - 1)).cast("int")


def add_stored_place(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, as read from files, plus each row's place in their order, from 0 to 1.

    Files count in the order of their paths, as Spark numbers the parts it writes.
    """
    rows = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    files = rows.groupBy("_path").agg(F.count(F.lit(1)).alias("n")).orderBy("_path").collect()
    total, before, starts = sum(f["n"] for f in files), 0, []
    for f in files:
        starts.append((f["_path"], before))
        before += f["n"]
    starts = docs.sparkSession.createDataFrame(starts, "_path string, _start bigint")
    return (rows.join(F.broadcast(starts), "_path")
            .withColumn(name, (F.col("_start") + F.col("_index")) / F.lit(float(max(total, 1)))).select(*docs.columns, name))


def block_totals(rows: DataFrame, group: str, order: str, value: str, blocks: int) -> DataFrame:
    """``group``, ``_block``, ``_total`` and the sum ``_earlier`` of the group's earlier blocks."""
    totals = (rows.groupBy(group, block_of(order, blocks).alias("_block"))
              .agg(F.sum(value).alias("_total")))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("_earlier", F.coalesce(F.sum("_total").over(before), F.lit(0)))


def add_running_total(rows: DataFrame, totals: DataFrame, group: str, order: str, ties: list[str],
                      value: str, name: str, blocks: int) -> DataFrame:
    """``rows`` plus ``name``: the sum of ``value`` over the rows before this one in its group.

    ``totals`` comes from :func:`block_totals` over the same rows; ``group`` is never NULL.
    """
    inside = (Window.partitionBy(group, "_block").orderBy(order, *ties)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = (rows.withColumn("_block", block_of(order, blocks))
              .withColumn("_inside", F.sum(value).over(inside)))
    offsets = totals.select(group, "_block", "_earlier")
    return (summed.join(offsets, [group, "_block"])
            .withColumn(name, F.col("_earlier") + F.col("_inside") - F.col(value))
            .drop("_block", "_inside", "_earlier"))
