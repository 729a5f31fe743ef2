"""Item prices over time, and incoming lines that don't carry the price in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasaflow.functions import start_of_day
from kasaflow.operators.keys import lookup_join


def price_change_history(staging: DataFrame) -> DataFrame:
    """The periods in which an item's most frequent price of the day stayed the same.

    Of equally frequent prices the highest counts.  A day without lines keeps
    the last price, so an item's periods leave no gap.  Lines are first counted
    by item, day and price; what is left of an item is no longer than the calendar.
    """
    counted = (staging.where("itemcode IS NOT NULL AND price IS NOT NULL AND date_ IS NOT NULL")
               .groupBy("itemcode", start_of_day("date_").alias("day"), "price").agg(F.count(F.lit(1)).alias("n")))
    daily = (counted.groupBy("itemcode", "day").agg(F.max(F.struct("n", "price")).alias("most"))
             .select("itemcode", "day", "most.*"))
    in_order = Window.partitionBy("itemcode").orderBy("day")
    changed = F.coalesce((F.col("price") != F.lag("price").over(in_order)).cast("int"), F.lit(1))
    runs = (daily.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_order))
            .groupBy("itemcode", "run").agg(F.min("day").alias("from_day"), F.max("day").alias("last_day"),
                                            F.first("price").alias("price"), F.sum("n").alias("lines")))
    next_day = F.lead("from_day").over(Window.partitionBy("itemcode").orderBy("from_day"))
    return runs.select("itemcode", "from_day",
                       F.coalesce(next_day - F.expr("INTERVAL 1 DAY"), F.col("last_day")).alias("to_day"), "price", "lines")


def batch_price_check(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Incoming ``lines`` whose price differs from the item's price in force on their date.

    ``history`` comes from :func:`price_change_history`; an item's last period
    holds on.  Each line meets one row, its item's periods in order, of which it
    takes the last one begun.  ``deviation`` is NULL where the price in force is 0.
    """
    periods = (history.groupBy(F.col("itemcode").alias("item"))
               .agg(F.array_sort(F.collect_list(F.struct("from_day", "price"))).alias("periods")))
    dated = lines.where("itemcode IS NOT NULL AND price IS NOT NULL AND date_ IS NOT NULL").select(
        "file_name", "row_nr", "itemcode", "date_", "price")
    begun = F.filter("periods", lambda p: p["from_day"] <= F.col("date_"))
    return (lookup_join(dated, periods, "itemcode", "item", salt_columns=["file_name", "row_nr"])
            .withColumn("price_in_force", F.try_element_at(begun, F.lit(-1))["price"])
            .where(F.col("price") != F.col("price_in_force"))
            .select("file_name", "row_nr", "itemcode", "date_", "price", "price_in_force",
                    F.try_divide("price", "price_in_force").alias("_ratio"))
            .withColumn("deviation", F.col("_ratio") - 1).drop("_ratio"))


# Reference SQL (DuckDB, over a view ``temp_data``).
PRICE_CHANGE_HISTORY_SQL = """
WITH counted AS (
  SELECT itemcode, date_trunc('day', date_)::TIMESTAMP AS day, price, count(*) AS n FROM temp_data
  WHERE itemcode IS NOT NULL AND price IS NOT NULL AND date_ IS NOT NULL GROUP BY ALL),
daily AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY itemcode, day ORDER BY n DESC, price DESC) = 1),
marked AS (SELECT *, lag(price) OVER (PARTITION BY itemcode ORDER BY day) IS DISTINCT FROM price AS starts FROM daily),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY itemcode ORDER BY day) AS run FROM marked),
periods AS (SELECT itemcode, run, min(day) AS from_day, max(day) AS last_day, any_value(price) AS price,
                   CAST(sum(n) AS BIGINT) AS lines FROM runs GROUP BY ALL)
SELECT itemcode, from_day,
       coalesce(lead(from_day) OVER (PARTITION BY itemcode ORDER BY from_day) - INTERVAL 1 DAY, last_day) AS to_day,
       price, lines
FROM periods
"""
