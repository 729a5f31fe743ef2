"""The purchases fact table and its daily marts.

Purchases take five staged columns, keep lines whose client code is integer
text and whose price and amount are present, default a NULL gender to the
text ``'None'`` and a NULL date to ``run_ts``, and cut dates to the second.
The marts are two partial-then-final aggregations, one shuffle each on the
group key; revenue queries are single aggregations.

``run_ts`` is the time of the run unless the caller gives another one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasaflow.functions import (
    exact_sum,
    ieee_divide,
    integer_text,
    month_start,
    ntz_literal,
    revenue,
    start_of_day,
    whole_second,
)

# A timestamp for lines without a receipt date that keeps reruns repeatable and
# files these lines under one unmistakable day instead of the day of the run.
UNDATED_LINE_TS = _dt.datetime(2030, 1, 1, 0, 0, 0)

PURCHASE_COLUMNS = ["clientcode", "gender", "price", "amount", "timestamp"]


def staging_extract(staging: DataFrame) -> DataFrame:
    """Client code, gender, price, amount and date of every line, unchanged."""
    return staging.select("clientcode", "gender", "price", "amount", "date_")


def amount_price_gender(staging: DataFrame) -> DataFrame:
    """Quantity, price and gender of every line, unchanged."""
    return staging.select("amount", "price", "gender")


def _strict_ok():
    return (integer_text("clientcode").isNotNull() & F.col("price").isNotNull()
            & F.col("amount").isNotNull())


def coerce_strict(staging: DataFrame) -> DataFrame:
    """Lines with integer-text client code, price and amount; code as bigint."""
    return (staging.where(_strict_ok())
            .select("id", integer_text("clientcode").alias("clientcode"), "gender", "price",
                    "amount", "date_"))


def purchase_rejects(staging: DataFrame) -> DataFrame:
    """Lines the purchases build skips, with the first failing column."""
    reason = (F.when(integer_text("clientcode").isNull(), F.lit("clientcode"))
              .when(F.col("price").isNull(), F.lit("price"))
              .when(F.col("amount").isNull(), F.lit("amount")))
    return (staging.select("id", "clientcode", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _ts(run_ts):
    if run_ts is None:
        return whole_second(F.localtimestamp())
    return run_ts if isinstance(run_ts, Column) else ntz_literal(run_ts)


def purchase_rows(staging: DataFrame, run_ts=None) -> DataFrame:
    """Purchases without their random id (five columns)."""
    s = coerce_strict(staging)
    return s.select(
        "clientcode",
        F.coalesce(F.col("gender"), F.lit("None")).alias("gender"),
        "price", "amount",
        F.coalesce(whole_second("date_"), _ts(run_ts)).alias("timestamp"))


def build_purchases(staging: DataFrame, run_ts=None) -> DataFrame:
    """The purchases fact table with a random UUID per row."""
    return purchase_rows(staging, run_ts).select(
        F.uuid().alias("id"), *PURCHASE_COLUMNS)


def purchases_for_gender(purchases: DataFrame, gender: str) -> DataFrame:
    """Purchases whose gender text equals ``gender`` exactly."""
    return purchases.where(F.col("gender") == F.lit(gender)).select(*PURCHASE_COLUMNS)


def _day_sums(purchases: DataFrame, *keys):
    return (purchases.groupBy(start_of_day("timestamp").alias("day"), *keys)
            .agg(exact_sum("amount").alias("date_amount"), exact_sum("price").alias("date_price")))


def date_purchases(purchases: DataFrame) -> DataFrame:
    """Per day: sum of amount, sum of price, and their IEEE ratio."""
    s = _day_sums(purchases)
    return s.select(F.uuid().alias("id"), "day", "date_amount", "date_price",
                    ieee_divide(F.col("date_price"), F.col("date_amount")).alias("average_price"))


def date_purchases_by_gender(purchases: DataFrame) -> DataFrame:
    """Per day and gender text: the same sums and ratio."""
    s = _day_sums(purchases, "gender")
    return s.select(F.uuid().alias("id"), "gender", "day", "date_amount", "date_price",
                    ieee_divide(F.col("date_price"), F.col("date_amount")).alias("average_price"))


def revenue_total(purchases: DataFrame) -> DataFrame:
    """One row: sum of amount * price over all purchases, 0 when none."""
    return purchases.agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"))


def revenue_for_gender(purchases: DataFrame, gender: str) -> DataFrame:
    """One row: ``gender`` and its revenue, 0 when no purchase matches."""
    return (purchases.where(F.col("gender") == F.lit(gender))
            .agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"))
            .select(F.lit(gender).alias("gender"), "revenue"))


def revenue_by_gender(purchases: DataFrame) -> DataFrame:
    """Revenue per gender text present in purchases."""
    return purchases.groupBy("gender").agg(F.sum(revenue()).alias("revenue"))


def monthly_revenue_by_gender(purchases: DataFrame) -> DataFrame:
    """Per calendar month and gender: purchase count and revenue."""
    return (purchases.groupBy(month_start("timestamp").alias("month"), "gender")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum(revenue()).alias("revenue")))


def undefined_average_days(purchases: DataFrame) -> DataFrame:
    """Day and gender groups whose quantity sums to exactly zero."""
    s = (purchases.groupBy(start_of_day("timestamp").alias("day"), "gender")
         .agg(exact_sum("amount").alias("date_amount"), exact_sum("price").alias("date_price"),
              F.count(F.lit(1)).alias("purchases")))
    kind = (F.when(F.col("date_price") == 0, F.lit("nan"))
            .when(F.col("date_price") > 0, F.lit("positive_infinity"))
            .otherwise(F.lit("negative_infinity")))
    return (s.where(F.col("date_amount") == 0)
            .select("day", "gender", "purchases", "date_price", kind.alias("kind")))


def client_code_merges(staging: DataFrame) -> DataFrame:
    """Raw client codes that parse to the same integer as another raw code."""
    per_raw = (staging.where(F.col("clientcode").isNotNull())
               .groupBy(F.col("clientcode").alias("raw_code"))
               .agg(F.count(F.lit(1)).alias("lines"))
               .select("raw_code", integer_text("raw_code").alias("clientcode"), "lines")
               .where(F.col("clientcode").isNotNull()))
    shared = (per_raw.groupBy("clientcode").agg(F.count(F.lit(1)).alias("texts"))
              .where("texts > 1").select("clientcode"))
    return per_raw.join(shared, "clientcode").select("raw_code", "clientcode", "lines")


# Reference SQL (DuckDB, over a view ``temp_data``) stating what each query
# returns; the tests compare the operators above with it.

_INT_TEXT_SQL = r"try_cast(regexp_extract(clientcode, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"

COERCE_STRICT_SQL = f"""
SELECT id, {_INT_TEXT_SQL} AS clientcode, gender, price, amount, date_
FROM temp_data
WHERE {_INT_TEXT_SQL} IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL
"""

PURCHASE_REJECTS_SQL = f"""
SELECT id, clientcode,
       CASE WHEN {_INT_TEXT_SQL} IS NULL THEN 'clientcode'
            WHEN price IS NULL THEN 'price' ELSE 'amount' END AS reason
FROM temp_data
WHERE {_INT_TEXT_SQL} IS NULL OR price IS NULL OR amount IS NULL
"""

PURCHASES_SQL = f"""
SELECT gen_random_uuid()::VARCHAR AS id, clientcode, coalesce(gender, 'None') AS gender, price, amount,
       coalesce(date_trunc('second', date_), TIMESTAMP '2030-01-01 00:00:00') AS "timestamp"
FROM ({COERCE_STRICT_SQL})
"""

DATE_PURCHASES_SQL = f"""
SELECT gen_random_uuid()::VARCHAR AS id, day, date_amount, date_price,
       CASE WHEN date_amount = 0 THEN date_price * 'inf'::DOUBLE ELSE date_price / date_amount END
         AS average_price
FROM (SELECT CAST(date_trunc('day', "timestamp") AS TIMESTAMP) AS day, sum(amount::DECIMAL(30, 10))::DOUBLE AS date_amount,
             sum(price::DECIMAL(30, 10))::DOUBLE AS date_price
      FROM ({PURCHASES_SQL}) GROUP BY 1)
"""

DATE_PURCHASES_BY_GENDER_SQL = f"""
SELECT gen_random_uuid()::VARCHAR AS id, gender, day, date_amount, date_price,
       CASE WHEN date_amount = 0 THEN date_price * 'inf'::DOUBLE ELSE date_price / date_amount END
         AS average_price
FROM (SELECT CAST(date_trunc('day', "timestamp") AS TIMESTAMP) AS day, gender,
             sum(amount::DECIMAL(30, 10))::DOUBLE AS date_amount, sum(price::DECIMAL(30, 10))::DOUBLE AS date_price
      FROM ({PURCHASES_SQL}) GROUP BY 1, 2)
"""

REVENUE_TOTAL_SQL = f"SELECT coalesce(sum(amount * price), 0.0) AS revenue FROM ({PURCHASES_SQL})"

REVENUE_FOR_GENDER_F_SQL = f"""
SELECT 'F' AS gender, coalesce(sum(amount * price), 0.0) AS revenue
FROM ({PURCHASES_SQL}) WHERE gender = 'F'
"""

REVENUE_BY_GENDER_SQL = f"SELECT gender, sum(amount * price) AS revenue FROM ({PURCHASES_SQL}) GROUP BY 1"

PURCHASES_FOR_GENDER_F_SQL = f"""
SELECT clientcode, gender, price, amount, "timestamp" FROM ({PURCHASES_SQL}) WHERE gender = 'F'
"""

MONTHLY_REVENUE_BY_GENDER_SQL = f"""
SELECT CAST(date_trunc('month', "timestamp") AS TIMESTAMP) AS month, gender,
       count(*) AS purchases, sum(amount * price) AS revenue
FROM ({PURCHASES_SQL}) GROUP BY 1, 2
"""

UNDEFINED_AVERAGE_DAYS_SQL = f"""
SELECT day, gender, purchases, date_price,
       CASE WHEN date_price = 0 THEN 'nan' WHEN date_price > 0 THEN 'positive_infinity'
            ELSE 'negative_infinity' END AS kind
FROM (SELECT CAST(date_trunc('day', "timestamp") AS TIMESTAMP) AS day, gender,
             sum(amount::DECIMAL(30, 10))::DOUBLE AS date_amount, sum(price::DECIMAL(30, 10))::DOUBLE AS date_price, count(*) AS purchases
      FROM ({PURCHASES_SQL}) GROUP BY 1, 2)
WHERE date_amount = 0
"""

CLIENT_CODE_MERGES_SQL = f"""
WITH per_raw AS (
  SELECT clientcode AS raw_code, {_INT_TEXT_SQL} AS clientcode, count(*) AS lines
  FROM temp_data WHERE clientcode IS NOT NULL GROUP BY 1, 2)
SELECT raw_code, clientcode, lines FROM per_raw
WHERE clientcode IN (SELECT clientcode FROM per_raw WHERE clientcode IS NOT NULL
                     GROUP BY 1 HAVING count(*) > 1)
"""

STAGING_EXTRACT_SQL = "SELECT clientcode, gender, price, amount, date_ FROM temp_data"
AMOUNT_PRICE_GENDER_SQL = "SELECT amount, price, gender FROM temp_data"
