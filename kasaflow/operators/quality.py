"""Data-quality audits of the staging table.

Every audit is a distributed aggregation or join; none collects table data.
The load-order scan in :func:`late_lines` is a parallel prefix maximum:
per-id maxima are range-partitioned by id, each partition's maximum is
combined on the driver (one value per partition) and the running maximum
inside a partition is a window over that partition only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasaflow.functions import blank_to_null, epoch_to_null, placeholder_to_null, zero_to_null
from kasaflow.functions.cleaning import EPOCH, ntz_literal
from kasaflow.operators import normalize as N
from kasaflow.schemas import STAGING, STAGING_COLUMNS
from kasaflow.session import materialize


def clean_line_values(staging: DataFrame) -> DataFrame:
    """Every line with the cleaning rules applied to the affected columns."""
    return staging.select(
        "id",
        blank_to_null("gender").alias("gender"),
        blank_to_null("brandcode").alias("brandcode"),
        blank_to_null("brand").alias("brand"),
        blank_to_null("category_name1").alias("category_name1"),
        placeholder_to_null("category_name2").alias("category_name2"),
        placeholder_to_null("category_name3").alias("category_name3"),
        zero_to_null("latitude").alias("latitude"),
        zero_to_null("longitude").alias("longitude"),
        zero_to_null("amount").alias("amount"),
        zero_to_null("linenettotal").alias("linenettotal"),
        zero_to_null("linenet").alias("linenet"),
        epoch_to_null("startdate").alias("startdate"),
        epoch_to_null("enddate").alias("enddate"),
    )


def _profile_cell(name: str, dtype: T.DataType):
    c = F.col(name)
    false = F.lit(False)
    if isinstance(dtype, T.StringType):
        blank, placeholder, zero, text = c == "", c == "N/A", false, c
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        blank, placeholder, zero = false, false, c == ntz_literal(EPOCH)
        text = c.cast("string")
    else:
        blank, placeholder, zero = false, false, c == 0
        # 0.0 and -0.0 are one number; NaN has one text form.
        text = F.when(c == 0, F.lit(0).cast(dtype)).otherwise(c).cast("string")
    return F.struct(F.lit(name).alias("column_name"), text.alias("value"),
                    F.coalesce(blank, false).alias("blank"),
                    F.coalesce(placeholder, false).alias("placeholder"),
                    F.coalesce(zero, false).alias("zero"))


def data_quality_profile(staging: DataFrame) -> DataFrame:
    """Per staging column: rows, NULL, blank, placeholder, zero and distinct counts.

    The table is unpivoted into (column, value) cells, reduced per distinct
    value with partial aggregation, then summed per column.
    """
    cells = staging.select(F.explode(F.array(*[_profile_cell(f.name, f.dataType)
                                                for f in STAGING.fields])).alias("c")).select("c.*")
    per_value = (cells.groupBy("column_name", "value", "blank", "placeholder", "zero")
                 .agg(F.count(F.lit(1)).alias("n")))
    n = F.col("n")
    profile = (per_value.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), n)), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("blank"), n)), F.lit(0)).alias("blank_count"),
        F.coalesce(F.sum(F.when(F.col("placeholder"), n)), F.lit(0)).alias("placeholder_count"),
        F.coalesce(F.sum(F.when(F.col("zero"), n)), F.lit(0)).alias("zero_count"),
        F.count("value").alias("distinct_count"))
        )
    names = staging.sparkSession.createDataFrame([(f.name,) for f in STAGING.fields], "column_name string")
    return names.join(profile, "column_name", "left").select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                         ["rows", "null_count", "blank_count", "placeholder_count",
                          "zero_count", "distinct_count"]])


def _line_groups(staging: DataFrame) -> DataFrame:
    """Groups of lines equal in all 26 columns, NULL equal to NULL."""
    return staging.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_lines(staging: DataFrame) -> DataFrame:
    """Groups of two or more identical lines, with the group size."""
    return _line_groups(staging).where("copies > 1").select("id", "ficheno", "itemcode", "copies")


def id_collisions(staging: DataFrame) -> DataFrame:
    """Ids carried by two or more different lines (exact repeats removed)."""
    return (_line_groups(staging).where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("variants"),
                               F.sum("copies").cast("bigint").alias("lines"))
            .where("variants > 1"))


def item_price_variants(staging: DataFrame) -> DataFrame:
    """Every (item code, price) of item codes seen with two or more prices."""
    per_price = (staging.where(F.col("itemcode").isNotNull() & F.col("price").isNotNull())
                 .groupBy("itemcode", "price")
                 .agg(F.count(F.lit(1)).alias("lines"), F.min("id").alias("first_id")))
    multi = (per_price.groupBy("itemcode").agg(F.count(F.lit(1)).alias("prices"))
             .where("prices > 1").select("itemcode"))
    return per_price.join(multi, "itemcode").select("itemcode", "price", "lines", "first_id")


def prior_max_dates(staging: DataFrame) -> DataFrame:
    """For each non-NULL id: the greatest date among lines with a smaller id.

    A parallel prefix scan: the greatest date per id is range-partitioned by
    id and stored; the driver turns the per-partition maxima (one row per
    partition) into partition seeds; within a partition a window keeps the
    running maximum of earlier ids.
    """
    per_id = (staging.where(F.col("id").isNotNull())
              .groupBy("id").agg(F.max("date_").alias("id_max")))
    ranged = materialize(per_id.repartitionByRange("id")
                         .withColumn("_kf_pid", F.spark_partition_id()), "prefix")
    part_max = {r["_kf_pid"]: r["m"] for r in
                ranged.groupBy("_kf_pid").agg(F.max("id_max").alias("m")).collect()}
    seeds, running = [], None
    for pid in range(max(part_max) + 1 if part_max else 0):
        seeds.append(running)
        m = part_max.get(pid)
        if m is not None and (running is None or m > running):
            running = m
    if seeds:
        seed = F.element_at(F.array(*[ntz_literal(s) if s is not None else
                                      F.lit(None).cast("timestamp_ntz") for s in seeds]),
                            F.col("_kf_pid") + 1)
    else:
        seed = F.lit(None).cast("timestamp_ntz")
    w = (Window.partitionBy("_kf_pid").orderBy("id")
         .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.max("id_max").over(w)
    return ranged.select("id", F.greatest(seed, inside).alias("prior_max"))


def late_lines(staging: DataFrame) -> DataFrame:
    """Lines dated more than a day before the latest date loaded before them."""
    prior = prior_max_dates(staging)
    lines = staging.where(F.col("id").isNotNull() & F.col("date_").isNotNull()).select("id", "date_")
    gap_us = F.expr("timestampdiff(MICROSECOND, date_, prior_max)")
    return (lines.join(prior, "id")
            .where(gap_us > 86_400 * 1_000_000)
            .select("id", "date_", "prior_max",
                    F.floor(gap_us / 1_000_000).cast("bigint").alias("late_seconds")))


def _ts_text(c):
    """Date and time as written (no time zone), with six digits of a fraction if there is one."""
    text = c.cast("timestamp_ntz").cast("string")
    return F.when(F.length(text) <= 19, text).otherwise(F.rpad(text, 26, "0"))


def staging_key_conflicts(staging: DataFrame, model: N.Model | None = None) -> DataFrame:
    """Natural keys whose candidate lines disagree on a value kept only once."""
    if model is None:
        model = {}
        model["branches"] = N.build_branches(staging, fail_on_conflict=False)
        model["clients"] = N.build_clients(staging)
        model["brands"] = N.build_brands(staging)
        model["categories"] = N.build_categories(staging)
        model["salesmen"] = N.build_salesmen(staging, model["branches"])

    def conflicts(kind, df, key_text, key_cols, value_cols):
        return (df.select(*key_cols, *value_cols).distinct()
                .groupBy(*key_cols).agg(F.count(F.lit(1)).alias("variants"))
                .where("variants > 1")
                .select(F.lit(kind).alias("kind"), key_text.alias("key_value"), "variants"))

    branch = conflicts("branch", N.branch_candidates(staging), F.col("branch_nr").cast("string"),
                       ["branch_nr"], N.BRANCH_COLUMNS[1:])
    client = conflicts("client", N.client_candidates(staging), F.col("client_code"),
                       ["client_code"], ["client_name", "gender"])
    brand = conflicts("brand", N.brand_candidates(staging).where(F.col("brand_code").isNotNull()),
                      F.col("brand_code"), ["brand_code"], ["brand_name"])
    item = conflicts("item", N.item_candidates(staging, model["brands"], model["categories"]),
                     F.col("item_code"), ["item_code"], N.ITEM_VALUES)
    sale = conflicts("sale", N.sale_candidates(staging, model["clients"], model["salesmen"]),
                     F.concat(F.col("fisheno"), F.lit(" "), _ts_text(F.col("date"))),
                     ["fisheno", "date"], N.SALE_VALUES)
    return branch.unionByName(client).unionByName(brand).unionByName(item).unionByName(sale)


# Reference SQL (DuckDB, over a view ``temp_data``) for the audits above.

CLEAN_LINE_VALUES_SQL = """
SELECT id, nullif(gender, '') AS gender, nullif(brandcode, '') AS brandcode,
       nullif(brand, '') AS brand, nullif(category_name1, '') AS category_name1,
       nullif(nullif(category_name2, ''), 'N/A') AS category_name2,
       nullif(nullif(category_name3, ''), 'N/A') AS category_name3,
       nullif(latitude, 0) AS latitude, nullif(longitude, 0) AS longitude,
       nullif(amount, 0) AS amount, nullif(linenettotal, 0) AS linenettotal,
       nullif(linenet, 0) AS linenet,
       nullif(startdate, TIMESTAMP '1970-01-01 00:00:00') AS startdate,
       nullif(enddate, TIMESTAMP '1970-01-01 00:00:00') AS enddate
FROM temp_data
"""

_ALL_COLUMNS_SQL = ", ".join(STAGING_COLUMNS)

DUPLICATE_LINES_SQL = f"""
SELECT id, ficheno, itemcode, count(*) AS copies FROM temp_data
GROUP BY {_ALL_COLUMNS_SQL} HAVING count(*) > 1
"""

ID_COLLISIONS_SQL = f"""
SELECT id, count(*) AS variants, sum(copies)::BIGINT AS lines
FROM (SELECT id, count(*) AS copies FROM temp_data WHERE id IS NOT NULL GROUP BY {_ALL_COLUMNS_SQL})
GROUP BY id HAVING count(*) > 1
"""

ITEM_PRICE_VARIANTS_SQL = """
WITH per_price AS (
  SELECT itemcode, price, count(*) AS lines, min(id) AS first_id FROM temp_data
  WHERE itemcode IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
SELECT * FROM per_price
WHERE itemcode IN (SELECT itemcode FROM per_price GROUP BY 1 HAVING count(*) > 1)
"""

LATE_LINES_SQL = """
WITH per_id AS (SELECT id, max(date_) AS m FROM temp_data WHERE id IS NOT NULL GROUP BY id),
prior AS (SELECT id, max(m) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS prior_max FROM per_id)
SELECT t.id, t.date_, p.prior_max,
       CAST(floor((epoch_us(p.prior_max) - epoch_us(t.date_)) / 1000000) AS BIGINT) AS late_seconds
FROM temp_data t JOIN prior p USING (id)
WHERE t.date_ IS NOT NULL AND epoch_us(p.prior_max) - epoch_us(t.date_) > 86400000000
"""

_PROFILE_PARTS = []
for _f in STAGING.fields:
    _n = _f.name
    if isinstance(_f.dataType, T.StringType):
        _blank, _ph, _zero = f"count(*) FILTER ({_n} = '')", f"count(*) FILTER ({_n} = 'N/A')", "0"
    elif isinstance(_f.dataType, T.TimestampNTZType):
        _blank, _ph = "0", "0"
        _zero = f"count(*) FILTER ({_n} = TIMESTAMP '1970-01-01 00:00:00')"
    else:
        _blank, _ph, _zero = "0", "0", f"count(*) FILTER ({_n} = 0)"
    _PROFILE_PARTS.append(
        f"SELECT '{_n}' AS column_name, count(*) AS rows, count(*) - count({_n}) AS null_count, "
        f"{_blank} AS blank_count, {_ph} AS placeholder_count, {_zero} AS zero_count, "
        f"count(DISTINCT {_n}) AS distinct_count FROM temp_data")
DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_PROFILE_PARTS)

STAGING_KEY_CONFLICTS_SQL = N.MODEL_CTES_SQL.replace(
    "SELECT DISTINCT branchnr AS branch_nr", "SELECT DISTINCT ON (branchnr) branchnr AS branch_nr"
) + """
, branch_c AS (
  SELECT DISTINCT branchnr AS k, branch, city, region, nullif(latitude, 0) AS la,
         nullif(longitude, 0) AS lo
  FROM temp_data
  WHERE branchnr IS NOT NULL AND branch IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL),
client_c AS (
  SELECT DISTINCT clientcode AS k, clientname, rtrim(nullif(gender, '')) AS g FROM temp_data
  WHERE clientcode IS NOT NULL AND clientname IS NOT NULL),
brand_c AS (
  SELECT DISTINCT nullif(brandcode, '') AS k, nullif(brand, '') AS n FROM temp_data
  WHERE brandcode IS NOT NULL AND brand IS NOT NULL AND nullif(brandcode, '') IS NOT NULL),
item_c AS (
  SELECT DISTINCT t.itemcode AS k, t.itemname, b.brand_id, c.category_id, t.price
  FROM temp_data t JOIN brands b ON t.brandcode = b.brand_code
  JOIN categories c ON t.category_name1 = c.category_name1
    AND t.category_name2 IS NOT DISTINCT FROM c.category_name2
    AND t.category_name3 IS NOT DISTINCT FROM c.category_name3
  WHERE t.itemcode IS NOT NULL AND t.itemname IS NOT NULL AND t.price IS NOT NULL),
sale_c AS (
  SELECT DISTINCT t.ficheno, t.date_, cl.client_id, s.salesman_id,
         nullif(t.startdate, TIMESTAMP '1970-01-01 00:00:00') AS sd,
         nullif(t.enddate, TIMESTAMP '1970-01-01 00:00:00') AS ed
  FROM temp_data t JOIN clients cl ON t.clientcode = cl.client_code
  JOIN salesmen s ON t.salesman = s.salesman_name
  WHERE t.ficheno IS NOT NULL AND t.date_ IS NOT NULL)
SELECT 'branch' AS kind, CAST(k AS VARCHAR) AS key_value, count(*) AS variants FROM branch_c
GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'client', k, count(*) FROM client_c GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'brand', k, count(*) FROM brand_c GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'item', k, count(*) FROM item_c GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'sale', ficheno || ' ' || strftime(date_, '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(date_) % 1000000 = 0 THEN ''
                 ELSE '.' || lpad(CAST(microsecond(date_) % 1000000 AS VARCHAR), 6, '0') END,
       count(*)
FROM sale_c GROUP BY ficheno, date_ HAVING count(*) > 1
"""
