"""Validation of incoming workbooks before they are staged.

A workbook arrives as one ``workbook_files`` row (name, arrival time, the
first sheet's header or NULL when unreadable) and its ``workbook_rows``
(row number and cell texts).  Cells bind to staging columns by header name;
header positions are computed once per file on the small files table and
joined to the rows, so per-row work is two array lookups per column.

Every data row gets one outcome: ``staged`` or the first reason it is not
(``missing_columns``, ``bad_value``, ``clientcode``, ``price``, ``amount``).
Staged and rejected rows therefore always add up to the rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kasaflow.functions import decimal_text, integer_text, missing_to_null, parse_timestamp_text
from kasaflow.operators.keys import broadcast_if_small
from kasaflow.schemas import REQUIRED_HEADER, STAGING_COLUMNS, STAGING_TYPES

HEADER_NAMES = [c.upper() for c in STAGING_COLUMNS]

# Staged columns typed from text, and how.
_INTEGER_COLUMNS = ["id", "branchnr"]
_DECIMAL_COLUMNS = ["linenettotal", "linenet", "latitude", "longitude"]
_DATE_COLUMNS = ["date_", "startdate", "enddate"]
_CHECKED_BY_ROW = ["clientcode", "price", "amount"]

_INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _pos(c: str) -> str:
    return f"_pos_{c}"


def header_positions(files: DataFrame) -> DataFrame:
    """Readable files with the 1-based header position of every staging column (0: absent)."""
    return (files.where(F.col("header").isNotNull())
            .select("file_name", *[F.array_position("header", F.lit(h)).cast("int").alias(_pos(c))
                                   for c, h in zip(STAGING_COLUMNS, HEADER_NAMES)]))


def workbook_scan(files: DataFrame, rows: DataFrame, n_files: int | None = None) -> DataFrame:
    """Rows of readable workbooks with cells bound to the 26 columns by name, as text.

    ``n_files``, the size of the files table when known, bounds the side
    broadcast to every task without another count.
    """
    pos = broadcast_if_small(header_positions(files), bound=n_files)
    joined = rows.join(pos, "file_name")
    cells = [F.when(F.col(_pos(c)) > 0, F.try_element_at("cells", F.col(_pos(c)))).alias(c)
             for c in STAGING_COLUMNS]
    return joined.select("file_name", "row_nr", *cells)


def workbook_missing_to_null(scanned: DataFrame) -> DataFrame:
    """The bound cells with every missing-value token turned into NULL."""
    return scanned.select("file_name", "row_nr",
                          *[missing_to_null(c).alias(c) for c in STAGING_COLUMNS])


def required_columns(files: DataFrame) -> DataFrame:
    """Per file: readable, the required names missing from its header, ok."""
    header = F.col("header")
    missing = F.filter(F.array(*[F.lit(n) for n in REQUIRED_HEADER]),
                       lambda x: ~F.coalesce(F.array_contains(header, x), F.lit(False)))
    missing = F.when(header.isNotNull(), missing)
    return (files.select("file_name", header.isNotNull().alias("readable"), missing.alias("missing"))
            .select("file_name", "readable", "missing",
                    (F.col("readable") & (F.size("missing") == 0)).alias("ok")))


def workbook_header_variants(files: DataFrame) -> DataFrame:
    """Files grouped by their exact header, with extra and absent staging names."""
    names = F.array(*[F.lit(n) for n in HEADER_NAMES])
    header = F.col("header")
    extra = F.filter(header, lambda x: ~F.coalesce(F.array_contains(names, x), F.lit(False)))
    absent = F.filter(names, lambda x: ~F.coalesce(F.array_contains(header, x), F.lit(False)))
    return (files.groupBy("header")
            .agg(F.count(F.lit(1)).alias("files"), F.min("received_at").alias("first_received"))
            .select("header", "files", "first_received",
                    F.when(header.isNotNull(), extra).alias("extra"),
                    F.when(header.isNotNull(), absent).alias("absent")))


def _typed(c: str):
    raw = F.col(c)
    if c in _INTEGER_COLUMNS:
        v = integer_text(raw)
        if STAGING_TYPES[c].typeName() == "integer":
            v = F.when(v.between(*_INT32), v).cast("int")
        return v
    if c in _DECIMAL_COLUMNS or c in ("price", "amount"):
        return decimal_text(raw)
    if c in _DATE_COLUMNS:
        return parse_timestamp_text(raw)
    if c == "clientcode":
        return integer_text(raw).cast("string")
    return raw


def classify_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every data row of a readable file, typed, with its ``outcome``.

    ``outcome`` is ``'staged'`` or the first reason the row is not staged:
    ``'missing_columns'`` (the file's header lacks a required name),
    ``'bad_value'`` (some cell of the file outside client code, price and
    amount does not parse, so the whole file is left out), else the first
    of ``'clientcode'``, ``'price'``, ``'amount'`` that is present but does
    not parse.  A file's rows meet in one task, so that cells are typed once.
    """
    n_files = files.count()
    req = broadcast_if_small(required_columns(files).where(F.col("readable"))
                             .select("file_name", "ok"), bound=n_files)
    cells = workbook_missing_to_null(workbook_scan(files, rows, n_files)).join(req, "file_name")
    typed = cells.select("file_name", "row_nr", "ok",
                         *[F.col(c).alias(f"_raw_{c}") for c in STAGING_COLUMNS],
                         *[_typed(c).alias(c) for c in STAGING_COLUMNS])
    others = [c for c in STAGING_COLUMNS
              if c in _INTEGER_COLUMNS + _DECIMAL_COLUMNS + _DATE_COLUMNS]
    bad_cell = F.lit(False)
    for c in others:
        bad_cell = bad_cell | (F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull())
    typed = typed.withColumn("_bad_file", F.max(bad_cell).over(Window.partitionBy("file_name")))

    def fails(c):
        return F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()

    outcome = (F.when(~F.col("ok"), F.lit("missing_columns"))
               .when(F.col("_bad_file"), F.lit("bad_value"))
               .when(fails("clientcode"), F.lit("clientcode"))
               .when(fails("price"), F.lit("price"))
               .when(fails("amount"), F.lit("amount"))
               .otherwise(F.lit("staged")))
    return typed.select("file_name", "row_nr", *STAGING_COLUMNS, outcome.alias("outcome"))


def resent_workbooks(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Files that repeat an earlier file's header and data rows under a new name.

    Each data row is reduced to a digest before a file's rows meet.
    """
    row = F.sha2(F.to_json(F.struct("row_nr", "cells"), {"ignoreNullFields": "false"}), 256)
    content = (rows.select("file_name", row.alias("row")).groupBy("file_name")
               .agg(F.array_sort(F.collect_set("row")).alias("rows")))
    known = (files.where(F.col("header").isNotNull()).join(content, "file_name")
             .select("file_name", "received_at", F.size("rows").cast("bigint").alias("data_rows"),
                     F.sha2(F.concat_ws(" ", F.to_json("header"), "rows"), 256).alias("content")))
    first = (known.groupBy("content").agg(F.min(F.struct("received_at", "file_name")).alias("first"))
             .select("content", F.col("first.file_name").alias("original_file")))
    return (known.join(first, "content").where(F.col("file_name") != F.col("original_file"))
            .select("file_name", "received_at", "original_file", "data_rows"))


def coerce_lenient(classified: DataFrame) -> DataFrame:
    """Rows that may be staged, typed as staging (client code as plain digits)."""
    return classified.where(F.col("outcome") == "staged").select("file_name", "row_nr",
                                                                 *STAGING_COLUMNS)


def workbook_rejects(files: DataFrame, classified: DataFrame) -> DataFrame:
    """Unreadable files (row_nr NULL) and every data row not staged, with its reason."""
    unreadable = (files.where(F.col("header").isNull())
                  .select("file_name", F.lit(None).cast("int").alias("row_nr"),
                          F.lit("unreadable").alias("reason")))
    rejected = (classified.where(F.col("outcome") != "staged")
                .select("file_name", "row_nr", F.col("outcome").alias("reason")))
    return unreadable.unionByName(rejected)


def ingest_summary(files: DataFrame, classified: DataFrame) -> DataFrame:
    """Per file: status and counts of rows read, staged and rejected."""
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(F.col("outcome") == "staged", 1)).alias("rows_staged"),
        F.max(F.when(F.col("outcome").isin("missing_columns", "bad_value"),
                     F.col("outcome"))).alias("file_reason"))
    req = required_columns(files).select("file_name", "readable", "ok")
    j = req.join(per_file, "file_name", "left")
    status = (F.when(~F.col("readable"), F.lit("unreadable"))
              .when(~F.col("ok"), F.lit("missing_columns"))
              .when(F.col("file_reason") == "bad_value", F.lit("bad_value"))
              .otherwise(F.lit("loaded")))
    read = F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint")
    staged = F.coalesce(F.col("rows_staged"), F.lit(0)).cast("bigint")
    return j.select("file_name", status.alias("status"), read.alias("rows_read"),
                    staged.alias("rows_staged"), (read - staged).alias("rows_rejected"))


class NoValidRowsError(RuntimeError):
    """No workbook row survived validation; nothing is staged."""


def require_rows(lenient: DataFrame) -> int:
    """The number of valid rows; raises :class:`NoValidRowsError` when there are none."""
    n = lenient.count()
    if n == 0:
        raise NoValidRowsError("no valid rows were found in the workbook folder")
    return n


# Reference SQL (DuckDB, over views ``workbook_files`` and ``workbook_rows``).

_MISSING_LIST_SQL = "[" + ", ".join("'" + t.replace("'", "''") + "'"
                                    for t in [
                                        "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
                                        "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                                        "NULL", "NaN", "None", "n/a", "nan", "null"]) + "]"

WORKBOOK_SCAN_SQL = (
    "SELECT r.file_name, r.row_nr, "
    + ", ".join(f"r.cells[list_position(f.header, '{h}')] AS {c}"
                for c, h in zip(STAGING_COLUMNS, HEADER_NAMES))
    + " FROM workbook_rows r JOIN workbook_files f USING (file_name) WHERE f.header IS NOT NULL")

MISSING_TO_NULL_SQL = (
    "SELECT file_name, row_nr, "
    + ", ".join(f"CASE WHEN list_contains({_MISSING_LIST_SQL}, {c}) THEN NULL ELSE {c} END AS {c}"
                for c in STAGING_COLUMNS)
    + f" FROM ({WORKBOOK_SCAN_SQL})")

REQUIRED_COLUMNS_SQL = (
    "SELECT file_name, header IS NOT NULL AS readable, "
    "CASE WHEN header IS NULL THEN NULL ELSE list_filter(['CLIENTCODE', 'GENDER', 'PRICE', "
    "'AMOUNT', 'DATE_'], lambda x: NOT list_contains(header, x)) END AS missing, "
    "header IS NOT NULL AND len(list_filter(['CLIENTCODE', 'GENDER', 'PRICE', 'AMOUNT', "
    "'DATE_'], lambda x: NOT list_contains(header, x))) = 0 AS ok FROM workbook_files")

_NAMES_SQL = "[" + ", ".join(f"'{h}'" for h in HEADER_NAMES) + "]"

WORKBOOK_HEADER_VARIANTS_SQL = (
    "SELECT header, count(*) AS files, min(received_at) AS first_received, "
    f"CASE WHEN header IS NULL THEN NULL ELSE list_filter(header, lambda x: NOT list_contains({_NAMES_SQL}, x)) END AS extra, "
    f"CASE WHEN header IS NULL THEN NULL ELSE list_filter({_NAMES_SQL}, lambda x: NOT list_contains(header, x)) END AS absent "
    "FROM workbook_files GROUP BY header")

_INT_SQL = r"try_cast(regexp_extract({c}, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)"
_DEC_SQL = (r"CASE WHEN regexp_matches({c}, '^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$') "
            r"THEN try_cast(trim({c}) AS DOUBLE) END")
_TS_SQL = (r"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') "
           r"THEN try_cast({c} AS TIMESTAMP) END")


def _typed_sql(c: str) -> str:
    if c == "branchnr":
        return f"CASE WHEN {_INT_SQL.format(c=c)} BETWEEN -2147483648 AND 2147483647 THEN CAST({_INT_SQL.format(c=c)} AS INTEGER) END"
    if c in _INTEGER_COLUMNS:
        return _INT_SQL.format(c=c)
    if c in _DECIMAL_COLUMNS or c in ("price", "amount"):
        return _DEC_SQL.format(c=c)
    if c in _DATE_COLUMNS:
        return _TS_SQL.format(c=c)
    if c == "clientcode":
        return f"CAST({_INT_SQL.format(c=c)} AS VARCHAR)"
    return c


_OTHER_BAD_SQL = " OR ".join(f"({c} IS NOT NULL AND {_typed_sql(c)} IS NULL)"
                             for c in STAGING_COLUMNS
                             if c in _INTEGER_COLUMNS + _DECIMAL_COLUMNS + _DATE_COLUMNS)

CLASSIFIED_ROWS_SQL = f"""
WITH m AS ({MISSING_TO_NULL_SQL}),
req AS ({REQUIRED_COLUMNS_SQL}),
bad_files AS (SELECT DISTINCT m.file_name FROM m JOIN req USING (file_name)
              WHERE req.ok AND ({_OTHER_BAD_SQL}))
SELECT m.file_name, m.row_nr, {", ".join(f"{_typed_sql(c)} AS {c}" for c in STAGING_COLUMNS)},
  CASE WHEN NOT req.ok THEN 'missing_columns'
       WHEN m.file_name IN (SELECT file_name FROM bad_files) THEN 'bad_value'
       WHEN clientcode IS NOT NULL AND {_typed_sql("clientcode")} IS NULL THEN 'clientcode'
       WHEN price IS NOT NULL AND {_typed_sql("price")} IS NULL THEN 'price'
       WHEN amount IS NOT NULL AND {_typed_sql("amount")} IS NULL THEN 'amount'
       ELSE 'staged' END AS outcome
FROM m JOIN req USING (file_name)
"""

COERCE_LENIENT_SQL = (f"SELECT file_name, row_nr, {', '.join(STAGING_COLUMNS)} "
                      f"FROM ({CLASSIFIED_ROWS_SQL}) WHERE outcome = 'staged'")

REQUIRE_ROWS_SQL = f"SELECT count(*) AS valid_rows FROM ({COERCE_LENIENT_SQL})"

WORKBOOK_REJECTS_SQL = f"""
SELECT file_name, CAST(NULL AS INTEGER) AS row_nr, 'unreadable' AS reason
FROM workbook_files WHERE header IS NULL
UNION ALL
SELECT file_name, row_nr, outcome AS reason FROM ({CLASSIFIED_ROWS_SQL}) WHERE outcome <> 'staged'
"""

RESENT_WORKBOOKS_SQL = """
WITH content AS (
  SELECT f.file_name, f.received_at, f.header, list({'n': row_nr, 'c': cells} ORDER BY row_nr) AS rows
  FROM workbook_files f JOIN workbook_rows r USING (file_name)
  WHERE f.header IS NOT NULL GROUP BY f.file_name, f.received_at, f.header
), ranked AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY header, rows ORDER BY received_at, file_name)
         AS original_file FROM content
)
SELECT file_name, received_at, original_file, len(rows) AS data_rows
FROM ranked WHERE file_name <> original_file
"""
