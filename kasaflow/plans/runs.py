"""Ready-made queries over a folder holding ``temp_data.parquet`` and the
workbook tables ``workbook_files.parquet`` / ``workbook_rows.parquet``.

Each function takes ``(spark, folder)`` and returns a DataFrame; parameters
of the underlying operators keep their documented defaults (a missing
receipt date is filed under :data:`~kasaflow.operators.marts.UNDATED_LINE_TS`,
the gender filter defaults to ``'F'``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasaflow.operators import baskets as B
from kasaflow.operators import duplicates as D
from kasaflow.operators import marts as M
from kasaflow.operators import modeling as ML
from kasaflow.operators import normalize as N
from kasaflow.operators import prices as P
from kasaflow.operators import quality as Q
from kasaflow.operators import reports as R
from kasaflow.operators import sketches as S
from kasaflow.operators import workbook as W
from kasaflow.plans.marts import refresh_marts as refresh_marts_job
from kasaflow.plans.marts import write_purchases
from kasaflow.operators.keys import stored_max
from kasaflow.plans import daily, ingest
from kasaflow.plans.ingest import staged_batch
from kasaflow.plans.normalize import integrity_report
from kasaflow.plans.normalize import normalize as normalize_job
from kasaflow.schemas import PURCHASES
from kasaflow.session import fresh_dir
from kasaflow.sources.tables import (
    append_by_name,
    create_tables,
    read_staging,
    table_path,
    write_sorted,
)

DEFAULT_GENDER = "F"


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table ``temp_data`` of ``folder``."""
    return read_staging(spark, table_path(folder, "temp_data"))


def purchases(spark: SparkSession, folder: str, run_ts=M.UNDATED_LINE_TS) -> DataFrame:
    """Purchases built from the folder's staging table."""
    return M.build_purchases(staging(spark, folder), run_ts)


def model(spark: SparkSession, folder: str) -> N.Model:
    """The eight normalised tables built from the folder's staging table."""
    return N.build_model(staging(spark, folder))


def stored(df: DataFrame, name: str, order: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as table ``name`` of a new warehouse folder and returns it as stored."""
    path = table_path(fresh_dir(df.sparkSession, "warehouse"), name)
    if order:
        write_sorted(df, path, order)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------ staging reads

def staging_extract(spark, folder):
    return M.staging_extract(staging(spark, folder))


def amount_price_gender(spark, folder):
    return M.amount_price_gender(staging(spark, folder))


def coerce_strict(spark, folder):
    return M.coerce_strict(staging(spark, folder))


def purchase_rejects(spark, folder):
    return M.purchase_rejects(staging(spark, folder))


def client_code_merges(spark, folder):
    return M.client_code_merges(staging(spark, folder))


# ------------------------------------------------------------ purchases and marts

def build_purchases(spark, folder, run_ts=M.UNDATED_LINE_TS):
    """Purchases as stored, sorted by timestamp; the skipped lines are stored beside them."""
    warehouse = fresh_dir(spark, "warehouse")
    purchase_rejects(spark, folder).write.parquet(table_path(warehouse, "purchase_rejects"))
    return write_purchases(purchases(spark, folder, run_ts), warehouse)


def purchases_for_gender(spark, folder, gender=DEFAULT_GENDER, run_ts=M.UNDATED_LINE_TS):
    return M.purchases_for_gender(purchases(spark, folder, run_ts), gender)


def date_purchases(spark, folder, run_ts=M.UNDATED_LINE_TS):
    return stored(M.date_purchases(purchases(spark, folder, run_ts)), "date_purchases", ["day"])


def date_purchases_by_gender(spark, folder, run_ts=M.UNDATED_LINE_TS):
    return stored(M.date_purchases_by_gender(purchases(spark, folder, run_ts)),
                  "date_purchases_by_gender", ["day", "gender"])


def revenue_total(spark, folder, run_ts=M.UNDATED_LINE_TS):
    return M.revenue_total(purchases(spark, folder, run_ts))


def revenue_for_gender(spark, folder, gender=DEFAULT_GENDER, run_ts=M.UNDATED_LINE_TS):
    return M.revenue_for_gender(purchases(spark, folder, run_ts), gender)


def revenue_by_gender(spark, folder, run_ts=M.UNDATED_LINE_TS):
    return M.revenue_by_gender(purchases(spark, folder, run_ts))


def monthly_revenue_by_gender(spark, folder, run_ts=M.UNDATED_LINE_TS):
    return M.monthly_revenue_by_gender(purchases(spark, folder, run_ts))


def undefined_average_days(spark, folder, run_ts=M.UNDATED_LINE_TS):
    return M.undefined_average_days(purchases(spark, folder, run_ts))


def approx_distinct_clients_per_day(spark, folder, run_ts=M.UNDATED_LINE_TS):
    return S.approx_distinct_clients_per_day(purchases(spark, folder, run_ts))


def approx_price_quantiles(spark, folder):
    return S.approx_price_quantiles(staging(spark, folder))


# ------------------------------------------------------------ normalised tables

def build_branches(spark, folder):
    return stored(N.build_branches(staging(spark, folder)), "branches")


def build_salesmen(spark, folder):
    t = staging(spark, folder)
    return stored(N.build_salesmen(t, N.build_branches(t)), "salesmen")


def build_clients(spark, folder):
    return stored(N.build_clients(staging(spark, folder)), "clients")


def build_brands(spark, folder):
    return stored(N.build_brands(staging(spark, folder)), "brands")


def build_categories(spark, folder):
    return stored(N.build_categories(staging(spark, folder)), "categories")


def build_items(spark, folder):
    t = staging(spark, folder)
    return stored(N.build_items(t, N.build_brands(t), N.build_categories(t)), "items")


def build_sales(spark, folder):
    t = staging(spark, folder)
    branches = N.build_branches(t)
    return stored(N.build_sales(t, N.build_clients(t), N.build_salesmen(t, branches)), "sales")


def build_sale_items(spark, folder):
    return stored(model(spark, folder)["sale_items"], "sale_items")


def line_lookups(spark, folder):
    t = staging(spark, folder)
    return N.line_lookups(t, N.build_model(t))


def gender_length_violations(spark, folder):
    return N.gender_length_violations(staging(spark, folder))


# ------------------------------------------------------------ audits

def clean_line_values(spark, folder):
    return Q.clean_line_values(staging(spark, folder))


def data_quality_profile(spark, folder):
    return Q.data_quality_profile(staging(spark, folder))


def duplicate_lines(spark, folder):
    return Q.duplicate_lines(staging(spark, folder))


def id_collisions(spark, folder):
    return Q.id_collisions(staging(spark, folder))


def item_price_variants(spark, folder):
    return Q.item_price_variants(staging(spark, folder))


def late_lines(spark, folder):
    return Q.late_lines(staging(spark, folder))


def staging_key_conflicts(spark, folder):
    return Q.staging_key_conflicts(staging(spark, folder))


def unmatched_lines(spark, folder):
    t = staging(spark, folder)
    return R.unmatched_lines(t, N.build_model(t))


# ------------------------------------------------------------ reports

def receipt_totals(spark, folder):
    return R.receipt_totals(model(spark, folder))


def daily_branch_sales(spark, folder):
    return R.daily_branch_sales(model(spark, folder))


def category_sales(spark, folder):
    return R.category_sales(model(spark, folder))


def brand_sales(spark, folder):
    return R.brand_sales(model(spark, folder))


def client_summary(spark, folder):
    return R.client_summary(model(spark, folder))


def top_items_by_quantity(spark, folder):
    return R.top_items_by_quantity(model(spark, folder))


def monthly_category_sales(spark, folder):
    return R.monthly_category_sales(model(spark, folder))


def monthly_store_category_sales(spark, folder):
    return R.monthly_store_category_sales(model(spark, folder))


def basket_pairs(spark, folder):
    return R.basket_pairs(model(spark, folder))


def wide_sales(spark, folder):
    """The wide sales table as stored."""
    return stored(R.wide_sales(model(spark, folder)), "wide_sales")


def client_repeat_rate(spark, folder):
    return R.client_repeat_rate(model(spark, folder))


def shared_salesman_names(spark, folder):
    return R.shared_salesman_names(model(spark, folder))


def purchases_vs_sale_items(spark, folder, run_ts=M.UNDATED_LINE_TS):
    t = staging(spark, folder)
    return R.purchases_vs_sale_items(M.build_purchases(t, run_ts), N.build_model(t))


# ------------------------------------------------------------ prices, customers and baskets

def price_change_history(spark, folder):
    return P.price_change_history(staging(spark, folder))


def batch_price_check(spark, folder):
    lines = W.coerce_lenient(W.classify_rows(workbook_files(spark, folder), workbook_rows(spark, folder)))
    return P.batch_price_check(lines, price_change_history(spark, folder))


def client_duplicates(spark, folder):
    return D.client_duplicates(N.build_clients(staging(spark, folder)))


def item_rules(spark, folder):
    return B.item_rules(B.receipt_items(model(spark, folder)))


def item_recommendations(spark, folder):
    """Five further items for every customer code, with one name each."""
    lines = staging(spark, folder)
    clients, items = B.numbered(lines, "clientcode", "client_id"), B.numbered(lines, "itemcode", "item_id")
    names = lines.groupBy("itemcode").agg(F.max("itemname").alias("itemname"))
    return (B.recommend_items(B.purchase_counts(lines, clients, items), clients).join(clients, "client_id")
            .join(items, "item_id").join(names, "itemcode")
            .select("clientcode", "rank", "itemcode", "itemname", "score"))


# ------------------------------------------------------------ workbook folder

def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's table of incoming workbook files."""
    return spark.read.parquet(table_path(folder, "workbook_files"))


def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's table of decoded workbook rows."""
    return spark.read.parquet(table_path(folder, "workbook_rows"))


def raw_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's table of incoming workbooks as raw files."""
    return spark.read.parquet(table_path(folder, "raw_workbooks"))


def xlsx_ingest(spark, folder):
    """Stages the valid lines of all raw workbooks in a new staging table."""
    warehouse = fresh_dir(spark, "warehouse")
    return ingest.xlsx_ingest(raw_workbooks(spark, folder), table_path(warehouse, "temp_data"),
                              table_path(warehouse, "rejected_rows"))


def initial_load(spark, folder):
    """Loads the workbook folder into a new, empty system."""
    return ingest.initial_load(workbook_files(spark, folder), workbook_rows(spark, folder), fresh_dir(spark, "releases"))


def marts_new_batch(spark, folder, run_ts=M.UNDATED_LINE_TS):
    """Adds the workbook folder to purchases and marts that were stored from staging."""
    warehouse = fresh_dir(spark, "warehouse")
    daily.add_lines(staging(spark, folder), warehouse, "staging", run_ts)
    return daily.add_workbooks(workbook_files(spark, folder), workbook_rows(spark, folder), warehouse, "workbooks", run_ts)


def workbook_scan(spark, folder):
    return W.workbook_scan(workbook_files(spark, folder), workbook_rows(spark, folder))


def missing_to_null(spark, folder):
    return W.workbook_missing_to_null(workbook_scan(spark, folder))


def required_columns(spark, folder):
    return W.required_columns(workbook_files(spark, folder))


def workbook_header_variants(spark, folder):
    return W.workbook_header_variants(workbook_files(spark, folder))


def resent_workbooks(spark, folder):
    return W.resent_workbooks(workbook_files(spark, folder), workbook_rows(spark, folder))


def coerce_lenient(spark, folder):
    files = workbook_files(spark, folder)
    return W.coerce_lenient(W.classify_rows(files, workbook_rows(spark, folder)))


def require_rows(spark, folder):
    n = W.require_rows(coerce_lenient(spark, folder))
    return spark.createDataFrame([(n,)], "valid_rows bigint")


def workbook_rejects(spark, folder):
    files = workbook_files(spark, folder)
    return stored(W.workbook_rejects(files, W.classify_rows(files, workbook_rows(spark, folder))),
                  "rejected_rows")


# ------------------------------------------------------------ jobs into a fresh warehouse

def normalize(spark, folder):
    """Normalises the folder's staging into a new warehouse folder."""
    return normalize_job(staging(spark, folder), fresh_dir(spark, "normalize"))


def refresh_marts(spark, folder, run_ts=M.UNDATED_LINE_TS):
    """Rebuilds purchases and marts of the folder's staging in a new warehouse folder.

    The skipped lines are recorded beside them in ``purchase_rejects``.
    """
    warehouse = fresh_dir(spark, "marts")
    return refresh_marts_job(staging(spark, folder), warehouse, run_ts,
                             table_path(warehouse, "purchase_rejects"))


# ------------------------------------------------------------ models

def client_segments(spark, folder):
    return ML.client_segments(staging(spark, folder))


def store_location_clusters(spark, folder):
    return ML.store_location_clusters(staging(spark, folder))


def gender_inference(spark, folder):
    return ML.gender_inference(staging(spark, folder))


def daily_amount_forecast(spark, folder):
    return ML.daily_amount_forecast(staging(spark, folder))


# ------------------------------------------------------------ single operators

def join_branch(spark, folder):
    t = staging(spark, folder)
    return N.join_branch(t, N.build_branches(t))


def join_brand(spark, folder):
    t = staging(spark, folder)
    return N.join_brand(t, N.build_brands(t))


def join_category_null_safe(spark, folder):
    t = staging(spark, folder)
    return N.join_category(t, N.build_categories(t))


def join_client(spark, folder):
    t = staging(spark, folder)
    return N.join_client(t, N.build_clients(t))


def join_salesman(spark, folder):
    t = staging(spark, folder)
    return N.join_salesman(t, N.build_salesmen(t, N.build_branches(t)))


def join_sale(spark, folder):
    t = staging(spark, folder)
    m = N.build_model(t)
    return N.join_sale(t, m["sales"])


def join_item(spark, folder):
    t = staging(spark, folder)
    return N.join_item(t, N.build_items(t, N.build_brands(t), N.build_categories(t)))


def check_unique(spark, folder):
    """Duplicate unique keys of the normalised model (empty when it may be written)."""
    return integrity_report(model(spark, folder))[0]


def check_foreign_keys(spark, folder):
    """Unresolved references of the normalised model (empty when it may be written)."""
    return integrity_report(model(spark, folder))[1]


def insert_if_absent(spark, folder):
    """Customers of the workbook batch whose code is not yet stored, numbered after the stored ones."""
    t = staging(spark, folder)
    stored = N.build_clients(t)
    batch = staged_batch(workbook_files(spark, folder), workbook_rows(spark, folder))
    top = stored_max(stored, "client_id")
    return N.build_clients(t.unionByName(batch), stored=stored).where(F.col("client_id") > top)


def insert_select(spark, folder, run_ts=M.UNDATED_LINE_TS):
    """Purchases appended by name into a new purchases table whose id defaults to a UUID."""
    path = table_path(fresh_dir(spark, "purchases"), "purchases")
    create_tables(spark, path.rsplit("/", 1)[0], {"purchases": PURCHASES})
    append_by_name(M.purchase_rows(staging(spark, folder), run_ts), path, PURCHASES,
                   {"id": F.uuid()})
    return spark.read.parquet(path)


def full_refresh(spark, folder, run_ts=M.UNDATED_LINE_TS):
    """Refreshes the marts twice into one warehouse; the second run replaces the first."""
    warehouse = fresh_dir(spark, "marts")
    refresh_marts_job(staging(spark, folder), warehouse, run_ts)
    return refresh_marts_job(staging(spark, folder), warehouse, run_ts)
