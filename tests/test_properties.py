"""Properties that hold for any staging input, and the shape of key plans."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from kasaflow.operators import marts as M
from kasaflow.operators import normalize as N
from kasaflow.operators import quality as Q
from kasaflow.plans import runs
from kasaflow.schemas import NORMALIZED, STAGING
from kasaflow.sources.tables import create_tables, read_table


@pytest.fixture(scope="module")
def staging(spark):
    return runs.staging(spark, data_dir("sf0.001"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_accepted_plus_rejected_is_input(staging):
    assert M.coerce_strict(staging).count() + M.purchase_rejects(staging).count() == staging.count()


def test_gender_mart_adds_up_to_daily_mart(staging):
    p = M.build_purchases(staging)
    by_g = (M.date_purchases_by_gender(p).groupBy("day")
            .agg(F.sum("date_amount").alias("a"), F.sum("date_price").alias("p")))
    daily = M.date_purchases(p).select("day", "date_amount", "date_price")
    joined = daily.join(by_g, "day").collect()
    assert len(joined) == daily.count()
    for r in joined:
        assert r["a"] == pytest.approx(r["date_amount"]) and r["p"] == pytest.approx(r["date_price"])


def test_model_does_not_depend_on_partitioning(staging):
    one = N.build_model(staging.repartition(1))
    many = N.build_model(staging.repartition(7, "itemcode").sortWithinPartitions(F.rand(3)))
    for t in ("clients", "items", "sales", "sale_items"):
        assert _rows(one[t]) == _rows(many[t]), t


def test_revenue_by_gender_adds_up_to_total(staging):
    p = M.build_purchases(staging)
    total = M.revenue_total(p).first()["revenue"]
    parts = sum(r["revenue"] for r in M.revenue_by_gender(p).collect())
    assert parts == pytest.approx(total)


def test_create_tables_is_idempotent(spark):
    wh = tempfile.mkdtemp(prefix="kasaflow-create-")
    schemas = {"temp_data": STAGING, **NORMALIZED}
    assert sorted(create_tables(spark, wh, schemas)) == sorted(schemas)
    assert create_tables(spark, wh, schemas) == []
    assert read_table(spark, wh, "sales").schema == NORMALIZED["sales"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "date_purchases_by_gender", "revenue_by_gender", "line_lookups", "late_lines",
    "data_quality_profile", "client_summary", "daily_branch_sales", "coerce_lenient",
    "approx_distinct_clients_per_day", "client_segments"])
def test_plans_avoid_slow_operators(spark, name):
    plan = _plan(getattr(runs, name)(spark, data_dir("sf0.001")))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_mart_scan_is_pruned_and_filtered(spark):
    plan = _plan(M.date_purchases(runs.purchases(spark, data_dir("sf0.001"))))
    assert "ReadSchema: struct<date_:timestamp_ntz,amount:double,price:double,clientcode:string>" in plan
    assert "PushedFilters: [IsNotNull(price), IsNotNull(amount)]" in plan


def test_late_lines_window_is_per_partition(spark):
    plan = _plan(Q.late_lines(runs.staging(spark, data_dir("sf0.001"))))
    assert "Window" in plan and "_kf_pid" in plan.split("Window", 1)[1].split("\n", 1)[0]
