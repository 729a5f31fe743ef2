"""Joins to lookups too large to broadcast stay exact when keys are hot."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from folders import data_dir
from kasaflow.operators import normalize as N
from kasaflow.operators.keys import hot_keys, lookup_join
from kasaflow.plans import runs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("kasaflow.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("kasaflow.broadcast.maxRows")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_key_is_found_and_salted_join_is_exact(spark, no_broadcast):
    # Made-up lines: one code holds a third of them, plus NULL and unknown codes.
    fact = spark.range(30000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 101 == 0, F.lit(None))
        .otherwise((F.col("id") % 997).cast("string")).alias("code"))
    dim = spark.range(0, 990).select(F.col("id").cast("string").alias("k"),
                                     (F.col("id") * 10).alias("v")).unionByName(
        spark.createDataFrame([("HOT", -1)], "k string, v long"))
    assert "HOT" in hot_keys(fact, "code")
    plan = lookup_join(fact, dim, "code", "k", "inner", ["id"])._jdf.queryExecution()
    assert "_kf_salt" in plan.executedPlan().toString()
    for how in ("inner", "left"):
        got = lookup_join(fact, dim, "code", "k", how, ["id"]).select("id", "code", "v")
        want = fact.join(dim, fact["code"] == dim["k"], how).select("id", "code", "v")
        assert _rows(got) == _rows(want), how


def test_model_is_the_same_without_broadcasts(spark):
    folder = data_dir("sf0.01")
    t = runs.staging(spark, folder)
    base = N.build_model(t)
    want = {k: _rows(base[k]) for k in ("sales", "sale_items")}
    want_lookups = _rows(N.line_lookups(t, base))
    spark.conf.set("kasaflow.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = N.build_model(t)
        for k in ("sales", "sale_items"):
            assert _rows(salted[k]) == want[k], k
        assert _rows(N.line_lookups(t, salted)) == want_lookups
    finally:
        spark.conf.unset("kasaflow.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
