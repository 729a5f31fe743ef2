"""Core building blocks against brute-force Python versions on random input."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kasaflow.functions import integer_text
from kasaflow.operators.keys import assign_dense_ids, first_per_key

_SETTINGS = settings(max_examples=15, deadline=None,
                     suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]),
              st.one_of(st.none(), st.integers(0, 5)),
              st.one_of(st.none(), st.sampled_from(["x", "y", "", "Y"]))),
    min_size=0, max_size=30)


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


@_SETTINGS
@given(rows_st)
def test_first_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, id long, v string").repartition(3)
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["id"], ["v"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        cands = [r for r in rows if r[0] == k]
        best = min(cands, key=lambda r: (_nulls_last(r[1]), _nulls_last(r[2])))
        want[k] = best[2]
    assert got == want


@_SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["b", "a", "c", "ab", "B"])),
                min_size=0, max_size=40),
       st.integers(0, 5), st.integers(0, 1))
def test_dense_ids_follow_the_order(spark, values, start, small):
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(4)
    out = assign_dense_ids(df, "i", ["v"], start=start, small_rows=100 if small else 0)
    got = sorted((r["i"], r["v"]) for r in out.collect())
    assert [i for i, _ in got] == list(range(start + 1, start + len(values) + 1))
    order = [v for _, v in got]
    assert order == sorted(values, key=lambda v: (v is None, (v or "").encode()))


_INT_RE = re.compile(r"^[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*$")


def _brute_integer(s):
    if s is None:
        return None
    m = _INT_RE.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 63) <= v < 2 ** 63 else None


text_st = st.one_of(st.none(), st.text(alphabet=" 0123456789+-.xXe\t", max_size=22),
                    st.integers(-(2 ** 64), 2 ** 64).map(str))


@_SETTINGS
@given(st.lists(text_st, min_size=1, max_size=25))
def test_integer_text_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(integer_text("t")).collect()]
    assert got == [_brute_integer(t) for t in texts]


def test_first_per_key_on_hot_key(spark):
    # One key holds most rows; the winner is still the lowest id.
    df = spark.range(50000).select(
        F.when(F.col("id") % 50 == 0, F.col("id").cast("string")).otherwise(F.lit("hot"))
        .alias("k"), (F.lit(100000) - F.col("id")).alias("id"),
        F.col("id").cast("string").alias("v"))
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["id"], ["v"]).collect()}
    assert got["hot"] == "49999"


def test_first_per_key_reduces_lines_by_hashing(spark):
    """The lowest rank wins, NULL last, and lines are not sorted before they are reduced."""
    rows = [("a", 3, "x"), ("a", 1, "z"), ("a", 1, "y"), ("a", None, "b"), ("b", None, "q"), ("b", None, "p"), (None, 2, None), (None, 2, "n")]
    df = spark.createDataFrame(rows, "k string, id bigint, v string")
    chosen = first_per_key(df, ["k"], ["id"], ["v"])
    assert {tuple(r) for r in chosen.collect()} == {("a", "y"), ("b", "p"), (None, "n")}
    steps = [line for line in chosen._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate(" in line]
    assert "HashAggregate" in steps[-1]
