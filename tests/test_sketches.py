"""Approximate queries against brute-force exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import duck
from folders import data_dir
from kasaflow.operators import marts as M
from kasaflow.operators import sketches as S
from kasaflow.plans import runs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_clients_within_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r["day"]: (r["purchases"], r["distinct_clients"]) for r in
           runs.approx_distinct_clients_per_day(spark, folder).collect()}
    exact = {r["day"]: (r["n"], r["d"]) for r in
             runs.purchases(spark, folder).groupBy(F.to_date("timestamp").cast("timestamp_ntz")
                                                   .alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("clientcode").alias("d")).collect()}
    assert set(got) == set(exact)
    for day, (n, d) in exact.items():
        assert got[day][0] == n
        if d <= 100:
            assert got[day][1] == d, day
        else:
            assert abs(got[day][1] - d) <= 0.05 * d, day


def test_distinct_clients_large_day(spark):
    # One made-up day with 5,000 distinct customers and a heavy repeat customer.
    rows = [(i % 5000, "F", 1.0, 1.0) for i in range(20000)] + [(7, "F", 1.0, 1.0)] * 30000
    p = (spark.createDataFrame(rows, "clientcode long, gender string, price double, amount double")
         .withColumn("timestamp", F.lit("2024-01-01 10:00:00").cast("timestamp_ntz")))
    r = S.approx_distinct_clients_per_day(p).first()
    assert r["purchases"] == 50000
    assert abs(r["distinct_clients"] - 5000) <= 0.05 * 5000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    got = {r["category_name1"]: r for r in runs.approx_price_quantiles(spark, folder).collect()}
    con = duck(folder)
    prices = {}
    for cat, price in con.execute("SELECT category_name1, price FROM temp_data "
                                  "WHERE price IS NOT NULL AND category_name1 IS NOT NULL").fetchall():
        prices.setdefault(cat, []).append(price)
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[cat][col]
            positions = [i for i, x in enumerate(values) if x == v]
            assert positions, (cat, col)
            assert min(abs(i - q * n) for i in positions) <= 0.01 * n + 1, (cat, col)


def test_mart_staging_extract_unchanged(spark):
    t = runs.staging(spark, data_dir("sf0.001"))
    assert M.staging_extract(t).count() == t.count()
