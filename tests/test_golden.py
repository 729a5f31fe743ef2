"""A ten-line receipt set whose every result was derived by hand.

Lines exercise the rules' odd cases: a NULL gender filed as the text
'None', a zero quantity giving an infinite average, raw blank or 'N/A'
categories that match no cleaned category, a blank brand code, a
salesperson name stored for two stores, and a NULL date filed under the
run timestamp.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from pyspark.sql import functions as F

from kasaflow.operators import marts as M
from kasaflow.operators import normalize as N
from kasaflow.operators import quality as Q
from kasaflow.operators import workbook as W
from rows import staging_rows

D = dt.datetime
RUN_TS = D(2024, 1, 3, 0, 30)

LINES = [
    dict(id=1, ficheno="R1", date_=D(2024, 1, 1, 9), itemcode="I1", amount=2, price=10, clientcode="1", gender="F"),
    dict(id=2, ficheno="R1", date_=D(2024, 1, 1, 9), itemcode="I2", amount=1, price=4, clientcode="1", gender="F", category_name3=None),
    dict(id=3, ficheno="R2", date_=D(2024, 1, 1, 12), itemcode="I1", amount=3, price=12, clientcode="2", gender="M",
         branchnr=2, branch="South", latitude=0.0, startdate=D(1970, 1, 1)),
    dict(id=4, ficheno="R3", date_=D(2024, 1, 2, 10), itemcode="I3", amount=5, price=2, clientcode="3", gender=None, category_name2="N/A"),
    dict(id=5, ficheno="R4", date_=D(2024, 1, 2, 11), itemcode="I1", amount=0, price=10, clientcode="2", gender="M"),
    dict(id=6, ficheno="R5", date_=D(2024, 1, 2, 12), itemcode="I2", amount=1, price=4, clientcode="X9", gender="", category_name3=None),
    dict(id=7, ficheno="R1", date_=D(2024, 1, 1, 9), itemcode="I1", amount=2, price=10, clientcode=None, gender="F", clientname=None),
    dict(id=8, ficheno="R6", date_=None, itemcode="I1", amount=1, price=10, clientcode="1", gender="F", clientname="Other"),
    dict(id=9, ficheno="R7", date_=D(2024, 1, 2, 13), itemcode="I4", amount=1, price=6, clientcode="1", gender="F", brandcode=""),
    dict(id=10, ficheno="R7", date_=D(2024, 1, 2, 13), itemcode="I1", amount=None, price=10, clientcode="1", gender="F"),
]
# Line 3 is the only line of store 2 and keeps store 1's salesperson name.


@pytest.fixture(scope="module")
def staging(spark):
    return staging_rows(spark, LINES)


@pytest.fixture(scope="module")
def model(staging):
    return N.build_model(staging)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_branches(model):
    assert rows(model["branches"], "branch_id", "branch_nr", "branch_name", "latitude") == [
        (1, 1, "North", 10.0), (2, 2, "South", None)]


def test_salesmen(model):
    assert rows(model["salesmen"], "salesman_id", "salesman_name", "branch_id") == [
        (1, "Ann", 1), (2, "Ann", 2)]


def test_clients(model):
    assert rows(model["clients"], "client_id", "client_code", "client_name", "gender") == [
        (1, "1", "Client 1", "F"), (2, "2", "Client 2", "M"), (3, "3", "Client 3", None),
        (4, "X9", "Client X9", None)]


def test_brands(model):
    got = [tuple(r) for r in model["brands"].orderBy("brand_id").collect()]
    assert got == [(1, "B1", "Acme"), (2, None, "Acme")]


def test_categories(model):
    got = [tuple(r) for r in model["categories"].orderBy("category_id").collect()]
    assert got == [(1, "Food", "Dairy", "Milk"), (2, "Food", "Dairy", None),
                   (3, "Food", None, "Milk")]


def test_items(model):
    assert rows(model["items"], "item_id", "item_code", "brand_id", "category_id", "price") == [
        (1, "I1", 1, 1, 10.0), (2, "I2", 1, 2, 4.0)]


def test_sales(model):
    got = rows(model["sales"], "fisheno", "client_id", "salesman_id", "start_date")
    assert [g[:3] for g in got] == [("R1", 1, 1), ("R2", 2, 1), ("R3", 3, 1), ("R4", 2, 1),
                                    ("R5", 4, 1), ("R7", 1, 1)]
    assert dict((g[0], g[3]) for g in got)["R2"] is None


def test_sale_items(model):
    got = rows(model["sale_items"], "sale_id", "item_id", "amount")
    assert got == sorted([(1, 1, 2.0), (1, 1, 2.0), (1, 2, 1.0), (2, 1, 3.0), (4, 1, None),
                          (5, 2, 1.0)], key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))
    ids = sorted(r[0] for r in model["sale_items"].select("sale_item_id").collect())
    assert ids == [1, 2, 3, 4, 5, 6]


def test_purchases_and_marts(staging):
    p = M.build_purchases(staging, RUN_TS)
    assert p.count() == 7
    rejected = {r["id"]: r["reason"] for r in M.purchase_rejects(staging).collect()}
    assert rejected == {6: "clientcode", 7: "clientcode", 10: "amount"}
    daily = {r["day"]: (r["date_amount"], r["date_price"], r["average_price"])
             for r in M.date_purchases(p).collect()}
    assert daily[D(2024, 1, 1)] == (6.0, 26.0, pytest.approx(26 / 6))
    assert daily[D(2024, 1, 2)] == (6.0, 18.0, 3.0)
    assert daily[D(2024, 1, 3)] == (1.0, 10.0, 10.0)
    by_g = {(r["day"], r["gender"]): (r["date_amount"], r["date_price"], r["average_price"])
            for r in M.date_purchases_by_gender(p).collect()}
    assert len(by_g) == 6
    assert by_g[(D(2024, 1, 2), "M")][:2] == (0.0, 10.0)
    assert math.isinf(by_g[(D(2024, 1, 2), "M")][2])
    assert by_g[(D(2024, 1, 2), "None")] == (5.0, 2.0, 0.4)
    assert by_g[(D(2024, 1, 1), "F")][2] == pytest.approx(14 / 3)


def test_revenue(staging):
    p = M.build_purchases(staging, RUN_TS)
    assert M.revenue_total(p).first()["revenue"] == 86.0
    assert M.revenue_for_gender(p, "F").first()["revenue"] == 40.0
    assert M.revenue_for_gender(p, "M").first()["revenue"] == 36.0
    assert M.revenue_for_gender(p, "None").first()["revenue"] == 10.0
    assert M.revenue_for_gender(p, "x").first()["revenue"] == 0.0
    assert M.revenue_total(p.limit(0)).first()["revenue"] == 0.0


def test_client_code_forms(spark):
    t = staging_rows(spark, [dict(clientcode="007"), dict(clientcode=" 12 "),
                             dict(clientcode="12.0"), dict(clientcode="+5"),
                             dict(clientcode="99999999999999999999")])
    got = sorted(r["clientcode"] for r in M.coerce_strict(t).collect())
    assert got == [5, 7, 12]


def test_zero_over_zero_is_nan(spark):
    t = staging_rows(spark, [dict(amount=0, price=0)])
    r = M.date_purchases(M.build_purchases(t, RUN_TS)).first()
    assert math.isnan(r["average_price"])


def test_store_conflict_fails(spark):
    t = staging_rows(spark, [dict(city="Aton"), dict(id=2, city="Boton")])
    with pytest.raises(N.IntegrityError):
        N.build_branches(t)


def test_long_gender_fails(spark):
    t = staging_rows(spark, [dict(gender="XY")])
    with pytest.raises(N.IntegrityError):
        N.build_clients(t)
    t2 = staging_rows(spark, [dict(gender="F  ")])
    assert N.build_clients(t2).first()["gender"] == "F"


def test_no_valid_workbook_rows_fails(spark):
    with pytest.raises(W.NoValidRowsError):
        W.require_rows(spark.range(0))


def test_decimal_and_date_text_forms(spark):
    from kasaflow.functions import decimal_text, parse_timestamp_text

    df = spark.createDataFrame([(" 12.50 ",), ("-3",), ("1e3",), ("2.5E-1",), ("12,50",), ("5.",),
                                (".5",), ("₺9.90",), ("2 adet",), (None,)], "v string")
    got = [r[0] for r in df.select(decimal_text("v")).collect()]
    assert got == [12.5, -3.0, 1000.0, 0.25, None, None, None, None, None, None]
    ts = spark.createDataFrame([("2024-05-14 14:38:25",), ("2024-05-14",), ("2024-02-30",),
                                ("2024-05-14 14:38:25.5",), ("14.05.2024",)], "v string")
    got = [r[0] for r in ts.select(parse_timestamp_text("v")).collect()]
    import datetime as dt
    assert got == [dt.datetime(2024, 5, 14, 14, 38, 25), dt.datetime(2024, 5, 14), None, None, None]


def test_unknown_coordinates_take_the_known_ones(spark):
    t = staging_rows(spark, [dict(latitude=None, longitude=None), dict(id=2), dict(id=3, latitude=0.0),
                             dict(id=4, branchnr=2, branch="South")])
    with pytest.raises(N.IntegrityError):
        N.build_model(t)
    m = N.build_model(t, fill_coordinates=True)
    got = rows(m["branches"], "branch_id", "branch_nr", "latitude", "longitude")
    assert got == [(1, 1, 10.0, 20.0), (2, 2, 10.0, 20.0)]
    moved = t.unionByName(staging_rows(spark, [dict(id=5, latitude=11.0)]))
    with pytest.raises(N.IntegrityError):
        N.build_model(moved, fill_coordinates=True)


def test_profile_of_an_empty_table_lists_every_column(spark):
    got = Q.data_quality_profile(staging_rows(spark, [dict()]).limit(0)).collect()
    assert len(got) == 26 and all(r["rows"] == r["distinct_count"] == 0 for r in got)
