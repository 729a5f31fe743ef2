"""Jobs that publish several tables together, and marts kept up to date batch by batch."""

from __future__ import annotations

import datetime as dt

import pytest

from kasaflow.operators import marts as M
from kasaflow.operators.checks import IntegrityError
from kasaflow.operators.workbook import NoValidRowsError
from kasaflow.plans import daily
from kasaflow.schemas import STAGING_COLUMNS
from kasaflow.session import fresh_dir
from rows import staging_rows

HEADER = [c.upper() for c in STAGING_COLUMNS]
RUN_TS = dt.datetime(2030, 1, 1)


def workbook(spark, lines: list[dict]):
    """One workbook with these staging lines as cells."""
    rows = [("w.xlsx", i, ["" if v is None else str(v) for v in row])
            for i, row in enumerate(staging_rows(spark, lines).collect(), 1)]
    return (spark.createDataFrame([("w.xlsx", dt.datetime(2024, 1, 2), "S", HEADER, 9)],
                                  "file_name string, received_at timestamp_ntz, sheet_name string, header array<string>, n_bytes bigint"),
            spark.createDataFrame(rows, "file_name string, row_nr int, cells array<string>"))


def counts(df) -> dict[str, int]:
    return {r.table_name: r.row_count for r in df.collect()}


def mart(df) -> list[tuple]:
    return sorted((r.day, r.gender, r.date_amount, r.date_price, str(r.average_price)) for r in df.collect())


def test_batches_in_any_order_equal_a_full_refresh(spark):
    day = lambda d: dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=d)
    batches = {"a": [dict(date_=day(d), amount=0.1 * d, gender=g) for d in range(50) for g in ("F", None)],
               "b": [dict(date_=day(d), amount=-0.1 * d, price=3.3) for d in (3, 4, 49)] + [dict(date_=None)],
               "c": [dict(date_=day(3), amount=7), dict(date_=day(99)), dict(clientcode="X", date_=day(5))]}
    everything = staging_rows(spark, [line for lines in batches.values() for line in lines])
    expected = mart(M.date_purchases_by_gender(M.build_purchases(everything, RUN_TS)))
    for order in ("abc", "cba"):
        warehouse = fresh_dir(spark, "daily")
        for name in order:
            before = {(r.day, r.gender): r.id for r in daily.read_daily(spark, warehouse, "date_purchases_by_gender").collect()}
            changed = {r.day for r in daily.add_lines(staging_rows(spark, batches[name]), warehouse, name, RUN_TS).collect()}
            after = {(r.day, r.gender): r.id for r in daily.read_daily(spark, warehouse, "date_purchases_by_gender").collect()}
            assert all((after[k] == i) == (k[0] not in changed) for k, i in before.items())
        daily.add_lines(staging_rows(spark, batches["b"]), warehouse, "b", RUN_TS)  # a run repeated after a stop
        assert mart(daily.read_daily(spark, warehouse, "date_purchases_by_gender")) == expected
        assert daily.read_daily(spark, warehouse, "purchases").count() == everything.count() - 1
