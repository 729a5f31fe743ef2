"""Builds small staging tables from a few hand-written lines."""

from __future__ import annotations

import datetime as dt

from kasaflow.schemas import STAGING, STAGING_COLUMNS

DEFAULTS = dict(
    itemcode="I1", ficheno="R1", date_=dt.datetime(2024, 1, 1, 9), amount=1.0, price=10.0,
    linenettotal=10.0, linenet=9.0, branchnr=1, branch="North", salesman="Ann", city="Aton",
    region="R1", latitude=10.0, longitude=20.0, clientcode="1", brandcode="B1", brand="Acme",
    category_name1="Food", category_name2="Dairy", category_name3="Milk",
    startdate=dt.datetime(2024, 1, 1, 8), enddate=dt.datetime(2024, 1, 1, 8), gender="F",
)


def staging_rows(spark, lines: list[dict]):
    """A staging DataFrame; unspecified columns take :data:`DEFAULTS`."""
    out = []
    for i, line in enumerate(lines, start=1):
        row = dict(DEFAULTS)
        row["id"] = i
        row.update(line)
        row.setdefault("itemname", f"Item {row['itemcode']}")
        if "clientname" not in line:
            row["clientname"] = f"Client {row['clientcode']}"
        for k in ("amount", "price", "linenettotal", "linenet", "latitude", "longitude"):
            if row[k] is not None:
                row[k] = float(row[k])
        out.append(tuple(row[c] for c in STAGING_COLUMNS))
    return spark.createDataFrame(out, STAGING)
