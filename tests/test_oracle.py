"""Each query over the sf0.01 tables equals its DuckDB reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from folders import data_dir
from kasaflow.operators import workbook as W
from kasaflow.plans import runs


@pytest.fixture(scope="module")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


WORKBOOK_CASES = {
    "workbook_scan": (runs.workbook_scan, W.WORKBOOK_SCAN_SQL, ()),
    "missing_to_null": (runs.missing_to_null, W.MISSING_TO_NULL_SQL, ()),
    "required_columns": (runs.required_columns, W.REQUIRED_COLUMNS_SQL, ()),
    "workbook_header_variants": (runs.workbook_header_variants, W.WORKBOOK_HEADER_VARIANTS_SQL,
                                 ()),
    "coerce_lenient": (runs.coerce_lenient, W.COERCE_LENIENT_SQL, ()),
    "require_rows": (runs.require_rows, W.REQUIRE_ROWS_SQL, ()),
    "workbook_rejects": (runs.workbook_rejects, W.WORKBOOK_REJECTS_SQL, ()),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(WORKBOOK_CASES))
def test_workbook_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    fn, sql, drop = WORKBOOK_CASES[name]
    assert_same(fn(spark, folder), duck(folder), sql, drop=drop)
