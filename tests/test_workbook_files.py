"""Decoding a folder of real workbook files and validating their rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from kasaflow.operators import workbook as W
from kasaflow.schemas import STAGING_COLUMNS
from kasaflow.session import path_exists
from kasaflow.sources.workbooks import decode_workbook, read_workbook_folder
from xlsx import write_xlsx

HEADER = [c.upper() for c in STAGING_COLUMNS]


def _line(i, **over):
    v = dict(ID=4000 + i, ITEMCODE="2291548758911", ITEMNAME="Elma 1 KG", FICHENO="116-0000000001",
             DATE_=dt.datetime(2024, 5, 14, 14, 38, 25), AMOUNT=1, PRICE=20.82,
             LINENETTOTAL=20.82, LINENET=20.82, BRANCHNR=116, BRANCH="Mağaza 16",
             SALESMAN="Tutuha", CITY="Çanuarka", REGION="Batı", LATITUDE=39.150323,
             LONGITUDE=28.187911, CLIENTCODE="00100", CLIENTNAME="İlbü Şahin", BRANDCODE="B1",
             BRAND="Elsami", CATEGORY_NAME1="Gıda", CATEGORY_NAME2="Meyve", CATEGORY_NAME3=None,
             STARTDATE="2023-01-09", ENDDATE="2023-01-17 00:00:00", GENDER=None)
    v.update(over)
    return [v[h] for h in HEADER]


def test_decode_workbook_cells(tmp_path):
    path = str(tmp_path / "a.xlsx")
    write_xlsx(path, [["A", "B", "C", "D"], [1, None, ("inline", "x"), 2.5],
                      [dt.datetime(2024, 1, 2, 3, 4, 5), "t", None, None]])
    name, rows = decode_workbook(open(path, "rb").read())
    assert name == "Sheet1"
    assert rows == [["A", "B", "C", "D"], ["1", "", "x", "2.5"], ["2024-01-02 03:04:05", "t"]]


def test_dates_follow_the_workbooks_own_system(tmp_path):
    moments = [dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(1970, 1, 1), dt.datetime(2023, 5, 1, 7, 0, 1)]
    for date1904 in (False, True):
        path = str(tmp_path / f"{date1904}.xlsx")
        write_xlsx(path, [["A", "B", "C"], moments], date1904=date1904)
        assert decode_workbook(open(path, "rb").read())[1][1] == [str(m) for m in moments]


def test_numbers_are_written_in_plain_digits(tmp_path):
    path = str(tmp_path / "n.xlsx")
    write_xlsx(path, [["A"] * 7, [12, 12.0, 0.1, 1e-7, 2.5e20, 1234567890123456789, -3.50]])
    assert decode_workbook(open(path, "rb").read())[1][1] == [
        "12", "12", "0.1", "0.0000001", "250000000000000000000", "1234567890123456789", "-3.5"]


def test_raw_workbooks_are_staged_with_their_row_numbers(spark, tmp_path):
    from kasaflow.plans.ingest import xlsx_ingest
    from kasaflow.session import fresh_dir

    contents = [("cut.xlsx", b"PK"), ("empty.xlsx", b"")]  # deliberately corrupt, made up for the test
    for name, rows in {"a.xlsx": [_line(1), _line(2, PRICE="2 adet"), _line(3)], "b.xlsx": [_line(4, LINENET="?")]}.items():
        write_xlsx(str(tmp_path / name), [HEADER, *rows], date1904=name == "a.xlsx")
        contents.append((name, (tmp_path / name).read_bytes()))
    raw = spark.createDataFrame([(n, dt.datetime(2024, 1, 1), bytearray(c)) for n, c in contents],
                                "file_name string, received_at timestamp_ntz, content binary")
    staging, rejects = fresh_dir(spark, "st"), fresh_dir(spark, "rj")
    got = {(r.file_name, r.row_nr): r.date_ for r in xlsx_ingest(raw, staging, rejects).collect()}
    assert got == {("a.xlsx", 1): dt.datetime(2024, 5, 14, 14, 38, 25), ("a.xlsx", 3): dt.datetime(2024, 5, 14, 14, 38, 25)}
    assert spark.read.parquet(staging).count() == 2
    assert sorted((r.file_name, r.row_nr or 0, r.reason) for r in spark.read.parquet(rejects).collect()) == [
        ("a.xlsx", 2, "price"), ("b.xlsx", 1, "bad_value"), ("cut.xlsx", 0, "unreadable"), ("empty.xlsx", 0, "unreadable")]
    unused = fresh_dir(spark, "st")
    with pytest.raises(W.NoValidRowsError):
        xlsx_ingest(raw.where("file_name != 'a.xlsx'"), unused, fresh_dir(spark, "rj"))
    assert not path_exists(spark, unused)


def test_folder_to_validated_rows(spark):
    folder = tempfile.mkdtemp(prefix="kasaflow-xlsx-")
    write_xlsx(os.path.join(folder, "good.xlsx"),
               [HEADER, _line(1), _line(2, PRICE="12,50"), _line(3, CLIENTCODE="abc")])
    # A header without GENDER (made up for the test).
    write_xlsx(os.path.join(folder, "no_gender.xlsx"),
               [[h for h in HEADER if h != "GENDER"], _line(4)[:-1]])
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"this is not a zip archive")  # deliberately corrupt, made up for the test
    files, rows = read_workbook_folder(spark, folder)
    by_name = {os.path.basename(r["file_name"]): r for r in files.collect()}
    assert set(by_name) == {"good.xlsx", "no_gender.xlsx", "broken.xlsx"}
    assert by_name["broken.xlsx"]["header"] is None
    assert by_name["good.xlsx"]["header"] == HEADER
    assert rows.count() == 4
    classified = {(os.path.basename(r["file_name"]), r["row_nr"]): r for r in
                  W.classify_rows(files, rows).collect()}
    assert classified[("good.xlsx", 1)]["outcome"] == "staged"
    assert classified[("good.xlsx", 1)]["clientcode"] == "100"
    assert classified[("good.xlsx", 1)]["date_"] == dt.datetime(2024, 5, 14, 14, 38, 25)
    assert classified[("good.xlsx", 1)]["startdate"] == dt.datetime(2023, 1, 9)
    assert classified[("good.xlsx", 2)]["outcome"] == "price"
    assert classified[("good.xlsx", 3)]["outcome"] == "clientcode"
    assert classified[("no_gender.xlsx", 1)]["outcome"] == "missing_columns"
    rejects = W.workbook_rejects(files, W.classify_rows(files, rows)).collect()
    assert sorted(r["reason"] for r in rejects) == ["clientcode", "missing_columns", "price",
                                                    "unreadable"]


def test_folder_stream_ingests_each_file_once(spark):
    from kasaflow.session import fresh_dir
    from kasaflow.streaming import workbooks as SW

    folder = tempfile.mkdtemp(prefix="kasaflow-xlsx-stream-")
    out, rej, ledger, ckpt = (fresh_dir(spark, n) for n in ("st", "rj", "lg", "ck"))
    write_xlsx(os.path.join(folder, "one.xlsx"), [HEADER, _line(1), _line(2)])
    SW.start_folder_ingest(spark, folder, out, rej, ledger, ckpt).awaitTermination()
    write_xlsx(os.path.join(folder, "two.xlsx"), [HEADER, _line(3, PRICE="₺9.90")])
    # A restart with nothing new, then one with the second file.
    SW.start_folder_ingest(spark, folder, out, rej, ledger, ckpt).awaitTermination()
    summary = {os.path.basename(r["file_name"]): (r["status"], r["rows_staged"], r["rows_rejected"])
               for r in SW.read_batches(spark, ledger).collect()}
    assert summary == {"one.xlsx": ("loaded", 2, 0), "two.xlsx": ("loaded", 0, 1)}
    assert SW.read_batches(spark, out).count() == 2
