"""The filter audit against a plain version that applies every order document by document."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from kasaflow.llm.filter_audit import audit_filters, without
from kasaflow.llm.queries import filter_orders
from kasaflow.llm.text_filters import FILTERS, failed_filters

from made_up import prose


def failures(docs: list[tuple]) -> dict[int, str]:
    """The letters of the filters each document fails."""
    out = {}
    for doc_id, text, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        out[doc_id] = "".join(letter for letter, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 5 * len(text or ""),
            "D": re.search(r"[#$%&*|]", text or "") is not None,
            "E": any(other < doc_id and (t or "") == (text or "") for other, t, _ in docs)}.items() if fails)
    return out


def plain_audit(docs: list[tuple], good: set, toxic: set) -> dict[tuple, tuple]:
    failed, parts = failures(docs), defaultdict(list)
    for doc_id, _, source in docs:
        parts[source or ""].append(doc_id)
    rows, shapley = {}, defaultdict(int)
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                failing = {i for i in ids if letter in failed[i]}
                gone = left & failing
                shapley[part, letter] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left - gone), len(gone), len(failing - left), sum(failed[i] == letter for i in ids),
                    len(gone & good), len(gone & toxic))
                left -= gone
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def made_up_documents() -> list[tuple]:
    docs = []
    for i in range(90):
        text = prose(i % 70, 35 + i)
        if i % 4 == 0:
            text = text.upper()
        if i % 5 == 0:
            text += " 5%"
        if i % 7 == 0:
            text += " again and again" * 40
        docs.append((i, text, ["a", "b", None, ""][i % 4]))
    return docs + [(100, None, "a"), (101, "", "b"), (102, " ", "b"), (103, None, None), (-5, "same", "c"), (104, "same", "a")]


def test_every_order_equals_the_plain_audit(spark, tmp_path):
    docs = made_up_documents()
    labels = [(i, i % 3 and 1, i % 5 == 0 and 1 or 0) for i in range(0, 90, 2)] + [(999, 1, 1)]
    spark.createDataFrame(docs, "doc_id bigint, text string, source string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_orders(spark, str(tmp_path)).collect()
    expected = plain_audit(docs, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})
    assert len(got) == len(expected) == 3 * 600 + 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected


def test_rows_with_equal_or_no_ids_count_one_by_one(spark, documents, no_documents):
    rows = spark.createDataFrame([("a", 1, 1, 0), ("a", 1, 1, 0), ("a", None, 2, 0), ("a", None, 0, 0)],
                                 "part string, doc_id bigint, failed int, marked int")
    got = {(r.filter_order, r.step): (r.kept, r.removed) for r in audit_filters(rows, "XY").collect()}
    assert got == {("XY", 1): (2, 2), ("XY", 2): (1, 1), ("YX", 1): (3, 1), ("YX", 2): (1, 2)}
    assert failed_filters(documents.union(documents)).count() == 2 * documents.count()
    empty = failed_filters(no_documents, "source").select(F.col("source").alias("part"), "doc_id", "failed", F.lit(0).alias("marked"))
    assert audit_filters(empty, FILTERS).count() == 0


def test_lists_leap_both_ways():
    rng = np.random.default_rng(3)
    for sizes in [(5, 500), (500, 5), (0, 9), (9, 0), (200, 200)]:
        ids, others = (np.unique(rng.integers(0, 600, n)) for n in sizes)
        assert without(ids, others).tolist() == sorted(set(ids.tolist()) - set(others.tolist()))
