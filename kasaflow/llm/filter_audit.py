"""What each filter removes, for every order in which filters can be applied.

For every part of a collection and every filter a sorted list is kept of the
documents that fail it, cut into ranges of ids.  Merging the lists of a range
gives the size of the union of any set of filters; sums over the ranges give
that of the part.  All else follows from these sizes: what a filter removes
after others have run is the difference of two unions.

Lists may be marked: for each marked group of documents (good ones, say) the
same sizes are counted within it.

Within a range documents are numbered in the order of their ids, so rows with
equal ids, or without one, count one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def posting_lists(rows: DataFrame, n_filters: int, n_marks: int = 0) -> DataFrame:
    """``part``, ``n_rows`` and ``lists``: the documents of a range that fail each filter, then those marked.

    ``rows`` has ``part``, ``doc_id``, ``failed`` and ``marked`` (bit i stands
    for filter or mark i).  A part of any size is cut into many ranges.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch["part"])
            ends = runs.run_ends.to_numpy()
            bits = batch["failed"].to_numpy() | batch["marked"].to_numpy() << n_filters
            lists = [[np.flatnonzero(some >> i & 1).astype(np.int32) for i in range(n_filters + n_marks)]
                     for some in np.split(bits, ends[:-1])]
            yield pa.RecordBatch.from_arrays(
                [runs.values, pa.array(np.diff(ends, prepend=0).astype(np.int64)),
                 pa.array(lists, pa.list_(pa.list_(pa.int32())))], names=["part", "n_rows", "lists"])

    return (rows.select("part", "doc_id", F.col("failed").cast("int"), F.col("marked").cast("int"))
            .repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
            .mapInArrow(collect, "part string, n_rows bigint, lists array<array<int>>"))


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ``ids`` that ``others`` lacks; the shorter sorted list leaps through the longer one."""
    short, long = (ids, others) if len(ids) < len(others) else (others, ids)
    at = np.searchsorted(long, short)
    found = at < len(long)
    found[found] = long[at[found]] == short[found]
    if short is ids:
        return ids[~found]
    kept = np.ones(len(ids), bool)
    kept[at[found]] = False
    return ids[kept]


def union_sizes(failing: Sequence[np.ndarray], marked: Sequence[np.ndarray]) -> np.ndarray:
    """For every set of filters (bit i: filter i) how many fail any of them: all, then those of each mark."""
    unions = [np.zeros(0, np.int32)]
    for ids in failing:
        # A stable sort of two sorted lists one after the other merges them, leaping over runs.
        unions += [np.sort(np.concatenate((union, without(ids, union))), kind="stable") for union in unions]
    sizes = [[len(union) for union in unions]]
    sizes += [[len(group) - len(without(group, union)) for union in unions] for group in marked]
    return np.array(sizes, np.int64)


def sizes_column(lists: str, n_filters: int) -> Column:
    """:func:`union_sizes` of a column of posting lists, one row of sizes after the other."""

    def merge(column: pa.Array) -> pa.Array:
        sizes = []
        for row in column:
            lists = [ids.values.to_numpy() for ids in row.values]
            sizes.append(union_sizes(lists[:n_filters], lists[n_filters:]).ravel())
        return pa.array(sizes, pa.list_(pa.int64()))

    merge.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(merge, "array<bigint>")(lists)


def part_sizes(postings: DataFrame, n_filters: int) -> DataFrame:
    """``part``, ``n_rows`` and ``sizes``, the union sizes of whole parts."""
    counted = postings.select("part", F.posexplode(F.concat(F.array("n_rows"), sizes_column("lists", n_filters))))
    summed = counted.groupBy("part", "pos").agg(F.sum("col").alias("size"))
    in_order = F.array_sort(F.collect_list(F.struct("pos", "size")))
    return (summed.groupBy("part").agg(in_order.alias("s"))
            .select("part", F.col("s.size")[0].alias("n_rows"), F.slice("s.size", 2, 1 << 20).alias("sizes")))


def audit_filters(rows: DataFrame, filters: str, marks: Sequence[str] = ()) -> DataFrame:
    """What every filter does in every order: one row for each part, ``filter_order`` and ``step``.

    ``rows`` is that of :func:`posting_lists`; ``filters`` has a letter for each
    filter, ``marks`` a name for each mark.  ``kept`` documents are left after
    the step, ``removed`` go in it, ``redundant`` ones fail its filter but went
    before, ``unique_fails`` fail no other filter.  ``<mark>_lost`` counts the
    removed ones of each mark.  ``shapley`` adds up what the filter removes in
    all orders.
    """
    n, every = len(filters), (1 << len(filters)) - 1
    sizes = part_sizes(posting_lists(rows, n, len(marks)), n)

    def size(chosen: Column, mark: int = 0) -> Column:
        return F.get("sizes", chosen + F.lit(mark << n))

    def over_all_orders(bit: int) -> Column:
        """Each set of earlier filters stands for the orders that begin with it."""
        total = F.lit(0).cast("bigint")
        for before in range(every + 1):
            if not before & bit:
                k = before.bit_count()
                total += (size(F.lit(before | bit)) - size(F.lit(before))) * (factorial(k) * factorial(n - 1 - k))
        return total

    orders = ["".join(p) for p in permutations(filters)]
    bits = [1 << i for i in range(n)]
    shares = F.array(*(over_all_orders(bit) for bit in bits))
    steps = (sizes.select("part", "n_rows", "sizes", shares.alias("shares"), F.explode(F.lit(orders)).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")))
    earlier = (F.when(F.instr("filter_order", letter) < F.col("step"), bit).otherwise(0) for letter, bit in zip(filters, bits))
    steps = (steps.withColumn("filter", F.position(F.substring("filter_order", F.col("step"), F.lit(1)), F.lit(filters)) - 1)
             .withColumns({"before": sum(earlier, F.lit(0)), "own": F.get(F.lit(bits), "filter")})
             .withColumn("after", F.col("before") + F.col("own")))
    removed = size(F.col("after")) - size(F.col("before"))
    return steps.select(
        "part", "filter_order", "step", (F.col("n_rows") - size(F.col("after"))).alias("kept"), removed.alias("removed"),
        (size(F.col("own")) - removed).alias("redundant"),
        (size(F.lit(every)) - size(F.lit(every) - F.col("own"))).alias("unique_fails"),
        *((size(F.col("after"), m) - size(F.col("before"), m)).alias(f"{name}_lost") for m, name in enumerate(marks, 1)),
        F.get("shares", "filter").alias("shapley"))
