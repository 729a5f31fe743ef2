"""Mixing sources to target weights along a curriculum.

Every source has a weight that changes over the training time from 0 to 1.
The integral of that schedule is the source's share of the mix.  Shares turn
into targets in words; a target stops at ``MAX_REPEATS`` times its source's
size, and what it can't use goes to the others by weight.

The documents of a source stand in a fixed random order, repeated as often as
the target needs.  The words before a document say how much of the source's
demand is met by then; inverting the integrated schedule gives the training
time at which that happens, which is the document's position.  Sorting all
documents by position mixes the sources at every moment as scheduled.

Defined results: NULL texts and sources of no words are never taken.  NULL is
a source of its own, behind all others.  Repeated rows count each.  Extra
columns pass through; an added column whose name is taken gets an underscore in
front.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kasaflow.llm.columns import free_name, set_aside
from kasaflow.llm.running import add_running_total, block_totals, blocks_for

MAX_REPEATS = 3
MAX_SOURCES = 100_000

#: Weights at rising times from 0 to 1, linear in between.
Schedule = Sequence[tuple[float, float]]


def rising_priority(rank: int) -> Schedule:
    """Weights 1, 2, 3 and again by rank: the first fade out, the last come in."""
    weight = 1 + rank % 3
    tilt = 0.5 * (weight - 2)
    return [(0.0, weight * (1 - tilt)), (1.0, weight * (1 + tilt))]


def area(schedule: Schedule) -> np.ndarray:
    """The integral of a schedule up to each of its times."""
    time, weight = np.array(schedule, float).T
    return np.concatenate(([0.0], np.cumsum(np.diff(time) * (weight[1:] + weight[:-1]) / 2)))


def word_targets(sizes: np.ndarray, weights: np.ndarray, max_repeats: float = MAX_REPEATS) -> np.ndarray:
    """Shares the total of ``sizes`` by weight, none above ``max_repeats`` times its size."""
    total, limit = sizes.sum(), max_repeats * sizes
    target, open_ = np.zeros(len(sizes)), weights > 0
    while open_.any():
        left = total - target[~open_].sum()
        target[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (target > limit)
        if not above.any():
            break
        target[above] = limit[above]
        open_ &= ~above
    return target


def training_time(met: Column, pieces: Column | str) -> Column:
    """The time by which the share ``met`` of a source's demand is reached.

    ``pieces`` is the schedule as an array of linear pieces with ``share``
    (met before the piece), ``time``, ``weight``, ``slope`` and the whole ``area``.
    """
    piece = F.element_at(F.filter(pieces, lambda p: p["share"] <= met), -1)
    need = (met - piece["share"]) * piece["area"]
    start = piece["weight"]
    root = F.sqrt(F.greatest(start * start + 2 * piece["slope"] * need, F.lit(0.0)))
    return piece["time"] + F.when(need > 0, 2 * need / (start + root)).otherwise(0.0)


def mix_sources(docs: DataFrame, schedule: Callable[[int], Schedule] = rising_priority,
                max_repeats: int = MAX_REPEATS, keep_untaken: bool = False) -> DataFrame:
    """One row per use of a document, sorted by ``position`` (training time, 0 to 1).

    Adds ``size`` (words), ``source_size``, ``target`` and ``position``.
    ``schedule`` gives the schedule of a source by its rank in code-point
    order.  With ``keep_untaken`` unused documents get one row without a
    position.
    """
    spark = docs.sparkSession
    slim, columns = set_aside(docs, "doc_id", "source", "text")
    sized = (slim.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                             .cast("bigint"))
             .withColumn("_order", F.xxhash64("doc_id")))
    by_source = (sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
                 .orderBy(F.col("source").asc_nulls_last()).limit(MAX_SOURCES + 1).collect())
    if len(by_source) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    schedules = [schedule(i) for i in range(len(by_source))]
    areas = [area(s) for s in schedules]
    words = np.array([r["words"] for r in by_source], float)
    targets = word_targets(words, np.array([a[-1] for a in areas]), max_repeats)

    def pieces(s: Schedule, a: np.ndarray) -> list[tuple]:
        return [(float(a[i] / a[-1]), float(s[i][0]), float(s[i][1]),
                 float((s[i + 1][1] - s[i][1]) / (s[i + 1][0] - s[i][0])), float(a[-1])) for i in range(len(s) - 1)]

    plan = spark.createDataFrame(
        [(r["source"], i, r["words"], float(t), pieces(s, a))
         for i, (r, t, s, a) in enumerate(zip(by_source, targets, schedules, areas))],
        "_source string, _rank int, source_size bigint, target double, _pieces "
        "array<struct<share:double,time:double,weight:double,slope:double,area:double>>")
    ranked = sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    blocks = blocks_for(max([r["rows"] for r in by_source], default=0))
    totals = block_totals(ranked.select("_rank", "_order", "size"), "_rank", "_order", "size", blocks)
    placed = add_running_total(ranked, totals, "_rank", "_order", ["doc_id", "size"], "size", "_before", blocks)

    middle = F.col("_before") + F.col("size") / 2
    uses = F.when(F.col("size") > 0, F.ceil((F.col("target") - middle) / F.col("source_size"))).otherwise(0)
    positions = F.when(uses > 0, F.transform(
        F.sequence(F.lit(0), uses.cast("int") - 1),
        lambda k: training_time((k * F.col("source_size") + middle) / F.col("target"), "_pieces")))
    explode = F.explode_outer if keep_untaken else F.explode
    return (placed.withColumn("position", explode(positions)).drop("_rank", "_pieces", "_order", "_before")
            .repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
            .select(*columns, *(F.col(c).alias(free_name(docs, c)) for c in ("size", "source_size", "target", "position"))))
