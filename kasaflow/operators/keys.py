"""Key generation and key-based row selection.

* :func:`assign_dense_ids` gives rows ids 1..n (after a stored maximum) in a
  stated order without a single-partition window.
* :func:`first_per_key` keeps one repeatable winner per key with a
  partial-aggregating ``min`` over a struct, so a hot key is reduced
  map-side instead of landing whole in one task.
* :func:`insert_if_absent` keeps only rows whose key is not yet stored.
* :func:`broadcast_if_small` broadcasts a side only after counting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kasaflow.session import keep, materialize

# Largest row count of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Largest input numbered by a single ordered window instead of the
# range-partitioned, stored path.
DEFAULT_SINGLE_TASK_ROWS = 100_000


def known_rows(df: DataFrame) -> int | None:
    """The exact row count recorded when ``df`` was numbered, if any."""
    return getattr(df, "_kf_rows", None)


def is_small(df: DataFrame, max_rows: int | None = None, rows_of: DataFrame | None = None,
             bound: int | None = None) -> bool:
    """True when ``df`` provably has at most ``max_rows`` rows (see broadcast_if_small)."""
    spark = df.sparkSession
    if max_rows is None:
        max_rows = int(spark.conf.get("kasaflow.broadcast.maxRows", str(DEFAULT_BROADCAST_ROWS)))
    n = known_rows(rows_of) if rows_of is not None else known_rows(df)
    if n is None:
        n = bound
    if n is None:
        n = df.limit(max_rows + 1).count()
    return n <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None,
                       rows_of: DataFrame | None = None, bound: int | None = None) -> DataFrame:
    """Marks ``df`` for broadcast only when it has at most ``max_rows`` rows.

    ``rows_of`` may name the table ``df`` was projected or filtered from;
    when that table's exact size is known (see :func:`assign_dense_ids`) it
    bounds ``df`` without running a job, as does ``bound``, a row count
    the caller has proven ``df`` cannot exceed.  Otherwise the rows are counted,
    stopping after ``max_rows + 1``.  A larger side is left to a shuffle
    join (AQE may still re-plan it from runtime sizes).
    """
    return F.broadcast(df) if is_small(df, max_rows, rows_of, bound) else df


def hot_keys(df: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01,
             seed: int = 17) -> list:
    """Keys holding at least ``share`` of the rows, found in a sample.

    Only the key column is sampled; at most ``1 / share`` keys come back.
    The sample only decides how rows are spread, never which rows are kept.
    """
    sample = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).sample(
        fraction=fraction, seed=seed)
    counts = sample.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    total = sample.count()
    if total == 0:
        return []
    floor = max(2, int(share * total))
    return [r["k"] for r in counts.where(F.col("n") >= floor).collect()]


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                how: str = "inner", salt_columns: Sequence[str] = (), rows_of=None,
                salts: int | None = None) -> DataFrame:
    """Joins ``fact`` to ``dim`` (one row per key) on ``fact_key = dim_key``.

    A provably small ``dim`` is broadcast.  Otherwise keys holding a large
    share of ``fact`` (see :func:`hot_keys`) are salted: their fact rows are
    spread over ``salts`` slots by a hash of ``salt_columns`` and only their
    few ``dim`` rows are copied to every slot, so no reducer receives a hot
    key whole; other keys join as usual.  Rows without a key match nothing
    and are spread over the slots too, where the join keeps them.  Every fact row still meets exactly
    the ``dim`` row of its key.
    """
    if is_small(dim, rows_of=rows_of):
        return fact.join(F.broadcast(dim), fact[fact_key] == dim[dim_key], how)
    hot = hot_keys(fact, fact_key)
    if not hot and how == "inner":
        return fact.join(dim, fact[fact_key] == dim[dim_key], how)
    n = salts or fact.sparkSession.sparkContext.defaultParallelism
    is_hot_f = F.col(fact_key).isNull() | (F.col(fact_key).isin(hot) if hot else F.lit(False))
    salt_src = [F.col(c) for c in salt_columns] or [F.monotonically_increasing_id()]
    f = fact.withColumn("_kf_salt", F.when(is_hot_f, F.pmod(F.xxhash64(*salt_src), F.lit(n)))
                        .otherwise(F.lit(0)).cast("int"))
    d = dim.withColumn("_kf_salt", F.explode(
        F.when(F.col(dim_key).isin(hot) if hot else F.lit(False), F.sequence(F.lit(0), F.lit(n - 1)))
        .otherwise(F.array(F.lit(0)))))
    joined = f.join(d, (f[fact_key] == d[dim_key]) & (f["_kf_salt"] == d["_kf_salt"]), how)
    return joined.drop(f["_kf_salt"]).drop(d["_kf_salt"])


def _sort_key(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last()


def assign_dense_ids(df: DataFrame, id_col: str, order: Sequence[str | Column],
                     start: int = 0, small_rows: int | None = None) -> DataFrame:
    """Adds ``id_col`` numbering the rows ``start+1 .. start+n`` by ``order``.

    Order is ascending with NULLs last (strings by UTF-8 bytes).  Rows equal
    in the order take consecutive ids in an unspecified order.

    The input is computed once and kept (memory, spilling to disk) while it
    is counted and numbered, so the range sampler does not recompute it.
    Inputs of at most ``small_rows`` rows are numbered by ``row_number``
    over the order in one task; where the order is total (unique keys) a
    recomputation gives the same ids.  Larger inputs are range-partitioned
    and sorted on the order, tagged with their partition and position, and
    stored once; per-partition counts (one small row per partition) then
    give each partition its offset, so no step runs on a single partition.
    """
    spark = df.sparkSession
    if small_rows is None:
        small_rows = int(spark.conf.get("kasaflow.ids.singleTaskRows",
                                        str(DEFAULT_SINGLE_TASK_ROWS)))
    keys = [_sort_key(c) for c in order]
    kept = keep(df)
    n = kept.count()
    if n <= small_rows:
        out = kept.select((F.row_number().over(Window.orderBy(*keys)) + F.lit(int(start)))
                          .cast("bigint").alias(id_col), *df.columns)
        out._kf_rows = n
        return out
    tagged = (kept.repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_kf_pid", F.spark_partition_id())
              .withColumn("_kf_pos", F.monotonically_increasing_id()))
    stored = materialize(tagged, "ids")
    kept.unpersist()
    counts = {r["_kf_pid"]: r["n"] for r in
              stored.groupBy("_kf_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], int(start)
    for pid in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                          F.col("_kf_pid") + 1)
    local = F.col("_kf_pos") - F.shiftleft(F.col("_kf_pid").cast("bigint"), 33)
    cols = [c for c in stored.columns if c not in ("_kf_pid", "_kf_pos")]
    out = stored.select((offset + local + 1).alias(id_col), *cols)
    out._kf_rows = running - int(start)
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """One row per key: the candidate lowest by ``rank`` then ``values``.

    Every comparison is ascending with NULLs last, so the winner does not
    depend on partitioning or row order.  Implemented as ``min`` over a
    struct, which aggregates partially before the shuffle.  As this sorts its
    input, rows that differ in their rank alone are first reduced to the
    lowest one by hashing.
    """
    if len(rank) == 1:
        columns = list(dict.fromkeys([*keys, *values]))
        df = df.groupBy(*columns).agg(F.min(rank[0]).alias("_kf_rank"))
        rank = ["_kf_rank"]
    fields = []
    for i, c in enumerate(list(rank) + list(values)):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    best = F.min(F.struct(*fields)).alias("_kf_best")
    off = len(rank)
    out = [F.col(k) for k in keys] + [F.col(f"_kf_best.v{off + j}").alias(v)
                                      for j, v in enumerate(values)]
    return df.groupBy(*keys).agg(best).select(*out)


def absent_key_slot(keys: Sequence[str], salt_columns: Sequence[str]) -> Column:
    """0 where all ``keys`` are present, else a slot from 1 by a hash of ``salt_columns``.

    In a shuffle join all rows with NULL keys hash to one reducer.  Joining on
    this column too, against :func:`present_key_slot`, spreads them instead;
    the keys themselves stay as they are.
    """
    absent = F.lit(False)
    for k in keys:
        absent = absent | F.col(k).isNull()
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(1 << 20)) + 1
    return F.when(absent, slot).otherwise(F.lit(0).cast("bigint"))


def present_key_slot(id_col: str) -> Column:
    """The slot 0 of every lookup row, computed from its id (1 or more).

    A plain literal would be folded into the join condition and no longer
    count as a join key.
    """
    return F.least(F.col(id_col).cast("bigint"), F.lit(0).cast("bigint"))


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  null_safe: bool = False) -> Column:
    """Join condition ``left.k = right.k`` for every key, optionally NULL-safe."""
    conds = [left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k] for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def insert_if_absent(new_rows: DataFrame, stored: DataFrame | None, keys: Sequence[str],
                     null_safe: bool = False) -> DataFrame:
    """Rows of ``new_rows`` whose key is not in ``stored``.

    With ``null_safe`` NULL keys match NULL keys (tuple semantics); otherwise
    a NULL key never conflicts and always passes.
    """
    if stored is None:
        return new_rows
    s = stored.select(*keys).distinct()
    return new_rows.join(s, key_condition(new_rows, s, keys, null_safe), "left_anti")


def stored_max(stored: DataFrame | None, id_col: str) -> int:
    """The largest stored id, or 0 for no table or an empty one."""
    if stored is None:
        return 0
    v = stored.agg(F.max(id_col)).first()[0]
    return int(v or 0)
