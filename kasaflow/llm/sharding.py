"""Sharding by vector bin packing.

Documents with equal texts form a group, and every group has a size in bytes,
words and rows.  Groups go, largest first, to the shard where the dot product
of their size with the shard's residual capacity is highest.

Groups that matter one by one (at least one part in ``PIECES`` per shard of
some total) are placed alone; all others are first bundled by a hash of their
text into ``PIECES`` bundles per shard.  So what is placed stays a few
thousand entries for any number of documents.  A group larger than a shard is
split into as many parts as it needs, by a hash of the document ids.

Defined results: a NULL text has 0 bytes and forms a group with other NULL
texts.  Every row gets a shard and a slot; repeated rows count each.  Extra
columns pass through; an added column whose name is taken gets an underscore in
front.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasaflow.llm.columns import free_name, set_aside
from kasaflow.llm.running import add_running_total, block_totals, blocks_for
from kasaflow.session import checkpointed

SHARDS = 16
PIECES = 256
DIMENSIONS = ("bytes", "words", "rows")


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each size vector (rows: entries, columns: dimensions)."""
    capacity = np.maximum(sizes.sum(axis=0), 1) / shards
    sizes = sizes / capacity
    left = np.ones((shards, sizes.shape[1]))
    shard = np.zeros(len(sizes), np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -sizes.max(axis=1))):
        fits = (left >= sizes[i]).all(axis=1)
        if fits.any():
            best = np.argmax(np.where(fits, left @ sizes[i], -np.inf))
        else:  # what no shard can hold goes where the fullest dimension stays lowest
            best = np.argmax((left - sizes[i]).min(axis=1))
        shard[i] = best
        left[best] -= sizes[i]
    return shard


def shard_documents(docs: DataFrame, shards: int = SHARDS, order: str | None = None) -> DataFrame:
    """``docs`` plus ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Slots follow ``order``, a column of numbers evenly spread from 0 to 1, or
    else a hash of the ids.
    """
    spark = docs.sparkSession
    place = F.xxhash64("doc_id") if order is None else ((F.col(order) - 0.5) * 2.0**63 * 1.999).cast("bigint")
    slim, columns = set_aside(docs.withColumn("_place", place), "doc_id", "text", "_place")
    columns = [c for c, name in zip(columns, [*docs.columns, "_place"]) if name != "_place"]
    keyed = (slim.withColumn("_k1", F.xxhash64("text")).withColumn("_k2", F.xxhash64(F.lit(1), "text"))
             .withColumn("_order", F.xxhash64("doc_id")))
    groups = checkpointed(keyed.select("_k1", "_k2", F.coalesce(F.octet_length("text"), F.lit(0)).alias("b"),
                           F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("w"))
              .groupBy("_k1", "_k2").agg(F.sum("b").alias("bytes"), F.sum("w").alias("words"),
                                         F.count(F.lit(1)).alias("rows")))
    total = groups.agg(*[F.sum(d).alias(d) for d in DIMENSIONS]).first()
    n_rows = total["rows"] or 0
    bundles = shards * PIECES

    alone = F.lit(False)
    for d in DIMENSIONS:
        alone = alone | (F.col(d) * bundles >= F.lit(max(total[d] or 0, 1)))
    single = groups.where(alone).orderBy("_k1", "_k2").toPandas()
    rest = (groups.where(~alone).groupBy(F.pmod("_k1", F.lit(bundles)).alias("_bundle"))
            .agg(*[F.sum(d).alias(d) for d in DIMENSIONS]).orderBy("_bundle").toPandas())

    share = single[list(DIMENSIONS)].to_numpy(float) * shards / np.maximum([total[d] or 0 for d in DIMENSIONS], 1)
    parts = np.maximum(np.ceil(share.max(axis=1, initial=0)), 1).astype(int)
    split = np.repeat(single[list(DIMENSIONS)].to_numpy(float) / parts[:, None], parts, axis=0)
    placed = pack(np.concatenate([split, rest[list(DIMENSIONS)].to_numpy(float)]), shards)

    ends = np.cumsum(parts)
    single_shards = [(int(a), int(b), placed[e - p:e].tolist())
                     for a, b, p, e in zip(single["_k1"], single["_k2"], parts, ends)]
    rest_shards = [(int(b), int(s)) for b, s in zip(rest["_bundle"], placed[len(split):])]
    by_group = spark.createDataFrame(single_shards, "_k1 bigint, _k2 bigint, _shards array<int>")
    by_bundle = spark.createDataFrame(rest_shards, "_bundle bigint, _shard int")

    part = F.pmod("_order", F.size("_shards")).cast("int") + 1
    placed_docs = (keyed.join(F.broadcast(by_group), ["_k1", "_k2"], "left")
                   .withColumn("_bundle", F.pmod("_k1", F.lit(bundles)))
                   .join(F.broadcast(by_bundle), "_bundle", "left")
                   .withColumn("shard", F.when(F.col("_shards").isNotNull(), F.get("_shards", part - 1))
                               .otherwise(F.col("_shard")))
                   .withColumn("_one", F.lit(1).cast("bigint"))
                   .drop("_bundle", "_shards", "_shard", "_k2"))
    blocks = blocks_for(n_rows // shards)
    totals = block_totals(placed_docs.select("shard", "_place", "_one"), "shard", "_place", "_one", blocks)
    return (add_running_total(placed_docs, totals, "shard", "_place", ["doc_id", "_k1"], "_one", "slot", blocks)
            .select(*columns, *(F.col(c).alias(free_name(docs, c)) for c in ("shard", "slot"))))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard to its own folder ``shard=N``, with its rows in slot order within files."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
