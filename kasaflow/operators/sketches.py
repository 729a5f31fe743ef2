"""Approximate aggregates with mergeable sketches (partial aggregation)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasaflow.functions import start_of_day

# log2 of the HLL register count: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: error at most n / 10000 positions.
QUANTILE_ACCURACY = 10_000


def approx_distinct_clients_per_day(purchases: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per day: exact purchase count and an HLL estimate of distinct clients.

    The HLL sketch keeps exact coupons while a day has few clients, so small
    counts come out exact; each partition builds its own sketch and the
    shuffle only moves sketches.
    """
    return (purchases.groupBy(start_of_day("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("clientcode", lg_k)).cast("double")
                 .alias("distinct_clients")))


def approx_price_quantiles(staging: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per top-level category: line count, approximate median and 90th percentile price."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (staging.where(F.col("price").isNotNull() & F.col("category_name1").isNotNull())
            .groupBy("category_name1")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category_name1", "lines", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))
