"""Sketch-based estimates that stay cheap on every load.

Distinct users use HyperLogLog sketches (mergeable across loads), quantiles use
Spark's approximate percentile, and heavy users use a frequent-items pass to find a
bounded candidate set that is then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipecheck.functions import utc_day
from pipecheck.operators.sales import channel_norm

HLL_LG_K = 14  # relative standard error about 0.8%
QUANTILES = (0.5, 0.9, 0.99)


def distinct_users_by_day(raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact rows and estimated distinct non-null users per UTC sales day."""
    return raw.groupBy(utc_day("sale_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)), F.lit(0)).cast("double").alias("approx_users"),
    )


def amount_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of non-null, non-NaN amounts per normalised channel.

    The rank error is at most ``1 / accuracy`` of the count; ``n`` is exact.
    """
    vals = raw.filter(F.col("amount").isNotNull() & ~F.isnan("amount")).select(
        channel_norm().alias("channel"), "amount"
    )
    q = vals.groupBy("channel").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("amount", list(QUANTILES), accuracy).alias("_q"),
    )
    return q.select("channel", "n", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)])


def heavy_users(raw: DataFrame, min_share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Users holding at least ``min_share`` of keyed rows, with their share.

    A frequent-items pass (memory bounded by ``1 / floor_share`` per partition) returns
    a superset of users above ``floor_share``; at most ``1 / floor_share`` candidates
    reach the Spark driver. One more pass counts those candidates and all keyed rows
    exactly, so the reported shares are exact and no user below ``min_share`` is kept.
    """
    keyed = raw.filter(F.col("user_id").isNotNull()).select("user_id")
    found = keyed.stat.freqItems(["user_id"], floor_share).first()[0] or []
    candidates = sorted({int(u) for u in found})
    bucket = F.when(F.col("user_id").isin(candidates), F.col("user_id")) if candidates else F.lit(None).cast("long")
    counts = keyed.groupBy(bucket.alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    # At most 1 / floor_share + 1 rows, so one window partition is bounded.
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.select("user_id", (F.col("n") / total).cast("double").alias("est_share"))
    return shares.filter(F.col("user_id").isNotNull() & (F.col("est_share") >= min_share))
