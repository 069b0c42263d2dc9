"""How far the values of a load batch lie from those of all earlier batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a quantile sketch: shares read from it are off by about 0.0015, by 0.003 at worst.
SKETCH = 2000
#: Quantiles that stand for a distribution; shares read from them are off by less than one part in so many.
POINTS = 400


def greatest_gap(ours: pd.Series, theirs: pd.Series) -> pd.Series:
    """Greatest difference between the shares of two distributions up to any number, from their quantiles."""
    def gap(a: np.ndarray, b: np.ndarray) -> float:
        at = np.concatenate([a, b])
        return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()

    return pd.Series([gap(a, b) for a, b in zip(ours, theirs)], dtype=float)


def value_drift(rows: DataFrame, batch: str, value: str, folder: str, allowed: float = 0.10, chance: float = 1.95) -> DataFrame:
    """``batch, n, n_before, distance, drifted`` of every batch that has a value.

    ``distance`` is the greatest gap between the share of values up to any number in the batch and in all
    batches before it. A batch has drifted when that exceeds ``allowed`` plus what chance explains.

    Each batch becomes one mergeable sketch while its rows are still on the map side; ``folder`` keeps them.
    Batch numbers end in two digits for the hour, so earlier batches are merged by hundreds first: no task
    reads more than one sketch per hundred numbers.
    """
    usable = F.col(value).isNotNull() & ~F.isnan(value)
    rows.filter(usable).groupBy(F.col(batch).alias("batch")).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(value, F.lit(SKETCH)).alias("sketch"),
    ).withColumn("hundred", F.floor(F.col("batch") / 100)).write.parquet(f"{folder}/sketches")
    batches = rows.sparkSession.read.parquet(f"{folder}/sketches")

    def before(order: str, *group: str):
        return Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def merged(window, n: str, sketch: str):
        return F.coalesce(F.sum("n").over(window), F.lit(0)).alias(n), F.kll_merge_agg_double("sketch").over(window).alias(sketch)

    hundreds = batches.groupBy("hundred").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    hundreds = hundreds.select("hundred", *merged(before("hundred"), "n_far", "far"))
    near = batches.select("*", *merged(before("batch", "hundred"), "n_near", "near"))
    past = F.when(F.col("n_far") == 0, F.col("near")).when(F.col("n_near") == 0, F.col("far")).otherwise(F.kll_sketch_merge_double("far", "near"))
    both = near.join(hundreds, "hundred").select("batch", "n", (F.col("n_far") + F.col("n_near")).alias("n_before"), "sketch", past.alias("past"))

    shares = F.array(*[F.lit(i / POINTS) for i in range(1, POINTS + 1)])
    quantiles = [F.kll_sketch_get_quantile_double(c, shares) for c in ("sketch", "past")]
    columns = ["batch", "n", "n_before"]
    out = both.filter("n_before > 0").select(*columns, F.pandas_udf(greatest_gap, "double")(*quantiles).alias("distance")).unionAll(
        both.filter("n_before = 0").select(*columns, F.lit(None).cast("double")))
    limit = allowed + chance * F.sqrt(1 / F.col("n") + 1 / F.col("n_before"))
    drifted = F.when(F.col("distance").isNull(), False).otherwise(F.col("distance") > limit)
    return out.select(F.col("batch").alias(batch), "n", "n_before", "distance", drifted.alias("drifted"))
