"""What came before: counts and the best of earlier events per key, and chains followed to their start.

Keys may be hot (one error signature can cover a third of all runs), so no key is read by a single
task. Events are first summed up per key and hour; a running total over the hours gives all that came
before the hour, and only the events of the same hour are compared one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def earlier_events(asks: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each ask: ``n``, the events of its keys with a smaller ``at``, and ``best``, the least of them.

    ``asks`` has the keys, ``at`` (whole microseconds) and ``ask``, a struct that is handed through;
    ``events`` has the keys, ``at`` and ``best``, a struct whose order says which event is preferred.
    Keys must not be null.
    """
    hour = F.floor(F.col("at") / HOUR).alias("hour")
    asks, events = asks.select(*keys, "at", "ask", hour), events.select(*keys, "at", "best", hour)
    place = [*keys, "hour"]
    hours = events.groupBy(*place).agg(F.count("*").alias("n"), F.min("best").alias("best"))
    ahead = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # a row per hour
    before = hours.join(asks.select(*place).distinct(), place, "full").select(
        *place, F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("n_ahead"), F.min("best").over(ahead).alias("best_ahead"))

    nothing = lambda df, name: F.lit(None).cast(df.schema[name].dataType).alias(name)
    both = asks.select(*place, "at", "ask", nothing(events, "best")).unionAll(events.select(*place, "at", nothing(asks, "ask"), "best"))
    within = Window.partitionBy(*place).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    inside = both.select(*place, "at", "ask", F.count("best").over(within).alias("n"), F.min("best").over(within).alias("best")).filter("ask is not null")
    return inside.join(before, place).select(
        *keys, "at", "ask", (F.col("n") + F.col("n_ahead")).alias("n"), F.least("best", "best_ahead").alias("best"))


def earlier_others(asks: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``earlier_events`` without an ask's own event: the one with its ``run_id``.

    Both ``ask`` and ``best`` have a ``run_id``; a run has one event and one ask. An own event rarely comes
    first, so only asks whose best event is their own look through the other events of their keys.
    """
    own = events.select(F.col("best.run_id").alias("run_id"), F.col("at").alias("own_at"), F.lit(1).alias("own"), *[F.col(k).alias(f"own_{k}") for k in keys])
    found = earlier_events(asks, events, keys)
    same = (F.col("run_id") == F.col("ask.run_id")) & (F.col("own_at") < F.col("at"))
    for k in keys:
        same = same & (F.col(f"own_{k}") == F.col(k))
    found = found.join(own, same, "left").withColumn("n", F.col("n") - F.coalesce("own", F.lit(0)))
    others = events.select(*keys, F.col("at").alias("other_at"), F.col("best").alias("other"))
    again = (
        found.filter("own = 1 and best.run_id = ask.run_id").select(*keys, "at", "ask").join(others, list(keys))
        .filter((F.col("other_at") < F.col("at")) & (F.col("other.run_id") != F.col("ask.run_id")))
        .groupBy(F.col("ask.run_id").alias("again")).agg(F.min("other").alias("other")))
    best = F.when(F.col("best.run_id") == F.col("ask.run_id"), F.col("other")).otherwise(F.col("best"))
    return found.join(again, F.col("ask.run_id") == F.col("again"), "left").select(*keys, "at", "ask", "n", best.alias("best"))


def chain_starts(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``item`` and ``start``: where following ``links`` (item, before) ends. Links must have no cycles.

    Every step doubles the way each item has gone; it is written to ``folder``, so plans stay short.
    """
    now, step = links.select("item", F.col("before").alias("start")), 0
    while True:
        step += 1
        on = now.select(F.col("item").alias("start"), F.col("start").alias("next"))
        path = f"{folder}/chains-{step}"
        now.join(on, "start", "left").select("item", F.coalesce("next", "start").alias("start"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        written = spark.read.parquet(path)
        now = written.select("item", "start")
        if written.filter("moved").isEmpty():
            return now
