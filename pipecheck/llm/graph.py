"""Connected components of a link table, and tasks that read whole groups of sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipecheck.llm.stage import save


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b).

    Alternates two steps until every node points straight at its component: larger neighbours
    move to a node's smallest neighbour, then smaller ones do. Only links and one minimum per
    node are shuffled, so a node with millions of links is joined like any other row set.
    """
    now = save(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        # ``u`` points at several nodes, or at one that points on.
        several = now.groupBy("u").count().where("count > 1").select(F.lit(1).alias("open"))
        chained = now.select(F.col("v").alias("u")).join(now.select("u"), "u", "left_semi").select(F.lit(1).alias("open"))
        if several.unionAll(chained).isEmpty():
            break
        both = now.select(F.col("u").alias("x"), F.col("v").alias("y")).unionAll(now.select("v", "u"))
        least = both.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("m"))
        wide = both.where("y > x").join(least, "x").where("y != m").select(F.col("y").alias("u"), F.col("m").alias("v")).distinct()
        low = wide.groupBy("u").agg(F.min("v").alias("m"))
        near = wide.join(low, "u").where("v != m").select("v", "m").unionAll(low)
        now = save(near.toDF("u", "v").distinct(), "links")
    return now.unionAll(now.select("v", "v").distinct()).toDF("node", "component")


def in_groups(df: DataFrame, keys: list[str], work: Callable[[pa.Table], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each distinct ``keys``; groups must have a bounded size and no null keys.

    Unlike ``applyInPandas`` a task takes its groups from the sorted stream of its rows, so many
    small groups cost no round trip each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            own = [batch.column(i) for i in range(len(keys))]
            changed = np.zeros(batch.num_rows - 1, bool)
            for column in own:
                changed |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False).astype(bool)
            cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
            for start, stop in zip(cuts, cuts[1:]):
                if start or [c[0].as_py() for c in own] != last:
                    if held:
                        yield from work(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(start, stop - start))
            last = [c[-1].as_py() for c in own]
        if held:
            yield from work(pa.Table.from_batches(held))

    return df.select(*keys, *[c for c in df.columns if c not in keys]).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
