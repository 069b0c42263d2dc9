"""Jobs over past runs, against plain-Python searches through all runs of the landed tables."""

import datetime as dt
import json
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pipecheck.operators.onset import cut_periods
from pipecheck.operators.timeline import earlier_events, earlier_others
from pipecheck.operators.triage import error_signature
from pipecheck.sources.tables import read_table

DAY = dt.timedelta(days=1)


def runs_of(spark, data_dir):
    rows = read_table(spark, data_dir, "incidents").withColumn("signature", error_signature("error_log")).collect()
    return {r.run_id: r for r in rows}


def rows_by_run(df):
    rows = df.collect()
    assert len({r.run_id for r in rows}) == len(rows)
    return {r.run_id: r for r in rows}


@pytest.mark.parametrize("own_first", [False, True])
def test_earlier_events_equal_a_search_through_all(spark, own_first):
    # Made-up events, one hot key; an own event may come before its ask.
    rng = random.Random(8)
    hour = 3_600_000_000
    events = [(rng.choice("aaab"), rng.randrange(-3 * hour, 3 * hour, hour // 4), f"r{i}") for i in range(200)]
    asks = [(key, at + (1 if own_first and i % 3 == 0 else -1) * rng.randrange(0, hour), run) for i, (key, at, run) in enumerate(events)]
    e = spark.createDataFrame(events, "k string, at long, run string").select("k", "at", F.struct((-F.col("at")).alias("order"), F.col("run").alias("run_id")).alias("best"))
    a = spark.createDataFrame(asks, "k string, at long, run string").select("k", "at", F.struct(F.col("run").alias("run_id")).alias("ask"))
    for search, skip_own in ((earlier_events, False), (earlier_others, True)):
        found = {r.ask.run_id: (r.n, r.best and r.best.run_id) for r in search(a, e, ["k"]).collect()}
        for key, at, run in asks:
            before = [(-t, other) for k, t, other in events if k == key and t < at and not (skip_own and other == run)]
            assert found[run] == (len(before), min(before)[1] if before else None)


def test_periods_have_the_least_cost():
    rng = np.random.default_rng(4)
    for _ in range(10):
        rows, share = rng.integers(1, 400, 9), rng.choice([0.0, 0.02, 0.3], 9)
        hits = rng.binomial(rows, np.sort(share))

        def cost(cuts):
            total = 0
            for a, b in zip([0, *cuts], [*cuts, 9]):
                n, k = rows[a:b].sum(), hits[a:b].sum()
                total += 20 - 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)
            return total

        every = [c for size in range(9) for c in combinations(range(1, 9), size)]
        least = min(map(cost, every))
        assert cut_periods(rows, hits) == [0, *min((c for c in every if cost(c) <= least + 1e-7), key=lambda c: (len(c), c))]
