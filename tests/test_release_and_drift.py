"""Value drift, learnt error signatures and the release of repaired sales, against plain Python."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from pipecheck.config import Guard
from pipecheck.operators.drift import value_drift
from pipecheck.operators.writers import Target, replace_table
from pipecheck.plans import approx_jobs, release
from pipecheck.sources.tables import read_table


def check_distances(found, values):
    assert len(found) == len(values) == len({r.batch_id for r in found})
    before = np.array([])
    for r in sorted(found, key=lambda r: r.batch_id):
        own = np.sort(values[r.batch_id])
        assert (r.n, r.n_before) == (len(own), len(before))
        if not len(before):
            assert r.distance is None and not r.drifted
        else:
            at = np.concatenate([own, before])
            exact = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(before, at, "right") / len(before)).max()
            limit = 0.10 + 1.95 * math.sqrt(1 / len(own) + 1 / len(before))
            assert abs(r.distance - exact) <= 0.01
            assert r.drifted == (exact > limit) or abs(exact - limit) <= 0.01
        before = np.sort(np.concatenate([before, own]))


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_value_drift_of_landed_batches(spark, request, which):
    data_dir = request.getfixturevalue(which)
    values = {}
    for r in read_table(spark, data_dir, "raw_sales").select("batch_id", "amount").collect():
        if r.amount is not None and r.amount == r.amount:
            values.setdefault(r.batch_id, []).append(r.amount)
    check_distances(approx_jobs.batch_value_drift(spark, data_dir).collect(), values)


def test_large_batches_and_wrong_units_are_measured(spark, scratch_dir):
    # Made-up amounts: the third batch is in cents, the last holds one value only.
    rng = np.random.default_rng(3)
    values = {b: rng.lognormal(3, 1, 60_000).round(2) * (100 if b == 150 else 1) for b in (101, 102, 150, 203, 310)}
    values[311] = np.full(500, 20.0)
    rows = spark.createDataFrame([(b, float(x)) for b, some in values.items() for x in some], "batch_id long, amount double")
    found = value_drift(rows, "batch_id", "amount", scratch_dir).collect()
    check_distances(found, values)
    assert {r.batch_id for r in found if r.drifted} >= {150, 311} and not any(r.drifted for r in found if r.batch_id < 150)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_released_totals(spark, request, which):
    data_dir = request.getfixturevalue(which)
    raw, feed = (read_table(spark, data_dir, t).collect() for t in ("raw_sales", "sale_corrections"))
    latest, named, others = {}, {}, {}
    for c in sorted({c.correction_id: c for c in feed}.values(), key=lambda c: (c.corrected_at, c.correction_id)):
        action = c.action.strip().lower()
        if c.sale_id is not None and action in ("update", "insert", "delete"):
            latest[c.sale_id] = (action, c)
            if action != "delete" and c.user_id is not None:
                named[c.sale_id] = c.user_id
    for r in raw:
        others.setdefault(r.sale_id, set()).add(r.user_id)

    def totals(rows):
        out = {}
        for user, amount in rows:
            if user is not None:
                value = Decimal(0) if amount is None or amount != amount else Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
                out[user] = out.get(user, Decimal(0)) + value
        return out

    repaired = []
    for r in raw:
        user, known = r.user_id, others[r.sale_id] - {None}
        if user is None and r.sale_id is not None:
            user = named.get(r.sale_id, next(iter(known)) if len(known) == 1 else None)
        action, c = latest.get(r.sale_id, (None, None))
        if action != "delete":
            repaired.append((user if c is None or c.user_id is None else c.user_id, r.amount if c is None or c.amount is None else c.amount))
    repaired += [(c.user_id, c.amount) for sale, (action, c) in latest.items() if action != "delete" and sale not in others]
    old, new = totals((r.user_id, r.amount) for r in raw), totals(repaired)
    released = bool(new) and abs(len(new) - len(old)) <= 0.10 * len(old)
    want = {(u, old.get(u), new.get(u), released) for u in old.keys() | new.keys() if old.get(u) != new.get(u)}
    for _ in range(2):  # a rerun publishes the same totals
        rows = release.sales_repair_release(spark, data_dir).collect()
        assert len(rows) == len(want) and {tuple(r) for r in rows} == want
        assert {r.user_id for r in spark.table("staging.daily_sales").collect()} == set(new if released else old)


def test_only_valid_totals_are_published(spark, scratch_dir):
    target = Target(f"{scratch_dir}/t", "staging.release_trial")
    rows = lambda n, first=0: spark.range(first, n).selectExpr("id user_id", "1d amount")
    published = replace_table(rows(100), target)
    keyless = rows(99).unionAll(spark.sql("select cast(null as long), 1d"))
    for bad in (rows(0), rows(80), keyless):
        assert not release.publish_if_valid(bad, published, target, "user_id")
        assert spark.table(target.name).count() == 100
    assert release.publish_if_valid(rows(105), published, target, "user_id") and spark.table(target.name).count() == 105
    with pytest.raises(Guard):
        release.publish_if_valid(rows(100), published, Target(target.path, target.name, "Production "), "user_id")
