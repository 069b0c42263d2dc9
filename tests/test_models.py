"""Model quality on held-out runs and sketch error bounds on the landed tables."""

import duckdb
from pyspark.sql import functions as F

from pipecheck.operators import triage as TR
from pipecheck.plans import approx_jobs
from pipecheck.sources.tables import read_table


def test_fix_success_auc(spark, mid_dir):
    scored = approx_jobs.fix_success_model(spark, mid_dir)
    labels = TR.run_outcomes(read_table(spark, mid_dir, "fix_attempts")).filter("outcome != 'running'")
    pdf = scored.join(labels, "run_id").select("p_fixed", (F.col("outcome") == "fixed").cast("int").alias("y")).toPandas()
    pos, neg = (pdf.y == 1).sum(), (pdf.y == 0).sum()
    auc = (pdf.p_fixed.rank()[pdf.y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.65


def test_error_class_accuracy(spark, mid_dir):
    pred = {r.run_id: r.predicted_class for r in approx_jobs.error_class_model(spark, mid_dir).collect()}
    truth = dict(duckdb.connect().execute(
        f"SELECT DISTINCT run_id, regexp_replace(issue_id, '-[0-9]+$', '') FROM '{mid_dir}/incidents.parquet' "
        "WHERE NOT starts_with(issue_id, 'adhoc-')").fetchall())
    hits = [pred[r] == c for r, c in truth.items() if r in pred]
    assert hits and sum(hits) / len(hits) >= 0.70


def test_sketch_bounds(spark, mid_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = dict(con.execute(
        f"SELECT CAST(timezone('UTC', sale_ts) AS DATE), count(DISTINCT user_id) FROM '{mid_dir}/raw_sales.parquet' GROUP BY 1").fetchall())
    for r in approx_jobs.approx_distinct_users_by_day(spark, mid_dir).collect():
        assert abs(r.approx_users - exact[r.day]) <= 0.05 * exact[r.day]
    shares = dict(con.execute(
        f"SELECT user_id, count(*) / sum(count(*)) OVER () FROM '{mid_dir}/raw_sales.parquet' WHERE user_id IS NOT NULL GROUP BY 1").fetchall())
    heavy = {r.user_id: r.est_share for r in approx_jobs.approx_heavy_users(spark, mid_dir).collect()}
    assert {u for u, s in shares.items() if s >= 0.01} <= set(heavy)
    assert all(shares[u] >= 0.005 and abs(s - shares[u]) <= 0.001 for u, s in heavy.items())


def test_quantile_ranks(spark, mid_dir):
    import bisect
    import math

    con = duckdb.connect()
    vals = {}
    for ch, v in con.execute(
        f"SELECT coalesce(lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')), 'unknown'), amount "
        f"FROM '{mid_dir}/raw_sales.parquet' WHERE amount IS NOT NULL AND NOT isnan(amount)"
    ).fetchall():
        vals.setdefault(ch, []).append(v)
    for r in approx_jobs.approx_amount_quantiles(spark, mid_dir).collect():
        xs = sorted(vals[r.channel])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(xs, got) + 1, bisect.bisect_right(xs, got)
            target = math.ceil(q * n)
            assert got in xs and min(abs(target - lo), abs(target - hi), 0 if lo <= target <= hi else n) <= 0.01 * n
