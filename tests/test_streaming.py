"""Streaming jobs give the batch answer however the input is split, across a stop and restart."""

import shutil

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from pipecheck.sources.tables import SCHEMAS
from pipecheck.streaming import jobs as SJ


def landing(data_dir, folder, table, order_by, pieces):
    """Split a table into files in arrival order, as a landing folder would receive them."""
    t = pq.read_table(f"{data_dir}/{table}.parquet").sort_by(order_by)
    step = -(-t.num_rows // pieces)
    for i in range(pieces):
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def stream(spark, folder, table, per_trigger=1):
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def test_ingest_restart_exactly_once(spark, small_dir, scratch_dir):
    src = f"{scratch_dir}/landing"
    import os

    os.makedirs(src)
    landing(small_dir, src, "raw_sales", "loaded_at", 6)
    out = f"{scratch_dir}/out"
    # First run sees half of the files, the second resumes from the checkpoint.
    moved = sorted(os.listdir(src))[3:]
    os.makedirs(f"{scratch_dir}/later")
    for f in moved:
        shutil.move(f"{src}/{f}", f"{scratch_dir}/later/{f}")
    SJ.ingest_distinct(stream(spark, src, "raw_sales"), out)
    for f in moved:
        shutil.move(f"{scratch_dir}/later/{f}", f"{src}/{f}")
    path = SJ.ingest_distinct(stream(spark, src, "raw_sales"), out)
    SJ.ingest_distinct(stream(spark, src, "raw_sales"), out)
    con = oracle.duck(small_dir)
    assert oracle.diff(spark.read.parquet(path).drop("batch"), con, "SELECT DISTINCT * FROM raw_sales") is None


def test_batch_stats_and_run_state_split(spark, small_dir, scratch_dir):
    import os

    src = f"{scratch_dir}/sales"
    os.makedirs(src)
    landing(small_dir, src, "raw_sales", "loaded_at", 5)
    stats = SJ.batch_stats(stream(spark, src, "raw_sales"), f"{scratch_dir}/stats")
    con = oracle.duck(small_dir)
    sql = (
        "SELECT batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_rows, "
        "CAST(coalesce(sum(CASE WHEN NOT isnan(amount) THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS amount_sum, "
        "CAST(count(*) FILTER (WHERE isnan(amount)) AS BIGINT) AS nan_rows, CAST(count(DISTINCT source_file) AS BIGINT) AS files "
        "FROM raw_sales GROUP BY batch_id"
    )
    assert oracle.diff(stats, con, sql) is None
    steps = f"{scratch_dir}/steps"
    os.makedirs(steps)
    # Reversed order: later steps of a run arrive before earlier ones.
    landing(small_dir, steps, "run_steps", [("recorded_at", "descending")], 4)
    state = SJ.run_state(stream(spark, steps, "run_steps"), f"{scratch_dir}/state")
    last = state.filter(F.col("run_id").isNotNull()).select("run_id", "last_step").collect()
    want = dict(con.execute("SELECT run_id, max(step_no) FROM run_steps GROUP BY run_id").fetchall())
    assert {r.run_id: r.last_step for r in last} == want


def test_late_cut_and_drift_alerts_split(spark, small_dir, scratch_dir):
    import os

    src = f"{scratch_dir}/sales"
    os.makedirs(src)
    landing(small_dir, src, "raw_sales", "loaded_at", 7)
    con = oracle.duck(small_dir)
    totals = SJ.daily_totals_late_cut(stream(spark, src, "raw_sales"), f"{scratch_dir}/late")
    sql = (
        "WITH r AS (SELECT CAST(timezone('UTC', sale_ts) AS DATE) AS day, amount, "
        "timezone('UTC', loaded_at) > CAST(CAST(timezone('UTC', sale_ts) AS DATE) AS TIMESTAMP) + INTERVAL 48 HOUR AS late FROM raw_sales) "
        "SELECT day, CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS rows, "
        "CAST(coalesce(sum(CASE WHEN NOT late AND NOT isnan(amount) THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(38,2)) AS amount, "
        "CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows FROM r GROUP BY day"
    )
    assert oracle.diff(totals, con, sql) is None
    # Every day was closed exactly once, with its final on-time totals.
    closed = spark.read.option("basePath", f"{scratch_dir}/late/closed_days").parquet(f"{scratch_dir}/late/closed_days")
    rows = closed.select("day", "rows", "amount").collect()
    assert len(rows) == len({r.day for r in rows})
    final = {r.day: (r.rows, r.amount) for r in totals.collect()}
    assert all(final[r.day] == (r.rows, r.amount) for r in rows)
    alerts = SJ.drift_alerts(stream(spark, src, "raw_sales"), f"{scratch_dir}/drift", complete=True)
    sql = (
        "WITH b AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count FROM raw_sales GROUP BY batch_id), "
        "l AS (SELECT batch_id, row_count, lag(batch_id) OVER (ORDER BY batch_id) AS previous_batch, "
        "lag(row_count) OVER (ORDER BY batch_id) AS baseline FROM b) "
        "SELECT batch_id, row_count, previous_batch, baseline, abs(row_count - baseline) / CAST(baseline AS DOUBLE) AS drift "
        "FROM l WHERE baseline IS NOT NULL AND baseline <> 0 AND abs(row_count - baseline) / CAST(baseline AS DOUBLE) > 0.10"
    )
    assert oracle.diff(alerts, con, sql) is None


def test_ingest_keeps_every_row_of_files_in_any_order(spark, small_dir, scratch_dir):
    sales = spark.read.parquet(f"{small_dir}/raw_sales.parquet")
    src, out = f"{scratch_dir}/sales", f"{scratch_dir}/out"
    for part in reversed(range(3)):  # newest files first, each run picking up the next
        thirds = sales.withColumn("third", F.ntile(3).over(Window.orderBy("loaded_at")))
        thirds.where(F.col("third") == part + 1).drop("third").write.mode("append").parquet(src)
        path = SJ.ingest_distinct(stream(spark, src, "raw_sales"), out)
    assert spark.read.parquet(path).count() == sales.distinct().count()


def test_a_run_gives_no_rows_until_it_is_decided():
    import pandas as pd

    from pipecheck.streaming.jobs import ATTEMPT_COLUMNS, INCIDENT_COLUMNS, _decide_runs

    class State:
        exists, get = False, None

        def update(self, new):
            self.exists, self.get = True, new

    def arrive(state, **row):
        row = dict.fromkeys([*INCIDENT_COLUMNS, *ATTEMPT_COLUMNS]) | row
        return [r for out in _decide_runs(("r",), iter([pd.DataFrame([row])]), state) for r in (out.to_dict("records") or [None])]

    state = State()
    assert arrive(state, _kind="attempt", attempt_no=1, test_result="FAIL", proposed_fix="one") == []
    assert arrive(state, _kind="attempt", attempt_no=2, test_result="PASS", semantic_result="PASS", proposed_fix="two") == []
    (decided,) = arrive(state, _kind="incident", issue_id="i", manifest_id=4, file_path="f")
    assert (decided["outcome"], decided["attempts"], decided["passing_fix"], decided["manifest_id"]) == ("fixed", 2, "two", 4)
    assert arrive(state, _kind="attempt", attempt_no=3, test_result="FAIL") == []
