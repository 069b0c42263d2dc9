"""Streaming jobs. Each takes a streaming DataFrame and a folder on shared storage that
holds its checkpoint and its output tables; running it again with the same folder
resumes from the checkpoint without loss or double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.functions import late_flag, utc_day
from pipecheck.operators import triage as TR
from pipecheck.operators.checks import drift_ratio, row_drift
from pipecheck.operators.sales import TOTAL, money
from pipecheck.sources.tables import SALES_COLUMNS
from pipecheck.streaming.updates import latest, read_log, run_to_end, write_updates


def _start(stream: DataFrame, folder: str, name: str, fn, output_mode: str = "update", once: bool = True):
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", f"{folder}/_checkpoints/{name}")
    w = w.foreachBatch(fn)
    w = w.trigger(availableNow=True) if once else w
    return w.start()


def ingest_distinct(stream: DataFrame, folder: str) -> str:
    """Append every distinct landed row exactly once to ``<folder>/staging_sales``.

    Exact copies belong to one load batch, so a micro-batch is compared with the stored rows of
    its own load batches only, however late it comes and in whatever order files arrive. Null
    equals null and NaN equals NaN. A repeated micro-batch overwrites its own folder, which keeps
    the table right across restarts. Returns the table path.
    """
    spark, out = stream.sparkSession, f"{folder}/staging_sales"

    def sink(df: DataFrame, batch_id: int) -> None:
        new, stored = df.select(*SALES_COLUMNS).distinct(), read_log(spark, out, upto=batch_id - 1)
        if stored is not None:
            low, high = new.agg(F.min("batch_id"), F.max("batch_id")).first()
            near = stored.where(F.col("batch_id").between(low, high)).join(new.select("batch_id").distinct(), "batch_id", "left_semi")
            new = new.subtract(near.select(*SALES_COLUMNS))
        write_updates(new, out, batch_id)

    run_to_end(_start(stream, folder, "ingest", sink, output_mode="append"))
    return out


def batch_stats(stream: DataFrame, folder: str) -> DataFrame:
    """Running statistics per load batch; rows of one batch may span micro-batches."""
    agg = stream.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("user_id").isNull()).cast("long").alias("null_user_rows"),
        F.sum(money("amount")).alias("_amount"),
        F.count_if(F.isnan("amount")).cast("long").alias("nan_rows"),
        F.collect_set("source_file").alias("_files"),
    )
    log = f"{folder}/batch_stats_log"

    def sink(df: DataFrame, batch_id: int) -> None:
        write_updates(
            df.select("batch_id", "rows", "null_user_rows",
                      F.coalesce("_amount", F.lit(0)).cast(TOTAL).alias("amount_sum"), "nan_rows",
                      F.size("_files").cast("long").alias("files")),
            log, batch_id,
        )

    run_to_end(_start(agg, folder, "batch_stats", sink))
    return latest(stream.sparkSession, log, ["batch_id"])


def _previous(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The small snapshot a micro-batch left for the next one (empty before the first)."""
    log = read_log(spark, folder, upto=batch_id - 1)
    if log is None:
        return spark.createDataFrame([], schema)
    last = log.agg(F.max("batch")).first()[0]
    return log.filter(F.col("batch") == last).drop("batch")


_DAY_MICROS = 86_400_000_000
_CUT_MICROS = 48 * 3_600_000_000


def daily_totals_late_cut(stream: DataFrame, folder: str) -> DataFrame:
    """Per-day totals of on-time rows, closing each day 48 hours after it starts.

    On time means loaded within 48 hours of the day's start, by the row's own columns.
    The streaming aggregation keeps running totals per day (late rows only add to
    ``late_rows``, a side count that never changes a closed day's totals). Each
    micro-batch also carries forward a small snapshot of the days still open and the
    load-time horizon; a day is appended to the closed-days table, once, in the batch
    whose horizon passes its close time. A micro-batch reads only the previous snapshot,
    never the whole history.
    """
    spark = stream.sparkSession
    rows = stream.select(
        utc_day("sale_ts").alias("day"), late_flag("sale_ts", "loaded_at").alias("late"), "amount", "loaded_at"
    )
    agg = rows.groupBy("day").agg(
        F.count_if(~F.col("late")).cast("long").alias("rows"),
        F.sum(F.when(~F.col("late"), money("amount"))).alias("_amount"),
        F.count_if("late").cast("long").alias("late_rows"),
        F.max("loaded_at").alias("_max_loaded"),
    )
    log, closed, state = f"{folder}/day_totals_log", f"{folder}/closed_days", f"{folder}/open_days"
    close_at = F.unix_date("day").cast("long") * F.lit(_DAY_MICROS) + F.lit(_CUT_MICROS)

    def sink(df: DataFrame, batch_id: int) -> None:
        changed = df.withColumn("amount", F.coalesce("_amount", F.lit(0)).cast(TOTAL)).drop("_amount")
        write_updates(changed.drop("_max_loaded"), log, batch_id)
        prev = _previous(spark, state, batch_id, f"day date, rows bigint, amount {TOTAL}, horizon bigint")
        before = prev.agg(F.max("horizon")).first()[0]
        seen = changed.agg(F.max(F.unix_micros("_max_loaded"))).first()[0]
        horizon = max(h for h in (before, seen, -1) if h is not None)
        was_open = F.lit(True) if before is None else (close_at >= F.lit(before))
        current = prev.select("day", "rows", "amount").join(changed.select("day"), "day", "left_anti").unionByName(
            changed.select("day", "rows", "amount")
        ).filter(was_open)
        write_updates(current.filter(close_at < F.lit(horizon)), closed, batch_id)
        write_updates(current.filter(close_at >= F.lit(horizon)).withColumn("horizon", F.lit(horizon)), state, batch_id)

    run_to_end(_start(agg, folder, "late_cut", sink))
    return latest(spark, log, ["day"]).select("day", "rows", "amount", "late_rows")


STATE_COLUMNS = list(TR.STATE_FIELDS)


def run_state(stream: DataFrame, folder: str) -> DataFrame:
    """Current state per agent run from a stream of partial step updates.

    Each field keeps the value of the highest step that set it, so re-delivered steps
    change nothing and a step arriving after a later one is still taken into account.
    """
    latest_of = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("step_no", F.col(c).alias("v")))).alias(f"_{c}")
        for c in STATE_COLUMNS
    ]
    agg = stream.groupBy("run_id").agg(
        F.max("step_no").alias("last_step"), F.max(F.struct("step_no", "node")).alias("_node"), *latest_of
    )
    log = f"{folder}/run_state_log"

    def sink(df: DataFrame, batch_id: int) -> None:
        write_updates(
            df.select(
                "run_id", "last_step", F.col("_node.node").alias("node"),
                *[F.coalesce(F.col(f"_{c}.v"), TR.initial(c)).alias(c) for c in TR.STATE_FIELDS],
            ),
            log, batch_id,
        )

    run_to_end(_start(agg, folder, "run_state", sink))
    return latest(stream.sparkSession, log, ["run_id"])


def drift_alerts(stream: DataFrame, folder: str, tolerance: float = 0.10, complete: bool = False) -> DataFrame:
    """Alert for every load batch whose count drifts over ``tolerance`` from the previous batch.

    A batch is judged once a later batch has arrived (the stream is in load order, so
    its count is then final), against the previous batch's full count. Each micro-batch
    carries forward only the batches not yet judged plus the last judged one (the next
    baseline). The newest batch may still grow: it is judged only when the caller states that the
    stream is ``complete``.
    """
    spark = stream.sparkSession
    agg = stream.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    alerts, state = f"{folder}/drift_alerts", f"{folder}/open_batches"

    def sink(df: DataFrame, batch_id: int) -> None:
        prev = _previous(spark, state, batch_id, "batch_id bigint, row_count bigint, judged boolean")
        current = prev.join(df.select("batch_id"), "batch_id", "left_anti").unionByName(
            df.select("batch_id", "row_count", F.lit(False).alias("judged"))
        )
        hi = current.agg(F.max("batch_id")).first()[0]
        if hi is None:
            return
        write_updates(_judge(current, hi, tolerance), alerts, batch_id)
        last_judged = current.filter(F.col("batch_id") < hi).agg(F.max("batch_id")).first()[0]
        keep = current.filter((F.col("batch_id") >= hi) | (F.col("batch_id") == F.lit(last_judged)))
        write_updates(keep.withColumn("judged", F.col("batch_id") < hi), state, batch_id)

    run_to_end(_start(agg, folder, "drift", sink))
    if complete:
        flush_drift(spark, folder, tolerance)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{alerts}/batch=*")


ALERT_SCHEMA = "batch_id bigint, row_count bigint, previous_batch bigint, baseline bigint, drift double"


def _judge(counts: DataFrame, hi, tolerance: float, include_hi: bool = False) -> DataFrame:
    """Alerts for the not-yet-judged batches below ``hi`` (or up to it), each against its predecessor."""
    from pyspark.sql import Window

    # Only open batches and one baseline are here: the window's single partition is tiny.
    w = Window.orderBy("batch_id")
    j = counts.select(
        "batch_id", "row_count", "judged", F.lag("batch_id").over(w).alias("previous_batch"),
        F.lag("row_count").over(w).alias("baseline"),
    )
    upper = (F.col("batch_id") <= F.lit(hi)) if include_hi else (F.col("batch_id") < F.lit(hi))
    j = j.filter(upper & ~F.col("judged")).withColumn("drift", drift_ratio(F.col("row_count"), F.col("baseline")))
    return j.filter(~row_drift(F.col("row_count"), F.col("baseline"), tolerance)).select(
        "batch_id", "row_count", "previous_batch", "baseline", "drift"
    )


def flush_drift(spark: SparkSession, folder: str, tolerance: float = 0.10) -> None:
    """Judge the batches still open when the stream ended (the last one)."""
    alerts, state = f"{folder}/drift_alerts", f"{folder}/open_batches"
    log = read_log(spark, state)
    if log is None:
        return
    last = log.agg(F.max("batch")).first()[0]
    current = log.filter(F.col("batch") == last).drop("batch")
    hi = current.agg(F.max("batch_id")).first()[0]
    write_updates(_judge(current, hi, tolerance, include_hi=True), alerts, last + 1)


INCIDENT_COLUMNS = ["issue_id", "run_id", "trace_url", "runbook", "diagnosis", "opened_at", "manifest_id", "file_path"]
ATTEMPT_COLUMNS = ["run_id", "attempt_no", "proposed_fix", "test_result", "semantic_result", "finished_at"]

RUN_STATE = (
    "issue_id string, trace_url string, runbook string, diagnosis string, manifest_id bigint, file_path string, "
    "has_incident boolean, first_pass int, pass_fix string, has_last boolean, max_no int, decided boolean"
)
DECISION = (
    "run_id string, issue_id string, trace_url string, runbook string, diagnosis string, manifest_id bigint, "
    "file_path string, outcome string, attempts int, passing_fix string"
)


def _decide_runs(key, batches, state):
    """Per run: fold newly arrived incident and attempt rows into the run's state and emit
    the decision once the incident is there and an attempt decides the run."""
    import pandas as pd

    (run_id,) = key
    if state.exists:
        (issue_id, trace_url, runbook, diagnosis, manifest_id, file_path,
         has_incident, first_pass, pass_fix, has_last, max_no, decided) = state.get
    else:
        issue_id = trace_url = runbook = diagnosis = file_path = pass_fix = None
        manifest_id = first_pass = max_no = None
        has_incident = has_last = decided = False
    # A run has few rows in a micro-batch: one by one they are folded in far faster than by column operations.
    for r in (row for pdf in batches for row in pdf.to_dict("records")):
        if r["_kind"] == "incident":
            if not has_incident:
                issue_id, trace_url, runbook, diagnosis = r["issue_id"], r["trace_url"], r["runbook"], r["diagnosis"]
                manifest_id = None if pd.isna(r["manifest_id"]) else int(r["manifest_id"])
                file_path, has_incident = r["file_path"], True
            continue
        no = int(r["attempt_no"])
        passed = str(r["test_result"]).startswith("PASS") and str(r["semantic_result"]).startswith("PASS")
        if passed and (first_pass is None or no < first_pass):
            first_pass, pass_fix = no, r["proposed_fix"]
        has_last, max_no = has_last or no == 3, max(no, max_no or 0)
    fixed = first_pass is not None and first_pass <= 3
    if not decided and has_incident and (fixed or has_last):
        decided = True
        yield pd.DataFrame([{
            "run_id": run_id, "issue_id": issue_id, "trace_url": trace_url, "runbook": runbook,
            "diagnosis": diagnosis, "manifest_id": manifest_id, "file_path": file_path,
            "outcome": "fixed" if fixed else "gave_up", "attempts": first_pass if fixed else 3,
            "passing_fix": pass_fix if fixed else None,
        }])
    state.update((issue_id, trace_url, runbook, diagnosis, manifest_id, file_path,
                  has_incident, first_pass, pass_fix, has_last, max_no, decided))


def review_queue(
    incidents: DataFrame, attempts: DataFrame, catalog: DataFrame, radii: DataFrame, folder: str
) -> DataFrame:
    """Decide each run once its incident and a deciding attempt have both arrived.

    ``incidents`` and ``attempts`` are streams; ``catalog`` (runbooks) and ``radii``
    (``manifest_id, file_path, blast_radius`` of every resolvable file) are static. The
    two streams are unioned and grouped by run; ``applyInPandasWithState`` keeps a small
    per-run state (the incident fields and a summary of attempts) and emits a run's
    decision exactly once. Stream-static joins add the runbook and blast radius, the
    tier rules run as columns, and a file sink appends each decision once.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    spark = incidents.sparkSession
    inc = incidents.select(*INCIDENT_COLUMNS).withColumn("_kind", F.lit("incident"))
    att = attempts.select(*ATTEMPT_COLUMNS).withColumn("_kind", F.lit("attempt"))
    both = inc.unionByName(att, allowMissingColumns=True)
    decisions = both.groupBy("run_id").applyInPandasWithState(
        _decide_runs, DECISION, RUN_STATE, "append", GroupStateTimeout.NoTimeout
    )
    books = catalog.select("issue_id", F.col("runbook").alias("_file_runbook"))
    r = radii.select("manifest_id", "file_path", F.col("blast_radius").alias("_known_radius"))
    joined = decisions.join(books, "issue_id", "left").join(r, ["manifest_id", "file_path"], "left")
    joined = joined.withColumn(
        "has_runbook", F.length(F.coalesce("runbook", "_file_runbook", F.lit(""))) > 0
    ).withColumn("_radius", F.coalesce("_known_radius", F.lit(9999)).cast("long"))
    queue = TR.decide(joined).drop("trace_url")
    out = f"{folder}/review_queue"
    q = (
        queue.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", f"{folder}/_checkpoints/review_queue")
        .outputMode("append").trigger(availableNow=True).start()
    )
    run_to_end(q)
    return spark.read.parquet(out)
