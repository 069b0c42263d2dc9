"""Triage jobs: intake, runbook matching, attempt outcomes, the review queue and reports on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.config import run_folder
from pipecheck.functions import utc_day
from pipecheck.operators import triage as TR
from pipecheck.operators.lineage import SMALL_RADIUS
from pipecheck.plans.lineage_jobs import downstream_owners, incident_radius, load_lineage
from pipecheck.sources.runbooks import runbook_catalog as catalog_of
from pipecheck.sources.specs import spec_catalog
from pipecheck.sources.tables import read_table


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_of(read_table(spark, data_dir, "runbook_files"))


def runbook_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runbook files by issue id with presence flag and declared error signature."""
    return _catalog(spark, data_dir)


def incident_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming incidents as initial run states with their runbook attached."""
    return TR.incident_intake(read_table(spark, data_dir, "incidents"), _catalog(spark, data_dir))


def fix_text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idempotent and data-fix flags of every proposed fix."""
    return TR.fix_text_flags(read_table(spark, data_dir, "fix_attempts"))


def attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fix attempt labelled fixed, retry or give_up, with the carried error."""
    return TR.attempt_outcomes(read_table(spark, data_dir, "fix_attempts"))


def run_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The agent state after every logged step, written as a table any later process can read."""
    folder = run_folder(spark, "history")
    hist = TR.run_history(read_table(spark, data_dir, "run_steps"))
    hist.write.mode("overwrite").parquet(f"{folder}/run_state_history")
    return spark.read.parquet(f"{folder}/run_state_history")


def production_target_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose repair would target production."""
    return TR.production_targets(read_table(spark, data_dir, "incidents"))


def error_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident error logs grouped by their normalised final error line."""
    return TR.error_signature_groups(read_table(spark, data_dir, "incidents"))


def time_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: time from opening to the agent's final step, and how it ended."""
    inc = TR.distinct_runs(read_table(spark, data_dir, "incidents")).select("run_id", "opened_at")
    steps = read_table(spark, data_dir, "run_steps").dropDuplicates(["run_id", "step_no"])
    last = steps.groupBy("run_id").agg(
        F.max_by(F.struct("node", "recorded_at"), "step_no").alias("_last"),
        F.count(F.lit(1)).cast("long").alias("n_steps"),
    )
    j = inc.join(last, "run_id")
    from pipecheck.functions import hours_between

    return j.select(
        "run_id", F.col("_last.node").alias("final_node"),
        F.col("_last.node").isin("submit_pr", "escalate").alias("resolved"),
        F.col("_last.recorded_at").alias("final_at"),
        hours_between(F.col("_last.recorded_at"), F.col("opened_at")).alias("hours"),
        "n_steps",
    )


def runbook_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runbooks whose error signature matches each incident's log (advisory)."""
    runs = TR.distinct_runs(read_table(spark, data_dir, "incidents")).select("run_id", "issue_id", "error_log")
    return TR.match_runbooks(runs, _catalog(spark, data_dir))


def runbook_signature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per runbook with a signature: how many of its issue's runs its own signature matches."""
    cat = _catalog(spark, data_dir).filter(F.col("signature").isNotNull()).select("issue_id", "signature")
    cat = cat.withColumn("_valid", F.expr("try_reflect('java.util.regex.Pattern', 'compile', signature)").isNotNull())
    runs = TR.distinct_runs(read_table(spark, data_dir, "incidents")).select("run_id", "issue_id", "error_log")
    hit = F.when(F.col("_valid"), F.regexp_like(F.col("error_log"), F.col("signature"))).otherwise(
        F.col("error_log").contains(F.col("signature"))
    )
    j = cat.join(runs, "issue_id", "left").withColumn("_hit", F.col("run_id").isNotNull() & hit)
    agg = j.groupBy("issue_id", "signature").agg(
        F.count("run_id").cast("long").alias("n_runs"),
        F.count_if("_hit").cast("long").alias("n_matched"),
    )
    return agg.withColumn("match_share", F.try_divide(F.col("n_matched").cast("double"), F.col("n_runs").cast("double")))


def review_queue_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Build and write the review queue and its audit rows; return the queue and the run folder."""
    lin = load_lineage(spark, data_dir, "review-queue")
    radii = incident_radius(spark, data_dir, lin).select("run_id", "blast_radius")
    runs = TR.attach_runbooks(TR.distinct_runs(read_table(spark, data_dir, "incidents")), _catalog(spark, data_dir))
    outcomes = TR.run_outcomes(read_table(spark, data_dir, "fix_attempts"))
    queue = TR.review_queue(runs, outcomes, radii)
    path = f"{lin.folder}/review_queue"
    queue.write.mode("overwrite").parquet(path)
    queue = spark.read.parquet(path)
    queue.select("run_id", "branch", "summary", "trace_url").write.mode("overwrite").parquet(f"{lin.folder}/audit")
    return queue, lin.folder


QUEUE_COLUMNS = [
    "run_id", "issue_id", "has_runbook", "attempts", "is_idempotent", "is_data_fix", "blast_radius",
    "tier", "status", "approver", "draft", "branch", "summary",
]


def triage_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's outcome, risk tier, approver and change record; an audit row per run is written too."""
    return review_queue_table(spark, data_dir)[0].select(*QUEUE_COLUMNS)


def triage_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of runs by tier and final status."""
    queue, _ = review_queue_table(spark, data_dir)
    inc = TR.distinct_runs(read_table(spark, data_dir, "incidents")).select("run_id", "opened_at")
    return queue.join(inc, "run_id").groupBy(utc_day("opened_at").alias("day"), "tier", "status").agg(
        F.count_distinct("run_id").cast("long").alias("n_runs")
    )


def issue_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per issue: how its runs ended and were tiered, and whether it has a spec and a runbook."""
    queue, _ = review_queue_table(spark, data_dir)
    per_issue = queue.groupBy("issue_id").agg(
        F.count_distinct("run_id").cast("long").alias("n_runs"),
        F.count_if(~F.col("status").isin("gave_up", "running")).cast("long").alias("n_fixed"),
        F.count_if(F.col("status") == "gave_up").cast("long").alias("n_gave_up"),
        F.count_if(F.col("status") == "running").cast("long").alias("n_running"),
        F.count_if(F.col("tier") == "T1").cast("long").alias("n_t1"),
        F.count_if(F.col("tier") == "T2").cast("long").alias("n_t2"),
        F.count_if(F.col("tier") == "T3").cast("long").alias("n_t3"),
    )
    specs = spec_catalog(read_table(spark, data_dir, "spec_files")).filter(F.col("status") == "ok").select(
        "issue_id", F.lit(True).alias("_spec"))
    books = _catalog(spark, data_dir).filter("has_runbook").select("issue_id", F.lit(True).alias("_book")).distinct()
    return per_issue.join(specs, "issue_id", "left").join(books, "issue_id", "left").select(
        *per_issue.columns,
        F.coalesce("_spec", F.lit(False)).alias("has_spec"),
        F.coalesce("_book", F.lit(False)).alias("has_runbook_file"),
    )


def owner_review_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner team and day: runs awaiting review that affect the team's assets, by approver.

    Runs that affect no owned asset count under a null owner, so no review is lost.
    """
    waiting = review_queue_table(spark, data_dir)[0].filter("status = 'awaiting_review'").select("run_id", "approver")
    days = TR.distinct_runs(read_table(spark, data_dir, "incidents")).select("run_id", utc_day("opened_at").alias("day"))
    owners = downstream_owners(spark, data_dir).filter(F.col("owner").isNotNull()).select("run_id", "owner")
    return waiting.join(days, "run_id").join(owners, "run_id", "left").groupBy("owner", "day").agg(
        F.count("*").cast("long").alias("n_runs"),
        F.count_if(F.col("approver") == "data_engineer").cast("long").alias("n_data_engineer"),
        F.count_if(F.col("approver") == "on_call").cast("long").alias("n_on_call"),
    )


def merge_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that the log shows as merged without review, with every tier rule each one breaks."""
    history = TR.run_history(read_table(spark, data_dir, "run_steps"))
    last = history.groupBy("run_id").agg(F.max_by(F.struct("status", "tier"), "step_no").alias("_last"))
    merged = last.filter("_last.status = 'auto_merged'").select("run_id", F.col("_last.tier").alias("logged_tier"))
    queue = review_queue_table(spark, data_dir)[0].drop("issue_id")
    production = production_target_guard(spark, data_dir).select("run_id", F.lit(True).alias("_production"))
    j = merged.join(queue, "run_id", "left").join(production, "run_id", "left")
    listed, fixed = F.col("status").isNotNull(), ~F.col("status").isin("gave_up", "running")
    broken = {
        "no_incident": ~listed,
        "production": F.col("_production"),
        "not_fixed": listed & ~fixed,
        "data_fix": fixed & F.col("is_data_fix"),
        "blast_radius": fixed & (F.col("blast_radius") > SMALL_RADIUS),
        "not_idempotent": fixed & ~F.col("is_idempotent"),
        "no_runbook": fixed & ~F.col("has_runbook"),
    }
    violations = F.concat_ws("; ", *[F.when(rule, F.lit(name)) for name, rule in broken.items()])
    return j.select("run_id", "logged_tier", F.col("tier").alias("rule_tier"), violations.alias("violations"), (violations == "").alias("allowed"))
