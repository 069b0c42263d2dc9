"""Triage rules over incident, attempt and step tables.

The per-incident decisions of the repair agent (fix-text flags, attempt outcome, risk
tier, route and change record) are column rules over whole tables, joined on
``run_id``. Re-delivered rows are exact copies and collapse first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecheck.functions import is_data_fix, is_idempotent, starts_pass, strip_ws

MAX_ATTEMPTS = 3
DEFAULT_SUMMARY = "fix pipeline"
SUMMARY_CHARS = 50
BRANCH_PREFIX = "ai-fix/"
# Line ends as Python's str.splitlines() knows them.
_LINE_END = r"\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"
_WS = r"[\s\u001c-\u001f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def py_strip(c: Column | str) -> Column:
    """Remove white space at both ends the way Python's ``str.strip()`` does."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def distinct_runs(incidents: DataFrame) -> DataFrame:
    return incidents.dropDuplicates(["run_id"])


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.dropDuplicates(["run_id", "attempt_no"])


def fix_text_flags(attempts: DataFrame) -> DataFrame:
    """Idempotent and data-fix flags of every proposed fix text (substring rules)."""
    return distinct_attempts(attempts).select(
        "run_id", "attempt_no", is_idempotent("proposed_fix").alias("is_idempotent"),
        is_data_fix("proposed_fix").alias("is_data_fix"),
    )


def attempt_outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Label each attempt fixed, give_up or retry, with the error carried into the next attempt."""
    a = distinct_attempts(attempts)
    ran, validated = starts_pass("test_result"), starts_pass("semantic_result")
    outcome = (
        F.when(ran & validated, F.lit("fixed"))
        .when(F.col("attempt_no") >= max_attempts, F.lit("give_up"))
        .otherwise(F.lit("retry"))
    )
    carried = (
        F.when(~ran, F.coalesce("test_result", F.lit("")))
        .when(~validated, F.coalesce("semantic_result", F.lit("")))
    )
    return a.select("run_id", "attempt_no", ran.alias("ran"), validated.alias("validated"),
                    outcome.alias("outcome"), carried.alias("carried_error"))


def attach_runbooks(incidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve each run's runbook: its own when not null (even empty), else the file's, else ''."""
    files = catalog.select("issue_id", F.col("runbook").alias("_file_runbook"))
    j = incidents.join(files, "issue_id", "left")
    runbook = F.coalesce(F.col("runbook"), F.col("_file_runbook"), F.lit(""))
    return j.withColumn("runbook", runbook).withColumn("has_runbook", F.length("runbook") > 0).drop("_file_runbook")


def incident_intake(incidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Initial run state of every incident: defaults plus its runbook."""
    runs = attach_runbooks(distinct_runs(incidents), catalog)
    return runs.select(
        "run_id", "issue_id", "runbook", "has_runbook",
        F.lit(0).cast("int").alias("attempts"), F.lit("T3").alias("tier"), F.lit("running").alias("status"),
        F.lit(False).alias("is_idempotent"), F.lit(False).alias("is_data_fix"),
        F.lit(0).cast("long").alias("blast_radius"),
        F.coalesce("trace_url", F.lit("")).alias("trace_url"),
        F.coalesce("diagnosis", F.lit("")).alias("diagnosis"),
    )


def run_outcomes(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per run: outcome (fixed, gave_up, running), attempts used and the passing fix text."""
    a = distinct_attempts(attempts)
    passes = starts_pass("test_result") & starts_pass("semantic_result")
    per_run = a.groupBy("run_id").agg(
        F.min(F.when(passes, F.col("attempt_no"))).alias("_first_pass"),
        F.min_by(F.when(passes, F.col("proposed_fix")), F.when(passes, F.col("attempt_no"))).alias("_fix"),
        F.max((F.col("attempt_no") == max_attempts).cast("int")).alias("_has_last"),
        F.max("attempt_no").alias("_max"),
    )
    fixed = F.col("_first_pass").isNotNull() & (F.col("_first_pass") <= max_attempts)
    gave_up = ~fixed & (F.col("_has_last") == 1)
    return per_run.select(
        "run_id",
        F.when(fixed, "fixed").when(gave_up, "gave_up").otherwise("running").alias("outcome"),
        F.when(fixed, F.col("_first_pass")).when(gave_up, F.lit(max_attempts))
        .otherwise(F.coalesce("_max", F.lit(0))).cast("int").alias("attempts"),
        F.when(fixed, F.col("_fix")).alias("passing_fix"),
    )


def summary_line(diagnosis: Column | str) -> Column:
    """First line of the stripped diagnosis, cut to 50 characters; ``fix pipeline`` when empty."""
    stripped = py_strip(diagnosis)
    first = F.element_at(F.split(stripped, _LINE_END), 1)
    return F.when(F.coalesce(F.length(stripped), F.lit(0)) == 0, F.lit(DEFAULT_SUMMARY)).otherwise(
        F.substring(first, 1, SUMMARY_CHARS)
    )


def review_queue(runs: DataFrame, outcomes: DataFrame, radii: DataFrame, small_radius: int = 3) -> DataFrame:
    """Tier, status, approver, draft flag and change record of every run.

    ``runs`` has run_id, issue_id, has_runbook, diagnosis, trace_url (one row per
    run); ``outcomes`` from :func:`run_outcomes`; ``radii`` has run_id, blast_radius.
    The first matching rule wins: gave up; running; data fix or large radius;
    idempotent with runbook; idempotent; anything else.
    """
    j = runs.join(outcomes, "run_id", "left").join(radii.select("run_id", F.col("blast_radius").alias("_radius")), "run_id", "left")
    return decide(j, small_radius)


def decide(j: DataFrame, small_radius: int = 3) -> DataFrame:
    """The tier rules on one row per run.

    ``j`` has run_id, issue_id, has_runbook, diagnosis, trace_url, outcome (null means
    running), attempts, passing_fix and ``_radius`` (the run's blast radius). Works on
    batch and streaming DataFrames alike.
    """
    outcome = F.coalesce(F.col("outcome"), F.lit("running"))
    fixed = outcome == "fixed"
    idem = F.when(fixed, is_idempotent("passing_fix")).otherwise(F.lit(False))
    data_fix = F.when(fixed, is_data_fix("passing_fix")).otherwise(F.lit(False))
    radius = F.when(fixed, F.col("_radius")).otherwise(F.lit(0)).cast("long")
    j = j.select(
        "run_id", "issue_id", "has_runbook", F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
        idem.alias("is_idempotent"), data_fix.alias("is_data_fix"), radius.alias("blast_radius"),
        outcome.alias("_outcome"), "diagnosis", "trace_url",
    )
    big = F.coalesce(F.col("blast_radius") > small_radius, F.lit(True))
    rule = (
        F.when(F.col("_outcome") == "gave_up", F.array(F.lit("T3"), F.lit("gave_up"), F.lit("data_engineer")))
        .when(F.col("_outcome") == "running", F.array(F.lit("T3"), F.lit("running"), F.lit(None)))
        .when(F.col("is_data_fix") | big, F.array(F.lit("T3"), F.lit("awaiting_review"), F.lit("data_engineer")))
        .when(F.col("is_idempotent") & F.col("has_runbook"), F.array(F.lit("T1"), F.lit("auto_merged"), F.lit(None)))
        .when(F.col("is_idempotent"), F.array(F.lit("T2"), F.lit("awaiting_review"), F.lit("on_call")))
        .otherwise(F.array(F.lit("T3"), F.lit("awaiting_review"), F.lit("data_engineer")))
    )
    return j.withColumn("_rule", rule).select(
        "run_id", "issue_id", "has_runbook", "attempts", "is_idempotent", "is_data_fix", "blast_radius",
        F.col("_rule")[0].alias("tier"), F.col("_rule")[1].alias("status"), F.col("_rule")[2].alias("approver"),
        (F.col("_outcome") == "gave_up").alias("draft"),
        F.concat(F.lit(BRANCH_PREFIX), F.col("issue_id")).alias("branch"),
        summary_line("diagnosis").alias("summary"),
        "trace_url",
    )


# Initial agent state: each field's value before any step sets it, and its type.
STATE_FIELDS = {
    "attempts": (0, "int"),
    "status": ("running", "string"),
    "tier": ("T3", "string"),
    "test_result": ("", "string"),
    "semantic_result": ("", "string"),
    "blast_radius": (0, "bigint"),
    "pr_url": ("", "string"),
}


def initial(field: str) -> Column:
    value, dtype = STATE_FIELDS[field]
    return F.lit(value).cast(dtype)


def run_history(steps: DataFrame) -> DataFrame:
    """The full agent state after every step, rebuilt from partial step updates.

    Each field takes the latest non-null value at or before the step (by step_no),
    else its initial value; ``next_node`` is the next step's node or ``END``.
    """
    s = steps.dropDuplicates(["run_id", "step_no"])
    upto = Window.partitionBy("run_id").orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    order = Window.partitionBy("run_id").orderBy("step_no")
    return s.select(
        "run_id", "step_no", "node", "recorded_at",
        F.coalesce(F.lead("node").over(order), F.lit("END")).alias("next_node"),
        *[F.coalesce(F.last(c, ignorenulls=True).over(upto), initial(c)).alias(c) for c in STATE_FIELDS],
    )


def last_line(log: Column | str) -> Column:
    """Last non-blank line of a log, trimmed; empty if there is none."""
    lines = F.filter(F.split(F.col(log) if isinstance(log, str) else log, _LINE_END),
                     lambda l: F.length(py_strip(l)) > 0)
    return py_strip(F.when(F.size(lines) > 0, F.element_at(lines, -1)).otherwise(F.lit("")))


def error_signature(log: Column | str) -> Column:
    """Last non-blank line, trimmed, lower-cased, with every run of ASCII digits as ``#``."""
    return F.regexp_replace(F.lower(last_line(log)), "[0-9]+", "#")


def error_signature_groups(incidents: DataFrame) -> DataFrame:
    runs = distinct_runs(incidents)
    return runs.groupBy(error_signature("error_log").alias("signature")).agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"),
        F.count_distinct("issue_id").cast("long").alias("n_issues"),
        F.min("opened_at").alias("first_opened"),
        F.max("opened_at").alias("last_opened"),
    )


def production_targets(incidents: DataFrame) -> DataFrame:
    """Runs whose target environment is production (case and surrounding space ignored)."""
    return distinct_runs(incidents).filter(F.lower(strip_ws("target_env")) == "production").select(
        "run_id", "issue_id", "target_env"
    )


def match_runbooks(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``run_id, runbook_issue_id, own``: runbooks whose signature matches the run's error log.

    A run that none matches has one row with a null runbook. Each distinct log is matched
    once, however many runs share it. A pattern search has no join key; Spark broadcasts
    the signatures if their measured size allows and pairs partitions otherwise.
    """
    sigs = catalog.filter(F.col("signature").isNotNull()).select(
        F.col("issue_id").alias("runbook_issue_id"), "signature",
        F.expr("try_reflect('java.util.regex.Pattern', 'compile', signature)").isNotNull().alias("_valid"),
    )
    matches = F.when(F.col("_valid"), F.regexp_like("error_log", F.col("signature"))).otherwise(
        F.col("error_log").contains(F.col("signature"))
    )
    hits = runs.select("error_log").distinct().join(sigs, matches).select("error_log", "runbook_issue_id").distinct()
    own = F.coalesce(F.col("runbook_issue_id") == F.col("issue_id"), F.lit(False))
    return runs.join(hits, "error_log", "left").select("run_id", "runbook_issue_id", own.alias("own"))
