"""Fix-text rules, attempt outcomes, tiers, summaries and run history on literal rows."""

import pytest
from pyspark.sql import functions as F

from pipecheck.plans import lineage_jobs, triage_jobs
from pipecheck.functions import is_data_fix, is_idempotent
from pipecheck.operators import triage as TR
from pipecheck.sources.runbooks import runbook_catalog

FIX_TEXTS = [
    ("INSERT OVERWRITE TABLE sales SELECT ...", True, False),
    ("MERGE INTO sales USING updates ON ...", True, False),
    ("INSERT INTO sales VALUES ...", False, False),
    ("UPDATE sales SET ...", False, True),
    ("SELECT user_id, SUM(amount) ...", False, False),
    ("TRUNCATE TABLE sales", False, True),
    ("CREATE OR REPLACE TABLE t AS SELECT 1", True, False),
    ("MERGE INTO t USING s ON t.k = s.k WHEN MATCHED THEN UPDATE SET v = s.v", True, True),
    ("DELETE FROM t WHERE k = 1", False, True),
    ("INSERT INTO emergency_log SELECT 1", True, False),
    ("SELECT last_update FROM t", False, True),
    ("UPDATE\nt SET v = 1", False, False),
]


def test_fix_text_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in FIX_TEXTS], "code string")
    got = [(r[0], r[1]) for r in df.select(is_idempotent("code"), is_data_fix("code")).collect()]
    assert got == [(i, d) for _, i, d in FIX_TEXTS]


def _attempts(spark, rows):
    return spark.createDataFrame(
        rows, "run_id string, attempt_no int, proposed_fix string, test_result string, semantic_result string"
    )


def test_attempt_outcomes(spark):
    a = _attempts(spark, [
        ("r", 1, "x", "FAIL: boom", None),
        ("r", 2, "x", "PASS", "FAIL: drift"),
        ("r", 3, "x", None, None),
        ("s", 1, "x", "PASS", "PASS: ok"),
        ("s", 1, "x", "PASS", "PASS: ok"),
    ])
    got = {(r.run_id, r.attempt_no): (r.outcome, r.carried_error) for r in TR.attempt_outcomes(a).collect()}
    assert got == {("r", 1): ("retry", "FAIL: boom"), ("r", 2): ("retry", "FAIL: drift"),
                   ("r", 3): ("give_up", ""), ("s", 1): ("fixed", None)}


def review_queue_table(spark, runs, attempts, radii):
    runs = spark.createDataFrame(runs, "run_id string, issue_id string, has_runbook boolean, diagnosis string, trace_url string")
    radii = spark.createDataFrame(radii, "run_id string, blast_radius long")
    return {r.run_id: r for r in TR.review_queue(runs, TR.run_outcomes(_attempts(spark, attempts)), radii).collect()}


def test_every_tier_rule(spark):
    runs = [(k, "iss-1", k == "t1", "Null keys in output\nmore", "tr") for k in ["gave", "run", "data", "big", "t1", "t2", "t3"]]
    ok = ("PASS", "PASS")
    attempts = [
        ("gave", 1, "x", "FAIL", None), ("gave", 2, "x", "FAIL", None), ("gave", 3, "x", "FAIL", None),
        ("run", 1, "x", "FAIL", None),
        ("data", 1, "UPDATE t SET a = 1", *ok),
        ("big", 1, "create or replace table t as select 1", *ok),
        ("t1", 2, "MERGE INTO t USING s", *ok),
        ("t2", 1, "INSERT OVERWRITE t SELECT 1", *ok),
        ("t3", 1, "SELECT 1", *ok),
    ]
    radii = [(k, 4 if k == "big" else 1) for k in ["gave", "run", "data", "big", "t1", "t2", "t3"]]
    q = review_queue_table(spark, runs, attempts, radii)
    assert (q["gave"].tier, q["gave"].status, q["gave"].approver, q["gave"].draft, q["gave"].attempts) == ("T3", "gave_up", "data_engineer", True, 3)
    assert (q["run"].tier, q["run"].status, q["run"].approver, q["run"].attempts) == ("T3", "running", None, 1)
    assert (q["data"].tier, q["data"].status) == ("T3", "awaiting_review")
    assert (q["big"].tier, q["big"].status, q["big"].blast_radius) == ("T3", "awaiting_review", 4)
    assert (q["t1"].tier, q["t1"].status, q["t1"].approver, q["t1"].attempts) == ("T1", "auto_merged", None, 2)
    assert (q["t2"].tier, q["t2"].status, q["t2"].approver) == ("T2", "awaiting_review", "on_call")
    assert (q["t3"].tier, q["t3"].status, q["t3"].approver) == ("T3", "awaiting_review", "data_engineer")
    assert q["t1"].branch == "ai-fix/iss-1" and q["t1"].summary == "Null keys in output"


@pytest.mark.parametrize(
    "diagnosis, summary",
    [(None, "fix pipeline"), ("", "fix pipeline"), (" \n\t ", "fix pipeline"),
     ("\n  first line  \nsecond", "first line  "), ("x" * 80, "x" * 50)],
)
def test_summary(spark, diagnosis, summary):
    df = spark.createDataFrame([(diagnosis,)], "d string")
    assert df.select(TR.summary_line("d")).first()[0] == summary


def test_run_history(spark):
    steps = spark.createDataFrame(
        [("r", 1, "analyze", None, None), ("r", 2, "fix", 1, None), ("r", 2, "fix", 1, None),
         ("r", 3, "test", None, "FAIL"), ("r", 4, "escalate", None, None)],
        "run_id string, step_no int, node string, attempts int, test_result string",
    )
    for c, t in [("recorded_at", "timestamp"), ("status", "string"), ("tier", "string"), ("semantic_result", "string"),
                 ("blast_radius", "bigint"), ("pr_url", "string")]:
        steps = steps.withColumn(c, F.lit(None).cast(t))
    rows = TR.run_history(steps).orderBy("step_no").collect()
    assert [r.next_node for r in rows] == ["fix", "test", "escalate", "END"]
    assert [r.attempts for r in rows] == [0, 1, 1, 1]
    assert [r.test_result for r in rows] == ["", "", "FAIL", "FAIL"]
    assert rows[0].status == "running" and rows[0].tier == "T3"


def test_runbook_catalog_and_intake(spark):
    # Runbook texts and incidents here are made up for the test.
    files = spark.createDataFrame(
        [("runbooks/a.md", "# A\n- **Error signature:** `null .* buyer` and `x`\n"),
         ("runbooks/b.md", ""), ("runbooks/README.md", "how to"), ("other/c.md", "x")],
        "path string, content string",
    )
    cat = {r.issue_id: r for r in runbook_catalog(files).collect()}
    assert set(cat) == {"a", "b", "README"}
    assert cat["a"].signature == "null .* buyer" and cat["a"].has_runbook
    assert cat["b"].signature is None and not cat["b"].has_runbook
    inc = spark.createDataFrame(
        [("a", "r1", None), ("a", "r2", ""), ("z", "r3", None), ("a", "r1", None)],
        "issue_id string, run_id string, runbook string",
    ).withColumn("trace_url", F.lit(None).cast("string")).withColumn("diagnosis", F.lit(None).cast("string"))
    got = {r.run_id: (r.runbook, r.has_runbook) for r in TR.incident_intake(inc, runbook_catalog(files)).collect()}
    assert got["r1"][1] is True and got["r2"] == ("", False) and got["r3"] == ("", False) and len(got) == 3


def test_runbook_match_regex_and_literal(spark):
    # Signatures and error logs, including the broken pattern, are made up for the test.
    files = spark.createDataFrame(
        [("runbooks/a.md", "Error signature: `null .* buyer`"), ("runbooks/b.md", "Error signature: `[unclosed`")],
        "path string, content string",
    )
    runs = spark.createDataFrame(
        [("r1", "a", "x null in buyer"), ("r2", "b", "oops [unclosed bracket"), ("r3", "a", "null\nbuyer")],
        "run_id string, issue_id string, error_log string",
    )
    got = sorted(map(tuple, TR.match_runbooks(runs, runbook_catalog(files)).collect()))
    assert got == [("r1", "a", True), ("r2", "b", True), ("r3", None, False)]


def test_error_signature(spark):
    # A made-up stack trace for the test.
    df = spark.createDataFrame([("Trace\n  at x 12\nError: Row 42 of 7 failed  \n\n",), ("   \n",)], "log string")
    assert [r[0] for r in df.select(TR.error_signature("log")).collect()] == ["error: row # of # failed", ""]


def test_runs_that_share_a_log_share_its_matches(spark):
    files = spark.createDataFrame(
        [(f"runbooks/r{i}.md", f"Error signature: `code {i}`") for i in range(7)] + [("runbooks/x.md", "Error signature: `co.e 3`")],
        "path string, content string",
    )
    runs = spark.createDataFrame(
        [(i, "r0", f"failed with code {i % 9}") for i in range(20)] + [(20, "r0", None)], "run_id int, issue_id string, error_log string"
    )
    got = {tuple(r) for r in TR.match_runbooks(runs, runbook_catalog(files)).collect()}
    expected = {(i, f"r{i % 9}" if i % 9 < 7 else None, i % 9 == 0) for i in range(20)} | {(i, "x", False) for i in (3, 12)}
    assert got == expected | {(20, None, False)}


def test_merge_audit_agrees_with_the_queue(spark, small_dir):
    queue = {r.run_id: r.status for r in triage_jobs.triage_review_queue(spark, small_dir).collect()}
    production = {r.run_id for r in triage_jobs.production_target_guard(spark, small_dir).collect()}
    audit = triage_jobs.merge_policy_audit(spark, small_dir).collect()
    assert audit
    for r in audit:
        assert r.allowed == (queue.get(r.run_id) == "auto_merged" and r.run_id not in production), r


def test_owner_load_loses_no_review(spark, small_dir):
    waiting = triage_jobs.triage_review_queue(spark, small_dir).filter("status = 'awaiting_review'")
    owners = {}
    for r in lineage_jobs.downstream_owners(spark, small_dir).filter("owner is not null").collect():
        owners.setdefault(r.run_id, set()).add(r.owner)
    load = triage_jobs.owner_review_load(spark, small_dir).collect()
    assert sum(r.n_runs for r in load) == sum(len(owners.get(r.run_id, {None})) for r in waiting.collect())
    assert all(r.n_runs == r.n_data_engineer + r.n_on_call for r in load)
