"""Jobs without result SQL, checked against plain-Python versions over the same tables."""

import re

import duckdb
import pytest
import yaml

from pipecheck.plans import triage_jobs
from test_lineage_data import expected_radii

SPEC = re.compile(r"^config/checks/([^/]+)\.(yaml|yml)$")


def rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("spec_files", "runbook_files", "incidents", "fix_attempts", "raw_sales", "user_accounts", "sale_corrections"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def python_specs(data_dir):
    chosen = {}
    for path, content in rows(data_dir, "SELECT path, content FROM spec_files"):
        m = SPEC.match(path)
        if m and (m.group(1) not in chosen or m.group(2) == "yaml"):
            chosen[m.group(1)] = (path, content)
    out = {}
    for issue, (path, content) in chosen.items():
        try:
            doc = yaml.safe_load(content)
        except yaml.YAMLError:
            out[issue] = ("malformed", None)
            continue
        num = lambda v: isinstance(v, (int, float)) and not isinstance(v, bool)
        if doc is None:
            out[issue] = ("empty", None)
        elif (not isinstance(doc, dict) or "iceberg_table" not in doc or doc["iceberg_table"] is None
              or (doc.get("baseline_row_count") is not None and not num(doc["baseline_row_count"]))
              or ("row_count_tolerance" in doc and not num(doc["row_count_tolerance"]))):
            out[issue] = ("malformed", None)
        else:
            out[issue] = ("ok", doc)
    return out


def test_review_queue(spark, mid_dir):
    radii = expected_radii(mid_dir)
    books = {re.match(r"^runbooks/([^/]+)\.md$", p).group(1): c
             for p, c in rows(mid_dir, "SELECT path, content FROM runbook_files") if re.match(r"^runbooks/([^/]+)\.md$", p)}
    runs = {r[0]: r for r in rows(mid_dir, "SELECT DISTINCT run_id, issue_id, runbook, diagnosis FROM incidents")}
    tries = {}
    for run, no, fix, test, sem in rows(mid_dir, "SELECT DISTINCT run_id, attempt_no, proposed_fix, test_result, semantic_result FROM fix_attempts"):
        tries.setdefault(run, []).append((no, fix, (test or "").startswith("PASS") and (sem or "").startswith("PASS")))
    got = {r.run_id: r for r in triage_jobs.triage_review_queue(spark, mid_dir).collect()}
    assert set(got) == set(runs)
    for run, (_, issue, runbook, diagnosis) in runs.items():
        book = runbook if runbook is not None else books.get(issue, "")
        attempts = sorted(tries.get(run, []))
        passing = [a for a in attempts if a[2]]
        if passing and passing[0][0] <= 3:
            outcome, n, text = "fixed", passing[0][0], passing[0][1].lower()
        elif any(a[0] == 3 for a in attempts):
            outcome, n, text = "gave_up", 3, None
        else:
            outcome, n, text = "running", max([a[0] for a in attempts], default=0), None
        idem = bool(text) and any(m in text for m in ("merge", "insert overwrite", "create or replace", "delete where"))
        fixd = bool(text) and any(m in text for m in ("update ", "delete ", "truncate", "drop "))
        radius = radii[run] if outcome == "fixed" else 0
        if outcome == "gave_up":
            rule = ("T3", "gave_up", "data_engineer")
        elif outcome == "running":
            rule = ("T3", "running", None)
        elif fixd or radius > 3:
            rule = ("T3", "awaiting_review", "data_engineer")
        elif idem and book:
            rule = ("T1", "auto_merged", None)
        elif idem:
            rule = ("T2", "awaiting_review", "on_call")
        else:
            rule = ("T3", "awaiting_review", "data_engineer")
        stripped = (diagnosis or "").strip()
        summary = stripped.splitlines()[0][:50] if stripped else "fix pipeline"
        r = got[run]
        assert (r.tier, r.status, r.approver) == rule, run
        assert (r.attempts, r.is_idempotent, r.is_data_fix, r.blast_radius) == (n, idem, fixd, radius), run
        assert (r.has_runbook, r.draft, r.branch, r.summary) == (bool(book), outcome == "gave_up", f"ai-fix/{issue}", summary), run


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_runbook_match_and_coverage(spark, request, which):
    data_dir = request.getfixturevalue(which)
    sigs = {}
    for path, content in rows(data_dir, "SELECT path, content FROM runbook_files"):
        m = re.match(r"^runbooks/([^/]+)\.md$", path)
        if not m:
            continue
        line = next((l for l in re.split(r"\r\n|\r|\n", content) if "Error signature:" in l), None)
        g = re.match(r"^[^`]*`([^`]*)`", line) if line is not None else None
        if g:
            sigs[m.group(1)] = g.group(1)

    def hit(sig, log):
        try:
            return re.search(sig, log) is not None
        except re.error:
            return sig in log

    runs = {r: (i, log) for r, i, log in rows(data_dir, "SELECT DISTINCT run_id, issue_id, error_log FROM incidents")}
    want = set()
    for run, (issue, log) in runs.items():
        found = [b for b, s in sigs.items() if hit(s, log)]
        want |= {(run, b, b == issue) for b in found} or {(run, None, False)}
    got = {(r.run_id, r.runbook_issue_id, r.own) for r in triage_jobs.runbook_match(spark, data_dir).collect()}
    assert got == want
    cov = {r.issue_id: (r.n_runs, r.n_matched) for r in triage_jobs.runbook_signature_coverage(spark, data_dir).collect()}
    for issue, sig in sigs.items():
        mine = [log for i, log in runs.values() if i == issue]
        assert cov[issue] == (len(mine), sum(hit(sig, log) for log in mine))


def test_issue_scorecard(spark, mid_dir):
    specs = python_specs(mid_dir)
    books = {re.match(r"^runbooks/([^/]+)\.md$", p).group(1): c
             for p, c in rows(mid_dir, "SELECT path, content FROM runbook_files") if re.match(r"^runbooks/([^/]+)\.md$", p)}
    queue = triage_jobs.triage_review_queue(spark, mid_dir).collect()
    want = {}
    for r in queue:
        w = want.setdefault(r.issue_id, [0, 0, 0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += r.status not in ("gave_up", "running")
        w[2] += r.status == "gave_up"
        w[3] += r.status == "running"
        w[4 + ["T1", "T2", "T3"].index(r.tier)] += 1
    got = {r.issue_id: r for r in triage_jobs.issue_scorecard(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for issue, w in want.items():
        r = got[issue]
        assert [r.n_runs, r.n_fixed, r.n_gave_up, r.n_running, r.n_t1, r.n_t2, r.n_t3] == w
        assert r.has_spec == (specs.get(issue, ("none",))[0] == "ok")
        assert r.has_runbook_file == bool(books.get(issue))
