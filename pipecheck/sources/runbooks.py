"""Runbooks: markdown text per issue at ``runbooks/<issue_id>.md``, never parsed beyond
the declared error signature (the text between the first two backticks on the first
line that contains ``Error signature:``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNBOOK_PATH = r"^runbooks/([^/]+)\.md$"
SIGNATURE_LINE = "Error signature:"
_BACKTICKS = r"^[^`]*`([^`]*)`"


def runbook_catalog(runbook_files: DataFrame) -> DataFrame:
    """One row per runbook file: issue_id, runbook (unchanged), has_runbook, signature."""
    files = runbook_files.filter(F.col("path").rlike(RUNBOOK_PATH)).select(
        F.regexp_extract("path", RUNBOOK_PATH, 1).alias("issue_id"), F.col("content").alias("runbook")
    )
    lines = F.split(F.col("runbook"), r"\r\n|\r|\n")
    first = F.element_at(F.filter(lines, lambda l: l.contains(SIGNATURE_LINE)), 1)
    line = F.when(F.size(F.filter(lines, lambda l: l.contains(SIGNATURE_LINE))) > 0, first)
    signature = F.when(line.rlike(_BACKTICKS), F.regexp_extract(line, _BACKTICKS, 1))
    return files.select(
        "issue_id",
        "runbook",
        (F.length(F.coalesce("runbook", F.lit(""))) > 0).alias("has_runbook"),
        signature.alias("signature"),
    )
