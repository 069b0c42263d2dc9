"""Checks over output statistics and the fail-closed verdict that combines them.

A check is a name and a boolean column. A set of checks is held as an array of
``struct<name string, passed boolean>`` per row, so the verdict, the number of
failures and the ordered list of failed names are plain array expressions.
A null predicate counts as a failure: nothing passes by being unknown.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TOLERANCE = 0.10


@dataclass(frozen=True)
class Check:
    """A named predicate over the statistics columns, with an optional detail message."""

    name: str
    predicate: Column
    detail: Column | None = None


def _entry(name: str, passed: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.coalesce(passed, F.lit(False)).alias("passed"))


def non_empty(row_count: Column) -> Column:
    """Passes when there is at least one row."""
    return row_count > 0


def no_null_keys(null_counts: Column, key_columns: Column) -> Column:
    """Passes when no listed key has a null; a key absent from the statistics counts as 0."""
    return F.forall(key_columns, lambda k: F.coalesce(F.try_element_at(null_counts, k), F.lit(0)) == 0)


def row_drift(row_count: Column, baseline: Column, tolerance: Column | float = DEFAULT_TOLERANCE) -> Column:
    """``abs(n - b) / b <= tolerance`` (inclusive); passes when the baseline is null or 0."""
    tol = tolerance if isinstance(tolerance, Column) else F.lit(float(tolerance))
    ratio = F.try_divide(F.abs(row_count - baseline).cast("double"), baseline.cast("double"))
    return F.coalesce(ratio <= tol, F.lit(True))


def drift_ratio(row_count: Column, baseline: Column) -> Column:
    return F.try_divide(F.abs(row_count - baseline).cast("double"), baseline.cast("double"))


def standard_checks(
    row_count: Column,
    null_counts: Column,
    key_columns: Column,
    baseline: Column,
    tolerance: Column,
) -> Column:
    """The standard suite in order: non_empty, no_null_keys (only with keys), row_drift."""
    first = _entry("non_empty", non_empty(row_count))
    keys = _entry("no_null_keys", no_null_keys(null_counts, key_columns))
    drift = _entry("row_drift", row_drift(row_count, baseline, tolerance))
    return F.when(F.size(F.coalesce(key_columns, F.array())) > 0, F.array(first, keys, drift)).otherwise(
        F.array(first, drift)
    )


def custom_checks(checks: Sequence[Check]) -> Column:
    """Caller-supplied checks as the same array shape; an empty list gives an empty array."""
    if not checks:
        return F.array().cast("array<struct<name:string,passed:boolean>>")
    return F.array(*[_entry(c.name, c.predicate) for c in checks])


def failed_names(checks: Column) -> Column:
    return F.transform(F.filter(checks, lambda c: ~c["passed"]), lambda c: c["name"])


def verdict_columns(checks: Column) -> dict[str, Column]:
    """``n_checks``, ``n_failed``, ``failed_checks`` and ``verdict`` from an array of checks."""
    failed = failed_names(checks)
    return {
        "n_checks": F.size(checks).cast("int"),
        "n_failed": F.size(failed).cast("int"),
        "failed_checks": F.array_join(failed, "; "),
        "verdict": F.when(F.size(failed) == 0, F.lit("PASS")).otherwise(F.lit("FAIL")),
    }
