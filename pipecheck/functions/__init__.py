"""Column expressions shared by the jobs."""

from pipecheck.functions.columns import (
    DATA_FIX_MARKERS,
    DIGEST,
    IDEMPOTENT_MARKERS,
    contains_any,
    hours_between,
    is_data_fix,
    is_idempotent,
    is_test_id,
    late_flag,
    norm_text,
    row_digest,
    starts_pass,
    strip_ws,
    utc_day,
)

__all__ = [
    "DATA_FIX_MARKERS",
    "DIGEST",
    "IDEMPOTENT_MARKERS",
    "contains_any",
    "hours_between",
    "is_data_fix",
    "is_idempotent",
    "is_test_id",
    "late_flag",
    "norm_text",
    "row_digest",
    "starts_pass",
    "strip_ws",
    "utc_day",
]
