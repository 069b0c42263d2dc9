"""Small, JVM-side column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# Substrings that mark a fix as rerunnable (checked on the lower-cased text).
IDEMPOTENT_MARKERS = ("merge", "insert overwrite", "create or replace", "delete where")
# Substrings that mark a fix as a data fix; the trailing spaces are significant.
DATA_FIX_MARKERS = ("update ", "delete ", "truncate", "drop ")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours as a double (negative when reversed)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return diff.cast("double") / F.lit(float(_MICROS_PER_HOUR))


def late_flag(sale_ts: Column | str, loaded_at: Column | str, hours_after_day_start: int = 48) -> Column:
    """True when a row loaded more than ``hours_after_day_start`` hours after its UTC day began."""
    day_start = F.floor(F.unix_micros(_col(sale_ts)) / F.lit(_MICROS_PER_DAY)) * F.lit(_MICROS_PER_DAY)
    limit = day_start + F.lit(hours_after_day_start * _MICROS_PER_HOUR)
    return F.unix_micros(_col(loaded_at)) > limit


def strip_ws(c: Column | str) -> Column:
    """Trim every kind of white space (tabs and newlines too), unlike ``trim``."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def norm_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text; null stays null."""
    return F.lower(strip_ws(c))


def contains_any(text: Column, needles: Iterable[str]) -> Column:
    """True when ``text`` contains any of the literal needles (null text gives null)."""
    out = None
    for n in needles:
        term = text.contains(F.lit(n))
        out = term if out is None else (out | term)
    return out


def is_idempotent(code: Column | str) -> Column:
    """Fix text that is rerunnable by the substring rule; never null."""
    return F.coalesce(contains_any(F.lower(_col(code)), IDEMPOTENT_MARKERS), F.lit(False))


def is_data_fix(code: Column | str) -> Column:
    """Fix text that changes data in place by the substring rule; never null."""
    return F.coalesce(contains_any(F.lower(_col(code)), DATA_FIX_MARKERS), F.lit(False))


def starts_pass(c: Column | str) -> Column:
    """A result string that starts with ``PASS``; null counts as false."""
    return F.coalesce(_col(c).startswith("PASS"), F.lit(False))


def is_test_id(uid: Column | str) -> Column:
    """Lineage ids of tests, which a blast radius leaves out."""
    u = _col(uid)
    return u.startswith("test.") | u.startswith("unit_test.")


#: Columns that ``row_digest`` gives.
DIGEST = ("_digest_a", "_digest_b")


def row_digest(columns: Sequence[str]) -> list[Column]:
    """128 bits that stand for a row in comparisons: null equals null and NaN equals NaN."""
    # A null leaves a hash as it is, so each column also says whether it is null.
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(name), *parts).alias(name) for name in DIGEST]
