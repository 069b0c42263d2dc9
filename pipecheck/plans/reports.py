"""Read-only reports over landed sales, corrections and the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipecheck.operators import sales as S
from pipecheck.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_sales")


def null_key_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales day: keyless rows confirm a null-key issue; a share above 30% escalates it."""
    return S.null_key_diagnosis(_raw(spark, data_dir))


def output_stats_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass profile of landed sales per day partition."""
    return S.stats_by_day(_raw(spark, data_dir))


def null_key_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of keyless sales rows per day and normalised channel."""
    return S.null_key_trend(_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales day: late rows, the days they landed on and the worst load lag."""
    return S.late_arrival_report(_raw(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: exact re-deliveries and sales re-sent with other values."""
    return S.duplicate_delivery_report(_raw(spark, data_dir))


def sale_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales landed in more than one distinct version."""
    return S.sale_id_conflicts(_raw(spark, data_dir))


def latest_sales_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently loaded version of every sale."""
    return S.latest_sales_snapshot(_raw(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """User keys of sales that the user dimension does not know."""
    return S.orphan_keys(_raw(spark, data_dir), read_table(spark, data_dir, "user_accounts"))


def segment_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired per-user totals rolled up to segment and country."""
    totals = S.daily_sales_totals(_raw(spark, data_dir))
    return S.segment_spend(totals, read_table(spark, data_dir, "user_accounts"))


def correction_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary of the correction feed by normalised action."""
    return S.correction_feed_summary(read_table(spark, data_dir, "sale_corrections"), _raw(spark, data_dir))


def previous_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load batch's row count checked against the batch before it."""
    return S.batch_drift(_raw(spark, data_dir))


def daily_validation_previous_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard checks per sales day with the previous day's count as baseline."""
    return S.daily_validation(_raw(spark, data_dir))


def check_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales day, caller-defined checks over the day's statistics in place of the standard ones.

    The checks here: the day has rows; at most 5% of its rows lack a user; no sale id
    is null; the amount total is a number (no NaN amount).
    """
    from pyspark.sql import functions as F

    from pipecheck.operators.checks import Check
    from pipecheck.operators.validation import evaluate_checks

    stats = S.stats_by_day(_raw(spark, data_dir))
    checks = [
        Check("has_rows", F.col("row_count") > 0),
        Check("null_user_share_at_most_5pct", F.col("null_user_id") <= F.col("row_count") * F.lit(0.05)),
        Check("no_null_sale_id", F.col("null_sale_id") == 0),
        Check("amount_total_is_number", ~F.isnan("sum_amount")),
    ]
    return evaluate_checks(stats, checks).drop("checks")
