"""Sketch and model jobs: estimates for every load, and models learned from past runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.config import run_folder
from pipecheck.operators import approx as A
from pipecheck.operators import models as MD
from pipecheck.operators import triage as TR
from pipecheck.operators.drift import value_drift
from pipecheck.sources.tables import read_table

SPLIT_AT = dt.datetime(2026, 11, 10, tzinfo=dt.timezone.utc)


def approx_distinct_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying users per sales day."""
    return A.distinct_users_by_day(read_table(spark, data_dir, "raw_sales"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of sale amounts per channel."""
    return A.amount_quantiles(read_table(spark, data_dir, "raw_sales"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding an outsized share of keyed sales rows."""
    return A.heavy_users(read_table(spark, data_dir, "raw_sales"))


def _split(df: DataFrame) -> tuple:
    before = F.unix_micros("opened_at") < F.lit(int(SPLIT_AT.timestamp() * 1_000_000))
    return df.filter(before), df.filter(~before)


def fix_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn which incidents the repair loop fixes within three attempts; score newer runs."""
    runs = TR.distinct_runs(read_table(spark, data_dir, "incidents"))
    outcomes = TR.run_outcomes(read_table(spark, data_dir, "fix_attempts"))
    labels = outcomes.filter(F.col("outcome") != "running").select(
        "run_id", (F.col("outcome") == "fixed").cast("double").alias("label"))
    train, score = _split(runs)
    return MD.fix_success(train.join(labels, "run_id"), score)


def error_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the issue class from error logs and classify runs filed under ad-hoc ids."""
    runs = TR.distinct_runs(read_table(spark, data_dir, "incidents")).select("run_id", "issue_id", "error_log", "opened_at")
    labelled = ~F.col("issue_id").startswith("adhoc-")
    early, _ = _split(runs)
    train = early.filter(labelled).withColumn("label_class", MD.issue_class(F.col("issue_id")))
    score = runs.join(train.select("run_id"), "run_id", "left_anti")
    return MD.error_class(train, score)


def batch_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly load batches whose row counts are anomalous for their hour of day."""
    raw = read_table(spark, data_dir, "raw_sales")
    counts = raw.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    return MD.volume_anomalies(counts)


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches whose amounts are spread unlike those of all earlier batches, whatever their row count."""
    return value_drift(read_table(spark, data_dir, "raw_sales"), "batch_id", "amount", run_folder(spark, "value-drift"))
