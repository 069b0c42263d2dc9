"""The building blocks of validation, repair, lineage and triage, each as a job on the landed tables.

These expose the steps the larger jobs are made of (scan, filters, statistics, single
checks, path resolution, tiering), so each can be run, inspected and tested alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.config import refuse_production
from pipecheck.operators.lineage import path_index, resolve_changes
from pipecheck.operators.stats import output_stats
from pipecheck.operators.validation import check_rows
from pipecheck.plans.lineage_jobs import incident_runs, load_lineage
from pipecheck.plans.triage_jobs import review_queue_table
from pipecheck.plans.validation import staging_tables
from pipecheck.sources.specs import spec_catalog
from pipecheck.sources.tables import read_table

SALES_KEYS = ["sale_id", "user_id"]
SALES_SUMS = ["amount"]


def table_scan(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """The landed sales table read with its declared schema; production is refused."""
    refuse_production(env)
    return read_table(spark, data_dir, "raw_sales")


def null_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sales rows that have a user (NaN amounts and empty strings are kept)."""
    return read_table(spark, data_dir, "raw_sales").filter(F.col("user_id").isNotNull())


def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount per user without dropping keyless rows: they form their own (null) group."""
    return read_table(spark, data_dir, "raw_sales").groupBy("user_id").agg(F.sum("amount").cast("double").alias("amount"))


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return output_stats(read_table(spark, data_dir, "raw_sales"), SALES_KEYS, SALES_SUMS)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of landed sales, re-deliveries included."""
    return _stats(spark, data_dir).select("row_count")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per key column of landed sales, one row per column."""
    return _stats(spark, data_dir).select(F.explode("null_counts").alias("column", "null_count"))


def column_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per measure column of landed sales as a double (0.0 for no values)."""
    return _stats(spark, data_dir).select(F.explode("column_sums").alias("column", "sum"))


def output_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, key null counts and amount sum of landed sales from one scan, flattened."""
    st = _stats(spark, data_dir)
    return st.select(
        "row_count",
        F.col("null_counts")["sale_id"].alias("null_sale_id"),
        F.col("null_counts")["user_id"].alias("null_user_id"),
        F.col("column_sums")["amount"].alias("sum_amount"),
    )


def _check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = spec_catalog(read_table(spark, data_dir, "spec_files"))
    return check_rows(spark, specs, staging_tables(spark, data_dir))


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every standard check of every evaluable issue spec, in suite order, with its result."""
    return _check_rows(spark, data_dir)


def _one_check(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _check_rows(spark, data_dir).filter(F.col("check") == name).select("issue_id", "table_name", "passed")

    job.__name__ = f"check_{name}"
    job.__doc__ = f"The {name} check of every evaluable issue spec."
    return job


check_non_empty = _one_check("non_empty")
check_no_null_keys = _one_check("no_null_keys")
check_row_drift = _one_check("row_drift")


def lineage_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident run's changed file resolved to a node of its usable manifest (null if none)."""
    lin = load_lineage(spark, data_dir, "resolve")
    return resolve_changes(incident_runs(spark, data_dir), lin.health, path_index(lin.nodes)).select(
        "run_id", "manifest_id", "file_path", "node_id", "known"
    )


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's tier, status and approver from its outcome, fix text, runbook and blast radius."""
    return review_queue_table(spark, data_dir)[0].select("run_id", "tier", "status", "approver")
