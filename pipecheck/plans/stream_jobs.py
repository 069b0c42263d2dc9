"""Streaming jobs run to the end of their input (``availableNow``) over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipecheck.config import run_folder
from pipecheck.plans.lineage_jobs import all_file_radii, load_lineage
from pipecheck.sources.runbooks import runbook_catalog
from pipecheck.sources.tables import SALES_COLUMNS, read_stream, read_table
from pipecheck.streaming import jobs as SJ


def sales_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed sales as a stream into a staging table exactly once, without exact copies."""
    folder = run_folder(spark, "ingest")
    path = SJ.ingest_distinct(read_stream(spark, data_dir, "raw_sales"), folder)
    return spark.read.parquet(path).select(*SALES_COLUMNS)


def stream_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-batch statistics maintained while landed sales stream in."""
    return SJ.batch_stats(read_stream(spark, data_dir, "raw_sales"), run_folder(spark, "batch-stats"))


def stream_daily_totals_late_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day totals closed 48 hours after each day starts, with late rows counted aside."""
    return SJ.daily_totals_late_cut(read_stream(spark, data_dir, "raw_sales"), run_folder(spark, "late-cut"))


def stream_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live current state per agent run from the streamed step log."""
    return SJ.run_state(read_stream(spark, data_dir, "run_steps"), run_folder(spark, "run-state"))


def stream_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for load batches whose row count drifts over 10% from the batch before."""
    return SJ.drift_alerts(read_stream(spark, data_dir, "raw_sales"), run_folder(spark, "drift"), complete=True)


def stream_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review queue kept live as incidents and fix attempts stream in."""
    lin = load_lineage(spark, data_dir, "stream-queue")
    radii = all_file_radii(spark, lin).select("manifest_id", "file_path", "blast_radius")
    catalog = runbook_catalog(read_table(spark, data_dir, "runbook_files"))
    return SJ.review_queue(
        read_stream(spark, data_dir, "incidents"), read_stream(spark, data_dir, "fix_attempts"),
        catalog, radii, f"{lin.folder}/stream",
    )
