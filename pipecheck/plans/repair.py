"""Repair and rewrite jobs over landed sales, each written as an idempotent table write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.config import refuse_production, run_folder
from pipecheck.functions import DIGEST, late_flag, row_digest, utc_day
from pipecheck.operators import sales as S
from pipecheck.operators.validation import validate_specs
from pipecheck.operators.writers import (
    Target,
    append_table as append_rows,
    merge_upsert,
    overwrite_partitions,
    replace_table,
    write_partitioned,
)
from pipecheck.plans.version_jobs import sales_versions
from pipecheck.sources.specs import spec_catalog
from pipecheck.sources.tables import SALES_COLUMNS, read_table

DAILY_SALES = "staging.daily_sales"


def repair_daily_sales(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Rebuild ``staging.daily_sales`` (per-user totals without keyless rows) as a rerunnable replace.

    The table is then validated against every check spec that names it; the verdicts are
    written beside it.
    """
    folder = run_folder(spark, "daily-sales")
    totals = S.daily_sales_totals(read_table(spark, data_dir, "raw_sales"))
    out = replace_table(totals, Target(f"{folder}/daily_sales", DAILY_SALES, env))
    mine = spec_catalog(read_table(spark, data_dir, "spec_files")).filter(F.col("table_name") == DAILY_SALES)
    validate_specs(spark, mine, {DAILY_SALES: out}).write.parquet(f"{folder}/daily_sales_verdicts")
    return out


def null_key_quarantine(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Write a clean table and a quarantine table of keyless rows; return the quarantine table."""
    folder = run_folder(spark, "quarantine")
    raw = read_table(spark, data_dir, "raw_sales")
    clean, quarantine = S.split_null_keys(raw)
    replace_table(clean, Target(f"{folder}/clean", "staging.raw_sales_clean", env))
    return replace_table(quarantine, Target(f"{folder}/quarantine", "staging.raw_sales_quarantine", env))


def append_sales_twice(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Create the table if missing and append landed sales, then append again as a rerun would."""
    folder = run_folder(spark, "append")
    raw = read_table(spark, data_dir, "raw_sales")
    # A fresh table name per run, so the job always starts from a table it creates.
    name = "staging.sales_appended_" + folder.rsplit("-", 1)[-1]
    target = Target(f"{folder}/sales_appended", name, env)
    append_rows(raw, target)
    append_rows(raw, target)
    return spark.table(name).select(*SALES_COLUMNS)


def merge_corrections(current: DataFrame, corrections: DataFrame, target: Target) -> DataFrame:
    """Upsert the applying corrections into ``current`` and write the result as the target's new version."""
    source, quarantine = S.upsert_source(corrections)
    replace_table(quarantine, Target(f"{target.path}_quarantine", None, target.env))
    return replace_table(merge_upsert(current, source, ["sale_id"], ["amount", "user_id"]), target)


def sales_corrections_merge(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Upsert the correction feed into landed sales by sale_id; keyless corrections are quarantined.

    Landed files without a corrected sale stay part of the table as they are.
    """
    folder = run_folder(spark, "merge")
    source, quarantine = S.upsert_source(read_table(spark, data_dir, "sale_corrections"))
    replace_table(quarantine, Target(f"{folder}/quarantine", None, env))
    table = sales_versions(spark, f"{folder}/raw_sales", env)
    table.adopt(read_table(spark, data_dir, "raw_sales"), "landed")
    table.change(None, source, ["amount", "user_id"], "corrected")
    return table.read()


def correction_deletes_rewrite(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Remove every sale named by a delete correction: files that hold one are rewritten, never changed in place."""
    table = sales_versions(spark, f"{run_folder(spark, 'deletes')}/raw_sales", env)
    table.adopt(read_table(spark, data_dir, "raw_sales"), "landed")
    table.change(S.deleted_sales(read_table(spark, data_dir, "sale_corrections")), None, label="deleted")
    return table.read()


def missing_user_backfill(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Fill missing user keys of landed sales from corrections and other deliveries, as a rewrite."""
    raw, corrections = (read_table(spark, data_dir, t) for t in ("raw_sales", "sale_corrections"))
    filled = S.fill_missing_users(raw, corrections)
    return replace_table(filled, Target(f"{run_folder(spark, 'user-backfill')}/raw_sales", None, env))


def apply_outcomes(sales: DataFrame, judged: DataFrame) -> DataFrame:
    """Sales with the corrections applied that take effect, given every correction's outcome."""
    kept = sales.join(judged.filter("outcome = 'deleted'").select("sale_id"), "sale_id", "left_anti").select(*sales.columns)
    upserts = judged.filter("outcome in ('updated', 'inserted')").select("sale_id", "amount", "user_id")
    return merge_upsert(kept, upserts, ["sale_id"], ["amount", "user_id"])


def close_feed(raw: DataFrame, feed: DataFrame, sales: Target, archive: Target, staging: Target) -> DataFrame:
    """Apply a correction feed, archive it with outcomes, then empty it; returns the archive.

    The archive only grows: a correction that it holds keeps its outcome. The feed is emptied last, so a run
    that fails earlier can be repeated with the same feed, and closing an emptied feed changes nothing.
    """
    judged = S.correction_outcomes(raw, feed)
    archived = append_rows(judged.limit(0), archive)
    archived = append_rows(judged.join(archived.select("correction_id"), "correction_id", "left_anti").select(*judged.columns), archive)
    mine = archived.join(feed.select("correction_id"), "correction_id", "left_semi")
    replace_table(apply_outcomes(raw, mine), sales)
    replace_table(feed.limit(0), staging)
    return archived


def correction_feed_close(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Apply the whole correction feed to landed sales and return every correction with its outcome."""
    folder = run_folder(spark, "feed-close")
    raw, feed = (read_table(spark, data_dir, t) for t in ("raw_sales", "sale_corrections"))
    return close_feed(raw, feed, *(Target(f"{folder}/{t}", None, env) for t in ("raw_sales", "archive", "sale_corrections")))


def build_on_time(raw: DataFrame, target: Target) -> DataFrame:
    """Build the day-partitioned totals from the rows that arrived on time."""
    return write_partitioned(S.daily_user_totals(raw.filter(~late_flag("sale_ts", "loaded_at"))), target, ["day"])


def backfill_late_days(raw: DataFrame, target: Target) -> DataFrame:
    """Rebuild the days that received late rows from all their rows; other days stay untouched."""
    late_days = raw.filter(late_flag("sale_ts", "loaded_at")).select(utc_day("sale_ts").alias("day")).distinct()
    rebuilt = S.daily_user_totals(raw.join(late_days, utc_day("sale_ts") == late_days["day"], "left_semi"))
    return overwrite_partitions(rebuilt, target, ["day"])


def _backfilled(spark: SparkSession, data_dir: str, label: str, env: str) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_sales")
    target = Target(f"{run_folder(spark, label)}/daily_user_sales", None, env)
    build_on_time(raw, target)
    return backfill_late_days(raw, target)


def _daily_columns(df: DataFrame) -> DataFrame:
    return df.select("day", "user_id", "amount", "n_rows")


def daily_partition_backfill(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Maintain per-day per-user totals, rewriting only the day partitions that received late rows."""
    return _daily_columns(_backfilled(spark, data_dir, "backfill", env))


DAILY_SCHEMA = "user_id long, amount double, n_rows long, day date"  # an empty table has no files to tell it
RESTORE_FIRST = dt.date(2026, 11, 1)
RESTORE_LAST = dt.date(2026, 11, 7)


def restore_days(spark: SparkSession, target: Target, saved: Target, first: dt.date, last: dt.date) -> DataFrame:
    """Overwrite the day partitions first..last of ``target`` from ``saved``; other days stay untouched.

    Each day is a static partition overwrite, so a day absent from the saved copy ends
    up empty, and no other partition's files are rewritten.
    """
    refuse_production(target.env)
    view = f"restore_target_{abs(hash(target.path))}"
    spark.sql(f"DROP TABLE IF EXISTS {view}")
    spark.sql(
        f"CREATE TABLE {view} (user_id BIGINT, amount DOUBLE, n_rows BIGINT, day DATE) "
        f"USING parquet PARTITIONED BY (day) LOCATION '{target.path}'"
    )
    copy = spark.read.schema(DAILY_SCHEMA).parquet(saved.path)
    d = first
    while d <= last:
        copy.filter(F.col("day") == F.lit(d)).select("user_id", "amount", "n_rows").createOrReplaceTempView("_restore_day")
        spark.sql(f"INSERT OVERWRITE TABLE {view} PARTITION (day = DATE'{d.isoformat()}') SELECT * FROM _restore_day")
        d += dt.timedelta(days=1)
    spark.sql(f"DROP TABLE IF EXISTS {view}")
    return spark.read.schema(DAILY_SCHEMA).parquet(target.path)


def partition_restore(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Restore days 2026-11-01..07 of the daily table from the copy saved before its backfill."""
    folder = run_folder(spark, "restore")
    raw = read_table(spark, data_dir, "raw_sales")
    target, saved = (Target(f"{folder}/{t}", None, env) for t in ("daily_user_sales", "daily_user_sales_saved"))
    write_partitioned(build_on_time(raw, target), saved, ["day"])
    backfill_late_days(raw, target)
    return _daily_columns(restore_days(spark, target, saved, RESTORE_FIRST, RESTORE_LAST))


def sum_reconciliation(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Per day, reconcile the backfilled daily table against the landed sales it was built from."""
    raw = read_table(spark, data_dir, "raw_sales")
    return S.sum_reconciliation(raw, _backfilled(spark, data_dir, "reconcile", env))


COMPARED_PARTS = 4096


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """``rows_only_once`` (rows of ``a`` not matched in ``b``) and ``rows_only_twice`` (the reverse).

    Rows are compared as multisets by their digests, null equal to null and NaN equal to NaN. Both tables are
    first summed up in parts, map-side; only rows of parts that differ cross the shuffle.
    """
    sides = [df.select(*row_digest(a.columns), F.lit(side).alias("_side")) for df, side in ((a, 1), (b, -1))]
    tagged = sides[0].unionAll(sides[1]).withColumn("_part", F.pmod(DIGEST[0], F.lit(COMPARED_PARTS)))
    sums = [F.sum(F.col("_side") * F.col(c).cast("decimal(20,0)")) != 0 for c in DIGEST]
    differing = tagged.groupBy("_part").agg((sums[0] | sums[1] | (F.sum("_side") != 0)).alias("_differs")).filter("_differs")
    per_row = tagged.join(F.broadcast(differing.select("_part")), "_part", "left_semi").groupBy(*DIGEST).agg(F.sum("_side").alias("_d"))
    return per_row.agg(
        F.coalesce(F.sum(F.when(F.col("_d") > 0, F.col("_d"))), F.lit(0)).cast("long").alias("rows_only_once"),
        F.coalesce(F.sum(F.when(F.col("_d") < 0, -F.col("_d"))), F.lit(0)).cast("long").alias("rows_only_twice"),
    )


def rerun_diff(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Idempotence of three writers: rows that differ between applying each once and twice."""
    folder = run_folder(spark, "rerun-diff")
    raw, corrections = (read_table(spark, data_dir, t) for t in ("raw_sales", "sale_corrections"))
    totals, merged, one, two = (Target(f"{folder}/{t}", None, env) for t in ("totals", "merged", "appended_once", "appended_twice"))
    # A replace leaves the version before it in place, so both can be compared as they are.
    once = merge_corrections(raw, corrections, merged)
    append_rows(raw, two)
    results = {
        "replace_daily_sales": [replace_table(S.daily_sales_totals(raw), totals) for _ in range(2)],
        "append_sales": [append_rows(raw, one), append_rows(raw, two)],
        "merge_corrections": [once, merge_corrections(once, corrections, merged)],
    }
    parts = [multiset_difference(a, b.select(*a.columns)).select(F.lit(name).alias("writer"), "*") for name, (a, b) in results.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("idempotent", (F.col("rows_only_once") == 0) & (F.col("rows_only_twice") == 0))
