"""Landed sales as a versioned table: one version per week of corrections."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.config import refuse_production, run_folder
from pipecheck.functions import utc_day
from pipecheck.operators.sales import correction_outcomes
from pipecheck.operators.versions import VersionedTable
from pipecheck.sources.tables import SCHEMAS, read_table

COUNTS = "version int, week date, row_count long, rows_removed long, rows_added long, null_user_rows long, amount_sum decimal(38,2)"


def sales_versions(spark: SparkSession, path: str, env: str = "staging") -> VersionedTable:
    """The versioned sales table at ``path``."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["raw_sales"].fields)
    return VersionedTable(spark, path, fields, "sale_id", env)


def apply_weeks(table: VersionedTable, raw: DataFrame, feed: DataFrame) -> None:
    """Write the landed sales as version 0, then one version per week of the feed, in order of time.

    A version is labelled with its Monday; weeks that the table has are left alone, so a rerun adds nothing.
    Sales that the weeks ahead correct are kept in files apart, so a week reads and writes only those.
    """
    done = set(table.versions().values())
    feed = feed.withColumn("week", F.date_trunc("week", utc_day("corrected_at")).cast("date"))
    weeks = [week for (week,) in feed.select("week").distinct().orderBy("week").collect() if str(week) not in done]  # one row per week
    ahead = feed.filter(F.col("week").isin(weeks)).select("sale_id")
    if "landed" not in done:
        table.create(raw, "landed", ahead)
    settled: set[str] = set()  # files without a sale that these weeks correct
    for week in weeks:
        files = [f for f in table.files() if f not in settled]
        within = sorted(table.holding(ahead, files))
        settled.update(set(files).difference(within))
        judged = correction_outcomes(table.read_files(within), feed.filter(F.col("week") == F.lit(week)).drop("week"))
        path = f"{table.path}/outcomes/week={week}"
        judged.write.mode("overwrite").parquet(path)
        judged = table.spark.read.schema(judged.schema).parquet(path)
        upserts = judged.filter("outcome in ('updated', 'inserted')").select("sale_id", "amount", "user_id")
        table.change(judged.filter("outcome = 'deleted'").select("sale_id"), upserts, ["amount", "user_id"], str(week), within, ahead)


def version_counts(table: VersionedTable) -> DataFrame:
    """Rows, keyless rows and amount of every version, with what each week removed and added."""
    money = F.when(~F.isnan("amount"), F.col("amount")).cast("decimal(18,2)")
    sums = table.sums(F.lit(1), F.col("user_id").isNull().cast("int"), money)
    rows, before = [], 0
    for version, label, count, keyless, amount in sorted(map(tuple, sums.collect())):  # one row per version
        count = count or 0
        added = 0
        if version:
            outcomes = table.spark.read.parquet(f"{table.path}/outcomes/week={label}")
            added = outcomes.filter("outcome = 'inserted'").count()
        removed = before + added - count if version else 0
        rows.append((version, label if version else None, count, removed, added, keyless or 0, amount or Decimal(0)))
        before = count
    named = table.spark.createDataFrame(rows, COUNTS.replace("week date", "week string"))
    return named.withColumn("week", F.col("week").cast("date"))


def sales_version_history(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Apply the correction feed week by week, every state of the sales table staying readable."""
    refuse_production(env)
    table = sales_versions(spark, f"{run_folder(spark, 'sales-versions')}/raw_sales", env)
    apply_weeks(table, read_table(spark, data_dir, "raw_sales"), read_table(spark, data_dir, "sale_corrections"))
    return version_counts(table)
