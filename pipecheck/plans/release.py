"""Release of repaired sales: repair, check, and publish only what passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecheck.config import refuse_production, run_folder
from pipecheck.operators import sales as S
from pipecheck.operators.checks import DEFAULT_TOLERANCE, standard_checks, verdict_columns
from pipecheck.operators.stats import output_stats
from pipecheck.operators.writers import Target, register, replace_table, write_version
from pipecheck.plans.repair import DAILY_SALES, apply_outcomes
from pipecheck.sources.tables import read_table


def publish_if_valid(candidate: DataFrame, published: DataFrame, target: Target, key: str, tolerance: float = DEFAULT_TOLERANCE) -> bool:
    """Write ``candidate`` beside the ``published`` table and move the table's name to it if every check passes.

    The checks read the written files: rows exist, no ``key`` is null, and the row count lies within
    ``tolerance`` of the published one. If one fails, the name stays where it is.
    """
    version = write_version(candidate, target)
    written = candidate.sparkSession.read.parquet(version.path)
    checks = standard_checks(F.col("row_count"), F.col("null_counts"), F.array(F.lit(key)), F.lit(published.count()), F.lit(tolerance))
    valid = output_stats(written, [key]).select(verdict_columns(checks)["verdict"]).first()[0] == "PASS"
    if valid:
        register(candidate.sparkSession, version)
    return valid


def moved_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """``user_id, before, after`` for users whose exact total differs between two sales tables, null where absent."""
    amount = F.coalesce(S.money("amount"), F.lit(0).cast(S.MONEY))
    rows = before.select("user_id", amount.alias("before"), F.lit(None).cast(S.MONEY).alias("after")).unionAll(
        after.select("user_id", F.lit(None).cast(S.MONEY), amount))
    totals = rows.filter("user_id is not null").groupBy("user_id").agg(*[F.sum(c).cast(S.TOTAL).alias(c) for c in ("before", "after")])
    return totals.filter(~F.col("before").eqNullSafe(F.col("after")))


def sales_repair_release(spark: SparkSession, data_dir: str, env: str = "staging") -> DataFrame:
    """Repair landed sales, publish the new user totals only if they pass, and list every total that moves.

    Missing users are filled in, then the correction feed is applied; the feed itself stays as it is.
    """
    refuse_production(env)
    folder = run_folder(spark, "repair-release")
    raw, feed = (read_table(spark, data_dir, t) for t in ("raw_sales", "sale_corrections"))
    target = Target(f"{folder}/daily_sales", DAILY_SALES, env)
    published = replace_table(S.daily_sales_totals(raw), target)
    # Filling users changes no sale_id, so outcomes can be judged on the landed rows.
    judged = replace_table(S.correction_outcomes(raw, feed), Target(f"{folder}/outcomes", None, env))
    repaired = replace_table(apply_outcomes(S.fill_missing_users(raw, feed), judged), Target(f"{folder}/raw_sales", None, env))
    released = publish_if_valid(S.daily_sales_totals(repaired), published, target, "user_id")
    return moved_totals(raw, repaired).withColumn("released", F.lit(released))
