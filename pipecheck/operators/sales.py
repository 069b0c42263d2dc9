"""Repairs and reports over landed sales.

All jobs are declarative DataFrame plans: filters and projections reach the Parquet
scan, and every aggregation is a partial (map-side) aggregate followed by a final one,
so a hot key such as one user holding a tenth of all rows is reduced on the map side
before it crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pipecheck.functions import DIGEST, hours_between, late_flag, norm_text, row_digest, utc_day
from pipecheck.operators.checks import row_drift, standard_checks, verdict_columns
from pipecheck.sources.tables import SALES_COLUMNS

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"


def money(c: Column | str) -> Column:
    """An amount as ``decimal(18,2)``; null and NaN become null.

    An amount too large for the type fails the job: left out, it would silently change sums.
    """
    c = F.col(c) if isinstance(c, str) else c
    exact = F.when(~F.isnan(c), c).try_cast(MONEY)
    message = F.concat(F.lit(f"amount does not fit {MONEY}: "), c.cast("string"))
    return F.when(c.isNotNull() & ~F.isnan(c) & exact.isNull(), F.raise_error(message)).otherwise(exact)


def channel_norm(c: Column | str = "channel") -> Column:
    """Channel trimmed and lower-cased; null becomes ``unknown``."""
    return F.coalesce(norm_text(c), F.lit("unknown"))


# ---------------------------------------------------------------- repair


def daily_sales_totals(raw: DataFrame) -> DataFrame:
    """Per-user sales totals without rows lacking a user: ``user_id, amount``.

    Every row counts (no deduplication); ``sum`` skips null amounts, gives null when a
    user's amounts are all null, and NaN when any is NaN.
    """
    return (
        raw.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount").cast("double").alias("amount"))
    )


def split_null_keys(raw: DataFrame, key: str = "user_id") -> tuple[DataFrame, DataFrame]:
    """Split rows into (clean, quarantine); quarantined rows carry ``reason``."""
    clean = raw.filter(F.col(key).isNotNull())
    quarantine = raw.filter(F.col(key).isNull()).withColumn("reason", F.lit(f"null_{key}"))
    return clean, quarantine


def null_key_diagnosis(raw: DataFrame, escalate_share: float = 0.30) -> DataFrame:
    """Per UTC sales day: keyless rows, all rows, their share, confirmed and escalate flags."""
    return (
        raw.groupBy(utc_day("sale_ts").alias("day"))
        .agg(
            F.count_if(F.col("user_id").isNull()).cast("long").alias("bad_rows"),
            F.count(F.lit(1)).cast("long").alias("total_rows"),
        )
        .withColumn("bad_share", (F.col("bad_rows") / F.col("total_rows")).cast("double"))
        .withColumn("confirmed", F.col("bad_rows") > 0)
        .withColumn("escalate", F.col("bad_share") > F.lit(escalate_share))
    )


def stats_by_day(raw: DataFrame) -> DataFrame:
    """One-pass profile per UTC sales day: rows, null user and sale ids, amount total."""
    return raw.groupBy(utc_day("sale_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_if(F.col("user_id").isNull()).cast("long").alias("null_user_id"),
        F.count_if(F.col("sale_id").isNull()).cast("long").alias("null_sale_id"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("sum_amount"),
    )


def null_key_trend(raw: DataFrame) -> DataFrame:
    """Share of rows without a user per UTC day and normalised channel."""
    return (
        raw.groupBy(utc_day("sale_ts").alias("day"), channel_norm().alias("channel"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("total_rows"),
            F.count_if(F.col("user_id").isNull()).cast("long").alias("null_rows"),
        )
        .withColumn("null_share", (F.col("null_rows") / F.col("total_rows")).cast("double"))
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per UTC sales day: rows, late rows (loaded over 24h after the day ended), their load days, worst lag."""
    late = late_flag("sale_ts", "loaded_at")
    return raw.groupBy(utc_day("sale_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.count_distinct(F.when(late, utc_day("loaded_at"))).cast("long").alias("late_days"),
        F.max(hours_between("loaded_at", "sale_ts")).alias("max_lag_hours"),
    )


# ---------------------------------------------------------------- versions of a sale


def row_versions(raw: DataFrame) -> DataFrame:
    """Distinct rows (null equals null, NaN equals NaN) with their multiplicity ``n``."""
    return raw.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("n"))


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Per load batch: rows, exact extra copies, distinct sales and sales re-sent with other values.

    Rows are compared by digests, so a task never holds their texts, and each batch's sales are summed up
    one by one before the batch is.
    """
    versions = raw.select("batch_id", "sale_id", *row_digest(SALES_COLUMNS)).groupBy("batch_id", "sale_id", *DIGEST).agg(F.count(F.lit(1)).alias("n"))
    per_batch = versions.groupBy("batch_id", "sale_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("_here"))
    per_sale = per_batch.groupBy("sale_id").agg(F.sum("_here").alias("_n_versions"))
    return per_batch.join(per_sale, "sale_id", "left").groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.sum("_here")).cast("long").alias("extra_copies"),
        F.count("sale_id").cast("long").alias("distinct_sales"),
        F.count_if(F.col("sale_id").isNotNull() & (F.col("_n_versions") >= 2)).cast("long").alias("resent_sales"),
    )


def sale_id_conflicts(raw: DataFrame) -> DataFrame:
    """Sales present in two or more distinct versions, with amount and load-time spread."""
    versions = row_versions(raw)
    clean_amount = F.when(~F.isnan("amount"), F.col("amount"))
    return (
        versions.groupBy("sale_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_versions"),
            F.sum("n").cast("long").alias("n_rows"),
            F.min(clean_amount).alias("min_amount"),
            F.max(clean_amount).alias("max_amount"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("n_versions") >= 2)
    )


def latest_sales_snapshot(raw: DataFrame) -> DataFrame:
    """One current row per sale: latest ``loaded_at``, then highest batch, least file, least amount.

    Amount order puts null last and NaN above every number. The remaining columns
    only break ties between rows the rule leaves equal, so the choice is deterministic.
    It is one aggregation (``min_by`` over a rank struct), so even a sale id holding a
    large share of rows is reduced on the map side instead of sorted in one task.
    """
    def asc_nulls_last(c: str) -> Column:
        return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))

    rank = F.struct(
        (-F.unix_micros("loaded_at")).alias("loaded"),
        (-F.col("batch_id")).alias("batch"),
        asc_nulls_last("source_file").alias("file"),
        asc_nulls_last("amount").alias("amount"),
        *[asc_nulls_last(c).alias(c) for c in ("user_id", "sale_ts", "currency", "channel", "note")],
    )
    others = [c for c in SALES_COLUMNS if c != "sale_id"]
    return (
        raw.groupBy("sale_id")
        .agg(F.min_by(F.struct(*others), rank).alias("_row"))
        .select("sale_id", *[F.col(f"_row.{c}").alias(c) for c in others])
    )


# ---------------------------------------------------------------- dimensions


def orphan_keys(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Non-null user keys of sales that are missing from the user dimension.

    Rows are aggregated per user first, so only one row per user meets the anti-join.
    """
    per_user = (
        raw.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.min("sale_ts").alias("first_sale_ts"),
            F.max("sale_ts").alias("last_sale_ts"),
        )
    )
    return per_user.join(accounts.select("user_id"), "user_id", "left_anti")


def segment_spend(daily_sales: DataFrame, accounts: DataFrame) -> DataFrame:
    """Repaired per-user totals rolled up to segment and country; users without an account are ``unknown``."""
    acct = accounts.select(
        "user_id",
        F.col("segment").alias("_segment"),
        F.upper(F.regexp_replace("country_code", r"^\s+|\s+$", "")).alias("_country"),
        "is_test_account",
    )
    joined = daily_sales.join(acct, "user_id", "left").filter(~F.coalesce(F.col("is_test_account"), F.lit(False)))
    return joined.groupBy(
        F.coalesce("_segment", F.lit("unknown")).alias("segment"),
        F.coalesce("_country", F.lit("unknown")).alias("country"),
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_users"),
        F.sum("amount").cast("double").alias("amount"),
    )


# ---------------------------------------------------------------- corrections


def correction_action(c: Column | str = "action") -> Column:
    """Trimmed, lower-cased action; anything but update, insert or delete is ``other``."""
    a = norm_text(c)
    return F.when(a.isin("update", "insert", "delete"), a).otherwise(F.lit("other"))


def correction_feed_summary(corrections: DataFrame, raw: DataFrame) -> DataFrame:
    """Per UTC correction day and action: count, keyless, unknown-sale and repeated-key corrections."""
    corr = corrections.select("sale_id", "corrected_at", "action")
    keys = corr.filter(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(F.count(F.lit(1)).alias("_per_key"))
    # Only the sale ids named by a correction are looked up in the (much larger) sales table.
    known = raw.select("sale_id").join(keys.select("sale_id"), "sale_id", "left_semi").distinct()
    known = known.withColumn("_known", F.lit(True))
    flagged = corr.join(keys, "sale_id", "left").join(known, "sale_id", "left")
    return flagged.groupBy(
        utc_day("corrected_at").alias("day"), correction_action().alias("action")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(F.col("sale_id").isNull()).cast("long").alias("null_key"),
        F.count_if(F.col("sale_id").isNotNull() & F.col("_known").isNull()).cast("long").alias("unknown_sale"),
        F.count_if(F.col("_per_key") > 1).cast("long").alias("repeated_key"),
    )


def upsert_source(corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split corrections into (one applying upsert per sale_id, quarantined keyless upserts).

    Update and insert both mean upsert; per sale the latest ``corrected_at`` wins, then
    the highest ``correction_id``.
    """
    ups = corrections.filter(norm_text("action").isin("update", "insert"))
    quarantine = ups.filter(F.col("sale_id").isNull()).withColumn("reason", F.lit("null_sale_id"))
    keyed = ups.filter(F.col("sale_id").isNotNull())
    rank = F.struct("corrected_at", "correction_id")
    latest = keyed.groupBy("sale_id").agg(F.max_by(F.struct("amount", "user_id"), rank).alias("_c")).select(
        "sale_id", "_c.amount", "_c.user_id"
    )
    return latest, quarantine


def deleted_sales(corrections: DataFrame) -> DataFrame:
    """Distinct sale ids named by a delete correction; keyless deletes delete nothing."""
    return (
        corrections.filter((norm_text("action") == "delete") & F.col("sale_id").isNotNull())
        .select("sale_id")
        .distinct()
    )


def fill_missing_users(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Landed sales with missing user keys recovered; nothing else changes.

    A missing user comes from the sale's latest upsert that names one, else from the
    sale's other rows when they agree on one user, else it stays null.
    """
    gaps = raw.filter(F.col("user_id").isNull() & F.col("sale_id").isNotNull()).select("sale_id").distinct()
    corrected, _ = upsert_source(corrections.filter(F.col("user_id").isNotNull()))
    named = raw.filter(F.col("user_id").isNotNull()).join(gaps, "sale_id", "left_semi").groupBy("sale_id").agg(
        F.min("user_id").alias("_least"), F.max("user_id").alias("_most")
    )
    agreed = F.when(F.col("_least") == F.col("_most"), F.col("_least"))
    found = gaps.join(corrected, "sale_id", "left").join(named, "sale_id", "left").select(
        "sale_id", F.coalesce("user_id", agreed).alias("_found")
    )
    filled = raw.join(found, "sale_id", "left").withColumn("user_id", F.coalesce("user_id", "_found"))
    return filled.select(*raw.columns)


def correction_outcomes(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Every correction with its ``outcome``; one correction per sale takes effect.

    Of a sale's updates, inserts and deletes the latest ``corrected_at`` wins, then the
    highest ``correction_id``. Repeated deliveries of one correction count once.
    """
    feed = feed.dropDuplicates(["correction_id"])
    action = correction_action()
    winners = feed.filter((action != "other") & F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
        F.max_by("correction_id", F.struct("corrected_at", "correction_id")).alias("_winner")
    )
    known = raw.select("sale_id").join(winners, "sale_id", "left_semi").distinct().withColumn("_known", F.lit(True))
    exists = F.col("_known").isNotNull()
    outcome = (
        F.when(action == "other", "bad_action")
        .when(F.col("sale_id").isNull(), "no_key")
        .when(F.col("_winner") != F.col("correction_id"), "superseded")
        .when(action == "delete", F.when(exists, "deleted").otherwise("not_found"))
        .otherwise(F.when(exists, "updated").otherwise("inserted"))
    )
    judged = feed.join(winners.join(known, "sale_id", "left"), "sale_id", "left")
    return judged.select(*[F.col(c) for c in feed.columns], outcome.alias("outcome"))


# ---------------------------------------------------------------- drift and validation


def batch_drift(raw: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Each load batch's row count against the previous existing batch.

    The window runs over one row per batch (batch ids are load hours, so their number
    is bounded by the time span, not by the data volume).
    """
    counts = raw.groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    w = Window.orderBy("batch_id")
    return (
        counts.withColumn("previous_batch", F.lag("batch_id").over(w))
        .withColumn("baseline", F.lag("row_count").over(w))
        .withColumn("drift_ok", row_drift(F.col("row_count"), F.col("baseline"), tolerance))
    )


def daily_validation(raw: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Standard checks per UTC day, each day's baseline being the previous calendar day's count.

    Days with no rows between the first and last day still get a (failing) row.
    """
    per_day = raw.groupBy(utc_day("sale_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        F.count_if(F.col("user_id").isNull()).cast("long").alias("_nulls"),
    )
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    full = days.join(per_day, "day", "left").select(
        "day",
        F.coalesce("_rows", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("_nulls", F.lit(0)).cast("long").alias("null_keys"),
    )
    w = Window.orderBy("day")
    full = full.withColumn("baseline", F.lag("row_count").over(w))
    checks = standard_checks(
        F.col("row_count"),
        F.create_map(F.lit("user_id"), F.col("null_keys")),
        F.array(F.lit("user_id")),
        F.col("baseline"),
        F.lit(tolerance),
    )
    v = verdict_columns(checks)
    return full.select("day", "row_count", "null_keys", "baseline", v["verdict"].alias("verdict"),
                       v["failed_checks"].alias("failed_checks"))


def daily_user_totals(raw: DataFrame) -> DataFrame:
    """Per UTC day and non-null user: amount (double sum) and row count."""
    return (
        raw.filter(F.col("user_id").isNotNull())
        .groupBy(utc_day("sale_ts").alias("day"), "user_id")
        .agg(F.sum("amount").cast("double").alias("amount"), F.count(F.lit(1)).cast("long").alias("n_rows"))
    )


def sum_reconciliation(source: DataFrame, output: DataFrame) -> DataFrame:
    """Per day: source total less keyless rows must equal the output total (as ``decimal(18,2)``).

    ``source`` is raw sales; ``output`` has ``day`` and ``amount``. NaN source amounts
    are left out of every sum and counted in ``nan_rows``; null counts as 0.
    """
    amt = money("amount")
    src = source.groupBy(utc_day("sale_ts").alias("day")).agg(
        F.coalesce(F.sum(amt), F.lit(0)).cast(TOTAL).alias("_src"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), amt)), F.lit(0)).cast(TOTAL).alias("_null"),
        F.count_if(F.isnan("amount")).cast("long").alias("_nan"),
    )
    out = output.groupBy("day").agg(F.coalesce(F.sum(money("amount")), F.lit(0)).cast(TOTAL).alias("_out"))
    zero = F.lit(0).cast(TOTAL)
    j = src.join(out, "day", "full")
    return j.select(
        "day",
        F.coalesce("_src", zero).alias("source_sum"),
        F.coalesce("_null", zero).alias("null_key_sum"),
        F.coalesce("_out", zero).alias("output_sum"),
        (F.coalesce("_src", zero) - F.coalesce("_null", zero) - F.coalesce("_out", zero)).cast(TOTAL).alias("diff"),
        F.coalesce("_nan", F.lit(0)).cast("long").alias("nan_rows"),
    ).withColumn("ok", (F.col("diff") == 0) & (F.col("nan_rows") == 0))
