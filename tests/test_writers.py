"""Writers: safe replacement, untouched partitions, quarantine law, idempotent rewrites."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from pipecheck.config import Guard, refuse_local_folder, run_folder
from pipecheck.operators.models import volume_anomalies
from pipecheck.operators.writers import Target, append_table, replace_table, write_partitioned
from pipecheck.operators.sales import fill_missing_users
from pipecheck.plans import repair
from pipecheck.sources.tables import read_table


def test_writers_refuse_production(spark, scratch_dir):
    df = spark.range(1)
    for writer in (replace_table, append_table):
        with pytest.raises(Guard):
            writer(df, Target(f"{scratch_dir}/t", None, "production"))


def _files(path, day):
    return sorted((f, os.path.getmtime(f)) for f in glob.glob(f"{path}/day={day}/*.parquet"))


def test_backfill_and_restore_touch_only_their_partitions(spark, small_dir, scratch_dir):
    raw = read_table(spark, small_dir, "raw_sales")
    target, saved = Target(f"{scratch_dir}/daily"), Target(f"{scratch_dir}/saved")
    write_partitioned(repair.build_on_time(raw, target), saved, ["day"])
    repair.backfill_late_days(raw, target)
    days = sorted({os.path.basename(p).split("=")[1] for p in glob.glob(f"{target.path}/day=*")})
    outside = [d for d in days if not ("2026-11-01" <= d <= "2026-11-07")]
    before = {d: _files(target.path, d) for d in outside}
    repair.restore_days(spark, target, saved, repair.RESTORE_FIRST, repair.RESTORE_LAST)
    assert {d: _files(target.path, d) for d in outside} == before
    inside = spark.read.parquet(target.path).filter(F.col("day").between("2026-11-01", "2026-11-07"))
    copy = spark.read.parquet(saved.path).filter(F.col("day").between("2026-11-01", "2026-11-07"))
    cols = ["day", "user_id", "amount", "n_rows"]
    assert inside.select(*cols).exceptAll(copy.select(*cols)).count() == 0
    assert copy.select(*cols).exceptAll(inside.select(*cols)).count() == 0


def test_quarantine_law(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_sales")
    q = repair.null_key_quarantine(spark, small_dir)
    assert q.filter(F.col("user_id").isNotNull()).count() == 0
    clean = raw.filter(F.col("user_id").isNotNull())
    both = clean.unionByName(q.drop("reason"))
    assert repair.multiset_difference(both, raw).first() == (0, 0)


def test_rewrites_are_idempotent(spark, small_dir):
    got = {r.writer: (r.rows_only_once, r.rows_only_twice, r.idempotent) for r in repair.rerun_diff(spark, small_dir).collect()}
    n = read_table(spark, small_dir, "raw_sales").count()
    assert got == {"replace_daily_sales": (0, 0, True), "merge_corrections": (0, 0, True), "append_sales": (0, n, False)}


def test_volume_anomalies(spark):
    rows = []
    for day in range(1, 31):
        for hour in (0, 12):
            n = 100 + (day % 3)
            if day == 25 and hour == 12:
                n = 400
            rows.append((2026110000 + day * 100 + hour, n))
    out = {r.batch_id: r.anomalous for r in volume_anomalies(spark.createDataFrame(rows, "batch_id long, row_count long")).collect()}
    assert out[2026112512] is True
    assert sum(out.values()) == 1


def test_append_creates_namespace_and_table(spark, scratch_dir):
    name = "appendns_" + os.path.basename(scratch_dir).replace("-", "_") + ".events"
    df = spark.createDataFrame([(1, float("nan")), (None, 2.0)], "k long, v double")
    target = Target(f"{scratch_dir}/events", name)
    append_table(df, target)
    assert spark.catalog.tableExists(name)
    append_table(df, target)
    assert spark.table(name).count() == 4
    assert spark.table(name).filter(F.isnan("v")).count() == 2


@pytest.mark.parametrize("rows", [[(1, 1.0), (1, 2.0)], [(None, 1.0)]])
def test_merge_rejects_bad_source(spark, rows):
    from pipecheck.operators.writers import MergeSourceError, merge_upsert

    target = spark.createDataFrame([(1, 0.0)], "sale_id long, amount double")
    source = spark.createDataFrame(rows, "sale_id long, amount double")
    with pytest.raises(MergeSourceError):
        merge_upsert(target, source, ["sale_id"], ["amount"]).collect()


def test_append_reaches_a_table_that_lives_elsewhere(spark, scratch_dir):
    name = "append_" + run_folder(spark, "t").rsplit("-", 1)[-1]
    append_table(spark.range(3), Target(f"{scratch_dir}/first", name, "staging"))
    append_table(spark.range(2), Target(f"{scratch_dir}/second", name, "staging"))
    assert spark.table(name).count() == 5


def test_failed_replace_keeps_the_old_table(spark, scratch_dir):
    name = "replace_" + run_folder(spark, "t").rsplit("-", 1)[-1]
    target = Target(f"{scratch_dir}/t", name)
    replace_table(spark.range(3), target)
    with pytest.raises(Exception, match="broken row"):
        replace_table(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")).alias("id")), target)
    assert spark.table(name).count() == 3
    replace_table(spark.table(name).filter("id > 0"), target)  # reads the table that it replaces
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2]


def test_partitions_get_few_files(spark, scratch_dir):
    rows = spark.range(0, 4000, 1, 16).select("id", (F.col("id") % 20).alias("day"))
    write_partitioned(rows, Target(f"{scratch_dir}/p"), ["day"])
    assert len(glob.glob(f"{scratch_dir}/p/day=*/*.parquet")) == 20


def test_missing_users_are_filled(spark):
    raw = spark.createDataFrame([(1, None, 1.0), (2, None, 1.0), (2, 7, 2.0), (3, None, 1.0), (3, 7, 1.0), (3, 8, 1.0), (None, None, 5.0)], "sale_id long, user_id long, amount double")
    feed = spark.createDataFrame([(1, 1, " Update", 1.0, 5, 1), (2, 1, "insert", 1.0, 6, 2), (3, 1, "insert", 1.0, None, 3), (4, 1, "delete", 1.0, 9, 4)],
                                 "correction_id long, sale_id long, action string, amount double, user_id long, corrected_at long")
    filled = fill_missing_users(raw, feed)
    expected = [(None, None, 5.0), (1, 6, 1.0), (2, 7, 1.0), (2, 7, 2.0), (3, None, 1.0), (3, 7, 1.0), (3, 8, 1.0)]
    assert sorted(map(tuple, filled.collect()), key=str) == sorted(expected, key=str)
    assert repair.multiset_difference(filled, fill_missing_users(filled, feed)).first() == (0, 0)


def test_feed_is_applied_archived_and_emptied(spark, scratch_dir):
    raw = spark.createDataFrame([(1, 1, 1.0, "a"), (1, 1, 1.0, "a"), (2, 1, 1.0, "b"), (None, 1, 1.0, "c")], "sale_id long, user_id long, amount double, note string")
    feed = spark.createDataFrame(
        [(1, 1, "update", 9.0, None, 1), (2, 2, "insert", 5.0, 5, 1), (3, 2, "DELETE ", None, None, 1), (4, 3, "update", 4.0, 4, 1),
         (5, 4, "delete", None, None, 1), (6, None, "update", 1.0, 1, 1), (7, 1, None, 1.0, 1, 9), (1, 1, "update", 9.0, None, 1)],
        "correction_id long, sale_id long, action string, amount double, user_id long, corrected_at long")
    sales, archive, staging = (Target(f"{scratch_dir}/{t}") for t in ("sales", "archive", "feed"))
    out = repair.close_feed(raw, feed, sales, archive, staging)
    assert {r.correction_id: r.outcome for r in out.collect()} == {
        1: "updated", 2: "superseded", 3: "deleted", 4: "inserted", 5: "not_found", 6: "no_key", 7: "bad_action"}
    assert out.count() == 7
    got = spark.read.parquet(f"{sales.path}/version-*").select("sale_id", "user_id", "amount", "note")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, 1, 9.0, "a"), (1, 1, 9.0, "a"), (3, 4, 4.0, None), (None, 1, 1.0, "c")], key=str)
    emptied = spark.read.parquet(f"{staging.path}/version-*")
    assert emptied.count() == 0 and emptied.columns == feed.columns


def test_clusters_need_shared_storage():
    refuse_local_folder("local[4]", "file:/tmp/warehouse")
    refuse_local_folder("yarn", "hdfs://store/warehouse")
    with pytest.raises(ValueError, match="shared storage"):
        refuse_local_folder("yarn", "file:/tmp/warehouse")


def test_difference_counts_copies_and_tells_nulls_apart(spark):
    nan, schema = float("nan"), "a string, b string, c double"
    once = spark.createDataFrame([("x", None, 1.0), (None, None, nan), ("y", "y", 0.0), ("y", "y", 0.0)], schema)
    twice = spark.createDataFrame([(None, "x", 1.0), (None, None, nan), ("y", "y", -0.0), ("z", "y", None), ("z", "y", None)], schema)
    assert repair.multiset_difference(once, twice).first() == (2, 3)
    assert repair.multiset_difference(twice, twice).first() == (0, 0)
