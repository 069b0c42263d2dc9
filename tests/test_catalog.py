"""Statistics of tables found by name, replaced tables under their names, and a feed that is closed twice."""

import math

from pipecheck.operators.catalog import catalog_statistics
from pipecheck.operators.writers import Target, replace_table
from pipecheck.plans import repair
from pipecheck.sources import manifests as M
from pipecheck.sources.tables import read_table

SPEC = "issue_id string, status string, catalog string, table_name string, key_columns array<string>, sum_columns array<string>"


def test_any_table_of_the_catalog_is_read(spark, scratch_dir):
    replace_table(spark.createDataFrame([(1, None, 2.5), (None, "", None)], "a long, b string, c double"), Target(f"{scratch_dir}/t", "found.later"))
    broken = Target(f"{scratch_dir}/broken", "found.broken")
    replace_table(spark.range(1), broken)
    spark.sql(f"ALTER TABLE found.broken SET LOCATION '{scratch_dir}/nowhere'")
    specs = [
        ("x", "ok", None, "found.later", ["a", "b", "a"], ["c"]), ("text", "ok", "default", "found.later", [], ["b"]), ("gone", "ok", None, "found.never", [], []),
        ("lost", "ok", None, "found.broken", ["id", "other"], []), ("bad", "malformed", None, None, None, None), ("prod", "ok", "production", "found.later", [], [])]
    found = catalog_statistics(spark, spark.createDataFrame(specs, SPEC), {"default": "spark_catalog"}).collect()
    errors = {(i, "error", "", None) for i in ("text", "gone", "lost", "prod")}
    assert set(map(tuple, found)) == errors | {("x", "row_count", "", 2.0), ("x", "null_count", "a", 1.0), ("x", "null_count", "b", 1.0), ("x", "sum", "c", 2.5)}


def test_replaced_table_shows_its_new_columns(spark, scratch_dir):
    target = Target(f"{scratch_dir}/t", "staging.changing")
    replace_table(spark.createDataFrame([(1,)], "id long"), target)
    replace_table(spark.createDataFrame([("x", 2.0)], "name string, price double"), target)
    assert [tuple(r) for r in spark.table("staging.changing").collect()] == [("x", 2.0)]


def test_closing_an_emptied_feed_changes_nothing(spark, small_dir, scratch_dir):
    raw, feed = (read_table(spark, small_dir, t) for t in ("raw_sales", "sale_corrections"))
    sales, archive, staging = (Target(f"{scratch_dir}/{t}", f"closing.{t}") for t in ("sales", "archive", "feed"))
    first = {tuple(r) for r in repair.close_feed(raw, feed, sales, archive, staging).collect()}
    table = lambda t: sorted(map(str, spark.table(t.name).collect()))
    before = table(sales)
    again = repair.close_feed(spark.table(sales.name), spark.table(staging.name), sales, archive, staging)
    assert len(first) == feed.count() and {tuple(r) for r in again.collect()} == first and table(sales) == before


def test_damaged_manifest_entries_cost_no_others(spark):
    # Made-up manifests with one damage each.
    good = '"a": {"path": "a.sql", "resource_type": "model"}'
    texts = ['{"nodes": {%s, "b": 3}, "child_map": {"a": ["b", 1, null, "b"], "d": "x", "e": null}}' % good, '{"nodes": {%s}, "child_map": {}} rest' % good,
             "{'child_map': {}}", '{"nodes": [1], "child_map": {"a": ["b"]}}', "[]", None]
    parsed = M.parse_manifests(spark.createDataFrame([(i, "p", None, t) for i, t in enumerate(texts)], "manifest_id long, project string, generated_at timestamp, content string"))
    edges = M.manifest_edges(parsed)
    assert sorted(map(tuple, edges.collect())) == [(0, "a", "b"), (3, "a", "b")]
    assert sorted(tuple(r)[2:] for r in M.manifest_nodes(parsed).collect()) == sorted([(0, "a", None, "a.sql", "model"), (1, "b", None, None, None)])
    health = {r.manifest_id: (r.status, r.n_nodes, r.n_edges) for r in M.manifest_health(parsed, edges).collect()}
    assert health == {0: ("ok", 2, 1), 1: ("corrupt", None, None), 2: ("corrupt", None, None), 3: ("ok", 0, 1), 4: ("corrupt", None, None), 5: ("missing", None, None)}


def test_partitioned_jobs_return_nothing_for_empty_sales(spark, small_dir, scratch_dir):
    read_table(spark, small_dir, "raw_sales").limit(0).write.parquet(f"{scratch_dir}/raw_sales.parquet")
    for job in (repair.daily_partition_backfill, repair.partition_restore, repair.sum_reconciliation):
        assert job(spark, scratch_dir).count() == 0
