"""Versions of a table: untouched files, restored states, and weekly corrections against plain Python."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pipecheck.config import Guard
from pipecheck.operators.versions import VersionedTable
from pipecheck.plans import version_jobs
from pipecheck.sources.tables import read_table


def test_a_small_change_rewrites_only_the_files_of_its_keys(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t", "id long, v string, w long", "id", file_rows=200)
    rows = spark.range(1000).selectExpr("id", "'old' v", "id w").unionAll(spark.range(7, 8).selectExpr("id", "'copy' v", "id w"))
    table.create(rows.repartition(8))
    before = table.files()
    delete = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    table.change(delete(7, 5000), spark.createDataFrame([(9, "new"), (2000, "more")], "id long, v string"), ["v"], "first")
    kept = set(table.files()) & set(before)
    assert len(before) > 2 and len(kept) == len(before) - 1
    found = {r.id: (r.v, r.w) for r in table.read().collect()}
    assert len(found) == table.read().count() == 1000 and 7 not in found and found[9] == ("new", 9) and found[2000] == ("more", None)
    assert table.restore(0) == 2 and table.files() == before and table.read(1).count() == 1000
    table.change(delete(*range(1000)), delete().selectExpr("id", "'' v"), ["v"])
    assert table.read().count() == 0 and table.read(2).count() == 1001
    with pytest.raises(Guard):
        VersionedTable(spark, f"{scratch_dir}/p", "id long", "id", "production").create(spark.range(1))


def test_landed_files_are_taken_over_without_a_copy(spark, scratch_dir):
    landed = f"{scratch_dir}/landed sales"
    spark.range(0, 900, 1, 9).selectExpr("id", "id v").write.parquet(landed)
    table = VersionedTable(spark, f"{scratch_dir}/t", "id long, v long", "id")
    table.adopt(spark.read.parquet(landed))
    before = table.files()
    table.change(spark.createDataFrame([(250,)], "id long"), None)
    table.change(None, spark.createDataFrame([(610, 0)], "id long, v long"), ["v"])
    assert len(before) == 9 and len(set(before) & set(table.files())) == 7
    assert {r.id: r.v for r in table.read().collect()} == {i: i if i != 610 else 0 for i in range(900) if i != 250}
    assert table.read().count() == 899 and spark.read.parquet(landed).count() == 900


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_weekly_versions(spark, request, which, scratch_dir):
    data_dir = request.getfixturevalue(which)
    raw, feed = (read_table(spark, data_dir, t) for t in ("raw_sales", "sale_corrections"))
    table = version_jobs.sales_versions(spark, f"{scratch_dir}/sales")
    version_jobs.apply_weeks(table, raw, feed)
    found = [tuple(r) for r in version_jobs.version_counts(table).orderBy("version").collect()]
    version_jobs.apply_weeks(table, raw, feed)
    assert len(table.versions()) == len(found)  # a rerun adds none

    def state(version, week, removed, added):
        amounts = [Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP) for rows in sales.values() for a, _ in rows if a is not None and a == a]
        users = [u for rows in sales.values() for _, u in rows]
        return (version, week, len(users), removed, added, users.count(None), sum(amounts, Decimal(0)))

    sales = {}
    for r in raw.collect():
        sales.setdefault(r.sale_id, []).append((r.amount, r.user_id))
    want = [state(0, None, 0, 0)]
    weeks = {}
    for c in {c.correction_id: c for c in feed.collect()}.values():
        day = c.corrected_at.astimezone(dt.timezone.utc).date()
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), []).append(c)
    for week, corrections in sorted(weeks.items()):
        removed, added, winners = 0, 0, {}
        for c in sorted(corrections, key=lambda c: (c.corrected_at, c.correction_id)):
            if c.sale_id is not None and c.action.strip().lower() in ("update", "insert", "delete"):
                winners[c.sale_id] = c
        for sale, c in winners.items():
            if c.action.strip().lower() == "delete":
                removed += len(sales.pop(sale, []))
            else:
                added += sale not in sales
                pick = lambda new, old: old if new is None else new
                sales[sale] = [(pick(c.amount, a), pick(c.user_id, u)) for a, u in sales.get(sale, [(None, None)])]
        want.append(state(len(want), week, removed, added))
    assert found == want


def test_weeks_write_only_the_sales_that_they_correct(spark, small_dir, scratch_dir):
    raw, feed = (read_table(spark, small_dir, t) for t in ("raw_sales", "sale_corrections"))
    feed = feed.filter("corrected_at < timestamp'2026-10-26 00:00:00+00:00'")
    at_once, in_two = (version_jobs.sales_versions(spark, f"{scratch_dir}/{name}") for name in ("once", "two"))
    version_jobs.apply_weeks(at_once, raw, feed)
    version_jobs.apply_weeks(in_two, raw, feed.filter("corrected_at < timestamp'2026-10-12 00:00:00+00:00'"))
    first = len(in_two.versions())
    version_jobs.apply_weeks(in_two, raw, feed)
    assert 1 < first < len(in_two.versions()) == len(at_once.versions())
    for table, runs in ((at_once, 1), (in_two, 2)):
        written = {f for v in table.versions() for f in table.files(v)}
        assert table.read_files(sorted(written)).count() < (runs + 0.5) * raw.count()
    assert sorted(map(tuple, version_jobs.version_counts(at_once).collect()), key=lambda r: r[0]) == sorted(
        map(tuple, version_jobs.version_counts(in_two).collect()), key=lambda r: r[0])
    assert at_once.read().exceptAll(in_two.read()).isEmpty()
