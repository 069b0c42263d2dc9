"""Rebuild order and key discovery, against definitions tried out directly."""

import random

import pytest

from pipecheck.operators.keys import minimal_keys
from pipecheck.operators.rebuild import rebuild_steps
from pipecheck.sources.tables import read_table


def reach(edges, start):
    found, level = set(), {start}
    while level:
        level = {b for a, b in edges if a in level} - found
        found |= level
    return found


def expected_steps(edges, changed):
    below = {x: reach(edges, x) for x in {*changed, *(y for e in edges for y in e)}}
    affected = set(changed).union(*(below[x] for x in changed))
    group = {x: min([x, *(y for y in below[x] if x in below[y])]) for x in affected}
    step = dict.fromkeys(group.values(), 1)
    for _ in step:
        for a, b in edges:
            if a in affected and group[a] != group[b]:
                step[group[b]] = max(step[group[b]], step[group[a]] + 1)
    return {(x, g, list(group.values()).count(g), step[g]) for x, g in group.items()}


def test_steps_follow_all_dependencies():
    rng = random.Random(3)
    for size in (4, 8, 12):
        for _ in range(40):
            names = [f"m{i:02}" for i in range(size)]
            edges = {(rng.choice(names), rng.choice(names)) for _ in range(size + rng.randrange(4))}
            changed = rng.sample(names, 2)
            assert set(rebuild_steps(edges, changed)) == expected_steps(edges, changed)


def test_table_without_a_key_and_empty_table(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None), (1, "x"), (1, "x")], "a long, b string")
    assert minimal_keys(rows, f"{scratch_dir}/a") == (2, [])
    assert minimal_keys(rows.limit(0), f"{scratch_dir}/b") == (0, [])


def test_sets_around_a_near_key_are_checked_among_its_repeated_rows(spark, scratch_dir):
    rows = spark.range(5000).selectExpr("if(id < 40, id div 2, id) a", "id % 7 b", "id % 2 c", "cast(id % 20 as string) d")
    n, keys = minimal_keys(rows, scratch_dir)
    assert (n, keys) == (5000, [("a", "b"), ("a", "c"), ("a", "d")])
    assert spark.read.parquet(f"{scratch_dir}/alike/a").count() == 40
