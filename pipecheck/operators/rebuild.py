"""Order in which to rebuild assets, so that each comes after all it depends on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame


def _finished(start: str, following: Mapping[str, Iterable[str]], seen: set[str]) -> Iterator[str]:
    """Unseen ids reachable from ``start``, each after all that it leads to."""
    seen.add(start)
    way = [(start, iter(following.get(start, ())))]
    while way:
        for to in way[-1][1]:
            if to not in seen:
                seen.add(to)
                way.append((to, iter(following.get(to, ()))))
                break
        else:
            yield way.pop()[0]


def rebuild_steps(edges: Iterable[tuple[str, str]], changed: Iterable[str]) -> list[tuple[str, str, int, int]]:
    """(asset, group, group size, step) of the changed assets and all downstream of them.

    Assets that can reach each other are one group, named after its least member. A group's step is one more
    than the greatest step among those with an edge into it.
    """
    children: dict[str, list[str]] = {}
    for parent, child in edges:
        children.setdefault(parent, []).append(child)
    seen: set[str] = set()
    order = [x for start in changed if start not in seen for x in _finished(start, children, seen)]
    parents: dict[str, list[str]] = {}
    for parent in order:
        for child in children.get(parent, ()):
            parents.setdefault(child, []).append(parent)
    # Against the edges, the last one finished reaches its own group only; groups come in order of dependence.
    grouped: set[str] = set()
    step_of: dict[str, int] = {}
    out = []
    for start in reversed(order):
        if start in grouped:
            continue
        group = list(_finished(start, parents, grouped))
        step = 1 + max((step_of[p] for x in group for p in parents.get(x, ()) if p in step_of), default=0)
        step_of.update(dict.fromkeys(group, step))
        out += [(x, min(group), len(group), step) for x in group]
    return out


def rebuild_plan(edges: DataFrame, changed: DataFrame) -> DataFrame:
    """The rebuild steps of every manifest with changed nodes (``manifest_id, uid``).

    A task orders one manifest's graph at a time. A manifest is a single document, read whole from one row
    before, so its graph always fits.
    """
    def plan(edges: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        nodes = set(changed["uid"])
        rows = rebuild_steps(zip(edges["parent"], edges["child"]), sorted(nodes))
        out = pd.DataFrame(rows, columns=["uid", "group_id", "group_size", "step"])
        return out.assign(manifest_id=changed["manifest_id"].iloc[0] if len(changed) else None, is_changed=out["uid"].isin(nodes))

    needed = edges.join(changed.select("manifest_id").distinct(), "manifest_id", "left_semi")
    return needed.groupBy("manifest_id").cogroup(changed.groupBy("manifest_id")).applyInPandas(
        plan, "manifest_id long, uid string, is_changed boolean, group_id string, group_size long, step int")
