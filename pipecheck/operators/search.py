"""Searches within one manifest's graph, for tasks that hold its edges as Arrow columns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _numbered(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct ids of all columns in binary order, and each column as positions among them."""
    columns = [c.cast(pa.string()) for c in columns]
    names = pc.unique(pa.chunked_array([x for c in columns for x in c.chunks], pa.string()))
    names = names.take(pc.array_sort_indices(names))
    return names, [pc.index_in(c, names).to_numpy().astype(np.int64) for c in columns]


@dataclass
class Graph:
    """Edges sorted by their start: those of node ``i`` lead to ``to[first[i]:first[i + 1]]``."""

    first: np.ndarray
    to: np.ndarray

    @classmethod
    def of(cls, start: np.ndarray, to: np.ndarray, size: int) -> Graph:
        order = np.argsort(start, kind="stable")
        return cls(np.searchsorted(start[order], np.arange(size + 1)), to[order])

    def distances(self, roots: np.ndarray, closed: np.ndarray | None = None) -> np.ndarray:
        """Fewest edges (at least 1) from each root (rows) to each node (columns), 0 if there is no way.

        All roots advance together, a level at a time. ``closed`` nodes are never entered.
        """
        size = len(self.first) - 1
        far = np.zeros((len(roots), size), np.int32)
        if closed is not None:
            far[:, closed] = -1
        flat, at, level = far.reshape(-1), np.arange(len(roots)) * size + roots, 0
        while len(at):
            level += 1
            node = at % size
            n = self.first[node + 1] - self.first[node]
            edge = np.arange(n.sum()) + np.repeat(self.first[node] - np.cumsum(n) + n, n)
            at = np.repeat(at - node, n) + self.to[edge]
            at = np.unique(at[flat[at] == 0])
            flat[at] = level
        return np.maximum(far, 0)


def reached_pairs(roots: pa.Table, edges: pa.Table) -> pa.Table:
    """``manifest_id, root, node, distance`` for all that ``roots`` (root) reach over ``edges`` (start, to)."""
    names, (root, start, to) = _numbered(roots["root"], edges["start"], edges["to"])
    far = Graph.of(start, to, len(names)).distances(root)
    row, node = np.nonzero(far)
    manifest = pa.repeat(roots["manifest_id"][0], len(row)) if len(roots) else pa.array([], pa.int64())
    return pa.table({
        "manifest_id": manifest, "root": names.take(pa.array(root[row])), "node": names.take(pa.array(node)),
        "distance": pa.array(far[row, node], pa.int32())})


def estimated_reach(edges: pa.Table, enough: int, batch: int = 256) -> pa.Table:
    """``manifest_id, node, approx``: about how many ids with a ``hash`` each node of ``edges`` (parent, child, hash) reaches.

    Ids are looked at in the order of their hashes, each from its ancestors' side. A node that has met ``enough``
    of them is left out from then on: the share of the hash range seen so far tells how many there are in all, with
    a standard error of 1 / sqrt(enough). Nodes that reach fewer are counted exactly. So a node is entered
    little more than ``enough`` times, however much it reaches.
    """
    names, (parent, child) = _numbered(edges["parent"], edges["child"])
    upwards, size = Graph.of(child, parent, len(names)), len(names)
    counted = edges["hash"].is_valid().to_numpy()
    ids, first = np.unique(child[counted], return_index=True)
    hashes = edges["hash"].drop_null().to_numpy()[first]
    order = np.argsort(hashes)
    ids, share = ids[order], (hashes[order].astype(float) + 2.0**63) / 2.0**64
    met, approx, done = np.zeros(size, np.int64), np.zeros(size), np.zeros(size, bool)
    for i in range(0, len(ids), batch):
        met += (upwards.distances(ids[i:i + batch], done) > 0).sum(axis=0)
        last = i + batch >= len(ids)
        full = ~done & (met >= enough) & (not last)
        approx[full] = np.rint(met[full] / share[min(i + batch, len(ids)) - 1])
        done |= full
        if done.all():
            break
    approx[~done] = met[~done]
    return pa.table({"manifest_id": pa.repeat(edges["manifest_id"][0], size), "node": names, "approx": approx})


def clusters(ids: pa.Table, edges: pa.Table) -> pa.Table:
    """``manifest_id, node_id, component, component_size``: ids joined by ``edges`` (parent, child) in either direction."""
    names, (_, a, b) = _numbered(ids["node_id"], edges["parent"], edges["child"])
    label = np.arange(len(names))
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        np.minimum.at(least, label, least.copy())  # a cluster's first id hears of what any of its members met
        least = least[least]
        if (least == label).all():
            break
        label = least
    manifest = (ids if len(ids) else edges)["manifest_id"][0]
    return pa.table({
        "manifest_id": pa.repeat(manifest, len(names)), "node_id": names, "component": names.take(pa.array(label)),
        "component_size": np.bincount(label, minlength=len(names))[label].astype(np.int64)})
