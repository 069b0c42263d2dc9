"""A robust-pruned neighbour graph over unit vectors, searched greedily from its medoid."""

from __future__ import annotations

import numpy as np

#: Neighbours kept per vector, near candidates looked at, and far ones drawn at random.
DEGREE, NEAR, FAR = 24, 64, 32
#: A near candidate goes when a kept neighbour is this much closer to it than the vector itself.
SLACK = 1.2
#: Steps that every search takes; it goes on while it finds vectors in range.
STEPS = 40


def build(x: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Outgoing neighbours of each row of ``x``.

    Each vector keeps its nearest candidate, drops those that the kept one covers, and goes on
    with the rest. Random far candidates survive that inside a tight group, so groups stay joined.
    """
    n = len(x)
    random = np.random.default_rng(seed)
    kept = np.full((n, DEGREE), -1)
    for start in range(0, n, 512):
        rows = np.arange(start, min(n, start + 512))
        alike = x[rows] @ x.T
        alike[np.arange(len(rows)), rows] = -2
        near = np.argpartition(-alike, min(NEAR, n - 1), axis=1)[:, :NEAR]
        candidates = np.concatenate([near, random.integers(0, n, (len(rows), FAR))], axis=1)
        own = np.take_along_axis(alike, candidates, axis=1)
        order = np.argsort(-own, axis=1)
        candidates, own = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(own, order, axis=1)
        alive = own > -2
        apart = np.sqrt(np.maximum(0, 2 - 2 * own))
        vectors = x[candidates]
        for k in range(DEGREE):
            some = np.flatnonzero(alive.any(axis=1))
            if not some.size:
                break
            best = alive[some].argmax(axis=1)
            kept[rows[some], k] = candidates[some, best]
            between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("qcd,qd->qc", vectors[some], vectors[some, best])))
            alive[some] &= SLACK * between > apart[some]
            alive[some, best] = False
    return [row[row >= 0] for row in kept]


def search(x: np.ndarray, neighbours: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, of rows whose cosine reaches ``threshold``, found from every row."""
    n = len(x)
    sizes = np.array([len(a) for a in neighbours])
    flat, first = np.concatenate([*neighbours, np.empty(0, np.int64)]).astype(np.int64), np.cumsum(sizes) - sizes
    medoid = int((x @ x.mean(axis=0)).argmax())
    # The walk uses single precision and a little slack; each pair is verified in double.
    exact, x, reach = x, x.astype(np.float32), np.float32(threshold - 1e-5)
    pairs = []
    for start in range(0, n, 512):
        queries = np.arange(start, min(n, start + 512))
        alike = np.full((len(queries), n), -2, np.float32)
        opened = np.zeros(alike.shape, bool)
        alike[:, medoid] = x[queries] @ x[medoid]
        step = 0
        while True:
            closed = np.where(opened, np.float32(-3), alike)
            at, node = np.nonzero(closed >= reach)
            if step < STEPS:
                best = closed.argmax(axis=1)
                more = np.flatnonzero(closed[np.arange(len(queries)), best] > -2)
                at, node = np.concatenate([at, more]), np.concatenate([node, best[more]])
            if not at.size:
                break
            step += 1
            opened[at, node] = True
            count = sizes[node]
            places = np.repeat(first[node] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            new = np.unique(np.repeat(at, count) * n + flat[places])
            at, node = new // n, new % n
            unseen = alike[at, node] == -2
            at, node = at[unseen], node[unseen]
            alike[at, node] = np.einsum("pd,pd->p", x[queries[at]], x[node])
        at, node = np.nonzero(alike >= reach)
        at = queries[at]
        pairs.append(np.unique(np.minimum(at, node)[at != node] * n + np.maximum(at, node)[at != node]))
    found = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
    a, b = found // n, found % n
    true = np.einsum("pd,pd->p", exact[a], exact[b]) >= threshold
    return a[true], b[true]
