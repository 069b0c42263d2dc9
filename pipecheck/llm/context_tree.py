"""Context-tree weighting over bytes, from a table of byte strings and their counts.

A byte is eight binary decisions, and each decision has a tree of contexts: no byte before it,
one, two, up to ``DEPTH``. Every node estimates its next bit from its own counts (Krichevsky and
Trofimov: add one half) and weighs that estimate against those of longer contexts by how well
either has predicted the node's own data. No depth is chosen; all take part.

A string is held as a number: the predicted byte lowest, the byte before it next, and so on.
"""

from __future__ import annotations

import numpy as np

DEPTH = 6
#: Contexts of fewer bytes than this are shared by strings of many tasks and summed up apart.
LOCAL = 2


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after eight steps up, right to 1e-10 for x >= 0.5."""
    steps = np.ones_like(x)
    for k in range(8):
        steps *= x + k
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(steps)


#: ``log_gamma`` of n + 1/2 and n + 1 for small counts n, which most nodes have.
_SMALL = 4096
_HALVES, _WHOLES = (log_gamma(np.arange(_SMALL) + step) for step in (0.5, 1.0))


def _log_gamma_of(counts: np.ndarray, step: float, table: np.ndarray) -> np.ndarray:
    out = table[np.minimum(counts, _SMALL - 1).astype(np.int64)]
    large = np.flatnonzero(counts >= _SMALL)
    out[large] = log_gamma(counts[large] + step)
    return out


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a node's own bits."""
    return _log_gamma_of(zeros, 0.5, _HALVES) + _log_gamma_of(ones, 0.5, _HALVES) - _log_gamma_of(zeros + ones, 1.0, _WHOLES) - np.log(np.pi)


def weigh(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log of the evenly weighted probability, and the weight that falls to the node's own estimate."""
    both = np.logaddexp(own, longer) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


def nodes(strings: np.ndarray, bit: int, depth: int) -> np.ndarray:
    """The node of decision ``bit`` at ``depth`` for each string: its context and the bits before."""
    context = (strings >> 8) & ((1 << 8 * depth) - 1)
    return context << 8 | ((strings & 255) | 256) >> (8 - bit)


def in_order(strings: np.ndarray) -> dict[int, np.ndarray]:
    """Per depth, an order of the strings in which the nodes of every decision lie together."""
    return {depth: np.argsort(strings & ((1 << 8 * (depth + 1)) - 1)) for depth in range(DEPTH, LOCAL - 1, -1)}


def local_tree(strings: np.ndarray, counts: np.ndarray, bit: int, orders: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of each string's ``bit`` from contexts of ``LOCAL`` bytes and more.

    ``strings`` must hold every string that shares the ``LOCAL`` bytes before it with one of them;
    ``orders`` is what ``in_order`` gives for them. Also returns the nodes of ``LOCAL`` bytes and the log
    probability of all data below each.
    """
    value = (strings >> (7 - bit)) & 1
    hits = counts * value
    at, levels, below = np.empty(strings.size, np.int64), [], None
    for depth, order in orders.items():
        node = nodes(strings[order], bit, depth)
        new = np.concatenate([np.ones(min(1, node.size), bool), node[1:] != node[:-1]])
        first = np.flatnonzero(new)
        at[order] = np.cumsum(new) - 1
        ones, total = np.add.reduceat(hits[order], first), np.add.reduceat(counts[order], first)
        own = log_estimate(total - ones, ones)
        chance = (np.where(value, ones[at], (total - ones)[at]) + 0.5) / (total[at] + 1)
        if below is None:
            data, weight = own, np.ones_like(own)
        else:
            # Any string of a longer context leads to the node above it.
            data, weight = weigh(own, np.bincount(at[below[0]], below[1], first.size))
        levels.append((chance, weight[at]))
        below = order[first], data
    mixed = levels[0][0]
    for chance, weight in levels[1:]:
        mixed = weight * chance + (1 - weight) * mixed
    return mixed, node[first], data


def top_tree(contexts: np.ndarray, zeros: np.ndarray, ones: np.ndarray, logs: np.ndarray) -> dict[int, np.ndarray]:
    """Nodes of no and one byte of context, at most 65,535: per depth own chance of a one, and weight.

    Rows are the nodes of one byte; ``logs`` sums up the log probabilities of the longer contexts.
    """
    out = {}
    place = contexts
    for depth in (1, 0):
        size = 1 << 8 * (depth + 1)
        place = place & (size - 1)
        total = [np.bincount(place, x, size) for x in (zeros, ones, logs)]
        data, weight = weigh(log_estimate(total[0], total[1]), total[2])
        out[depth] = np.stack([(total[1] + 0.5) / (total[0] + total[1] + 1), weight])
        place, zeros, ones, logs = np.arange(size), total[0], total[1], data
    return out


def log10_chances(strings: np.ndarray, counts: np.ndarray, top: dict[int, np.ndarray]) -> np.ndarray:
    """Log10 probability of each string's last byte after the bytes before it."""
    out, orders = np.zeros(strings.size), in_order(strings)
    for bit in range(8):
        mixed, _, _ = local_tree(strings, counts, bit, orders)
        value = (strings >> (7 - bit)) & 1
        for depth in (1, 0):
            one, weight = top[depth][:, nodes(strings, bit, depth)]
            mixed = weight * np.where(value, one, 1 - one) + (1 - weight) * mixed
        out += np.log10(mixed)
    return out
