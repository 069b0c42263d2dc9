"""Deep-shallow suffix sorting: find strings of one length that start at several places.

Shallow part: multikey quicksort, eight bytes at a time, splits the suffixes by their first
``SHALLOW`` bytes. Suffixes still together have a long common prefix; comparing them byte by byte
again and again would be slow, so a blind trie orders each such group: it branches on single
byte positions and looks at a whole string only once per insertion.
"""

from __future__ import annotations

import numpy as np

#: Bytes that the multikey quicksort looks at.
SHALLOW = 32


class BlindTrie:
    """Orders strings of equal length; inner nodes hold a byte position and a child per byte."""

    def __init__(self, length: int):
        self._bits = 8 * length
        self._root = None

    def add(self, name: int, string: bytes) -> None:
        if self._root is None:
            self._root = (string, int.from_bytes(string), [name])
            return
        node = self._root
        while len(node) == 2:  # blind: bytes between the positions are not looked at
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        number = int.from_bytes(string)
        differs = number ^ node[1]
        if not differs:
            node[2].append(name)
            return
        depth = (self._bits - differs.bit_length()) // 8
        above, node_at = None, self._root
        while len(node_at) == 2 and node_at[0] < depth:
            above, node_at = node_at, node_at[1][string[node_at[0]]]
        leaf = (string, number, [name])
        if len(node_at) == 2 and node_at[0] == depth:
            node_at[1][string[depth]] = leaf
            return
        inner = (depth, {node[0][depth]: node_at, string[depth]: leaf})
        if above is None:
            self._root = inner
        else:
            above[1][string[above[0]]] = inner

    def groups(self) -> list[list[int]]:
        """Names in order of their strings; those of equal strings share a list."""
        out, stack = [], [self._root] if self._root else []
        while stack:
            node = stack.pop()
            if len(node) == 3:
                out.append(node[2])
            else:
                stack += [child for _, child in sorted(node[1].items(), key=lambda c: c[0], reverse=True)]
        return out


def sort_suffixes(text: bytes, starts: np.ndarray, length: int) -> list[list[int]]:
    """Indexes into ``starts`` in order of the ``length`` bytes there, equal strings together."""
    if not len(starts):
        return []
    data = np.frombuffer(text + bytes(8), np.uint8)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    done = 0
    while done < min(SHALLOW, length - length % 8):
        words = np.ascontiguousarray(data[starts[order][:, None] + np.arange(done, done + 8)]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((words, group))
        order, group, words = order[by], group[by], words[by]
        group = np.cumsum(np.concatenate([[0], (group[1:] != group[:-1]) | (words[1:] != words[:-1])]))
        done += 8
        if group[-1] == len(order) - 1:
            break
    out = []
    for members in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        if len(members) == 1:
            out.append([int(members[0])])
            continue
        trie = BlindTrie(length)
        for i in members.tolist():
            trie.add(i, text[starts[i] : starts[i] + length])
        out += trie.groups()
    return out
