"""Self-join of token sets by Jaccard similarity over a tree of bitmaps, in one task's memory."""

from __future__ import annotations

import numpy as np

LEAF = 16  # sets under a lowest node
FANOUT = 8  # nodes under a higher node
PAIRS = 1 << 14  # node pairs expanded at once


class Families:
    """Union-find over set numbers; the smallest number names a family."""

    def __init__(self, labels: np.ndarray):
        _, self.parent = np.unique(labels, return_inverse=True)
        firsts = np.full(self.parent.max() + 1, len(labels))
        np.minimum.at(firsts, self.parent, np.arange(len(labels)))
        self.parent = firsts[self.parent]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def flat(self) -> np.ndarray:
        while (self.parent[self.parent] != self.parent).any():
            self.parent = self.parent[self.parent]
        return self.parent

    def join(self, i: int, j: int) -> None:
        a, b = sorted((self.find(i), self.find(j)))
        self.parent[b] = a


class _Level:
    """Bitmaps and size ranges of one level's nodes; ``slack`` bounds tokens minus set bits."""

    def __init__(self, bits, low, slack):
        self.bits, self.low, self.slack = bits, low, slack

    def above(self, fanout: int) -> "_Level":
        starts = np.arange(0, len(self.low), fanout)
        return _Level(np.bitwise_or.reduceat(self.bits, starts), np.minimum.reduceat(self.low, starts),
                      np.maximum.reduceat(self.slack, starts))

    def possible(self, i, j, percent: int) -> np.ndarray:
        """Whether any set under node i may reach ``percent`` with any set under node j.

        Two sets share at most as many tokens as the nodes share bits, plus the tokens that
        fell on a bit already taken. They need percent * (sizes) / (100 + percent) of them.
        """
        shared = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1, dtype=np.int64)
        most = shared + np.minimum(self.slack[i], self.slack[j])
        return (100 + percent) * most >= percent * (self.low[i] + self.low[j])


def link_families(sets: list[np.ndarray], percent: int, labels: np.ndarray | None = None) -> np.ndarray:
    """The family of every set: the number of the smallest set reachable over links.

    ``sets`` are sorted arrays of distinct 64-bit hashes. Two sets link when 100 * shared >=
    ``percent`` * united; empty sets link with nothing. ``labels`` names families known from
    elsewhere; pairs inside one family are not compared again.
    """
    n = len(sets)
    families = Families(np.arange(n) if labels is None else labels)
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.lexsort((np.array([s[0] if len(s) else 0 for s in sets], np.uint64), sizes))
    order = order[sizes[order] > 0]
    if len(order) < 2:
        return families.flat()
    width = int(min(1 << 14, max(256, 1 << int(4 * np.median(sizes[order])).bit_length())))
    bits = np.zeros((len(order), width // 64), np.uint64)
    row = np.repeat(np.arange(len(order)), sizes[order])
    tokens = np.concatenate([sets[i] for i in order])
    at = tokens % np.uint64(width)
    np.bitwise_or.at(bits, (row, (at >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (at & np.uint64(63)))
    slack = sizes[order] - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [_Level(bits, sizes[order], slack)]
    levels.append(levels[0].above(LEAF))
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above(FANOUT))

    def verify(i: np.ndarray, j: np.ndarray) -> None:
        for a, b in zip(order[i], order[j]):
            if families.find(a) != families.find(b):
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * shared >= percent * (sizes[a] + sizes[b] - shared):
                    families.join(a, b)

    # Node pairs wait on a stack, so that near neighbours join first and later pairs whose
    # sets are one family already are skipped without a look at their tokens.
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, i, j = stack.pop()
        if len(i) > PAIRS:
            stack += [(depth, i[PAIRS:], j[PAIRS:]), (depth, i[:PAIRS], j[:PAIRS])]
            continue
        if depth == 0:
            known = families.flat()[order]
            open_ = (i < j) & (known[i] != known[j])
            i, j = i[open_], j[open_]
            keep = levels[0].possible(i, j, percent)
            verify(i[keep], j[keep])
            continue
        keep = levels[depth].possible(i, j, percent) if depth < len(levels) - 1 else np.ones(len(i), bool)
        i, j = i[keep], j[keep]
        fanout = LEAF if depth == 1 else FANOUT
        below = np.arange(fanout)
        i, j = np.broadcast_arrays((i[:, None] * fanout + below)[:, :, None], (j[:, None] * fanout + below)[:, None, :])
        i, j = i.ravel(), j.ravel()
        inside = (i <= j) & (j < len(levels[depth - 1].low))
        i, j = i[inside], j[inside]
        near = np.argsort(j - i, kind="stable")
        stack.append((depth - 1, i[near], j[near]))
    return families.flat()
