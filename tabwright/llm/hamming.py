"""Links between 64-bit fingerprints that differ in few bits, from a hierarchical index.

Fingerprints are sorted by Gray rank, so that neighbours share long bit patterns. A node stands
for consecutive fingerprints and holds the bits they all agree on; a child holds only those its
parent lacks. A search goes down the tree adding up the differences: a node over the limit is
pruned with all below it, and a node whose members are all surely within it is taken whole.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Most (query, node) pairs expanded at once.
FRONTIER = 1 << 20


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence of 64-bit numbers."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Nodes of one height: their first child or fingerprint, size, agreed bits and pattern."""

    def __init__(self, starts, all_set, any_set, n_below):
        self.starts = starts
        self.sizes = np.diff(np.append(starts, n_below))
        self.pattern = all_set
        self.agreed = ~(all_set ^ any_set)


def _levels(groups: np.ndarray, codes: np.ndarray) -> list[_Level]:
    """From the fingerprints up to one node for each group."""
    every = np.arange(len(codes))
    levels = [_Level(every, codes, codes, len(codes))]
    while True:
        first = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
        if len(first) == len(groups) and len(levels) > 1:
            return levels
        place = np.arange(len(groups)) - np.repeat(first, np.diff(np.append(first, len(groups))))
        starts = np.flatnonzero(place % FANOUT == 0)
        below = levels[-1]
        all_set = np.bitwise_and.reduceat(below.pattern, starts)
        any_set = np.bitwise_or.reduceat(below.pattern | ~below.agreed, starts)
        levels.append(_Level(starts, all_set, any_set, len(groups)))
        groups = groups[starts]


class Forest:
    """Disjoint sets over array positions, merged by arrays of links."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while True:
                further = root[root]
                if np.array_equal(further, root):
                    break
                root[:] = further


def linked_groups(groups: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Sets of codes joined by links of at most ``radius`` bits within a group.

    Returns the codes that have a partner, each beside one code that stands for its set: as many
    links as codes, however many pairs a set has. ``codes`` are unsigned 64-bit and distinct
    within a group.
    """
    if not len(codes):
        return codes, codes
    order = np.lexsort((gray_rank(codes), groups))
    groups, codes = groups[order], codes[order]
    levels = _levels(groups, codes)
    sets = Forest(len(codes))
    _, top = np.unique(groups, return_inverse=True)
    whole = [np.zeros(len(level.starts), bool) for level in levels]
    spans = [np.arange(len(codes))]  # the first fingerprint below each node
    for level in levels[1:]:
        spans.append(spans[-1][level.starts])
    step = FRONTIER // FANOUT
    height = len(levels) - 1
    queries = np.arange(len(codes))
    work = [
        (height, queries[i : i + step], top[i : i + step], np.zeros(len(queries[i : i + step]), np.uint8))
        for i in range(0, len(codes), step)
    ]
    while work:
        height, query, node, so_far = work.pop()
        if len(query) > step:
            half = len(query) // 2
            work.append((height, query[:half], node[:half], so_far[:half]))
            work.append((height, query[half:], node[half:], so_far[half:]))
            continue
        level, below = levels[height], levels[height - 1]
        sizes = level.sizes[node]
        parent = np.repeat(node, sizes)
        within = np.arange(len(parent)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        child = level.starts[parent] + within
        query = np.repeat(query, sizes)
        new_bits = below.agreed[child] & ~(level.agreed[parent])
        differing = np.bitwise_count((codes[query] ^ below.pattern[child]) & new_bits)
        # bits agreed at the top are the same for query and node, so nothing is missed there
        so_far = np.repeat(so_far, sizes) + differing
        near = so_far <= radius
        query, child, so_far = query[near], child[near], so_far[near]
        sure = so_far + np.bitwise_count(~below.agreed[child]) <= radius
        sets.link(query[sure], spans[height - 1][child[sure]])
        whole[height - 1][child[sure]] = True
        if height > 1 and not sure.all():
            work.append((height - 1, query[~sure], child[~sure], so_far[~sure]))
    for height in range(1, len(levels)):
        # all members of a node taken whole are linked to the same query
        taken = np.flatnonzero(whole[height])
        ends = np.append(spans[height], len(codes))[taken + 1]
        sizes = ends - spans[height][taken]
        first = np.repeat(spans[height][taken], sizes)
        member = first + np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        sets.link(first, member)
    partnered = np.flatnonzero(sets.root != np.arange(len(codes)))
    return codes[partnered], codes[sets.root[partnered]]
