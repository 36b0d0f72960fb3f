"""A hierarchical index over 64-bit fingerprints in Gray order.

Fingerprints sorted by their rank in the binary-reflected Gray sequence have
neighbours that differ in few bits. Runs of them form the leaves of a tree. Each
node keeps the bits that all fingerprints below it share, less those its parent
already has. A search walks down from the roots, adding up the differences in
those bits; once the sum passes the limit, everything below is out of reach.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
QUERIES_AT_ONCE = 4096


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the binary-reflected Gray sequence."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Component labels after linking left[i] with right[i]; a label is its component's smallest member."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


class GrayIndex:
    """Fingerprints of several groups, indexed so that a search stays within its group.

    Rows must be sorted by (group, Gray rank).
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        self.fingerprints = fingerprints
        self.groups = groups
        # Levels from the leaves up: (first child, end of children, shared bits, their values).
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        ones, zeros, group = fingerprints, ~fingerprints, groups
        while True:
            opens = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            place = np.arange(len(group)) - np.repeat(opens, np.diff(np.r_[opens, len(group)]))
            first = np.flatnonzero(place % FANOUT == 0)
            ones, zeros, group = (
                np.bitwise_and.reduceat(ones, first),
                np.bitwise_and.reduceat(zeros, first),
                group[first],
            )
            self.levels.append((first, np.r_[first[1:], len(place)], ones | zeros, ones))
            if len(group) == len(opens):
                break
        self.root_groups = group

    def components(self, max_distance: int) -> np.ndarray:
        """For each row the first row it is linked to, directly or through others of its group.

        Once links are known, nodes whose rows all belong to the searching row's
        component are skipped, so a dense group does not cost all its pairs.
        """
        rows = np.arange(len(self.fingerprints))
        labels = rows.copy()
        # Neighbours in Gray order join most rows of a dense group at once.
        near = (self.groups[1:] == self.groups[:-1]) & (
            np.bitwise_count(self.fingerprints[1:] ^ self.fingerprints[:-1]) <= max_distance
        )
        labels = merge_labels(labels, rows[1:][near], rows[:-1][near])
        for start in range(0, len(rows), QUERIES_AT_ONCE):
            query = rows[start : start + QUERIES_AT_ONCE]
            labels = merge_labels(labels, *self._links(query, labels, max_distance))
        return labels

    def _links(self, query: np.ndarray, labels: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        lowest, highest = [labels], [labels]
        for first, *_ in self.levels:
            lowest.append(np.minimum.reduceat(lowest[-1], first))
            highest.append(np.maximum.reduceat(highest[-1], first))
        node = np.searchsorted(self.root_groups, self.groups[query])
        known = np.zeros(len(query), dtype=np.uint64)
        differences = np.zeros(len(query), dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            first, end, shared, values = self.levels[level]
            fresh = shared[node] & ~known
            differences += np.bitwise_count((self.fingerprints[query] ^ values[node]) & fresh)
            own = labels[query]
            open_ = (differences <= max_distance) & ~(
                (lowest[level + 1][node] == own) & (highest[level + 1][node] == own)
            )
            query, node, differences = query[open_], node[open_], differences[open_]
            known = shared[node]
            children = end[node] - first[node]
            offsets = np.arange(children.sum()) - np.repeat(np.cumsum(children) - children, children)
            node = np.repeat(first[node], children) + offsets
            query, differences, known = (np.repeat(x, children) for x in (query, differences, known))
        rest = np.bitwise_count((self.fingerprints[query] ^ self.fingerprints[node]) & ~known)
        linked = differences + rest <= max_distance
        return query[linked], node[linked]
