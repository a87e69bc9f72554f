"""BK-trees over 64-bit codes, many trees at once in flat arrays.

A node's children are keyed by their Hamming distance to it. A search for codes
within a radius of a query follows, from a node at distance d, only edges of
d - radius to d + radius.
"""

from __future__ import annotations

import numpy as np

#: Pairs of query and node that are compared at once.
PAIRS = 1 << 20
#: Queries that run before their finds are merged into the labels.
QUERIES = 1 << 13


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after items with labels ``a`` and ``b`` turn out to belong together; the smallest wins."""
    root = np.arange(len(labels))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(deeper := root[root], root):
            root = deeper
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return root[labels]


class Forest:
    """A tree for each run of equal ``tree`` numbers, whose ``codes`` are distinct."""

    def __init__(self, tree: np.ndarray, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        at = np.arange(len(codes))
        first = np.r_[True, tree[1:] != tree[:-1]]
        self.root = np.maximum.accumulate(np.where(first, at, 0))
        self.labels = at.copy()
        node, open_ = self.root.copy(), at[~first]
        edges, self.levels = [np.zeros((0, 3), np.int64)], []
        while len(open_):
            distance = np.bitwise_count(codes[open_] ^ codes[node[open_]]).astype(np.int64)
            key = node[open_] * 128 + distance
            order = np.argsort(key, kind="stable")
            open_, key, distance = open_[order], key[order], distance[order]
            new = np.r_[True, key[1:] != key[:-1]]
            child = open_[new]
            edges.append(np.stack([key[new], child, node[child]], 1))
            self.levels.append((child, node[child]))
            near = distance[new] <= radius
            self.labels[child[near]] = self.labels[node[child[near]]]
            node[open_] = child[np.cumsum(new) - 1]
            open_ = open_[~new]
        table = np.concatenate(edges)
        table = table[np.argsort(table[:, 0], kind="stable")]
        self.edge, self.child = table[:, 0].copy(), table[:, 1].copy()

    def _spans(self) -> None:
        """The least and greatest label in the subtree of each node."""
        self.least, self.most = self.labels.copy(), self.labels.copy()
        for child, parent in reversed(self.levels):
            np.minimum.at(self.least, parent, self.least[child])
            np.maximum.at(self.most, parent, self.most[child])

    def components(self) -> np.ndarray:
        """For each code, the first position whose code it reaches over steps of at most ``radius`` within its tree.

        A subtree in which all codes already belong with the query is not
        entered, so a dense group costs little more than its size.
        """
        at = np.arange(len(self.codes))
        for start in range(0, len(at), QUERIES):
            self._spans()
            queries = at[start:start + QUERIES]
            blocks, found = [(queries, self.root[queries])], []
            while blocks:
                query, node = blocks.pop()
                if len(query) > PAIRS:
                    blocks += [(query[PAIRS:], node[PAIRS:])]
                    query, node = query[:PAIRS], node[:PAIRS]
                own = self.labels[query]
                other = (self.least[node] != own) | (self.most[node] != own)
                query, node, own = query[other], node[other], own[other]
                distance = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(np.int64)
                hit = (distance <= self.radius) & (own != self.labels[node])
                found.append(np.unique(own[hit] * len(at) + self.labels[node[hit]]))
                low = np.searchsorted(self.edge, node * 128 + np.maximum(distance - self.radius, 0))
                high = np.searchsorted(self.edge, node * 128 + np.minimum(distance + self.radius, 127), "right")
                count = high - low
                if total := int(count.sum()):
                    step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                    blocks.append((np.repeat(query, count), self.child[np.repeat(low, count) + step]))
            pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
            if len(pairs):
                self.labels = join_labels(self.labels, pairs // len(at), pairs % len(at))
        return self.labels
