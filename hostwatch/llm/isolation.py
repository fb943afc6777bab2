"""Isolation forest: rows that random splits set apart early are unlike the rows it was grown on."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees as arrays of one row per tree: a node's feature, its cut, and at leaves the path length."""

    features: np.ndarray
    cuts: np.ndarray
    lengths: np.ndarray
    usual: float

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; about 0.5 for rows like any other, higher the earlier a row stands alone."""
        total = np.zeros(len(rows))
        for features, cuts, lengths in zip(self.features, self.cuts, self.lengths):
            node = np.zeros(len(rows), np.int64)
            while (inner := features[node] >= 0).any():
                at = np.flatnonzero(inner)
                right = rows[at, features[node[at]]] >= cuts[node[at]]
                node[at] = 2 * node[at] + 1 + right
            total += lengths[node]
        return 2.0 ** (-total / (len(self.features) * self.usual))


def path_length(rows: int) -> float:
    """Mean path length of an unsuccessful search among so many rows."""
    return 2 * (np.log(rows - 1) + 0.5772156649 - (rows - 1) / rows) if rows > 2 else float(rows == 2)


def grow(rows: np.ndarray, trees: int, tree_rows: int, seed: int = 7) -> Forest:
    """Each tree splits its own random rows at random cuts of random features, down to log2(rows) levels."""
    random = np.random.default_rng(seed)
    tree_rows = min(tree_rows, len(rows))
    depth = int(np.ceil(np.log2(max(2, tree_rows))))
    nodes = 2 ** (depth + 1) - 1
    features, cuts, lengths = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        open_nodes = [(0, 0, rows[random.choice(len(rows), tree_rows, replace=False)])]
        while open_nodes:
            node, level, own = open_nodes.pop()
            low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if level == depth or not len(varied):
                lengths[tree, node] = level + path_length(len(own))
                continue
            feature = random.choice(varied)
            cut = random.uniform(low[feature], high[feature])
            features[tree, node], cuts[tree, node] = feature, cut
            right = own[:, feature] >= cut
            open_nodes += [(2 * node + 1, level + 1, own[~right]), (2 * node + 2, level + 1, own[right])]
    return Forest(features, cuts, lengths, max(path_length(tree_rows), 1.0))
