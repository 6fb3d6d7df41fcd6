"""Brute-force reference implementations of the library's non-SQL computations."""

from collections import defaultdict

import numpy as np


def lowest_connected(pairs) -> dict:
    """Given ``(node, key)`` pairs, map each node to the smallest node in its connected component."""
    nodes_by_key = defaultdict(set)
    keys_by_node = defaultdict(set)
    for node, key in pairs:
        if node is not None:
            keys_by_node[node].add(key)
            nodes_by_key[key].add(node)
    nodes_by_key[None] = set()
    component_ids = {}
    for start in sorted(keys_by_node):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += [
                    neighbor
                    for key in keys_by_node[node]
                    for neighbor in nodes_by_key[key]
                ]
    return component_ids


def compute_roc_auc(labelled_scores) -> float:
    """Compute ROC AUC by comparing every positive with every negative, ignoring unlabelled scores."""
    positive, negative = (
        np.array([score for label, score in labelled_scores if label == target_label])
        for target_label in (1, 0)
    )
    return float((np.sign(positive[:, None] - negative[None, :]).mean() + 1) / 2)
