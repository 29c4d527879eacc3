"""Hierarchical softmax trees that map any number of symbols to a fixed number of outputs (Morin and Bengio, 2005)."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np

from wavetally.llm.ragged import RaggedArray


@dataclass(frozen=True)
class SymbolTrees:
    """A forest of binary trees with one leaf per symbol.

    ``roots`` holds each symbol's tree index and ``turns`` its path in that tree, which is empty for a single-symbol
    tree. Each branch on a path is encoded as twice the internal node's index, plus 1 for the right child. ``log_odds``
    holds each internal node's log ratio of right to left subtree counts.
    """

    roots: np.ndarray
    turns: RaggedArray
    log_odds: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray, n_trees: int) -> SymbolTrees:
        """Merge the two least frequent trees until ``n_trees`` remain, minimising mean path length (Huffman, 1952)."""
        trees = [(count, [symbol]) for symbol, count in enumerate(counts.tolist())]
        heapq.heapify(trees)
        paths, log_odds = [[] for _ in trees], []
        while len(trees) > n_trees:
            (n_left, left), (n_right, right) = heapq.heappop(trees), heapq.heappop(
                trees
            )
            for branch, symbols in enumerate((left, right), 2 * len(log_odds)):
                for symbol in symbols:
                    paths[symbol].append(branch)
            log_odds.append(math.log(n_right / n_left))
            heapq.heappush(trees, (n_left + n_right, left + right))
        roots = np.zeros(len(counts), np.int32)
        for root, symbols in enumerate(sorted(symbols for _, symbols in trees)):
            roots[symbols] = root
        return cls(roots, RaggedArray.of_lists(paths, np.int32), np.array(log_odds))
