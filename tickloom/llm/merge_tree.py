"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf `i` stores `rank * width + i` for the pair starting at position `i`, and each internal node
stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank.
A merge updates three leaves, each in O(log n), and merging stops when no pair matches a rule.

A word's tokens form a circular doubly linked list with at least one `GAP` sentinel, so word
boundaries need no special case.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

GAP = -1


class MergeRules:
    """BPE merge rules `(left id, right id, merged id)`, ordered from highest to lowest priority."""

    def __init__(self, rules: np.ndarray):
        pairs = _pair_key(rules[:, 0].astype(np.int64), rules[:, 1])
        self._no_rank = len(rules)
        self._merged = rules[:, 2]
        self._pairs = pd.Index(pairs)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def merge_one(self, word: Sequence[int]) -> list[int]:
        """Apply the merge rules to one word of any length in O(n log n) and return its tokens."""
        width = 1 << len(word).bit_length()
        tokens = [*word, *[GAP] * (width - len(word))]
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            pair = _pair_key(tokens[pos], tokens[next_pos[pos]])
            return self._rank_of.get(pair, self._no_rank) * width + pos

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = int(self._merged[rank]), GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node, min_value = width + pos, compute_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = min(min_value, tree[node ^ 1])
                    node >>= 1
        return [token for token in tokens if token != GAP]

    def merge_many(self, words: np.ndarray) -> np.ndarray:
        """Apply a vectorized `merge_one` to a batch of short words, using one tree per word.

        Each row is a word padded with `GAP` to a power of two. Positions freed by a merge are set
        to `GAP`.
        """
        n_words, width = words.shape
        tokens = words.astype(np.int64).ravel()
        positions = np.arange(tokens.size).reshape(words.shape)
        next_pos = np.roll(positions, -1, axis=1).ravel()
        prev_pos = np.roll(positions, 1, axis=1).ravel()

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                _pair_key(tokens[pos], tokens[next_pos[pos]])
            )
            return np.where(ranks < 0, self._no_rank, ranks) * width + (
                pos & (width - 1)
            )

        trees = np.zeros((n_words, 2 * width), np.int64)
        trees[:, width:] = compute_leaves(positions.ravel()).reshape(words.shape)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        trees = trees.ravel()

        word_starts = positions[:, 0]
        while len(
            word_starts := word_starts[
                trees[2 * word_starts + 1] < self._no_rank * width
            ]
        ):
            tree_starts = 2 * word_starts
            ranks, offsets = np.divmod(trees[tree_starts + 1], width)
            left = word_starts + offsets
            right = next_pos[left]
            tokens[left], tokens[right] = self._merged[ranks], GAP
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            leaf_updates = [
                (pos, compute_leaves(pos)) for pos in (prev_pos[left], left)
            ]
            for pos, min_values in [*leaf_updates, (right, self._no_rank * width)]:
                nodes = width + pos - word_starts
                for _ in range(width.bit_length() - 1):
                    trees[tree_starts + nodes] = min_values
                    min_values = np.minimum(
                        min_values, trees[tree_starts + (nodes ^ 1)]
                    )
                    nodes >>= 1
                trees[tree_starts + 1] = min_values
        return tokens.reshape(words.shape)


def _pair_key(left, right):
    return (left << 32) + right
