"""Byte-pair merging on a segment tree.

Each leaf represents a byte position. It stores the merge rank of the part starting there and the next part in its
high bits, and the position in its low bits. An internal node stores the minimum of its children, so the root gives the
leftmost pair with the lowest rank. A merge updates three leaves: the merged part, the removed right part, and the
previous active part. Each update is one walk up the tree, so a piece of n bytes takes O(n log n) instead of O(n^2).
"""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np

NO_TOKEN = (1 << 30) - 1
"""Sentinel for an inactive position, and the rank of a pair that cannot be merged."""


def tree_width(length: np.ndarray | int) -> np.ndarray:
    """Return the smallest power of two greater than ``length``. The extra leaf is a sentinel for both ends."""
    return 1 << np.frexp(length)[1].astype(np.int64)


def merge_one(
    tokens: np.ndarray, get_pair_rank: Callable[[int, int], int]
) -> np.ndarray:
    """Merge one piece of any length, given as byte token ids padded with ``NO_TOKEN`` to the tree width."""
    width = len(tokens)
    parts = array("q", tokens.tolist())
    leaves = np.fromiter(
        map(get_pair_rank, parts, [*parts[1:], NO_TOKEN]), np.int64, width
    )
    tree = array("q", _build_rank_trees(leaves[None]).tobytes())
    next_links = array("q", range(1, width + 1))
    prev_links = array("q", [width - 1, *range(width - 1)])

    def update_leaf(position: int, rank: int) -> None:
        node = width + position
        min_key = rank * width + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node = node >> 1

    while tree[1] < NO_TOKEN * width:
        rank, left_pos = divmod(tree[1], width)
        prev_pos = prev_links[left_pos]
        right_pos = next_links[left_pos]
        next_pos = next_links[left_pos] = next_links[right_pos]
        parts[left_pos], parts[right_pos], prev_links[next_pos] = (
            rank,
            NO_TOKEN,
            left_pos,
        )
        update_leaf(right_pos, NO_TOKEN)
        update_leaf(left_pos, get_pair_rank(rank, parts[next_pos]))
        update_leaf(prev_pos, get_pair_rank(parts[prev_pos], rank))
    return np.array(parts)


def merge_many(
    tokens: np.ndarray, get_pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Merge a matrix of pieces, each with its own tree, applying one merge per piece in each vectorized step.

    Each step has a fixed overhead, so use this for many short pieces and ``merge_one`` for a few long ones.
    """
    n_pieces, width = tokens.shape
    parts = tokens.ravel().copy()
    trees = _build_rank_trees(
        get_pair_ranks(parts, np.roll(parts, -1)).reshape(tokens.shape)
    ).ravel()
    next_links, prev_links = (
        np.tile(np.roll(np.arange(width), shift), n_pieces) for shift in (-1, 1)
    )

    def update_leaves(
        tree_starts: np.ndarray, position: np.ndarray, rank: np.ndarray | int
    ) -> None:
        node = width + position
        min_key = rank * width + position
        for _ in range(width.bit_length()):
            flat_index = tree_starts + node
            trees[flat_index] = min_key
            min_key = np.minimum(min_key, trees.take(flat_index ^ 1))
            node = node >> 1

    starts = np.arange(n_pieces) * width
    while len(starts := starts[trees.take(2 * starts + 1) < NO_TOKEN * width]):
        tree_starts = 2 * starts
        rank, left_pos = np.divmod(trees.take(tree_starts + 1), width)
        prev_pos = prev_links.take(starts + left_pos)
        right_pos = next_links.take(starts + left_pos)
        next_pos = next_links[starts + left_pos] = next_links.take(starts + right_pos)
        (
            parts[starts + left_pos],
            parts[starts + right_pos],
            prev_links[starts + next_pos],
        ) = (rank, NO_TOKEN, left_pos)
        update_leaves(tree_starts, right_pos, NO_TOKEN)
        update_leaves(
            tree_starts, left_pos, get_pair_ranks(rank, parts.take(starts + next_pos))
        )
        update_leaves(
            tree_starts, prev_pos, get_pair_ranks(parts.take(starts + prev_pos), rank)
        )
    return parts.reshape(tokens.shape)


def _build_rank_trees(ranks: np.ndarray) -> np.ndarray:
    """Build a segment tree over each row of ranks. Node 1 is the root, and node i has children 2i and 2i + 1."""
    n_pieces, level = ranks.shape
    trees = np.zeros((n_pieces, 2 * level), np.int64)
    trees[:, level:] = ranks * level + np.arange(level)
    while level > 1:
        trees[:, level // 2 : level] = np.minimum(
            trees[:, level : 2 * level : 2], trees[:, level + 1 : 2 * level : 2]
        )
        level //= 2
    return trees
