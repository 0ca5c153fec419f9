"""The byte-level BPE merge loop, implemented with segment trees.

Each piece of text starts as single bytes. The adjacent pair whose concatenation has the lowest
rank is merged, leftmost first, until no ranked pair remains. Leaf ``i`` of the piece's tree stores
``rank * width + i`` for the pair starting at byte ``i``, and each internal node stores the minimum
of its children. The root therefore identifies the next merge, which updates only three leaves: the
merged token, the removed token and the left neighbour. Merging ``n`` bytes takes O(n log n) time.

Short pieces are common, so their trees are vectorized as rows of one array. Long pieces are rare
and need many steps, so each is merged individually, using under 100 bytes per input byte.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from formcast.llm.batches import as_lists, get_bytes_and_offsets, sizes_to_offsets

_REMOVED = -1
_TREE_WIDTHS = (2, 4, 8, 16, 32, 64, 128)
_LEAVES_PER_BATCH = 1 << 16


class MergeRules:
    """A lookup from token pairs to their merged token, built from a vocabulary's ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._unranked = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merged = {
            self._pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._merged), dtype=np.int64)
        self._pair_ranks = np.array([*self._merged.values(), self._unranked])

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each byte string and return its token IDs."""
        data, offsets = get_bytes_and_offsets(pieces)
        starts, sizes = offsets[:-1], np.diff(offsets)
        tokens = self._byte_ids[data]
        for width in _TREE_WIDTHS:
            bucket = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            for batch in np.array_split(
                bucket, len(bucket) * width // _LEAVES_PER_BATCH + 1
            ):
                token_mask = np.arange(width + 1) < sizes[batch, None]
                positions = (starts[batch, None] + np.arange(width + 1))[token_mask]
                token_matrix = np.full(token_mask.shape, self._unranked)
                token_matrix[token_mask] = tokens[positions]
                self._merge_together(token_matrix)
                tokens[positions] = token_matrix[token_mask]
        for piece_idx in np.flatnonzero(sizes > _TREE_WIDTHS[-1]):
            span = slice(offsets[piece_idx], offsets[piece_idx + 1])
            tokens[span] = self._merge_alone(tokens[span])
        keep_mask = tokens != _REMOVED
        return as_lists(tokens[keep_mask], sizes_to_offsets(keep_mask)[offsets])

    def _pair(self, left, right):
        return left * (self._unranked + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(self._pair(left, right).ravel())
        return self._pair_ranks[pair_indices].reshape(left.shape)

    def _merge_together(self, token_matrix: np.ndarray) -> None:
        """Merge every row in place. Rows end in padding, which is never merged."""
        num_rows = token_matrix.shape[0]
        width = token_matrix.shape[1] - 1
        trees = np.empty((num_rows, 2 * width), np.int64)
        trees[:, width:] = self._ranks(
            token_matrix[:, :-1], token_matrix[:, 1:]
        ) * width + np.arange(width)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        tokens = token_matrix.reshape(-1)
        nodes = trees.reshape(-1)
        next_pos = np.arange(1, tokens.size + 1)
        prev_pos = np.arange(-1, tokens.size - 1)

        def update_leaves(
            rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
        ) -> None:
            leaves = positions - rows * (width + 1)
            tree_offsets = rows * 2 * width
            node_idx = leaves + width
            min_keys = ranks * width + leaves
            nodes[tree_offsets + node_idx] = min_keys
            for _ in range(width.bit_length() - 1):
                min_keys = np.minimum(min_keys, nodes[tree_offsets + (node_idx ^ 1)])
                node_idx >>= 1
                nodes[tree_offsets + node_idx] = min_keys

        rows = np.arange(num_rows)
        while len(rows := rows[trees[rows, 1] < self._unranked * width]):
            ranks, leaves = np.divmod(trees[rows, 1], width)
            positions = rows * (width + 1) + leaves
            removed = next_pos[positions]
            right = next_pos[removed]
            tokens[positions], tokens[removed] = ranks, _REMOVED
            next_pos[positions], prev_pos[right] = right, positions
            update_leaves(rows, removed, self._unranked)
            update_leaves(rows, positions, self._ranks(ranks, tokens[right]))
            has_left = leaves > 0
            left = prev_pos[positions[has_left]]
            update_leaves(
                rows[has_left], left, self._ranks(tokens[left], ranks[has_left])
            )

    def _merge_alone(self, piece: np.ndarray) -> np.ndarray:
        """Merge one piece. Only the root is queried, so the width need not be a power of two."""
        width = len(piece)
        no_merge_key = self._unranked * width
        padded = np.append(piece.astype(np.int64), self._unranked)
        nodes = np.full(2 * width, no_merge_key)
        nodes[width:] = self._ranks(padded[:-1], padded[1:]) * width + np.arange(width)
        end = width
        while (start := (end + 1) // 2) < end:
            nodes[start:end] = nodes[2 * start : 2 * end].reshape(-1, 2).min(axis=1)
            end = start
        # Memoryviews return Python ints, which are faster than NumPy scalars for per-element access.
        links = np.arange(1, width + 2, dtype=np.int32), np.arange(
            -1, width, dtype=np.int32
        )
        tokens, tree, next_pos, prev_pos = map(memoryview, (padded, nodes, *links))

        def update_leaf(leaf: int) -> None:
            pair = self._pair(tokens[leaf], tokens[next_pos[leaf]])
            node = leaf + width
            min_key = self._merged.get(pair, self._unranked) * width + leaf
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        while tree[1] < no_merge_key:
            rank, leaf = divmod(tree[1], width)
            removed = next_pos[leaf]
            tokens[leaf], tokens[removed] = rank, _REMOVED
            next_pos[leaf], prev_pos[next_pos[removed]] = next_pos[removed], leaf
            update_leaf(removed)
            update_leaf(leaf)
            if leaf:
                update_leaf(prev_pos[leaf])
        return padded[:-1]
