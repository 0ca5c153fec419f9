"""Block-max WAND over the posting lists of one shard (Ding and Suel, 2011).

Posting lists are split into blocks that cover the same documents in every list, and each block
stores its maximum impact. The *threshold* is the k-th best score so far. For each block:

1. Sum the query terms' block maxima, starting with the most frequent term. If the sum never
   reaches the threshold, skip the block without reading any postings.
2. Otherwise the *pivot* is the term at which the sum approaches the threshold. A document with
   only terms before the pivot cannot enter the top k, so those long lists are never scanned.
3. Scan the remaining lists for candidates. A candidate is looked up in the long lists and fully
   scored only if its partial score plus the unscanned lists' block maxima reaches the threshold.

Each step is vectorized across all blocks, since advancing one cursor at a time would cost an
interpreter call per posting. Documents that could tie with the threshold are never pruned.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

from formcast.llm.batches import offsets_to_segment_ids, concat_ranges, run_offsets

BLOCK_DOCUMENTS = 512
# The pivot is set where the maxima reach this fraction of the threshold. Any value up to 1 gives
# exact results; a lower one scans a few more lists but leaves far fewer candidates to look up.
PIVOT_SHARE = 0.7
# Bounds and scores are summed in different orders, so relax the threshold to allow for rounding.
_ROUNDING_MARGIN = 1 - 1e-9
# The longest lists are also stored in a dense table of this size, indexed by document. Lookups in
# them take constant time, so they are the only lists that can be left unscanned.
_ADDRESSED_IMPACTS = 1 << 22


class TopKHits(NamedTuple):
    """The top documents so far, ordered by descending score with ties broken by ascending id.

    ``floor`` is a lower bound on the k-th best score, known from documents elsewhere.
    """

    doc_ids: np.ndarray = np.zeros(0, np.int64)
    scores: np.ndarray = np.zeros(0)
    floor: float = 0.0

    def threshold(self, k: int) -> float:
        """Return the score below which no document can enter the top ``k``."""
        return (
            max(self.floor, self.scores[-1] if len(self.scores) == k else 0)
            * _ROUNDING_MARGIN
        )

    def merged(self, doc_ids: np.ndarray, scores: np.ndarray, k: int) -> TopKHits:
        """Return the top ``k`` after merging these hits with the given documents."""
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((doc_ids, -scores))[:k]
        return TopKHits(doc_ids[top_indices], scores[top_indices], self.floor)


class PostingLists:
    """The posting lists of one shard, with each term's postings delimited by ``offsets``.

    ``places`` holds indices into ``doc_ids``, ascending within each term, and ``impacts`` holds the
    matching impact scores. ``touched`` counts the postings scanned or looked up by searches.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        offsets: np.ndarray,
        places: np.ndarray,
        impacts: np.ndarray,
    ):
        self._doc_ids = doc_ids
        self._places = places
        self._impacts = impacts
        self._blocks = -(-len(doc_ids) // BLOCK_DOCUMENTS)
        self._span = self._blocks * BLOCK_DOCUMENTS
        # A cell is one block of one posting list.
        self._cell_offsets = run_offsets(
            offsets_to_segment_ids(offsets), places // BLOCK_DOCUMENTS
        )
        self._cell_block = (
            places[self._cell_offsets[:-1]].astype(int) // BLOCK_DOCUMENTS
        )
        self._cell_max = np.maximum.reduceat(impacts, self._cell_offsets[:-1])
        self._first_cell = np.searchsorted(self._cell_offsets, offsets)

        dense_terms = np.argsort(-np.diff(offsets))[: _ADDRESSED_IMPACTS // self._span]
        self._by_place = np.zeros((len(dense_terms), self._span))
        self._row_of = np.full(len(offsets) - 1, -1)
        for row, term in enumerate(dense_terms):
            postings = slice(offsets[term], offsets[term + 1])
            self._row_of[term], self._by_place[row, places[postings]] = (
                row,
                impacts[postings],
            )
        self.touched = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, hits: TopKHits, k: int
    ) -> TopKHits:
        """Merge this shard's top documents into ``hits``. ``terms`` must be sorted rarest first.

        Scores are always summed in that order, so identical documents tie exactly.
        """
        sizes = self._first_cell[terms + 1] - self._first_cell[terms]
        cells = concat_ranges(self._first_cell[terms], sizes)
        term_idx = np.repeat(np.arange(len(terms)), sizes)
        block_idx = self._cell_block.take(cells)
        block_maxima = np.zeros((len(terms) + 1, self._blocks))
        block_maxima.put(
            term_idx * self._blocks + block_idx,
            weights.take(term_idx) * self._cell_max.take(cells),
        )
        # Per-block upper bound on the score from each term plus all more frequent terms.
        upper_bounds = block_maxima[::-1].cumsum(axis=0)[::-1]
        dense_rows = self._row_of[terms]
        min_pivot = np.flatnonzero(dense_rows < 0).max(initial=-1) + 1

        for block_mask in self._waves(upper_bounds[0], hits.threshold(k)):
            threshold = hits.threshold(k)
            is_active = (
                block_mask & (upper_bounds[0] >= threshold) & (upper_bounds[0] > 0)
            )
            if not is_active.any():
                continue
            pivots = (
                np.maximum(
                    (upper_bounds > PIVOT_SHARE * threshold).sum(axis=0), min_pivot
                )
                * is_active
            )
            to_scan = np.flatnonzero(term_idx < pivots.take(block_idx))
            partial_scores = self._walk(
                cells.take(to_scan), weights.take(term_idx.take(to_scan))
            )
            cutoffs = (threshold - upper_bounds[pivots, np.arange(self._blocks)]).clip(
                min=0
            )
            candidates = np.flatnonzero(
                partial_scores.reshape(self._blocks, -1) > cutoffs[:, None]
            )
            candidate_pivots = pivots[candidates // BLOCK_DOCUMENTS]
            scores = self._complete(
                candidates,
                partial_scores[candidates],
                candidate_pivots,
                dense_rows,
                weights,
            )
            meets_threshold = scores >= threshold
            hits = hits.merged(
                self._doc_ids[candidates[meets_threshold]], scores[meets_threshold], k
            )
        return hits

    def _waves(self, upper_bounds: np.ndarray, threshold: float) -> list[np.ndarray]:
        """Return one block mask per search pass.

        If there is no threshold yet, search the block with the highest bound first to set one.
        """
        if threshold:
            return [np.ones(self._blocks, bool)]
        is_top_block = np.arange(self._blocks) == upper_bounds.argmax()
        return [is_top_block, ~is_top_block]

    def _walk(self, cells: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = self._cell_offsets.take(cells)
        sizes = self._cell_offsets.take(cells + 1) - starts
        postings = concat_ranges(starts, sizes)
        self.touched += len(postings)
        term_scores = self._impacts.take(postings) * np.repeat(weights, sizes)
        return np.bincount(self._places.take(postings), term_scores, self._span)

    def _complete(
        self,
        places: np.ndarray,
        partial_scores: np.ndarray,
        pivots: np.ndarray,
        dense_rows: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute each candidate's full score by adding its impacts from the unscanned lists."""
        skipped_terms = np.arange(pivots.min(initial=len(dense_rows)), len(dense_rows))[
            :, None
        ]
        term_scores = self._by_place.take(
            dense_rows[skipped_terms] * self._span + places
        )
        term_scores *= np.where(skipped_terms >= pivots, weights[skipped_terms], 0)
        self.touched += term_scores.size
        return reduce(np.add, term_scores, partial_scores)
