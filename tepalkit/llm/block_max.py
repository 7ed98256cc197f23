"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from tepalkit.llm.batches import concat_ranges

BLOCK_VECTORS = 128

# Round dot products to this many decimal places so that ties do not depend on floating-point summation order.
_DIGITS = 12


class BlockMaxIndex:
    """Inverted index that splits each posting list into runs, one per block of ``block_size`` vectors.

    The maximum weight of each run is stored to compute an upper bound on each block's scores. Search scans blocks in
    descending order of that bound and stops once no remaining block can enter the top k. Weights must be positive.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = BLOCK_VECTORS,
    ) -> None:
        order = np.lexsort((vectors, terms))
        self.vectors = vectors[order]
        self.weights = weights[order]
        terms = terms[order]
        blocks = self.vectors // block_size
        self.run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self.run_sizes = np.diff(self.run_starts, append=len(terms))
        self.run_terms, self.run_blocks = (
            terms[self.run_starts],
            blocks[self.run_starts],
        )
        self.run_maxima = np.maximum.reduceat(self.weights, self.run_starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` vectors by positive dot product, breaking ties by ID."""
        starts, ends = (
            np.searchsorted(self.run_terms, terms, side) for side in ("left", "right")
        )
        runs = concat_ranges(starts, ends - starts)
        run_weights = np.repeat(weights, ends - starts)
        blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(blocks, run_weights * self.run_maxima[runs])
        order = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        block_ranks = np.empty(len(upper_bounds), np.intp)
        block_ranks[order] = np.arange(len(order))
        run_ranks = block_ranks[blocks]

        top_ids = np.empty(0, np.intp)
        scores = np.empty(0)
        scanned = 0
        while scanned < len(order) and (
            len(top_ids) < k
            or upper_bounds[order[scanned]] + 10**-_DIGITS >= scores[-1]
        ):
            run_mask = (run_ranks >= scanned) & (run_ranks < 2 * scanned + 4)
            scanned = 2 * scanned + 4
            sizes = self.run_sizes[runs[run_mask]]
            postings = concat_ranges(self.run_starts[runs[run_mask]], sizes)
            candidate_ids, inverse = np.unique(
                self.vectors[postings], return_inverse=True
            )
            candidate_scores = np.bincount(
                inverse,
                np.repeat(run_weights[run_mask], sizes) * self.weights[postings],
            )
            top_ids = np.append(top_ids, candidate_ids)
            scores = np.append(scores, candidate_scores.round(_DIGITS))
            top_indices = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_indices]
            scores = scores[top_indices]
        return top_ids, scores
