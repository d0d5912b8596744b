"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index."""

from typing import NamedTuple

import numpy as np

from tabflow.llm.arrays import expand_ranges, run_start_mask


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and then by term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def each(self, num_rows: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``(terms, values)`` for each of the first ``num_rows`` rows."""
        offsets = np.searchsorted(self.rows, np.arange(num_rows + 1))
        return [
            (self.terms[a:b], self.values[a:b])
            for a, b in zip(offsets[:-1], offsets[1:])
        ]


class BlockMaxIndex:
    """An inverted index that splits postings into fixed row blocks and stores their max weights.

    A query's weighted sum of block maxima is an upper bound on the score of every row in that
    block (Ding and Suel, 2011).
    """

    def __init__(self, vectors: SparseRows, block_rows: int = 64) -> None:
        order = np.argsort(vectors.terms, kind="stable")
        self._rows, terms, self._weights = (column[order] for column in vectors)
        blocks = self._rows // block_rows
        starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(blocks))
        self._terms = terms[starts]
        self._blocks = blocks[starts]
        self._starts = starts
        self._sizes = np.diff(starts, append=len(terms))
        self._maxima = np.maximum.reduceat(self._weights, starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product, along with their scores.

        Ties are broken by row index. Blocks are scored in descending order of upper bound, and
        pruned once their bound is below the k-th best score.
        """
        rows, scores = np.empty(0, np.int64), np.empty(0)
        if not len(terms):
            return rows, scores
        lo, hi = (
            np.searchsorted(self._terms, terms, side) for side in ("left", "right")
        )
        entries = expand_ranges(lo, hi - lo)
        query_weights = np.repeat(weights, hi - lo)
        blocks = self._blocks[entries]
        block_bounds = np.bincount(blocks, query_weights * self._maxima[entries])
        bounds = block_bounds[blocks]
        sorted_bounds = np.sort(block_bounds)[::-1]
        num_blocks = 1
        while len(entries):
            num_blocks = min(4 * num_blocks, len(sorted_bounds))
            selected = bounds >= sorted_bounds[num_blocks - 1]
            sizes = self._sizes[entries[selected]]
            postings = expand_ranges(self._starts[entries[selected]], sizes)
            hits, inverse = np.unique(self._rows[postings], return_inverse=True)
            products = (
                np.repeat(query_weights[selected], sizes) * self._weights[postings]
            )
            rows = np.append(rows, hits)
            scores = np.append(scores, np.bincount(inverse, products))
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            pending = ~selected & (bounds >= (scores[-1] if len(scores) == k else 0))
            entries = entries[pending]
            query_weights = query_weights[pending]
            bounds = bounds[pending]
        return rows, scores
