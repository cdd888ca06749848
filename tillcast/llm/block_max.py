"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Vectors are split into blocks, and each term's posting list stores its maximum weight per block.
This gives an upper bound on a query's cosine similarity to any vector in a block. A query scans
blocks in descending bound order and stops once no block can improve its top k (Ding and Suel,
2011; Mallia, Suel and Tonellotto, 2024). Each step is vectorized across a batch of queries.
"""

from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    iter_bounded_slices,
)

_BLOCK_SIZE = 64
_ROUNDING_TOLERANCE = 1e-12
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SparseVectors:
    """Vectors in CSR layout; each row is non-empty and has distinct terms with positive weights."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "SparseVectors":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseVectors(
            self.terms[indices], self.weights[indices], lengths_to_offsets(lengths)
        )


class BlockMaxIndex:
    """Block-max inverted index. Pruning works best when similar vectors are adjacent."""

    def __init__(self, vectors: SparseVectors, num_terms: int):
        self._blocks = -(-len(vectors) // _BLOCK_SIZE)
        block_ids, block_positions = np.divmod(
            offsets_to_row_indices(vectors.offsets), _BLOCK_SIZE
        )
        term_block_keys = vectors.terms.astype(np.int64) * self._blocks + block_ids
        order = np.argsort(term_block_keys, kind="stable")
        self._postings = SparseVectors(
            block_positions[order].astype(np.uint8),
            vectors.weights[order],
            lengths_to_offsets(
                np.bincount(term_block_keys, minlength=num_terms * self._blocks)
            ),
        )
        max_weights = np.zeros(num_terms * self._blocks)
        np.maximum.at(max_weights, term_block_keys, vectors.weights)
        self._maxima = max_weights.reshape(num_terms, self._blocks)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by dot product for each query, along with their scores.

        Ties are broken by lowest row index. If fewer than ``k`` rows share a term with the
        query, the result is padded with row -1 and score 0.
        """
        top_rows = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        terms_per_batch = _CELLS_PER_BATCH // max(self._blocks, _BLOCK_SIZE)
        for start, end in iter_bounded_slices(queries.offsets, terms_per_batch):
            query_batch = queries.take(np.arange(start, end))
            self._search(query_batch, top_rows[start:end], top_scores[start:end])
        return top_rows, top_scores

    def _search(
        self, queries: SparseVectors, top_rows: np.ndarray, top_scores: np.ndarray
    ) -> None:
        term_bounds = self._maxima[queries.terms] * queries.weights[:, None]
        block_bounds = np.add.reduceat(term_bounds, queries.offsets[:-1])
        block_order = np.argsort(-block_bounds, axis=1)
        active = np.arange(len(queries))
        for step in range(self._blocks):
            upper_bound = block_bounds[active, block_order[active, step]]
            active = active[
                (upper_bound > 0)
                & (upper_bound >= top_scores[active, -1] - _ROUNDING_TOLERANCE)
            ]
            if not len(active):
                return
            block_ids = block_order[active, step]
            candidate_rows = np.hstack(
                [
                    top_rows[active],
                    block_ids[:, None] * _BLOCK_SIZE + np.arange(_BLOCK_SIZE),
                ]
            )
            candidate_scores = np.hstack(
                [top_scores[active], self._score(queries.take(active), block_ids)]
            )
            top_indices = np.lexsort((candidate_rows, -candidate_scores))[
                :, : top_rows.shape[1]
            ]
            top_rows[active] = np.take_along_axis(candidate_rows, top_indices, axis=1)
            top_scores[active] = np.take_along_axis(
                candidate_scores, top_indices, axis=1
            )

    def _score(self, queries: SparseVectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's dot products with one block, using that block's postings."""
        query_indices = offsets_to_row_indices(queries.offsets)
        postings = self._postings.take(
            queries.terms * np.int64(self._blocks) + block_ids[query_indices]
        )
        counts = np.diff(postings.offsets)
        score_indices = np.repeat(query_indices * _BLOCK_SIZE, counts) + postings.terms
        partial_scores = np.repeat(queries.weights, counts) * postings.weights
        return np.bincount(
            score_indices, partial_scores, len(queries) * _BLOCK_SIZE
        ).reshape(-1, _BLOCK_SIZE)
