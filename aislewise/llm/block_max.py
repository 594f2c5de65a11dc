"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index."""

import numpy as np

from aislewise.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Dot products are rounded to this many decimals so that floating-point error cannot break a tie.
_DECIMALS = 12


class BlockMaxIndex:
    """An inverted index that splits posting lists into blocks and stores their maximum weights.

    Multiplying the query weights by those maxima gives an upper bound on any item's score in a
    block. Blocks are scored in descending order of that bound, and the rest are pruned once they
    cannot contribute to the top k.
    """

    def __init__(
        self,
        lengths: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_size: int = 64,
    ):
        """Build the index. Item ``i`` has the next ``lengths[i]`` terms, with positive weights."""
        item_ids = lengths_to_parent_indices(lengths)
        self._block_size = block_size
        # Cluster items by their highest-weighted term to keep the other blocks' upper bounds low.
        top_term_idx = np.lexsort((-weights, item_ids))[
            lengths_to_offsets(lengths)[:-1]
        ]
        self._items = np.lexsort((-weights[top_term_idx], terms[top_term_idx]))
        block, slot = np.divmod(np.argsort(self._items)[item_ids], block_size)

        order = np.lexsort((block, terms))
        terms, block = terms[order], block[order]
        self._slots = slot[order]
        self._weights = weights[order]
        self._starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(block, prepend=-1)
        )
        self._sizes = np.diff(self._starts, append=len(terms))
        self._terms, self._blocks = terms[self._starts], block[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` items with the largest positive dot products, along with their scores.

        Ties are broken by lowest item index.
        """
        term_starts = np.searchsorted(self._terms, terms)
        counts = np.searchsorted(self._terms, terms, "right") - term_starts
        segments = concat_ranges(term_starts, counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[segments]
        ).round(_DECIMALS)
        block_order = np.argsort(-upper_bounds, kind="stable")
        ranks = np.argsort(block_order)[blocks]

        items = np.zeros(0, np.int64)
        scores = np.zeros(0)
        start = 0
        num_candidate_blocks = np.count_nonzero(upper_bounds)
        while start < num_candidate_blocks:
            stop = min(4 * start + 2, num_candidate_blocks)
            mask = (start <= ranks) & (ranks < stop)
            sizes = self._sizes[segments[mask]]
            postings = concat_ranges(self._starts[segments[mask]], sizes)
            bins = (
                np.repeat(ranks[mask] - start, sizes) * self._block_size
                + self._slots[postings]
            )
            sums = np.bincount(
                bins, np.repeat(query_weights[mask], sizes) * self._weights[postings]
            )

            hits = np.flatnonzero(sums)
            block, slot = np.divmod(hits, self._block_size)
            matched_items = self._items[
                block_order[start + block] * self._block_size + slot
            ]
            items = np.concatenate([items, matched_items])
            scores = np.concatenate([scores, sums[hits].round(_DECIMALS)])
            top_k = np.lexsort((items, -scores))[:k]
            items = items[top_k]
            scores = scores[top_k]
            start = stop
            if len(scores) == k:
                num_candidate_blocks = np.count_nonzero(upper_bounds >= scores[-1])
        return items, scores
