"""Exact nearest neighbour search over sparse unit vectors using a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence

import numpy as np

# Unique term IDs and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]

# Round similarities to this many decimals so ties do not depend on floating-point summation order.
_DECIMALS = 12


class BlockMaxIndex:
    """Posting lists split into blocks of consecutive examples, with each term's maximum weight per block.

    The maxima give an upper bound on the similarity of every example in a block. A search scans blocks in
    descending order of that bound and stops at the first that cannot reach the current k-th best similarity.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_size: int = 128
    ):
        # Cluster examples by their highest-weighted term to keep the upper bounds of most blocks low.
        example_ids = [idx for idx, (terms, _) in enumerate(vectors) if len(terms)]
        example_ids.sort(key=lambda idx: vectors[idx][0][vectors[idx][1].argmax()])
        self._examples = np.array(example_ids, int)
        terms = np.concatenate(
            [np.empty(0, int), *(vectors[idx][0] for idx in example_ids)]
        )
        weights = np.concatenate(
            [np.empty(0), *(vectors[idx][1] for idx in example_ids)]
        )
        positions = np.repeat(
            np.arange(len(example_ids)), [len(vectors[idx][0]) for idx in example_ids]
        )

        block_count = -(-len(example_ids) // block_size)
        term_block_idx = terms * block_count + positions // block_size
        order = np.argsort(term_block_idx, kind="stable")
        self._places = positions[order].astype(np.int32)
        self._weights = weights[order]
        sizes = np.bincount(term_block_idx, minlength=term_count * block_count).astype(
            np.int32
        )
        self._sizes = sizes.reshape(term_count, block_count)
        self._starts = (np.cumsum(sizes, dtype=np.int32) - sizes).reshape(
            term_count, block_count
        )
        self._maxima = np.zeros((term_count, block_count))
        np.maximum.at(self._maxima.reshape(-1), term_block_idx, weights)
        self.postings_read = 0

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and cosine similarities of the top ``k`` examples that share a term with the query.

        Ties are broken by lowest ID.
        """
        terms, weights = query
        upper_bounds = np.einsum("t,tb->b", weights, self._maxima[terms])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        example_ids = np.empty(0, int)
        scores = np.empty(0)
        batch_size = 1
        while len(pending_blocks):
            batch_ids, batch_scores = self._score_blocks(
                query, pending_blocks[:batch_size]
            )
            example_ids = np.concatenate([example_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((example_ids, -scores))[:k]
            example_ids = example_ids[top_k]
            scores = scores[top_k]
            # Double the batch size to limit the number of iterations when few blocks are pruned.
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return example_ids, scores

    def _score_blocks(
        self, query: SparseVector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        terms, weights = query
        term_block_idx = terms[:, None], blocks
        sizes = self._sizes[term_block_idx]
        ends = np.cumsum(sizes)
        postings = np.repeat(
            self._starts[term_block_idx].ravel() - ends + sizes.ravel(), sizes.ravel()
        ) + np.arange(ends[-1])
        self.postings_read += len(postings)
        products = self._weights[postings] * np.repeat(weights, sizes.sum(axis=1))
        scores = np.bincount(self._places[postings], products)
        positions = np.flatnonzero(scores)
        return self._examples[positions], scores[positions].round(_DECIMALS)
