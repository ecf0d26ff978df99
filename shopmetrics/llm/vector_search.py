"""Exact top-k search by inner product, with columnar branch-and-bound (after de Vries et al., 2002).

Candidates and queries are partitioned into blocks, and each pair of blocks (a tile) is one unit of work. Within a
tile, candidates are stored in a columnar layout. Scores accumulate one band of dimensions at a time, and after
each band, candidates whose upper bound can no longer reach the top k are pruned.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators.joins import repartition_for_compute
from shopmetrics.operators.ordering import top_k_per_group

# Checking the bounds costs as much as scoring many dimensions, so long vectors use wider bands instead of more bands.
_MIN_BAND_DIMENSIONS, _MAX_BANDS = 16, 8
# Bounds are doubles. Allow this fraction of the maximum possible score so rounding error never prunes a top-k result.
_BOUND_TOLERANCE = 1e-9
# Doubles represent every integer below this exactly, with a safety margin, and multiply much faster than integers.
_EXACT_DOUBLE_LIMIT = 2.0**52
_INT64_INFO = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` quantised as ``floor(scale * x)``, so scores and ties are exact.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return embeddings.filter(is_valid & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"),
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of :func:`quantise`; extra columns are ignored. Candidates with the query's
    own id are excluded. Ties are broken by the smaller id, and duplicate candidate rows can occupy several ranks.
    Query ids must be unique, or their results are merged. Shorter vectors are zero-padded, scores are clamped to
    the int64 range, and empty input returns no rows. Each task holds one query block and one candidate block at a
    time, each with about ``block_components`` values.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}.")
    num_query_blocks, num_candidate_blocks = (
        _block_count(df, block_components) for df in (queries, candidates)
    )
    tile_keys = ["query_block", "candidate_block"]
    num_tiles = num_query_blocks * num_candidate_blocks
    tiled_queries = queries.select(
        "vec_id",
        "vector",
        _hash_block_id(num_query_blocks),
        _explode_block_ids(num_candidate_blocks),
    )
    tiled_candidates = candidates.select(
        "vec_id",
        "vector",
        _explode_block_ids(num_query_blocks),
        _hash_block_id(num_candidate_blocks),
    )
    tiled_queries, tiled_candidates = (
        repartition_for_compute(
            df.toDF("vec_id", "vector", *tile_keys), *tile_keys, groups=num_tiles
        ).groupBy(*tile_keys)
        for df in (tiled_queries, tiled_candidates)
    )
    tile_results = tiled_queries.cogroup(tiled_candidates).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id long, vec_id long, score long",
    )
    top_k = top_k_per_group(tile_results, k, ["query_id"], [F.desc("score"), "vec_id"])
    return top_k.select("query_id", "rank", "vec_id", "score")


class VerticalBlock:
    """Candidate vectors stored as one row per dimension, with their residual norms precomputed for each band."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        # Sort dimensions by descending sum of squares so that the bounds tighten early.
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._doubles = self._columns.astype(float)
        self._band = max(_MIN_BAND_DIMENSIONS, math.ceil(len(self._order) / _MAX_BANDS))
        self._norms = self._remaining_norms(self._doubles)
        self._largest_norm = self._norms[0].max()
        self.components_read = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates by descending score, excluding the query itself."""
        query = query[self._order]
        query_norms = self._remaining_norms(query)
        max_score = query_norms[0] * self._largest_norm
        dtype, columns = (
            (float, self._doubles)
            if max_score < _EXACT_DOUBLE_LIMIT
            else (object, self._columns)
        )
        query, ids, norms = query.astype(dtype), self._ids, self._norms
        scores, threshold = np.zeros(len(ids), dtype), -np.inf
        scores[ids == query_id] = -np.inf
        for query_norm in query_norms[1:]:
            scores += query[: self._band] @ columns[: self._band]
            self.components_read += columns[: self._band].size
            query, columns, norms = (
                query[self._band :],
                columns[self._band :],
                norms[1:],
            )
            if len(ids) > k:
                # Fully scoring the current top k gives a lower bound on the final k-th best score.
                top_indices = np.argpartition(scores, -k)[-k:]
                full_scores = scores[top_indices] + query @ columns[:, top_indices]
                threshold = max(
                    threshold, float(full_scores.min()) - _BOUND_TOLERANCE * max_score
                )
                unpruned = np.flatnonzero(scores + query_norm * norms[0] >= threshold)
                # Defer compaction until most candidates are pruned: copying costs several times as much as scoring.
                if 4 * len(unpruned) <= len(ids) or not len(query):
                    ids, scores, columns, norms = (
                        array.take(unpruned, -1)
                        for array in (ids, scores, columns, norms)
                    )
        is_not_query = ids != query_id
        ids, scores = ids[is_not_query], np.clip(
            scores[is_not_query], _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)
        top_k = np.lexsort((ids, ~scores))[:k]
        return ids[top_k], scores[top_k]

    def _remaining_norms(self, columns: np.ndarray) -> np.ndarray:
        """Return the residual L2 norm after 0, 1, ... all bands.

        By Cauchy-Schwarz, the product of the query and candidate residual norms bounds the remaining score.
        """
        squared_norms = np.add.reduceat(
            np.square(columns, dtype=float), range(0, len(columns), self._band), axis=0
        )
        squared_norms = np.concatenate(
            [squared_norms, np.zeros_like(squared_norms[:1])]
        )
        return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        num_dims = max(
            1,
            *(
                pc.max(pc.list_value_length(table["vector"])).as_py()
                for table in (queries, candidates)
            ),
        )
        block = VerticalBlock(
            candidates["vec_id"].to_numpy(), _to_matrix(candidates["vector"], num_dims)
        )
        for query_id, query in zip(
            queries["vec_id"].to_numpy(),
            _to_matrix(queries["vector"], num_dims),
            strict=True,
        ):
            ids, scores = block.search(query_id, query, k)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _block_count(vectors: DataFrame, block_components: int) -> int:
    num_rows, num_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(num_rows * (num_dims or 1) / block_components))


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
