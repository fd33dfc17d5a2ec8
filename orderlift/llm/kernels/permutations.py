"""Approximate nearest-neighbor search with pivot permutations, per shard and query block."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from orderlift.llm.kernels.workers import to_list_array

_VECTOR_BATCH_SIZE = 512


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().astype(dtype).reshape(len(combined), -1)


def find_nearest_pivots(
    vectors: pa.ListArray, pivots: np.ndarray, prefix_length: int
) -> pa.ListArray:
    """Return the indices of each vector's ``prefix_length`` nearest pivots, nearest first."""
    centroid = pivots.mean(axis=0)
    pivots, permutations = pivots - centroid, []
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        points = (
            lists_to_matrix(vectors[start : start + _VECTOR_BATCH_SIZE], np.float64)
            - centroid
        )
        # A vector's squared norm is the same for every pivot, so omitting it preserves the ranking.
        distances = np.square(pivots).sum(axis=1) - 2 * points @ pivots.T
        permutations.extend(
            np.argsort(distances, axis=1)[:, :prefix_length].astype(np.int16)
        )
    return to_list_array(permutations, np.int16)


class InvertedIndex:
    """Posting lists that map each pivot to the rows whose permutation contains it.

    Each posting is weighted by the pivot's distance from the end of that permutation.
    """

    def __init__(self, permutations: np.ndarray) -> None:
        self.size, self.prefix = permutations.shape
        order = np.argsort(permutations, axis=None, kind="stable")
        pivots, starts = np.unique(permutations.ravel()[order], return_index=True)
        rows = np.split(order // self.prefix, starts[1:])
        weights = np.split(
            (self.prefix - order % self.prefix).astype(np.int32), starts[1:]
        )
        self.files = dict(zip(pivots.tolist(), zip(rows, weights)))

    def footrule(self, queries: InvertedIndex) -> np.ndarray:
        """Compute Spearman's footrule from each query to each row, ranking missing pivots last.

        Permutations with no pivot in common are ``prefix * (prefix + 1)`` apart, and each shared
        pivot subtracts twice its smaller weight, so only the query pivots' posting lists are read.
        """
        overlap = np.zeros(queries.size * self.size, np.int32)
        for pivot in queries.files.keys() & self.files.keys():
            (query_rows, query_weights), (rows, weights) = (
                queries.files[pivot],
                self.files[pivot],
            )
            overlap[np.add.outer(query_rows * self.size, rows)] += np.minimum.outer(
                query_weights, weights
            )
        return self.prefix * (self.prefix + 1) - 2 * overlap.reshape(
            queries.size, self.size
        )


def search_shard(
    queries: pa.Table, shard: pa.Table, k: int, rerank_fraction: float, min_rerank: int
) -> pa.Table:
    """Return each query's top ``k`` neighbors, reranking footrule candidates by exact distance."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard):
        ids = shard["vec_id"].to_numpy()
        vectors = lists_to_matrix(shard["embedding"], np.float64)
        index = InvertedIndex(lists_to_matrix(shard["permutation"], np.int16))
        cutoff_rank = min(
            max(math.ceil(rerank_fraction * len(ids)), min_rerank, k), len(ids) - 1
        )
        for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
            batch = queries.slice(start, _VECTOR_BATCH_SIZE)
            footrules = index.footrule(
                InvertedIndex(lists_to_matrix(batch["permutation"], np.int16))
            )
            points = lists_to_matrix(batch["embedding"], np.float64)
            for query_id, point, footrule in zip(
                batch["vec_id"].to_pylist(), points, footrules
            ):
                is_candidate = (
                    footrule <= np.partition(footrule, cutoff_rank)[cutoff_rank]
                )
                candidates = np.flatnonzero(is_candidate & (ids != query_id))
                distances = np.sqrt(np.square(vectors[candidates] - point).sum(axis=1))
                top_k = np.lexsort((ids[candidates], distances))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        distances[top_k],
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
