"""Approximate nearest neighbor search by Euclidean distance, using a permutation index.

Follows Amato, Gennaro and Savino, "MI-File" (2014). Each vector is represented by the ranking of
its nearest pivots and added to those pivots' posting lists. A query ranks the candidates from its
own pivots' posting lists by Spearman's footrule, then reranks the best by exact distance.

The index is hash-partitioned by id, and each shard has its own posting lists. Footrule distances
are therefore summed within a task, only the top results per query are shuffled, and neither hot
pivots nor duplicate vectors skew the shard sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlift.llm.execution import make_batched_udf, bounded_sample, settle
from orderlift.llm.kernels.permutations import find_nearest_pivots, search_shard

# Target number of vectors per index shard and per query block. A task holds one of each.
BLOCK_VECTORS = 8_192
_MAX_PIVOTS = 2**15


@dataclass(frozen=True)
class PermutationIndex:
    """Pivots and a materialized table of ``vec_id``, ``embedding`` and ``permutation``."""

    pivots: np.ndarray
    prefix: int
    entries: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        rerank_share: float = 0.1,
        min_rerank: int = 200,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbors of each query.

        The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. The score is
        the exact distance in double precision, with ties broken by the smaller id. A query never
        matches its own id. Queries are validated and deduplicated like the indexed vectors.

        Each shard reranks the top ``rerank_share`` of its rows by footrule distance, but at least
        ``min_rerank`` rows, plus any ties. Set ``rerank_share`` to 1 for an exact search.
        """
        queries_df = _with_permutation(
            _filter_valid_vectors(queries), self.pivots, self.prefix
        )
        num_shards = _count_blocks(self.entries)
        num_blocks = _count_blocks(queries_df)
        query_blocks_df = queries_df.withColumn(
            "block", _assign_block(num_blocks)
        ).withColumn("shard", _explode_all_blocks(num_shards))
        index_shards_df = self.entries.withColumn(
            "shard", _assign_block(num_shards)
        ).withColumn("block", _explode_all_blocks(num_blocks))
        cogrouped = query_blocks_df.groupBy("shard", "block").cogroup(
            index_shards_df.groupBy("shard", "block")
        )
        candidates_df = cogrouped.applyInArrow(
            lambda block, shard: search_shard(
                block, shard, k, rerank_share, min_rerank
            ),
            "query_id long, vec_id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= k)

    def recall(self, queries: DataFrame, k: int = 10, **options: float) -> float | None:
        """Return recall@k against an exact search, or None if there are no true neighbors."""
        approximate_df = self.search(queries, k, **options).select(
            "query_id", "vec_id", "score"
        )
        exact_df = self.search(queries, k, rerank_share=1).select("query_id", "vec_id")
        joined_df = exact_df.join(approximate_df, ["query_id", "vec_id"], "left")
        return joined_df.agg(F.avg(F.col("score").isNotNull().cast("double"))).first()[
            0
        ]


def build_index(
    vectors: DataFrame, max_pivots: int = 1_024, prefix: int = 128
) -> PermutationIndex:
    """Sample up to ``max_pivots`` pivots and index each ``embedding`` by its ``prefix`` nearest.

    Rows are dropped if ``vec_id`` is null, or if the vector is null, is all zeros, contains a null
    or non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored. An empty index returns no results.
    """
    if not 0 < max_pivots <= _MAX_PIVOTS:
        raise ValueError(f"max_pivots must be from 1 to {_MAX_PIVOTS}")
    valid_df = settle(_filter_valid_vectors(vectors))
    length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    dimensions = most_common["length"] if most_common else 0
    sample_rows = bounded_sample(
        valid_df.filter(F.size("embedding") == dimensions), max_pivots
    ).collect()
    distinct_vectors = sorted({tuple(row["embedding"]) for row in sample_rows})
    pivots = np.array(distinct_vectors, np.float64).reshape(
        len(distinct_vectors), dimensions
    )
    return PermutationIndex(pivots, prefix, _with_permutation(valid_df, pivots, prefix))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # This also rejects NaN, which Spark orders above infinity, and nulls, which make the check null.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    grouped_by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped_by_id.agg(F.min("embedding").alias("embedding"))


def _with_permutation(vectors: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    permutation_udf = make_batched_udf(
        lambda batch: find_nearest_pivots(batch, pivots, prefix), "array<short>"
    )
    same_dimension_df = vectors.filter(F.size("embedding") == pivots.shape[1])
    return settle(
        same_dimension_df.withColumn("permutation", permutation_udf(F.col("embedding")))
    )


def _count_blocks(vectors: DataFrame) -> int:
    return max(math.ceil(vectors.count() / BLOCK_VECTORS), 1)


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_blocks))


def _explode_all_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
