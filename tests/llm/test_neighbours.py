"""Test the permutation index against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderlift.llm import neighbours, queries
from orderlift.llm.kernels.permutations import InvertedIndex
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.support import table


def reference_nearest_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        candidates = (
            (math.dist(vectors[query_id], vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        results += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    index_perms, query_perms = (
        np.array([rng.permutation(12)[:4] for _ in range(n)]) for n in (30, 5)
    )

    def rank_pivots(permutation: np.ndarray) -> np.ndarray:
        return np.array([[*permutation, pivot].index(pivot) for pivot in range(12)])

    expected = [
        [np.abs(rank_pivots(query) - rank_pivots(perm)).sum() for perm in index_perms]
        for query in query_perms
    ]
    assert (
        InvertedIndex(index_perms).footrule(InvertedIndex(query_perms)).tolist()
        == expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_standard_embeddings(spark, data_root, scale):
    corpus_dir = str(data_root / scale)
    embeddings_df = queries.read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(embeddings_df.collect())
    expected = reference_nearest_neighbours(
        vectors, [i for i in vectors if i % 100 == 0], 10
    )
    actual = queries.nearest_neighbours(spark, corpus_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)
    distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(distances, rel=1e-12)


def test_search_with_many_shards_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 200)
    points = np.random.default_rng(1).normal(size=(900, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = table(
        spark, vectors.items(), "vec_id long, embedding array<double>"
    )
    index = neighbours.build_index(
        samples.with_conflicting_columns(embeddings_df, "shard"), 128, 32
    )
    query_df = embeddings_df.filter("vec_id < 250")
    assert_same_rows(
        index.search(query_df, 5, rerank_share=1),
        reference_nearest_neighbours(vectors, range(250), 5),
    )
    assert index.recall(query_df, 5, min_rerank=0) >= 0.95


def test_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    valid_vectors = {
        0: [1.0, 0.0],
        3: [0.0, 1.0],
        2: [0.0, -1.0],
        7: [1.0, 0.0],
        -100: [2.0**100, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid_vectors.items(), (3, [0.0, 1.0]), (None, [1.0, 1.0])]
    rows += [(100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    actual = queries.nearest_neighbours(
        spark, samples.write_corpus(tmp_path, embeddings=rows)
    )
    assert_same_rows(actual, reference_nearest_neighbours(valid_vectors, [0, -100], 10))
