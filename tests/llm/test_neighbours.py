import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matchlake.llm.neighbours import (
    BLOCK_COLUMNS,
    SEGMENT_VALUES,
    build_index,
    find_candidate_pairs,
)
from tests.compare import collect_tuples


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def run_search(embeddings_df, spacing=1, **options):
    queries_df = embeddings_df.filter(col("vec_id") % spacing == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return collect_tuples(build_index(embeddings_df).search(queries_df, **options))


def compute_recall(results, vectors, query_ids, k=10):
    """Validate the ranks and scores, then return recall@k against the exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, k + 1)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:k]))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("clusters, dimensions", [(1, 64), (40, 100), (1, 3)])
def test_recall_against_brute_force(spark, clusters, dimensions):
    rng = np.random.default_rng(0)
    centroids = 3 * rng.normal(size=(clusters, dimensions))
    vectors = centroids[rng.integers(clusters, size=4000)] + rng.normal(
        size=(4000, dimensions)
    )
    results = run_search(
        embeddings(spark, enumerate(vectors.tolist())), spacing=40, block_values=6000
    )
    assert compute_recall(results, vectors, range(0, 4000, 40)) >= 0.93


def test_splits_skewed_vectors_into_segments_and_breaks_ties_by_smaller_id(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 256))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df)
    segment_sizes = [size for (size,) in index.segments.select(F.size("ids")).collect()]
    assert (
        sum(segment_sizes) == 6000 and max(segment_sizes) < 1.2 * SEGMENT_VALUES / 256
    )
    result_df = index.search(
        embeddings_df.filter("vec_id = 3").toDF("query_id", "embedding"), k=4, probes=1
    )
    assert collect_tuples(result_df) == [
        (3, 1, 0, 0.0),
        (3, 2, 6, 0.0),
        (3, 3, 9, 0.0),
        (3, 4, 12, 0.0),
    ]


def test_prunes_distant_candidates_before_reading_later_column_blocks():
    vector_blocks = np.random.default_rng(2).normal(size=(8, 500, BLOCK_COLUMNS))
    vector_blocks[:, :5] /= 10

    class RowRestrictedArray(np.ndarray):
        def take(self, indices, axis):
            assert indices.max() < 5
            return np.asarray(self).take(indices, axis)

    _, candidate_indices = find_candidate_pairs(
        np.zeros((8, 1, BLOCK_COLUMNS)),
        vector_blocks.view(RowRestrictedArray),
        np.array([2.0]),
    )
    assert candidate_indices.tolist() == [0, 1, 2, 3, 4]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, -4.0]),
        (2, [0.0, -4.0]),
        (None, [3.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    results = run_search(
        embeddings(spark, rows).withColumns(
            {"id": lit(0), "vector": lit(0), "list": lit(0)}
        )
    )
    assert results == [(1, 1, 2, 5.0), (1, 2, 2, 5.0), (2, 1, 1, 5.0), (2, 1, 1, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_no_candidates_returns_empty_result(spark, rows):
    assert run_search(embeddings(spark, rows)) == []
