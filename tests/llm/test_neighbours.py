"""Tests comparing the vector index with brute-force nearest neighbour search."""

import math
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import queries
from orderflow.llm.centroids import CentroidGraph
from orderflow.llm.neighbours import (
    IndexConfig,
    ProbeConfig,
    VectorIndex,
    select_valid_vectors,
)
from tests.llm.corpus import table
from tests.support import values


def make_vectors(spark, rows):
    return select_valid_vectors(
        table(spark, rows, "key bigint, id array<double>"), "key", "id"
    )


def brute_force_neighbours(vectors, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:k]
        neighbours += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    def drop_ranks(rows):
        return {
            (query_id, neighbour_id, score) for query_id, _, neighbour_id, score in rows
        }

    return len(drop_ranks(actual) & drop_ranks(expected)) / len(expected)


def test_probing_all_lists_matches_brute_force_with_many_duplicates(strained_spark):
    points = np.random.default_rng(1).normal(size=(600, 6))
    points[::3] = points[0]
    vectors = make_vectors(strained_spark, enumerate(points.tolist()))
    index = VectorIndex.build(vectors, IndexConfig(shard_rows=60))
    neighbours_df = index.search(
        vectors.filter("id % 10 = 0"), 5, ProbeConfig(99, math.inf), block_rows=16
    )
    assert values(neighbours_df) == brute_force_neighbours(points, range(0, 600, 10), 5)


def test_calibrated_pruning_preserves_recall_on_unseen_queries_with_varying_norms(
    spark,
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4_000, 12)) * rng.lognormal(0, 0.4, (4_000, 1))
    vectors = make_vectors(spark, enumerate(points.tolist()))
    index = VectorIndex.build(vectors, IndexConfig(max_sample_rows=1_000))
    probe_config = index.calibrate(vectors.filter("id % 20 = 1"), 10)
    actual = values(index.search(vectors.filter("id % 20 = 0"), 10, probe_config))
    assert probe_config.recall >= 0.95 and probe_config.max_ratio < math.inf
    assert (
        recall(actual, brute_force_neighbours(points, range(0, 4_000, 20), 10)) >= 0.9
    )


def test_graph_balances_lists_replicates_boundary_vectors_and_finds_nearest_centroid():
    points = np.random.default_rng(3).normal(size=(8_000, 8))
    points[:3_000] = 3 + points[:3_000] / 100
    graph = CentroidGraph.fit(points, 250, seed=0)
    assignments = list(graph.assign(points, replicas=4, max_ratio=1.3))
    assert max(Counter(list_ids[0] for list_ids in assignments).values()) <= 2 * 32
    assert set(map(len, assignments)) == {1, 2, 3, 4}
    hits = [
        graph.search(points[n], 16)[0][0] == assignments[n][0]
        for n in range(0, 8_000, 40)
    ]
    assert np.mean(hits) >= 0.98


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 1.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [0.0, 2.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors = make_vectors(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            *enumerate(invalid_vectors, 5),
            (None, [9.0, 9.0]),
        ],
    )
    neighbours_df = VectorIndex.build(vectors).search(
        vectors.filter("id = 1 OR id > 4"), 9, ProbeConfig(1, 1.0)
    )
    assert values(neighbours_df) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors = make_vectors(spark, rows)
    index = VectorIndex.build(vectors)
    assert values(index.search(vectors, 3, index.calibrate(vectors, 3))) == []


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = values(
        queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = brute_force_neighbours(
        np.array([vector for _, vector in rows]), range(0, len(rows), 20), 20
    )
    actual = values(queries.nearest_embeddings(spark, data_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
