"""Test the nearest-neighbour index against brute force for recall, exact scores and tie-breaking."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import create_df
from tests.llm.corpus import read_sample_rows
from tillhouse.llm.centroids import CentroidGraph, l2_normalize
from tillhouse.llm.neighbours import build_index, calibrate_probes, search
from tillhouse.llm.queries import nearest_vectors


def vectors(spark, rows):
    return create_df(
        spark,
        "vec_id long, embedding array<float>, list int, copy int",
        [(*row, 0, 0) for row in rows],
    )


def compute_recall(result_df, rows, query_ids, k):
    """Return recall@k against brute force, asserting that each query has k ordered results with exact scores."""
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.float32([vector for _, vector in rows]).astype(float)
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    assert set(neighbours_by_query) == set(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        scores = dict(
            zip(ids, (matrix * matrix[ids == query_id]).sum(axis=1), strict=True)
        )
        exact_ranking = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        neighbour_ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbour_ids == [
            vec_id for vec_id in exact_ranking if vec_id in neighbour_ids
        ]
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[vec_id] for vec_id in neighbour_ids], abs=1e-9
        )
        hits += len(set(neighbour_ids) & set(exact_ranking[:k]))
    return hits / (k * len(neighbours_by_query))


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(size=(30, 16))[rng.integers(30, size=count)] + rng.normal(
        0, 0.3, (count, 16)
    )


def test_clusters_are_balanced_and_graph_finds_nearest_centroid():
    points = l2_normalize(generate_clustered_vectors(8000))
    graph = CentroidGraph.fit(points, 400)
    nearest_ids = (points @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest_ids).max() < 4 * 20
    candidate_ids, assignment_mask = graph.closure(points, 4, 1.2)
    assert (candidate_ids[:, 0] == nearest_ids).mean() > 0.97
    assert assignment_mask[:, 0].all() and set(assignment_mask.sum(axis=1)) == {
        1,
        2,
        3,
        4,
    }


def test_recall_with_varying_norms_and_heavily_duplicated_vector(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tillhouse.llm.neighbours._CELL_VECTORS", 60)
    monkeypatch.setattr("tillhouse.llm.neighbours._CELL_QUERIES", 50)
    matrix = generate_clustered_vectors(3000) * np.random.default_rng(1).uniform(
        0.5, 2, (3000, 1)
    )
    matrix[::3] = 2 * matrix[0]
    rows = list(enumerate(matrix.tolist()))
    index = build_index(vectors(spark, rows), 10)
    queries_df = vectors(spark, rows[::10])
    probe_config = calibrate_probes(index, queries_df, sample_size=100)
    assert probe_config.beam < len(index.sizes)
    assert (
        compute_recall(
            search(index, queries_df, probe_config), rows, range(0, 3000, 10), 10
        )
        >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = vectors(spark, rows + list(enumerate(invalid_vectors, 10)))
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_query_on_sample_data(spark, medium_data):
    rows = read_sample_rows(medium_data, "embeddings", "vec_id", "embedding")
    assert (
        compute_recall(
            nearest_vectors(spark, medium_data), rows, range(0, len(rows), 20), 20
        )
        >= 0.9
    )
