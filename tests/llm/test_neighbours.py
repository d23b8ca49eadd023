"""Test posting-list search against brute-force search."""

import math
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hydroprofile.llm import jobs
from hydroprofile.llm.centroid_graph import CentroidGraph, l2_normalise
from hydroprofile.llm.neighbours import (
    IndexConfig,
    PostingIndex,
    _scan_posting_lists,
    build_index,
)
from hydroprofile.llm.vector_scan import Hits
from hydroprofile.runtime import small_table
from tests.comparison import collect_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result_df, matrix, query_ids, k):
    """Assert that each query's ranks, ordering and scores are correct, then return recall@k."""
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_rows(result_df)):
        assert score == pytest.approx(matrix[query_id] @ matrix[vec_id], rel=1e-12)
        hits_by_query[query_id].append((-score, vec_id))
        assert rank == len(hits_by_query[query_id]) and vec_id != query_id
    assert list(hits_by_query) == list(query_ids)
    n_correct = 0
    for query_id, ranked in hits_by_query.items():
        assert len(ranked) == k and ranked == sorted(set(ranked))
        order = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
        n_correct += len(
            set(order[order != query_id][:k]) & {vec_id for _, vec_id in ranked}
        )
    return n_correct / (k * len(hits_by_query))


def make_clustered_vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 12))
    return centres[rng.integers(40, size=n)] + rng.normal(0, 0.3, (n, 12))


def make_tile_rows(ids, matrix, n_lists, each, seed=0):
    """Build a tile's rows, assigning every row to ``each`` random posting lists."""
    rng = np.random.default_rng(seed)
    list_ids = [np.sort(rng.permutation(n_lists)[:each]) for _ in ids]
    return pa.table({"vec_id": ids, "embedding": list(matrix), "lists": list_ids})


def brute_force_top_k_in_shared_lists(queries, postings, k):
    """Return each query's top ``k`` hits among rows sharing a posting list, excluding itself."""
    scores = defaultdict(dict)
    vectors = postings.to_pylist()
    for query in queries.to_pylist():
        best_scores = scores[query["vec_id"]]
        for vector in vectors:
            if vector["vec_id"] != query["vec_id"] and set(query["lists"]) & set(
                vector["lists"]
            ):
                score = np.cumsum(np.multiply(query["embedding"], vector["embedding"]))[
                    -1
                ]
                best_scores[vector["vec_id"]] = max(
                    score, best_scores.get(vector["vec_id"], score)
                )
    return [
        (query_id, *hit)
        for query_id in sorted(scores)
        for hit in sorted(scores[query_id].items(), key=lambda hit: (-hit[1], hit[0]))[
            :k
        ]
    ]


def reference_beam_search(graph, point, ratio, beam_width):
    """Run beam search for a single point from about 24 evenly spaced entry nodes.

    Return the distance to each centroid, or infinity if it was not visited.
    """
    distances = np.sqrt(np.maximum(2 - 2 * graph.centroids @ point, 1e-12))
    visited, frontier = set(), set(
        range(0, len(distances), max(len(distances) // 24, 1))
    )
    while frontier:
        visited |= frontier
        nearest = sorted(distances[list(visited)])[:beam_width]
        to_expand = [
            node
            for node in visited
            if distances[node] <= max(nearest[-1], ratio * nearest[0])
        ]
        frontier = set(graph.neighbours[to_expand].ravel()) - visited
    return [
        distance if node in visited else np.inf
        for node, distance in enumerate(distances)
    ]


def test_job_meets_recall_target(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    result_df = jobs.nearest_neighbours(spark, f"{data_root}/sf0.1")
    assert (
        validate_and_compute_recall(result_df, matrix, range(0, len(matrix), 20), 20)
        >= 0.9
    )


def test_recall_with_varying_norms_and_skewed_vectors_in_small_tiles(spark):
    matrix = make_clustered_vectors(3000) * np.random.default_rng(1).uniform(
        0.3, 3, (3000, 1)
    )
    matrix[::3] = 2 * matrix[0]
    vectors_df = small_table(spark, enumerate(matrix.tolist()), SCHEMA)
    index = build_index(
        vectors_df, IndexConfig(list_size=40, calibration_queries=100, tile_rows=150)
    )
    result_df = index.search(vectors_df.filter("vec_id % 5 = 0"), k=10)
    assert validate_and_compute_recall(result_df, matrix, range(0, 3000, 5), 10) >= 0.9
    assert index.postings.filter("size(lists) BETWEEN 1 AND 4").count() == 3000


def test_posting_lists_are_balanced_and_graph_search_prunes_centroids():
    points = l2_normalise(make_clustered_vectors(8000))
    graph = CentroidGraph.fit(points, 500, seed=0)
    nearest = (points @ graph.centroids.T).argmax(axis=1)
    distances = graph.search(points, 1.0)
    assert (distances.argmin(axis=1) == nearest).mean() > 0.99
    assert np.isfinite(distances).mean() < 0.8
    assert np.bincount(nearest).max() < 3 * 16

    replica_counts = np.vstack(list(graph.closure(points, replicas=3, ratio=1.2))).sum(
        axis=1
    )
    assert set(replica_counts) == {1, 2, 3}
    assert (
        np.sort(graph.ratios(points), axis=1)[replica_counts > 1, 1] <= 1.2
    ).mean() > 0.99
    probed = np.vstack(list(graph.probes(points, ratio=1.5, fewest=1)))
    assert (probed == (graph.ratios(points) <= 1.5)).all(axis=1).mean() > 0.98


@pytest.mark.parametrize("n_centroids", [1, 10, 300])
@pytest.mark.parametrize("ratio, beam", [(1.0, 1), (1.0, 24), (1.5, 3), (1.0, 400)])
def test_batched_beam_search_matches_single_point_search(n_centroids, ratio, beam):
    sample = l2_normalise(make_clustered_vectors(3000))
    graph = CentroidGraph.fit(sample, n_centroids, seed=0)
    points = sample[[*range(40), 0, 0]]
    expected = [reference_beam_search(graph, point, ratio, beam) for point in points]
    np.testing.assert_allclose(graph.search(points, ratio, beam), expected)
    assert graph.search(points[:0], ratio, beam).shape == (0, n_centroids)


def test_wide_graph_search_has_bounded_peak_memory():
    points = l2_normalise(np.random.default_rng(0).normal(size=(1000, 32)))
    graph = CentroidGraph.fit(points, 200, seed=0)
    tracemalloc.start()
    try:
        distances = graph.search(points, ratio=10.0)
        assert tracemalloc.get_traced_memory()[1] < 6 * distances.nbytes
    finally:
        tracemalloc.stop()


def test_probing_many_lists_yields_about_k_candidates_per_query():
    matrix = np.random.default_rng(0).normal(size=(3000, 16))
    queries = make_tile_rows(range(100), matrix[:100], n_lists=30, each=30)
    postings = make_tile_rows(range(3000), matrix, n_lists=30, each=1)
    assert (
        sum(len(hits.scores) for hits in _scan_posting_lists(queries, postings, 16, 10))
        < 100 * 12
    )


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize("k", [1, 7, 500])
@pytest.mark.parametrize("scales", [[1], [0.1], [1e-200, 1, 1e30], [1, 1e150]])
def test_tile_search_is_exact_with_ties_duplicate_ids_and_extreme_norms(scales, k):
    rng = np.random.default_rng(0)
    ids = rng.integers(150, size=300)
    matrix = rng.integers(1, 4, (300, 3)) * rng.choice(scales, (300, 1)).astype(float)
    queries = make_tile_rows(ids[:40], matrix[:40], 8, 2, seed=1)
    postings = make_tile_rows(ids, matrix, 8, 3)
    # Assign identical vectors to the same posting lists, then duplicate some rows.
    _, first_indices, inverse = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    postings = postings.set_column(
        2, "lists", postings["lists"].take(first_indices[inverse.ravel()])
    )
    postings = pa.concat_tables([postings, postings[:50]])
    actual = Hits.best(_scan_posting_lists(queries, postings, 3, k), k)
    assert list(zip(*actual)) == brute_force_top_k_in_shared_lists(queries, postings, k)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (4, [-1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    vectors_df = with_clashing_columns(
        small_table(spark, rows, SCHEMA), "lists", "score", "group"
    )
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (2, 4)")
    )
    assert sorted(collect_rows(result_df)) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(3, 1, 2, 4.0), (3, 2, 4, 3.0), (3, 3, 1, 2.0)],
    ]


@pytest.mark.parametrize("indexed, asking", [([], [(1, [1.0])]), ([(1, [1.0])], [])])
def test_empty_index_or_queries_return_no_rows(spark, indexed, asking):
    index = build_index(small_table(spark, indexed, SCHEMA))
    assert index.search(small_table(spark, asking, SCHEMA)).collect() == []


def test_reloaded_index_returns_same_neighbours(spark, tmp_path):
    vectors_df = small_table(
        spark, enumerate(make_clustered_vectors(400).tolist()), SCHEMA
    )
    index = build_index(vectors_df, IndexConfig(list_size=20))
    index.save(str(tmp_path))
    loaded = PostingIndex.load(spark, str(tmp_path))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    before, after = (
        sorted(collect_rows(idx.search(queries_df, 5, ratio=1.3)))
        for idx in (index, loaded)
    )
    assert len(before) == 100 and after == before and loaded.indexing == index.indexing
