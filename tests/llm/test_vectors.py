"""Tests for exact top-k search and near-duplicate vector detection against brute force."""

import math
from operator import mul

import numpy as np
import pytest

from scoreframe.llm import queries
from scoreframe.llm.block_search import BlockIndex, Segment, quantize_vector
from scoreframe.llm.projection_forest import (
    ProjectionForest,
    ForestSettings,
    find_near_duplicate_vectors,
)
from tests.llm.corpora import VECTOR_SCHEMA, find_connected_components
from tests.support import assert_same_rows, get_physical_plan, to_tuples, run_sql

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(map(mul, vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_vectors_at_cosine(bases, cosine, rng):
    noise = rng.standard_normal(bases.shape)
    orthogonal = normalize_rows(
        noise - bases * (noise * bases).sum(axis=1, keepdims=True)
    )
    return cosine * bases + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("k", [3, 500])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, k):
    rng = np.random.default_rng(0)
    valid_rows = [
        (7 * i, (rng.integers(-2, 3, 4) / 4 + 0.01).tolist()) for i in range(150)
    ]
    valid_rows += [(1, []), (2, [0.0] * 4), (3, [-9.5]), (4, [0.3] * 9)]
    df = spark.createDataFrame(
        [*valid_rows, valid_rows[0], *INVALID_VECTORS], VECTOR_SCHEMA
    ).selectExpr("*", "0 AS id", "0 AS score")
    df = df.withColumns({"embedding": quantize_vector("embedding", 4), "vector": df.id})
    result_df = BlockIndex.build(df, block_size=4, segment_size=40).search(
        df, k, queries_per_batch=50
    )
    vectors = {
        vec_id: [math.floor(4 * value) for value in vector]
        for vec_id, vector in valid_rows
    }
    assert_same_rows(result_df, brute_force_top_k(vectors, vectors, k))
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_search_report_matches_reference_on_sample_vectors(spark, corpus_dir):
    rows = to_tuples(
        queries.read_table(spark, corpus_dir, "embeddings").select(
            "vec_id", "embedding"
        )
    )
    vectors = {
        vec_id: [math.floor(256 * value) for value in vector] for vec_id, vector in rows
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = to_tuples(queries.nearest_vectors(spark, corpus_dir))
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_sql(queries.NEAREST_VECTORS_SQL, corpus_dir))


def test_bounds_prune_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.integers(-100, 100, (200, 16)), 8, axis=0) + rng.integers(
        -3, 4, (1600, 16)
    )
    _, scores, num_scored_blocks = Segment.of(np.arange(1600), matrix, 8).search(
        matrix[77], 5, 8, None
    )
    assert list(scores) == sorted(matrix @ matrix[77], reverse=True)[:5]
    assert num_scored_blocks < 10


def test_edges_are_counted_once_across_trees_spills_and_tiles(spark):
    rng = np.random.default_rng(2)
    bases = normalize_rows(rng.standard_normal((150, 16)))
    dense_cluster = generate_vectors_at_cosine(
        np.repeat(bases[:1], 130, axis=0), 0.99, rng
    )
    near = generate_vectors_at_cosine(bases[:60], 0.93, rng)
    far = generate_vectors_at_cosine(bases[60:90], 0.899, rng)
    matrix = np.vstack(
        [
            bases,
            dense_cluster,
            near,
            generate_vectors_at_cosine(near[:20], 0.92, rng),
            far,
            bases[5:9],
            bases[5:7],
        ]
    )
    adjacency = (matrix @ matrix.T >= 0.9) & ~np.eye(len(matrix), dtype=bool)
    component_by_id = find_connected_components(
        range(len(matrix)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in component_by_id.items()
    ]

    matrix[10:12] *= [[1e300], [1e-300]]
    isolated_rows = [*INVALID_VECTORS, (-5, [0.0] * 16), (-6, [0.0] * 16), (-7, [])]
    df = spark.createDataFrame(
        [*enumerate(matrix.tolist()), *isolated_rows], VECTOR_SCHEMA
    )
    df = df.selectExpr("*", "0 AS row", "0 AS kept")
    result_df = find_near_duplicate_vectors(
        df, 0.9, ForestSettings(recall=0.99999, leaf_size=64, tile_size=64)
    )
    assert_same_rows(
        result_df,
        [*expected, *((vec_id, 0, vec_id, True) for vec_id, _ in isolated_rows)],
    )


@pytest.mark.parametrize("corpus_size", [1_000, 1_000_000])
def test_forest_meets_target_recall_at_threshold_regardless_of_depth(corpus_size):
    rng = np.random.default_rng(3)
    bases = normalize_rows(rng.standard_normal((1000, 64)))
    forest = ProjectionForest.plan(corpus_size, 64, 0.9, ForestSettings())

    def get_leaf_assignments(matrix):
        return {pair for batch in forest.leaves(matrix) for pair in zip(*batch)}

    recalled_rows = {
        row
        for row, _ in get_leaf_assignments(bases)
        & get_leaf_assignments(generate_vectors_at_cosine(bases, 0.9, rng))
    }
    assert len(recalled_rows) / len(bases) > 0.985


def test_duplicate_report_matches_brute_force_on_sample_vectors(spark, corpus_dir):
    vec_ids, vectors = zip(
        *to_tuples(
            queries.read_table(spark, corpus_dir, "embeddings").select(
                "vec_id", "embedding"
            )
        )
    )
    matrix = normalize_rows(np.array(vectors))
    result_df = queries.near_duplicate_embeddings(spark, corpus_dir).select(
        "vec_id", "n_links"
    )
    assert_same_rows(
        result_df, zip(vec_ids, ((matrix @ matrix.T >= 0.9).sum(axis=1) - 1).tolist())
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA).coalesce(1)
    assert BlockIndex.build(empty_df).search(empty_df, 5).collect() == []
    assert find_near_duplicate_vectors(empty_df).collect() == []
