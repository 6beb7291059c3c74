"""Tests for embedding near-duplicate detection against brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from flatcast.llm import hnsw
from flatcast.llm.embedding_dedup import SearchSettings, find_near_duplicate_vectors
from tests.llm.corpus import EMBEDDING_SCHEMA, create_df, get_component_min_ids


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_edges_and_components_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1200, 32))
    near_duplicates = base_vectors[:200] + 0.3 * rng.standard_normal((200, 32))
    cluster = base_vectors[300] + 0.2 * rng.standard_normal((700, 32))
    chain = [
        math.cos(step / 4) * base_vectors[400] + math.sin(step / 4) * base_vectors[401]
        for step in range(1, 20)
    ]
    vectors = np.vstack(
        [
            base_vectors,
            near_duplicates,
            cluster,
            chain,
            np.repeat(base_vectors[[500]], 150, axis=0),
            7 * base_vectors[[500]],
        ]
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )

    embeddings = create_df(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    result = (
        find_near_duplicate_vectors(embeddings, SearchSettings(shard_rows=220))
        .toPandas()
        .sort_values("vec_id")
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert (result.n_links == adjacency.sum(axis=1)).mean() >= 0.995
    assert (
        result.component_id
        == get_component_min_ids(range(len(vectors)), np.argwhere(adjacency))
    ).mean() >= 0.995
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_handles_edge_case_vectors(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (11, [1e300, 1e290]),
        (12, [1e-300, 0.0]),
        (13, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (20, [0.0, 1.0]),
        (20, [0.0, 1.0]),
        (None, [0.0, 2.0]),
        (None, [-1.0, 0.0]),
        (30, [3.0]),
        (31, [4.0]),
    ]
    expected = (
        [(n, 0, n, True) for n in (*range(8), 13, None)]
        + [(20, 2, 20, True)] * 2
        + [(None, 2, 20, False)]
    )
    expected += [
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    result = find_near_duplicate_vectors(
        create_df(spark, rows, EMBEDDING_SCHEMA), SearchSettings(min_shards=3)
    )
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.mark.parametrize("n_shards", [1, 4])
def test_single_precision_vectors_are_verified_in_double_precision(spark, n_shards):
    # The cosine similarities to the first vector are 8e-9 below and 6e-9 above the 0.8 threshold.
    rows = [
        (0, [1.0, 0.0]),
        (1, [12_000_001.0, 9_000_001.0]),
        (2, [15_999_999.0, -11_999_999.0]),
    ]
    embeddings = create_df(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "vec_id", "CAST(embedding AS array<float>) AS embedding"
    )
    result = find_near_duplicate_vectors(
        embeddings, SearchSettings(0.8, min_shards=n_shards)
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 0, True),
        (1, 0, 1, True),
        (2, 1, 0, False),
    ]


def test_beam_width_increases_until_target_recall_is_met():
    vectors = unit(np.random.default_rng(2).standard_normal((1500, 256))).astype(
        np.float32
    )
    graph = hnsw.Graph.build(vectors, 0.5)
    (narrow_beam, low_recall), (wide_beam, high_recall) = (
        graph.audited_beam(0.5, target_recall, seed=1) for target_recall in (0, 0.97)
    )
    assert narrow_beam < wide_beam < len(vectors) and low_recall < 0.97 <= high_recall


def test_query_finds_all_neighbors_or_flags_saturated_beam():
    vectors = unit(np.random.default_rng(3).standard_normal((600, 6))).astype(
        np.float32
    )
    graph = hnsw.Graph.build(vectors, 1.0)
    assert graph.candidates(vectors[:20], 0.5, beam=8).is_crowded.all()
    query_indices, neighbor_indices, is_saturated = graph.candidates(
        vectors[:20], 0.5, beam=300
    )
    assert not is_saturated.any()
    assert set(map(tuple, np.argwhere(vectors[:20] @ vectors.T >= 0.5))) <= set(
        zip(query_indices, neighbor_indices)
    )


@pytest.mark.parametrize("spread, threshold", [(100, 0.5), (0.02, 0.95), (0.15, 0.95)])
def test_saturated_beam_does_not_truncate_neighbors_in_loose_or_tight_clusters(
    spark, spread, threshold
):
    rng = np.random.default_rng(3)
    distinct_vectors = rng.choice([-1, 1], (900, 1)) + spread * rng.standard_normal(
        (900, 6)
    )
    vectors = np.repeat(distinct_vectors, rng.integers(1, 4, 900), axis=0)
    adjacency = (unit(vectors) @ unit(vectors).T >= threshold) & ~np.eye(
        len(vectors), dtype=bool
    )

    embeddings = create_df(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)
    result = (
        find_near_duplicate_vectors(embeddings, SearchSettings(threshold, min_shards=2))
        .sort("vec_id")
        .toPandas()
    )
    assert (result.n_links == adjacency.sum(axis=1)).all()
    assert (
        result.component_id
        == get_component_min_ids(range(len(vectors)), np.argwhere(adjacency).tolist())
    ).all()
