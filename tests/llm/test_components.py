"""Tests for connected components against a union-find reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flatcast.llm import components
from flatcast.llm.components import find_component_roots, iter_spanning_edges
from flatcast.operators.lookups import join_hot_apart
from tests.llm.corpus import get_component_min_ids, table
from tests.support import max_partition_size

EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def test_path_star_and_random_graphs_match_union_find_across_partitions(
    spark, as_if_large
):
    rng = random.Random(1)
    shuffled = rng.sample(range(60, 120), 60)
    edges = (
        [(n, n + 1) for n in range(59)]
        + list(zip(shuffled, shuffled[1:]))
        + [(199, n) for n in range(120, 199)]
    )
    edges += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ] + [(5, 5), (1, 0)]
    actual = find_component_roots(
        spark.createDataFrame(table([*edges, (None, 3)], EDGE_SCHEMA)),
        links_per_task=80,
    ).collect()
    expected = [
        (node, root)
        for node, root in enumerate(get_component_min_ids(range(400), edges))
        if root != node
    ]
    assert sorted(map(tuple, actual)) == expected


def test_converged_star_does_not_skew_later_iterations(
    spark, without_skew_handling, monkeypatch
):
    max_partition_sizes = []

    def join_spy(*args, **kwargs):
        joined_df = join_hot_apart(*args, **kwargs)
        max_partition_sizes.append(max_partition_size(joined_df))
        return joined_df

    monkeypatch.setattr(components, "join_hot_apart", join_spy)
    edges = [(0, n) for n in range(1, 2000)] + [(n, n + 1) for n in range(2000, 2005)]
    roots_df = find_component_roots(
        spark.createDataFrame(table(edges, EDGE_SCHEMA)), links_per_task=400
    )
    assert dict(roots_df.groupBy("root").count().collect()) == {0: 1999, 2000: 5}
    assert max(max_partition_sizes) < 1500


def test_empty_edge_list_returns_no_rows(spark):
    assert find_component_roots(spark.createDataFrame(table([], EDGE_SCHEMA))).isEmpty()


@pytest.mark.parametrize("density", [0, 0.02, 0.3, 1])
def test_spanning_edges_are_sparse_and_preserve_connectivity(density):
    rng = np.random.default_rng(1)
    adjacency = (rng.integers(0, 4, (150, 1)) == rng.integers(0, 4, 200)) & (
        rng.random((150, 200)) < density
    )
    rows, columns = map(np.concatenate, zip(*iter_spanning_edges(adjacency)))
    assert adjacency[rows, columns].all() and len(rows) <= 3 * 350
    expected = get_component_min_ids(range(350), np.argwhere(adjacency) + [0, 150])
    assert get_component_min_ids(range(350), zip(rows, 150 + columns)) == expected
