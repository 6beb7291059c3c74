"""Tests for consistent hashing with bounded loads: balance, slots, clockwise overflow and rebalancing."""

from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from flatcast.llm.sharding import HashRing, assign_shards
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_documents,
    collect_records,
)


def test_shards_are_balanced_and_slots_contiguous_with_hot_key(spark, as_if_large):
    rows = (
        [(n, f"text {n}") for n in range(200)]
        + [(7, "hot")] * 110
        + make_edge_case_documents()
    )
    assignments = collect_records(
        assign_shards(create_df(spark, rows), "text", HashRing(8))
    )
    shard_sizes = Counter(row["shard"] for row in assignments)
    assert (
        set(shard_sizes) == set(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert sorted((row["shard"], row["slot"]) for row in assignments) == [
        (s, n) for s in range(8) for n in range(shard_sizes[s])
    ]
    assert Counter((row["doc_id"], row["text"]) for row in assignments) == Counter(
        row[:2] for row in rows
    )
    assert_extra_columns_preserved(assignments)


def test_equal_keys_are_colocated_regardless_of_input_order(spark):
    rows = [(n, f"text {n}") for n in range(6000)] + [
        (6000 + n, f"text {n % 5}") for n in range(15)
    ]
    input_dfs = create_df(spark, rows, partitions=2), create_df(
        spark, rows[::-1], partitions=5
    )
    sharded_dfs = (
        assign_shards(df, "text", HashRing(4, 8)).select("text", "doc_id", "shard")
        for df in input_dfs
    )
    first, second = (set(df.collect()) for df in sharded_dfs)
    assert first == second and len({(text, shard) for text, _, shard in first}) == 6000


def test_clockwise_overflow_skips_only_full_shards(spark):
    ring = HashRing(6, virtual_nodes=3, slack=0.1)
    node_hashes, shards = ring.nodes(spark)
    assignments = (
        assign_shards(spark.range(3000), "id", ring)
        .select(xxhash64("id"), "shard")
        .collect()
    )
    shard_sizes = Counter(shard for _, shard in assignments)
    capacity = ring.capacities(3000)[0]
    assert max(shard_sizes.values()) == capacity
    for key_hash, shard in assignments:
        clockwise_shards = (shards * 2)[bisect_right(node_hashes, key_hash) :]
        assert all(
            shard_sizes[skipped] == capacity
            for skipped in clockwise_shards[: clockwise_shards.index(shard)]
        )


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        dict(assign_shards(spark.range(9000), "id", HashRing(n)).drop("slot").collect())
        for n in (8, 9)
    )
    assert 1000 <= sum(before[key] != after[key] for key in before) <= 1600


def test_hash_ring_rejects_zero_shards():
    with pytest.raises(ValueError):
        HashRing(0)


@pytest.mark.parametrize("largest", [[], [700, 600, 500, 400], [3000]])
def test_only_groups_larger_than_a_shard_are_split(spark, as_if_large, largest):
    group_sizes = [*largest, *(2 + n % 9 for n in range(800)), *[1] * 300]
    rows = list(
        enumerate(
            f"text {group}"
            for group, size in enumerate(group_sizes)
            for _ in range(size)
        )
    )
    assignments = (
        assign_shards(create_df(spark, rows), "text", HashRing(8))
        .select("text", "shard")
        .toPandas()
    )
    shard_sizes = assignments.shard.value_counts()
    groups = assignments.groupby("text").shard
    assert len(shard_sizes) == 8 and shard_sizes.max() - shard_sizes.min() <= 1
    assert ((groups.nunique() > 1) == (groups.size() > shard_sizes.max())).all()
