"""Tests for global row numbering across partitions, size-based join hints, and the shared workspace directory."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit

from flatcast.operators import numbering
from flatcast.operators.frames import ensure_parallelism
from flatcast.operators.lookups import BROADCAST_LIMIT_SETTING, with_join_hint
from flatcast.sources.workspace import new_workspace, get_shared_folder
from tests.support import assert_same_rows, create_df


def make_shuffled_keys(spark, n_rows):
    keys = random.Random(2).sample(range(n_rows), n_rows)
    return create_df(
        spark, [(key, key % 7) for key in keys], {"key": "int", "weight": "bigint"}
    )


def test_positions_are_contiguous_across_partitions(spark, as_on_a_cluster):
    numbered_df, total = numbering.with_position(
        make_shuffled_keys(spark, 500), [desc("key")], "position"
    )
    assert total == 500
    assert_same_rows(
        numbered_df.select("key", "position"), [(key, 499 - key) for key in range(500)]
    )


def test_weights_accumulate_across_partitions(spark, as_on_a_cluster):
    cumulative_df, total = numbering.with_preceding_weight(
        make_shuffled_keys(spark, 500), ["key"], "weight", "before"
    )
    *prefix_sums, expected_total = accumulate(
        (key % 7 for key in range(500)), initial=0
    )
    assert total == expected_total
    assert_same_rows(
        cumulative_df.select("key", "before"), list(enumerate(prefix_sums))
    )


def test_numbering_handles_empty_input(spark):
    numbered_df, total = numbering.with_position(
        make_shuffled_keys(spark, 0), ["key"], "position"
    )
    assert (numbered_df.count(), total) == (0, 0)


@pytest.mark.parametrize(
    ("text_length", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, capsys, text_length, join
):
    configure({BROADCAST_LIMIT_SETTING: "5000"})
    lookup_df = spark.range(10).withColumn("text", lit("x" * text_length))
    spark.range(1000).join(with_join_hint(lookup_df), "id").explain()
    assert join in capsys.readouterr().out


@pytest.mark.parametrize(("splits_per_core", "tasks_per_core"), [(0, 1), (3, 3)])
def test_repartitions_only_when_input_has_too_few_partitions(
    spark, splits_per_core, tasks_per_core
):
    cores = spark.sparkContext.defaultParallelism
    input_df = spark.range(1000, numPartitions=max(1, splits_per_core * cores))
    assert ensure_parallelism(input_df).rdd.getNumPartitions() == tasks_per_core * cores


def test_workspaces_are_unique_and_under_configured_directory(spark):
    first_path = new_workspace(spark)
    second_path = new_workspace(spark)
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    )


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
