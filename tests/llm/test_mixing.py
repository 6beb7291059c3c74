"""Tests for source mixing against hand-computed targets and the expected sampling distribution."""

from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from flatcast.llm.mixing import (
    cyclic_weights,
    plan_mix,
    explode_copies,
    with_size_and_quality,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_documents,
    generate_text,
    collect_records,
)
from tests.support import assert_proportion

SIZED_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "size": pa.int64(),
        "quality": pa.float64(),
    }
)


def group_by_source(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def assert_targets_met(plan_rows):
    for rows in group_by_source(plan_rows).values():
        target, source_size = rows[0]["target"], sum(row["size"] or 0 for row in rows)
        sampled_size = sum(row["copies"] * (row["size"] or 0) for row in rows)
        assert rows[0]["source_size"] == source_size
        assert (
            abs(sampled_size - target)
            <= max(row["size"] or 0 for row in rows) / 2 + 1e-6
        )
        assert {
            row["copies"] - (target // source_size if source_size else 0)
            for row in rows
        } <= {0, 1}
        assert max(row["copies"] for row in rows) <= 3


def test_redistributes_excess_budget_of_small_sources_and_breaks_ties(
    spark, as_if_large
):
    counts = {"B": 4, "a": 45, None: 101}
    rows = [
        (n, source, 10, 1.0) for source, count in counts.items() for n in range(count)
    ] + [(1, "A", 10, 1.0)] * 200
    rows += [(None, "a", None, None)]
    documents = create_df(spark, rows, SIZED_DOCUMENT_SCHEMA)
    plan_rows = collect_records(plan_mix(documents, cyclic_weights(documents)))
    # A, B, a and null have weights 1, 2, 3 and 1. B is capped at 120, then a at 1350, leaving 2030 for A and null.
    targets = {
        source: source_rows[0]["target"]
        for source, source_rows in group_by_source(plan_rows).items()
    }
    assert targets == pytest.approx({"A": 1015, "B": 120, "a": 1350, None: 1015})
    assert len(plan_rows) == len(rows)
    assert_targets_met(plan_rows)
    assert_extra_columns_preserved(plan_rows)


def test_mix_with_edge_case_documents_is_independent_of_input_order(spark):
    rows = [
        (n, generate_text(n, 20 + n), "en", "abc"[n % 3]) for n in range(90)
    ] + make_edge_case_documents()
    mixes = []
    for input_rows, partitions in ((rows, 1), (rows[::-1], 4)):
        documents = with_size_and_quality(
            create_df(spark, input_rows, partitions=partitions)
        )
        plan_df = plan_mix(documents, cyclic_weights(documents))
        mixes.append(
            Counter(explode_copies(plan_df).select("doc_id", "text", "epoch").collect())
        )
    plan_rows = collect_records(plan_df)
    assert_targets_met(plan_rows)
    assert all(
        row["size"] == len((row["text"] or "").encode().split()) for row in plan_rows
    )
    assert mixes[0] == mixes[1] and mixes[0].total() == sum(
        row["copies"] for row in plan_rows
    )


def test_first_sample_is_weighted_by_quality(spark):
    rows = [
        (4 * source + n, str(source), 1, weight)
        for source in range(1500)
        for n, weight in enumerate([1, 3, 6, 0])
    ]
    documents = create_df(spark, rows, SIZED_DOCUMENT_SCHEMA)
    plan_df = plan_mix(documents, cyclic_weights(documents, [1]), budget_share=0.25)
    sample_counts = dict(plan_df.groupBy("quality").sum("copies").collect())
    assert sum(sample_counts.values()) == 1500
    for weight, count in sample_counts.items():
        assert_proportion(count, 1500, weight / 10)
