"""Global row numbers and cumulative sums without an unpartitioned window.

Rows are range-partitioned into sorted runs. Each run is numbered by its own task, and
one total per run is collected to the driver to compute the run offsets.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from flatcast.sources.workspace import materialize

RUN_COL = "_run"
RUN_POSITION_COL = "_place_in_run"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_COUNTER_MASK = 2**33 - 1


class NumberingResult(NamedTuple):
    """The numbered rows and their total count or weight, which is also the next unused number."""

    rows: DataFrame
    total: int


def partition_into_sorted_runs(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into sorted runs of similar size, adding ``RUN_COL`` and ``RUN_POSITION_COL``.

    The sort key must be unique. The result is materialized because range boundaries are
    sampled, and every consumer must see the same boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    run_position = monotonically_increasing_id().bitwiseAND(_ROW_COUNTER_MASK)
    return materialize(
        sorted_df.withColumns(
            {RUN_COL: spark_partition_id(), RUN_POSITION_COL: run_position}
        )
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> NumberingResult:
    """Add a zero-based global row number in the given sort order."""
    runs_df = partition_into_sorted_runs(df, order_by)
    offset, total = _compute_run_offsets(runs_df, count("*"))
    return NumberingResult(
        runs_df.withColumn(output_col, offset + col(RUN_POSITION_COL)).drop(
            RUN_COL, RUN_POSITION_COL
        ),
        total,
    )


def with_preceding_weight(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> NumberingResult:
    """Add the cumulative sum of an integer weight column in the given sort order, excluding the current row."""
    runs_df = partition_into_sorted_runs(df, order_by)
    offset, total = _compute_run_offsets(runs_df, F.sum(weight_col))
    run_prefix_sum = F.sum(weight_col).over(
        Window.partitionBy(RUN_COL).orderBy(RUN_POSITION_COL)
    ) - col(weight_col)
    return NumberingResult(
        runs_df.withColumn(output_col, offset + run_prefix_sum).drop(
            RUN_COL, RUN_POSITION_COL
        ),
        total,
    )


def _compute_run_offsets(runs_df: DataFrame, size_expr: Column) -> tuple[Column, int]:
    run_sizes = dict(runs_df.groupBy(RUN_COL).agg(size_expr).collect())
    offsets = [
        0,
        *accumulate(
            run_sizes.get(run_id, 0) for run_id in range(max(run_sizes, default=0) + 1)
        ),
    ]
    # Catalyst constant-folds this string literal into an array; a list literal would need one JVM call per run.
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    return get(offset_array, col(RUN_COL)), offsets[-1]
