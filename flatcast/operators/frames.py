"""General DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from flatcast.schemas import Schema

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 10_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_with_pushdown_barrier(
    df: DataFrame, passthrough_cols: Sequence[str], computed_cols: dict[str, Column]
) -> DataFrame:
    """Select ``passthrough_cols`` and expensive ``computed_cols`` so that downstream filters don't re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it,
    which would parse a string once per predicate. Filters on a generator's output are not pushed down.
    """
    record = struct(*(expr.alias(name) for name, expr in computed_cols.items()))
    return df.select(*passthrough_cols, inline(array(record)))


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores, ahead of work that costs far more than a shuffle.

    Input splits are based on bytes and row groups, not compute cost. A large table has enough and is returned unchanged.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() >= 2 * parallelism
        else scan_df.repartition(parallelism)
    )


def range_frame(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate rows with a zero-based ``id``, in one partition for small ranges and bounded partitions for large ones."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return spark.range(
        n_rows, numPartitions=max(parallelism, 1 + n_rows // _MAX_ROWS_PER_TASK)
    )


def report_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    records = (
        struct(
            *(
                lit(value).cast(data_type).alias(name)
                for value, (name, data_type) in zip(row, schema.items())
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(inline(array(*records)))
