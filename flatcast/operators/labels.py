"""Counts, index encoding and spelling checks for categorical columns. Labels are always compared by exact match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    desc,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    upper,
)

from flatcast.operators.frames import report_frame, union_by_name
from flatcast.operators.numbering import with_position
from flatcast.schemas import LABEL_CODE_SCHEMA, LABEL_COLUMNS


def count_labels(
    df: DataFrame, columns: Sequence[str], count_col: str = "n_sales"
) -> DataFrame:
    """Count rows per ``column_name`` and ``label`` in one pass. Null counts as a separate label."""
    labels = df.unpivot([], list(columns), "column_name", "label")
    return labels.groupBy("column_name", "label").agg(count("*").alias(count_col))


def label_frequencies(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return label counts with their ``share`` of all sales."""
    return count_labels(sales, columns).withColumn(
        "share", col("n_sales") / _row_count(sales)
    )


def build_frequency_codes(
    sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, weight: str | None = None
) -> DataFrame:
    """Index each column's labels from 0 by descending frequency, breaking ties in code point order.

    The last index of every column is reserved for the null label and is also used for unseen labels.
    Rows are weighted by the ``weight`` column if given, and otherwise count once.
    """
    null_labels = report_frame(
        sales.sparkSession,
        [(name, 0) for name in columns],
        {"column_name": "string", "n_sales": "bigint"},
    )
    weighted = sales.withColumn("n_sales", col(weight) if weight else lit(1))
    occurrences = weighted.unpivot("n_sales", list(columns), "column_name", "label")
    counts = (
        union_by_name([occurrences, null_labels])
        .groupBy("column_name", "label")
        .agg(F.sum("n_sales").alias("n_sales"))
    )
    sort_keys = ["column_name", col("label").isNull(), desc("n_sales"), "label"]
    ranked = with_position(counts, sort_keys, "position").rows
    first_positions = ranked.groupBy("column_name").agg(F.min("position")).collect()
    first_position = create_map(
        *(lit(value) for pair in first_positions for value in pair)
    )[col("column_name")]
    return ranked.withColumn(
        "label_index", (col("position") - first_position).cast("int")
    ).select(*LABEL_CODE_SCHEMA)


def find_spelling_variants(
    sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ only in case, spaces or hyphens, along with their most frequent spelling."""
    normalized_label = trim(regexp_replace(upper("label"), "[ -]+", " "))
    variant_window = Window.partitionBy("column_name", "folded")
    return (
        count_labels(sales, columns)
        .filter(col("label").isNotNull())
        .withColumn("folded", normalized_label)
        .withColumns(
            {
                "n_spellings": count("*").over(variant_window),
                "usual_label": min_by("label", struct(-col("n_sales"), "label")).over(
                    variant_window
                ),
            }
        )
        .filter(col("n_spellings") > 1)
        .select("column_name", "label", "folded", "n_sales", "usual_label")
    )


def find_unseen_labels(
    flats: DataFrame, sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that appear in ``flats`` but not in ``sales``, with the count and share of flats affected."""
    return (
        count_labels(flats, columns, "n_flats")
        .filter(col("label").isNotNull())
        .join(count_labels(sales, columns), ["column_name", "label"], "left_anti")
        .withColumn("share", col("n_flats") / _row_count(flats))
    )


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()
