"""Parse raw sale records into typed rows and report on rejected rows and data quality."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from flatcast.functions import parsing
from flatcast.functions.conditions import all_not_null, first_null_name
from flatcast.operators.frames import select_with_pushdown_barrier, union_by_name
from flatcast.schemas import SALE_SCHEMA

# Order matters: the first null field is reported as a row's rejection reason.
REQUIRED_FIELDS = ("month", "resale_price", "town", "flat_type")

_PARSERS = {
    "date": parsing.parse_month,
    "double": parsing.parse_number,
    "int": parsing.parse_whole_number,
    "string": parsing.parse_text,
}


def union_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all extracts, tagging each row with its extract name in ``source_table``."""
    return union_by_name(
        raw.select(lit(name).alias("source_table"), "*")
        for name, raw in extracts.items()
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse the ten sale columns and keep the rows with all required fields.

    Other columns pass through and come first. Rows are not deduplicated because sales have no unique key.
    """
    passthrough_cols = [name for name in raw.columns if name not in SALE_SCHEMA]
    return select_with_pushdown_barrier(
        raw, passthrough_cols, {name: _parse_column(name) for name in SALE_SCHEMA}
    ).filter(all_not_null(REQUIRED_FIELDS))


def find_rejected_rows(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw rows that cleaning drops, with the first missing or invalid required field as ``reason``."""
    reason = first_null_name({name: _parse_column(name) for name in REQUIRED_FIELDS})
    with_reason = union_extracts(extracts).select(
        "source_table", reason.alias("reason"), *SALE_SCHEMA
    )
    return with_reason.filter(col("reason").isNotNull())


def quality_report(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing and unparseable values per extract and sale column, in one pass over each extract."""
    counts = array(*(_quality_counts(name) for name in SALE_SCHEMA)).alias("counts")
    return union_by_name(
        raw.agg(counts).select(lit(name).alias("source_table"), inline("counts"))
        for name, raw in extracts.items()
    )


def find_duplicate_sales(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicated cleaned sales with their occurrence count and the number of extracts containing them."""
    # Summing one flag per extract needs a single shuffle; count_distinct would add a second.
    n_extracts = sum(
        F.max((col("source_table") == name).cast("int")) for name in extracts
    )
    grouped = clean_sales(union_extracts(extracts)).groupBy(*SALE_SCHEMA)
    return grouped.agg(
        count("*").alias("n_copies"), n_extracts.alias("n_extracts")
    ).filter(col("n_copies") > 1)


def _parse_column(name: str) -> Column:
    return _PARSERS[SALE_SCHEMA[name]](col(name))


def _quality_counts(name: str) -> Column:
    missing = parsing.is_missing(col(name))
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("n_rows"),
        count_if(missing).alias("n_missing"),
        count_if(~missing & _parse_column(name).isNull()).alias("n_unreadable"),
    )
