"""Column expressions shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    call_function,
    ceil,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

INPUT_ROW_COL = "input_row"


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def count_matching_chars(text: Column | str, char_class: str) -> Column:
    """Count the characters that match a regex character class. Null text yields 0."""
    return length(
        regexp_replace(coalesce(text, lit("")), f"[^{char_class}]+", "")
    ).cast("bigint")


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array. The values are sent as a single string to avoid one JVM call per value."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        "array<bigint>"
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    highest_bit = ceil(log2(greatest(array_size(sorted_array), lit(1)))).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), search_step)


def pack_rows(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest each row in the ``INPUT_ROW_COL`` struct and add working columns beside it, avoiding name collisions."""
    return rows.select(
        struct("*").alias(INPUT_ROW_COL),
        *(col.alias(name) for name, col in working_cols.items()),
    )


def unpack_rows(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Restore packed rows with ``added_cols``, which replace input columns of the same name or are appended."""
    input_cols = {
        name.lower(): F.col(INPUT_ROW_COL)[name].alias(name)
        for name in rows.schema[INPUT_ROW_COL].dataType.names
    }
    return rows.select(
        *(input_cols | {name.lower(): F.col(name) for name in added_cols}).values()
    )
