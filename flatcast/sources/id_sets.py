"""Sets of row ids in a state store, partitioned by range so that a batch reads only the ranges of its own ids.

Each row is a bitmap of 64 consecutive ids and each partition covers a range of ids, so partitions
stay small no matter how many batches have added to them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, pmod, shiftright

from flatcast.sources.state import (
    PARTITION_COLUMN,
    StateStore,
    collect_partition_values,
)

# Ranges of 2**RANGE_BITS ids are assigned round-robin, which bounds the partition count even if ids are sparse.
RANGE_BITS = 24
_MAX_PARTS = 1024

_WORD_BITS = 6
_WORD = {"word": "bigint", "bits": "bigint"}


@dataclass(frozen=True)
class IdSet:
    """A set of row ids stored as a bitmap in one table of a state store."""

    state: StateStore
    table: str

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true where ``row_id`` is not in the set. The ids must be distinct."""
        joined = rows.withColumn("word", _word_index()).join(
            self._near(rows), "word", "left"
        )
        return joined.select(
            *rows.columns,
            (coalesce("bits", lit(0)).bitwiseAND(_bit_mask()) == 0).alias(name),
        )

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by ``row_id`` and drop rows whose id is already in the set."""
        return (
            self.flag(rows.dropDuplicates(["row_id"]), "is_unseen")
            .filter("is_unseen")
            .drop("is_unseen")
        )

    def adding(self, rows: DataFrame, afresh: bool = False) -> dict[str, DataFrame]:
        """Build the ``StateStore.replace`` update that adds the rows' ids. With ``afresh``, start from an empty set."""
        words = rows.select(_word_index().alias("word"), _bit_mask().alias("bits"))
        grouped = (words if afresh else words.union(self._near(rows))).groupBy("word")
        return {
            self.table: grouped.agg(bit_or("bits").alias("bits")).withColumn(
                PARTITION_COLUMN, _part(col("word"))
            )
        }

    def _near(self, rows: DataFrame) -> DataFrame:
        return self.state.read(
            self.table, _WORD, collect_partition_values(rows, _part(_word_index()))
        )


def _word_index() -> Column:
    return shiftright("row_id", _WORD_BITS)


def _bit_mask() -> Column:
    return expr(f"shiftleft(1L, int(row_id & {2**_WORD_BITS - 1}))")


def _part(word: Column) -> Column:
    return pmod(shiftright(word, RANGE_BITS - _WORD_BITS), lit(_MAX_PARTS))
