"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring. A row maps to the first node clockwise from
its key's hash, skipping the nodes of full shards. No shard exceeds its capacity, and changing the
shard count reassigns close to the minimum number of rows.

All rows in one arc of the ring probe the same nodes, so overflow is resolved from the sizes of a few
row ranges per arc: rows with unique keys, rows with duplicate keys, and each hot key (one with more
rows than an average arc). The rows themselves are only sorted, then mapped to shards by position.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from flatcast.llm.columns import count_at_most, integer_array, pack_rows, unpack_rows
from flatcast.operators.lookups import join_hot_apart
from flatcast.operators.numbering import with_position
from flatcast.sources.workspace import materialize


@dataclass(frozen=True)
class HashRing:
    """A hash ring. Shards may exceed the mean load by the fraction ``slack``; at 0, sizes differ by at most one."""

    n_shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a virtual node for each, and a slack of at least 0."
            )

    def nodes(self, spark: SparkSession) -> tuple[list[int], list[int]]:
        """Return the sorted virtual node hashes and their shards. A node's hash is the same in any ring."""
        ids_df = spark.range(self.n_shards * self.virtual_nodes, numPartitions=1)
        nodes_df = ids_df.selectExpr(
            f"id div {self.virtual_nodes} AS shard",
            f"id % {self.virtual_nodes} AS replica",
        )
        node_hashes, shards = zip(
            *sorted(nodes_df.select(xxhash64("shard", "replica"), "shard").collect())
        )
        return list(node_hashes), list(shards)

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum row count of each shard."""
        if self.slack:
            return [
                math.ceil((1 + self.slack) * n_rows / self.n_shards)
            ] * self.n_shards
        base_size, remainder = divmod(n_rows, self.n_shards)
        return [base_size + (shard < remainder) for shard in range(self.n_shards)]


class _RowRange(NamedTuple):
    """A contiguous range of rows currently mapped to the same virtual node."""

    node: int
    first_position: int
    size: int


class _SlotRange(NamedTuple):
    """A contiguous range of rows in ring order, assigned to consecutive slots of one shard."""

    first_position: int
    shard: int
    first_slot: int


def assign_shards(df: DataFrame, key_col: str, ring: HashRing) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a gapless zero-based index within that shard.

    Rows with the same key, including null, are co-located: they are assigned first, and rows with unique
    keys fill the remaining capacity. They are split only if no shard can hold their entire row range.
    The result is independent of input order. All columns go through one sort, so pass ids rather
    than texts when only the assignment is needed.
    """
    node_hashes, shards = ring.nodes(df.sparkSession)
    tiebreaker = xxhash64(to_json(struct("*")))
    # A unique id lets the sort distribute even identical rows across many tasks.
    keyed = pack_rows(
        df,
        point=xxhash64(key_col),
        tie=tiebreaker,
        serial=monotonically_increasing_id(),
    )
    keyed = materialize(
        keyed.withColumn(
            "arc",
            count_at_most(integer_array(node_hashes), col("point")) % len(node_hashes),
        )
    )

    duplicate_keys = materialize(
        keyed.groupBy("point").agg(count("*").alias("n_equal")).filter("n_equal > 1")
    )
    is_hot_key = col("n_equal") > keyed.count() / len(node_hashes)
    range_cols = {
        "is_single": col("n_equal").isNull(),
        "large_key": when(is_hot_key, col("point")),
    }
    classified_df = join_hot_apart(
        keyed, duplicate_keys, "point", uses="n_equal"
    ).withColumns(range_cols)
    sorted_df, n_rows = with_position(
        classified_df, ["arc", *range_cols, "point", "tie", "serial"], "position"
    )

    # Collects at most three rows per virtual node, since there are fewer hot keys than arcs.
    row_ranges = (
        sorted_df.groupBy(*range_cols, "arc")
        .agg(F.min("position"), count("*"))
        .collect()
    )
    allocator = _ShardAllocator(shards, ring.capacities(n_rows))
    oversized = allocator.place_whole(
        [_RowRange(*row[2:]) for row in row_ranges if not row.is_single]
    )
    allocator.pour(
        sorted(_RowRange(*row[2:]) for row in row_ranges if row.is_single) + oversized
    )

    spans = sorted(allocator.spans)
    span = (
        count_at_most(
            integer_array(span.first_position for span in spans), col("position")
        )
        - 1
    )
    shard = get(integer_array(span.shard for span in spans), "span").cast("int")
    slot = col("position") + get(
        integer_array(span.first_slot - span.first_position for span in spans), "span"
    )
    return unpack_rows(
        sorted_df.withColumn("span", span).withColumns({"shard": shard, "slot": slot}),
        "shard",
        "slot",
    )


class _ShardAllocator:
    """Assigns row ranges to the shards of a ring's virtual nodes and tracks remaining capacity."""

    def __init__(self, shards: list[int], capacities: list[int]) -> None:
        self.spans: list[_SlotRange] = []
        self._shards = shards
        self._capacities = capacities
        self._room = list(capacities)

    def place_whole(self, row_ranges: list[_RowRange]) -> list[_RowRange]:
        """Assign each range, largest first, to the next shard that can hold all of it. Return unassigned ranges."""
        unassigned = []
        for row_range in sorted(
            row_ranges,
            key=lambda row_range: (-row_range.size, row_range.first_position),
        ):
            if not self._fits(row_range) and row_range.size > max(self._room):
                unassigned.append(row_range)
                continue
            while not self._fits(row_range):
                row_range = self._passed_on(row_range, 0)
            self._unload(row_range)
        return unassigned

    def pour(self, row_ranges: list[_RowRange]) -> None:
        """Assign every range to its current node, then carry any overflow to the next node until none remains."""
        while row_ranges:
            remainders = [
                self._passed_on(row_range, self._unload(row_range))
                for row_range in row_ranges
            ]
            row_ranges = [remainder for remainder in remainders if remainder.size]

    def _fits(self, row_range: _RowRange) -> bool:
        return row_range.size <= self._room[self._shards[row_range.node]]

    def _unload(self, row_range: _RowRange) -> int:
        """Assign as many rows as fit in the range's current shard, and return the number assigned."""
        shard = self._shards[row_range.node]
        if n_assigned := min(row_range.size, self._room[shard]):
            self.spans.append(
                _SlotRange(
                    row_range.first_position,
                    shard,
                    self._capacities[shard] - self._room[shard],
                )
            )
            self._room[shard] -= n_assigned
        return n_assigned

    def _passed_on(self, rows: _RowRange, n_assigned: int) -> _RowRange:
        return _RowRange(
            (rows.node + 1) % len(self._shards),
            rows.first_position + n_assigned,
            rows.size - n_assigned,
        )
