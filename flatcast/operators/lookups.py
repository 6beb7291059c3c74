"""Size-checked broadcast joins for lookup tables, and skew-resistant joins for hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)

from flatcast.sources.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.flatcast.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# A key is hot if its row count exceeds both this setting and total rows / _MAX_HOT_KEYS.
# The second condition caps the number of hot keys.
HOT_ROWS_SETTING = "spark.flatcast.hotKeyRows"
DEFAULT_HOT_ROWS = 100
_MAX_HOT_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class LookupTable:
    """A stored or materialized lookup table for joins on a possibly skewed key. Its size is estimated once."""

    def __init__(self, lookup_df: DataFrame, key: str) -> None:
        self._table, self._key = lookup_df, key
        self._is_small = _is_broadcastable(lookup_df)

    def join(
        self, rows: DataFrame, how: str = "left", uses: str | None = None
    ) -> DataFrame:
        """Broadcast the table if it is within ``spark.flatcast.broadcastLimitBytes``, else ``join_hot_apart``."""
        if self._is_small:
            return rows.join(broadcast(self._table), self._key, how)
        return join_hot_apart(rows, self._table, self._key, how, uses)


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    uses: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a single-use ``LookupTable``."""
    return LookupTable(lookup_df, key).join(rows, how, uses)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join hint to a stored or materialized table: broadcast if it fits the limit, otherwise sort-merge."""
    return broadcast(df) if _is_broadcastable(df) else df.hint("merge")


def join_hot_apart(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    uses: str | None = None,
) -> DataFrame:
    """Left- or inner-join a stored or materialized table of any size, handling hot keys separately to avoid skew.

    Lookup rows for hot keys are broadcast, or salted if they are too large to broadcast. The remaining
    rows use a sort-merge join. ``uses`` names a lookup column holding the number of input rows per key,
    and requires exactly one lookup row for every potentially hot key. If omitted, counts are computed from ``rows``.
    """
    if uses is None:
        key_counts_df = materialize(rows.groupBy(key).agg(count("*").alias("uses")))
    else:
        key_counts_df = lookup_df.select(key, col(uses).alias("uses"))
    total_rows, max_key_rows = (
        key_counts_df.agg(F.sum("uses"), F.max("uses")).fillna(0).first()
    )
    threshold = max(
        int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS))),
        total_rows // _MAX_HOT_KEYS,
    )
    if max_key_rows <= threshold:
        return rows.join(lookup_df.hint("merge"), key, how)
    hot_keys_df = key_counts_df.filter(col("uses") > threshold).select(
        key, ceil(col("uses") / threshold)
    )
    hot_keys_df = broadcast(materialize(hot_keys_df.toDF("_hot_key", "_n_salts")))
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    hot_lookup_df = lookup_df.join(hot_keys_df, is_hot, "left_semi")
    if _is_broadcastable(hot_lookup_df):
        hot_joined_df = rows.join(hot_keys_df, is_hot, "left_semi").join(
            broadcast(hot_lookup_df), key, how
        )
    else:
        hot_joined_df = _join_salted(
            *(
                df.join(hot_keys_df, is_hot).drop("_hot_key")
                for df in (rows, lookup_df)
            ),
            key,
            how,
        )
    return hot_joined_df.unionByName(
        rows.join(hot_keys_df, is_hot, "left_anti").join(
            lookup_df.hint("merge"), key, how
        )
    )


def fits_broadcast(df: DataFrame, n_rows: int, variable_bytes: int = 0) -> bool:
    """Return whether a flat table fits the broadcast limit, given its row count and variable-length data size."""
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        n_rows * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)) + variable_bytes
        <= limit_bytes
    )


def _join_salted(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on a salted key, replicating each lookup row ``_n_salts`` times and salting input rows by partition ID.

    The salt is independent of row order, so a retried task sends each row to the same shuffle partition.
    """
    salted_df = rows.withColumn("_salt", spark_partition_id() % col("_n_salts")).drop(
        "_n_salts"
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), col("_n_salts") - 1))
    ).drop("_n_salts")
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size fits the broadcast limit. Supports flat columns and numeric arrays."""
    string_sizes = [
        octet_length(name)
        for name, data_type in df.dtypes
        if data_type in ("string", "binary")
    ]
    array_sizes = [
        _FIELD_BYTES * array_size(name)
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    ]
    n_rows, *column_bytes = df.agg(
        count("*"), *map(F.sum, string_sizes + array_sizes)
    ).first()
    return fits_broadcast(df, n_rows, sum(filter(None, column_bytes)))
