"""Read and write the Parquet tables in a data folder."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    monotonically_increasing_id,
    shiftleft,
    substring_index,
)

from flatcast import schemas
from flatcast.schemas import Schema, to_ddl
from flatcast.sources import files

# Each extract has its own schema; the other tables have fixed schemas.
EXTRACT_TABLES = ("extract_early", "extract_middle", "extract_recent")
TABLE_SCHEMAS = {
    "resales": schemas.KEYED_SALE_SCHEMA,
    "new_resales": schemas.REGISTERED_SALE_SCHEMA,
    "candidate_flats": schemas.CANDIDATE_FLAT_SCHEMA,
    "delivery_files": schemas.DELIVERY_FILE_SCHEMA,
    "delivery_lines": schemas.DELIVERY_LINE_SCHEMA,
    "request_messages": schemas.MESSAGE_SCHEMA,
    "prediction_log": schemas.PREDICTION_LOG_SCHEMA,
}

# The file index and row index are packed into one integer, since sorting on a single key is fastest.
_ROW_INDEX_BITS = 40


def table_path(folder: str, name: str) -> str:
    """Return a table's path in a data folder. It may be a single file or a folder of part files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the fixed-schema tables from a data folder."""
    return read_parquet(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet with an explicit schema, which skips schema inference and also works on an empty table."""
    return spark.read.schema(to_ddl(schema)).parquet(path).select(*schema)


def read_if_present(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist yet."""
    paths = [path] if files.exists(spark, path) else []
    return spark.read.schema(to_ddl(schema)).parquet(*paths).select(*schema)


def read_partitions(
    spark: SparkSession, path: str, schema: Schema, partition_values: DataFrame
) -> DataFrame:
    """Read the partitions named in the single column of ``partition_values``, without listing files in the others.

    The distinct values are collected to the driver, so their cardinality must be bounded, as with years or months.
    """
    (partition_by,) = partition_values.columns
    folders = (
        f"{path}/{partition_by}={value}"
        for (value,) in sorted(partition_values.distinct().collect())
    )
    existing_folders = [folder for folder in folders if files.exists(spark, folder)]
    return (
        spark.read.schema(to_ddl(schema))
        .option("basePath", path)
        .parquet(*existing_folders)
        .select(*schema)
    )


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the entire table at ``path``."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    write_parquet(df, path)
    return read_parquet(df.sparkSession, path, dict(df.dtypes))


def restore_write_order(df: DataFrame) -> DataFrame:
    """Restore the original partitioning and row order of a DataFrame returned by ``write_and_reload``.

    Spark scans the largest files first, but their names (``part-00007-...-c000``) still encode the write order.
    Using them avoids the sampling pass that a global sort needs to compute its range boundaries.
    """
    max_partition_id = max(
        (int(path.rpartition("/")[2].split("-")[1]) for path in df.inputFiles()),
        default=0,
    )
    file_name = col("_metadata.file_name")
    partition_id = substring_index(substring_index(file_name, "-", 2), "-", -1).cast(
        "int"
    )
    file_index = substring_index(substring_index(file_name, "-c", -1), ".", 1).cast(
        "bigint"
    )
    sort_key = shiftleft(file_index, _ROW_INDEX_BITS) + col("_metadata.row_index")
    keyed_df = df.withColumns({"_part": partition_id, "_place": sort_key})
    return (
        keyed_df.repartitionById(max_partition_id + 1, "_part")
        .sortWithinPartitions("_place")
        .drop("_part", "_place")
    )


def append_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Append rows to a partitioned table."""
    _require_partitioned(df.sparkSession, path, partition_by)
    repartition_for_write(df, partition_by).write.parquet(
        path, mode="append", partitionBy=partition_by
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _require_partitioned(df.sparkSession, path, partition_by)
    writer = repartition_for_write(df, partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance for a partitioned write, so small partitions produce few files and large ones use many tasks."""
    return df.hint("rebalance", partition_by)


def repartition_with_salt(df: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance like ``repartition_for_write``, salting partitions that exceed the average row count per task.

    Adaptive query execution measures shuffle bytes, so it misses skew from highly compressible duplicates.
    The column is scanned twice and its values are collected, so its cardinality must be bounded, as with months.
    """
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = dict(df.groupBy(partition_by).count().collect())
    rows_per_task = sum(counts.values()) / n_tasks
    salt_counts = {
        value: math.ceil(count / rows_per_task)
        for value, count in counts.items()
        if count > rows_per_task and value is not None
    }
    if not salt_counts:
        return repartition_for_write(df, partition_by)
    n_salts = create_map(*(lit(item) for pair in salt_counts.items() for item in pair))[
        col(partition_by)
    ]
    salted = df.withColumn("salt", monotonically_increasing_id() % n_salts)
    return salted.hint("rebalance", partition_by, "salt").drop("salt")


def _require_partitioned(spark: SparkSession, path: str, partition_by: str) -> None:
    """Raise if the table has unpartitioned files, since adding partition folders would hide them from readers."""
    if files.glob_exists(spark, f"{path}/*.parquet"):
        raise ValueError(f"The table at {path} isn't stored by {partition_by}.")
