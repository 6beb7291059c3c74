"""Read a folder of CSV files, each with its own header, into a file listing and a table of lines."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from flatcast.operators.lookups import with_join_hint
from flatcast.schemas import DELIVERY_FILE_SCHEMA, DELIVERY_LINE_SCHEMA
from flatcast.sources.workspace import materialize


class Deliveries(NamedTuple):
    """Delivered files (one row per file, with its header) and their data lines (one row per line)."""

    files: DataFrame
    lines: DataFrame


def read_new_deliveries(
    spark: SparkSession, path: str, known_files: DataFrame
) -> Deliveries:
    """Read the files whose ``file_id`` is not in ``known_files``.

    Large files are split across tasks, so values must not contain line breaks.
    A file's delivery time is its modification time. Its id is a hash of that time and its name,
    so the id is stable across reads and changes when the file is redelivered.
    """
    file_id = xxhash64("_metadata.file_name", "_metadata.file_modification_time")
    available_files = (
        spark.read.format("binaryFile").load(path).select(file_id.alias("file_id"))
    )
    # Safe to collect: Spark already holds the file names in memory. Filtering on literal ids prunes the other files.
    new_ids = [
        row.file_id
        for row in available_files.join(known_files, "file_id", "left_anti").collect()
    ]
    raw_lines = spark.read.text(path).filter(file_id.isin(new_ids))
    lines = materialize(
        raw_lines.select(
            monotonically_increasing_id().alias("line_id"),
            file_id.alias("file_id"),
            col("value").alias("line_text"),
            col("_metadata.file_name"),
            col("_metadata.file_modification_time").alias("delivered_at"),
            (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        )
    )
    header_ids = materialize(
        lines.filter("in_first_split")
        .groupBy("file_id")
        .agg(F.min("line_id").alias("line_id"))
    )
    headers = with_join_hint(header_ids.select("line_id"))
    files = lines.join(headers, "line_id", "left_semi").withColumnRenamed(
        "line_text", "header_line"
    )
    return Deliveries(
        files.select(*DELIVERY_FILE_SCHEMA),
        lines.join(headers, "line_id", "left_anti").select(*DELIVERY_LINE_SCHEMA),
    )
