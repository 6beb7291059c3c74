"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatcast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``labels`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_severity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document labels, renaming ``toxic`` to ``grade``."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
