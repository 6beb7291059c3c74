"""Streaming ingestion that cleans deliveries as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatcast.operators.cleaning import clean_sales
from flatcast.operators.deliveries import parse_deliveries
from flatcast.operators.lookups import with_join_hint
from flatcast.schemas import DELIVERY_FILE_SCHEMA, DELIVERY_LINE_SCHEMA, SALE_SCHEMA
from flatcast.sources.tables import read_parquet, write_parquet
from flatcast.streaming.running import (
    get_checkpoint_path,
    read_parquet_stream,
    run_stream,
)

LANDING_SCHEMA = {"file_id": "bigint", **SALE_SCHEMA}


def ingest_deliveries(
    spark: SparkSession,
    files_path: str,
    lines_path: str,
    landing_path: str,
    once: bool = False,
) -> None:
    """Parse streamed delivery lines using each file's header, clean them and write them to a Parquet landing table.

    Lines that arrive before their file is listed are buffered until the listing triggers a batch.
    Each batch overwrites its own partition, so retries are idempotent.
    """

    def get_pending_path(batch_id: int) -> str:
        # Only the latest batch is ever retried, so two alternating copies are enough.
        return f"{landing_path}/_waiting/after_{batch_id % 2}"

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        files = read_parquet(batch_df.sparkSession, files_path, DELIVERY_FILE_SCHEMA)
        lines = batch_df.filter(col("line_text").isNotNull())
        if batch_id > 0:
            lines = lines.unionByName(
                read_parquet(
                    batch_df.sparkSession,
                    get_pending_path(batch_id - 1),
                    DELIVERY_LINE_SCHEMA,
                )
            )
        sales = clean_sales(parse_deliveries(files, lines)).select(*LANDING_SCHEMA)
        write_parquet(sales, f"{landing_path}/batch_id={batch_id}")
        write_parquet(
            lines.join(with_join_hint(files.select("file_id")), "file_id", "left_anti"),
            get_pending_path(batch_id),
        )

    files_stream = read_parquet_stream(spark, files_path, {"file_id": "bigint"})
    input_stream = read_parquet_stream(
        spark, lines_path, DELIVERY_LINE_SCHEMA
    ).unionByName(files_stream, allowMissingColumns=True)
    run_stream(
        input_stream.writeStream.foreachBatch(ingest_batch),
        get_checkpoint_path(landing_path),
        once,
    )
