"""Jobs that ingest sales and maintain the cleaned table and the feature table."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from flatcast import schemas
from flatcast.functions.dates import month_start
from flatcast.functions.flats import AGE_REFERENCE_YEAR
from flatcast.operators import cleaning, deliveries
from flatcast.operators.features import normalize_types, with_features
from flatcast.operators.numbering import with_position
from flatcast.operators.sales import deduplicate_new_sales
from flatcast.session import clone_session
from flatcast.sources import exports, tables
from flatcast.sources.delivery_folder import read_new_deliveries
from flatcast.sources.extracts import read_extracts
from flatcast.sources.state import ExactlyOnceAppender
from flatcast.sources.workspace import materialize

# Schema of the cleaned table used for reissues: partitioned by month, with each sale's source delivery.
ISSUED_SALE = {
    **schemas.SALE_SCHEMA,
    "file_id": "bigint",
    "delivered_at": "timestamp",
    "sale_month": "date",
}

# A task that writes to more year partitions than this falls back to sorting its remaining rows, which may spill to disk.
_OPEN_YEARS = 100


def ingest_extracts(
    spark: SparkSession,
    extract_paths: Sequence[str],
    cleaned_path: str,
    csv_path: str,
    multiline: bool = True,
    row_ids: bool = False,
) -> None:
    """Union and clean raw extracts, and write them as Parquet and as CSV with a header, both sorted by month.

    Every file is read once. With ``multiline``, a single task parses each file and the rows are repartitioned
    for cleaning. Disable it if no value contains a line break, so that large files are also parsed in parallel.
    ``row_ids`` assigns sequential IDs starting at 0, which the incremental jobs require.
    """
    raw_df = cleaning.union_extracts(
        read_extracts(spark, extract_paths, multiline)
    ).drop("source_table")
    # Use the row's file position as a tiebreaker to avoid skew from a high-volume month or a heavily duplicated sale.
    indexed_df = raw_df.withColumn("place", monotonically_increasing_id())
    sales = materialize(
        cleaning.clean_sales(
            indexed_df.repartition("place") if multiline else indexed_df
        )
    )
    if row_ids:
        sorted_df = with_position(sales, ["month", "place"], "row_id").rows.select(
            *schemas.KEYED_SALE_SCHEMA
        )
    else:
        sorted_df = sales.orderBy("month", "place").select(*schemas.SALE_SCHEMA)
    exports.write_csv(
        tables.restore_write_order(tables.write_and_reload(sorted_df, cleaned_path)),
        csv_path,
    )


def quarantine_extract_rows(
    spark: SparkSession,
    extract_paths: Sequence[str],
    quarantine_path: str,
    multiline: bool = True,
) -> DataFrame:
    """Write the extract rows rejected during cleaning, with the rejection reason for each."""
    return tables.write_and_reload(
        cleaning.find_rejected_rows(read_extracts(spark, extract_paths, multiline)),
        quarantine_path,
    )


def build_feature_table(
    spark: SparkSession,
    cleaned_path: str,
    features_path: str,
    by_year: bool = False,
    age_year: int = AGE_REFERENCE_YEAR,
) -> None:
    """Derive and write features for every cleaned sale. Set ``by_year`` if new sales will be merged in later.

    No shuffle is needed: the cleaned table is sorted by month, so each task writes to only a few year partitions.
    Concurrent output writers keep one file open per partition, so tasks don't have to buffer and sort their rows.
    """
    session = (
        clone_session(spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_YEARS})
        if by_year
        else spark
    )
    sales = normalize_types(session.read.parquet(cleaned_path))
    tables.write_parquet(
        with_features(sales, age_year),
        features_path,
        partition_by="year" if by_year else None,
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table, or derive the features on read if ``path`` is a cleaned table."""
    df = spark.read.parquet(path)
    return (
        df
        if set(schemas.SALE_FEATURES_SCHEMA) <= set(df.columns)
        else with_features(df)
    )


def merge_new_sales(
    spark: SparkSession,
    new_sales_path: str,
    features_path: str,
    age_year: int = AGE_REFERENCE_YEAR,
) -> None:
    """Append sales not yet in the feature table, which must have row IDs and be partitioned by year.

    The write is append-only and touches only partitions with new sales. It is idempotent: a rerun,
    even after an interruption, appends only the missing rows.
    """
    incoming_sales = tables.read_parquet(
        spark, new_sales_path, schemas.KEYED_SALE_SCHEMA
    )
    new_sales = deduplicate_new_sales(
        incoming_sales, tables.read_parquet(spark, features_path, {"row_id": "bigint"})
    )
    tables.append_partitions(with_features(new_sales, age_year), features_path, "year")


def register_deliveries(
    spark: SparkSession, folder_path: str, files_path: str, lines_path: str
) -> None:
    """Append a directory's new CSV files to the file and line tables that the delivery jobs read.

    Each file is ingested exactly once, even after an interruption. Already registered files are not opened.
    """
    appender = ExactlyOnceAppender(
        spark, f"{lines_path}/_registering", lines_path, files_path
    )
    new_deliveries = read_new_deliveries(
        spark,
        folder_path,
        tables.read_if_present(spark, files_path, {"file_id": "bigint"}),
    )
    appender.append(uuid.uuid4().hex, new_deliveries.lines, new_deliveries.files)


def store_sales_by_month(
    spark: SparkSession, cleaned_path: str, table_path: str
) -> None:
    """Write a cleaned table partitioned by month, so that deliveries can overwrite individual months."""
    sales = tables.read_parquet(spark, cleaned_path, schemas.SALE_SCHEMA).withColumn(
        "sale_month", month_start("month")
    )
    tables.write_parquet(
        tables.repartition_with_salt(sales, "sale_month"),
        table_path,
        partition_by="sale_month",
    )


def reconcile_reissued_months(
    spark: SparkSession, files_path: str, lines_path: str, report_path: str
) -> DataFrame:
    """Write counts of added and withdrawn sales per delivery and month, for review before months are overwritten."""
    return tables.write_and_reload(
        deliveries.reconcile_deliveries(
            _read_delivered_sales(spark, files_path, lines_path)
        ),
        report_path,
    )


def replace_reissued_months(
    spark: SparkSession, files_path: str, lines_path: str, table_path: str
) -> None:
    """Overwrite each reissued month's partition with the cleaned rows of the latest file that covers it.

    Each partition is fully rewritten from its delivery alone, so a rerun recovers from a partial write.
    Stored rows record their source delivery, so applying an older file later is a no-op.
    """
    sales = _read_delivered_sales(spark, files_path, lines_path)
    delivered_df = materialize(sales.withColumn("sale_month", month_start("month")))
    existing_df = tables.read_partitions(
        spark, table_path, ISSUED_SALE, delivered_df.select("sale_month")
    )
    replacement_df = deliveries.select_replacement_rows(delivered_df, existing_df)
    tables.overwrite_partitions(
        replacement_df.select(*ISSUED_SALE), table_path, "sale_month"
    )


def export_table(
    spark: SparkSession, table_path: str, export_path: str, single_file: bool = False
) -> None:
    """Export any Parquet table as Parquet, CSV with a header and JSON Lines, casting nested columns to strings."""
    exports.export_formats(
        normalize_types(spark.read.parquet(table_path)), export_path, single_file
    )


def _read_delivered_sales(
    spark: SparkSession, files_path: str, lines_path: str
) -> DataFrame:
    files_df = tables.read_parquet(spark, files_path, schemas.DELIVERY_FILE_SCHEMA)
    lines_df = tables.read_parquet(spark, lines_path, schemas.DELIVERY_LINE_SCHEMA)
    return cleaning.clean_sales(deliveries.parse_deliveries(files_df, lines_df))
