"""Deliveries: CSV files that restate whole months of sales, stored as a file manifest and a table of lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lag, least, max_by, struct

from flatcast.functions.csv_text import field_text, header_names, split_record
from flatcast.functions.dates import month_start
from flatcast.operators.frames import select_with_pushdown_barrier
from flatcast.operators.lookups import with_join_hint, join_lookup
from flatcast.schemas import SALE_SCHEMA
from flatcast.sources.workspace import materialize


def parse_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each non-empty line of the listed files into ``file_id``, ``delivered_at`` and ten string sale fields.

    Each header is resolved to field positions once, and lines are split without grouping them by file,
    so neither a large file nor many different layouts concentrates the work in one task.
    """
    records = join_lookup(
        lines.filter(col("line_text") != ""),
        _resolve_column_positions(files),
        "file_id",
        "inner",
    )
    records = records.withColumn("fields", split_record(col("line_text")))
    extracted = records.withColumns(
        {name: get("fields", col(name)) for name in SALE_SCHEMA}
    )
    return extracted.select(
        "file_id",
        "delivered_at",
        *(field_text(col(name)).alias(name) for name in SALE_SCHEMA),
    )


def get_latest_deliveries(sales: DataFrame) -> DataFrame:
    """Return the latest delivered ``file_id`` with sales in each ``sale_month``, breaking ties by highest ID."""
    latest_file_id = max_by("file_id", struct("delivered_at", "file_id"))
    versions = sales.select("sale_month", "delivered_at", "file_id").distinct()
    return versions.groupBy("sale_month").agg(latest_file_id.alias("file_id"))


def select_replacement_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming sales that overwrite their month: those from its latest file, incoming or existing."""
    version_cols = ["sale_month", "delivered_at", "file_id"]
    existing_versions = existing.filter(col("file_id").isNotNull()).select(version_cols)
    latest_versions = materialize(
        get_latest_deliveries(
            incoming.select(version_cols).unionByName(existing_versions)
        )
    )
    return incoming.join(
        with_join_hint(latest_versions), ["sale_month", "file_id"], "left_semi"
    )


def reconcile_deliveries(sales: DataFrame) -> DataFrame:
    """Count the cleaned sales added and withdrawn per month and file, relative to that month's previous file.

    Duplicates are matched one-to-one. They are aggregated first, so each window partition has at most one row per file.
    """
    version_cols = ["delivered_at", "file_id"]
    sale_window = Window.partitionBy(*SALE_SCHEMA).orderBy(*version_cols)
    sale_counts = sales.groupBy(*SALE_SCHEMA, *version_cols).count()
    overlaps = sale_counts.select(
        month_start("month").alias("year_month"),
        *version_cols,
        "count",
        lag("file_id").over(sale_window).alias("last_seen_in"),
        least("count", lag("count").over(sale_window)).alias("n_shared"),
    )
    overlap_counts = materialize(
        overlaps.groupBy("year_month", *version_cols, "last_seen_in").sum(
            "count", "n_shared"
        )
    )
    overlap_counts = overlap_counts.toDF(
        "year_month", *version_cols, "previous_file_id", "n_sales", "n_shared"
    )

    month_window = Window.partitionBy("year_month").orderBy(*version_cols)
    version_totals = overlap_counts.groupBy("year_month", *version_cols).agg(
        F.sum("n_sales").alias("n_sales")
    )
    lag_exprs = {
        "previous_file_id": lag("file_id"),
        "n_before": lag("n_sales", default=0),
    }
    join_keys = ["year_month", "file_id", "previous_file_id"]
    return (
        version_totals.withColumns(
            {name: expr.over(month_window) for name, expr in lag_exprs.items()}
        )
        .join(overlap_counts.select(*join_keys, "n_shared"), join_keys, "left")
        .fillna({"n_shared": 0})
        .selectExpr(
            *join_keys,
            "n_sales",
            "n_sales - n_shared AS n_added",
            "n_before - n_shared AS n_withdrawn",
        )
    )


def _resolve_column_positions(files: DataFrame) -> DataFrame:
    """Return the zero-based position of each sale column in each file, or -1 if the column is missing."""
    headers = select_with_pushdown_barrier(
        files, ["file_id", "delivered_at"], {"names": header_names(col("header_line"))}
    )
    positions = (
        (array_position("names", name) - 1).cast("int").alias(name)
        for name in SALE_SCHEMA
    )
    return headers.select("file_id", "delivered_at", *positions)
