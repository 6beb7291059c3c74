"""Read and write CSV (with headers) and JSON Lines so that every value round-trips unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatcast.operators.frames import union_by_name
from flatcast.schemas import Schema, to_ddl
from flatcast.session import run_concurrently
from flatcast.sources.tables import read_parquet, write_and_reload

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads both an empty field and "" as null unless nullValue is set to something else.
_UNUSED_NULL_TEXT = "\uffff\u0000"


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file per partition, each with a header."""
    rows.write.options(**CSV_DIALECT).csv(path, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    keep_empty_text: bool = False,
    multiline: bool = True,
    check_headers: bool = True,
) -> DataFrame:
    """Read CSV files with columns in schema order. By default, fail if a header doesn't match the schema.

    With ``keep_empty_text``, a quoted empty field is an empty string and only an unquoted one is null.
    Without ``multiline``, values can't contain line breaks, but large files can be split across tasks.
    """
    reader = spark.read.schema(to_ddl(schema)).options(
        **CSV_DIALECT, multiLine=multiline, enforceSchema=not check_headers
    )
    return reader.csv(path, nullValue=_UNUSED_NULL_TEXT if keep_empty_text else None)


def to_single_partition(rows: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Shuffle rows into one partition, optionally sorted, to write a single file. Upstream stages stay parallel."""
    repartitioned = rows.repartition(1)
    return repartitioned.sortWithinPartitions(*order_by) if order_by else repartitioned


def export_formats(rows: DataFrame, folder: str, single_file: bool = False) -> None:
    """Overwrite the ``parquet``, ``csv`` and ``json`` exports in a folder, computing the rows only once."""
    export_df = write_and_reload(rows, f"{folder}/parquet")
    if single_file:
        export_df = to_single_partition(export_df)
    run_concurrently(
        rows.sparkSession,
        lambda: write_csv(export_df, f"{folder}/csv"),
        lambda: export_df.write.json(
            f"{folder}/json", mode="overwrite", ignoreNullFields=False
        ),
    )


def read_exports(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read and union all three exports in a folder, tagging each row with its ``export_format``."""
    exports = {
        "parquet": read_parquet(spark, f"{folder}/parquet", schema),
        "csv": read_csv(spark, f"{folder}/csv", schema),
        "json": spark.read.schema(to_ddl(schema)).json(f"{folder}/json"),
    }
    return union_by_name(
        df.select(lit(name).alias("export_format"), "*") for name, df in exports.items()
    )
