"""Readers for raw sales extracts. Each extract has its own schema, and all values are read as strings."""

from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flatcast.schemas import SALE_SCHEMA
from flatcast.session import run_concurrently
from flatcast.sources.exports import CSV_DIALECT, read_csv


def read_extracts(
    spark: SparkSession, paths: Sequence[str], multiline: bool = True
) -> dict[str, DataFrame]:
    """Read each extract using its own header. Key the results by file stem, or by path if any stems collide."""
    names = [PurePosixPath(path).stem for path in paths]
    keys = names if len(set(names)) == len(names) else paths
    return dict(
        zip(
            keys,
            run_concurrently(
                spark,
                *(partial(read_extract, spark, path, multiline) for path in paths),
            ),
        )
    )


def read_extract(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the ten sale columns of one extract as raw strings.

    An extract is a CSV file with a header, a folder of such files, or a Parquet copy (a path ending
    in ``.parquet``). The read fails if files in one folder have different headers, because Spark
    would otherwise load their values into the wrong columns.
    """
    if PurePosixPath(path).suffix == ".parquet":
        df = spark.read.parquet(path)
        return align_sale_columns(df, df.columns)
    header_row = (
        spark.read.options(**CSV_DIALECT, multiLine=multiline)
        .csv(path, header=False)
        .first()
    )
    headers = [name or "" for name in header_row or SALE_SCHEMA]
    # Spark can only validate each file's header against the schema if the names are non-empty and unique.
    can_validate = all(headers) and len({name.lower() for name in headers}) == len(
        headers
    )
    column_names = (
        headers if can_validate else [f"_c{index}" for index in range(len(headers))]
    )
    schema = dict.fromkeys(column_names, "string")
    df = read_csv(
        spark,
        path,
        schema,
        keep_empty_text=True,
        multiline=multiline,
        check_headers=can_validate,
    )
    return align_sale_columns(df, headers)


def align_sale_columns(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Select the sale columns by normalised header, using the first of any duplicates and null for missing columns."""
    column_names = [header.strip().lower().replace(" ", "_") for header in headers]
    positional_df = df.toDF(*(f"_c{index}" for index in range(len(column_names))))
    columns_by_name = {
        name: col(f"_c{column_names.index(name)}") for name in column_names
    }
    return positional_df.select(
        [
            columns_by_name.get(name, lit(None)).cast("string").alias(name)
            for name in SALE_SCHEMA
        ]
    )
