"""The town-to-code mapping shared by training, forecasting and publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from flatcast.operators.lookups import with_join_hint
from flatcast.operators.numbering import with_position
from flatcast.schemas import TOWN_CODE_SCHEMA
from flatcast.sources.tables import read_if_present


def town_codes(rows: DataFrame, first_code: int = 0) -> DataFrame:
    """Assign consecutive codes to the distinct towns in Unicode code point order."""
    towns_df = with_position(rows.select("town").distinct(), ["town"], "position").rows
    return towns_df.select(
        "town", (col("position") + first_code).cast("int").alias("town_index")
    )


def assign_new_town_codes(codes: DataFrame, rows: DataFrame) -> DataFrame:
    """Return codes for unmapped towns, starting after the highest code so that existing codes stay stable."""
    max_code = codes.agg(F.max("town_index")).first()[0]
    new_towns_df = rows.select("town").distinct().join(codes, "town", "left_anti")
    return town_codes(new_towns_df, 0 if max_code is None else max_code + 1)


def extend_codes(codes: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the mapping extended with codes for any new towns in ``rows``."""
    return codes.unionByName(assign_new_town_codes(codes, rows))


def extend_stored_codes(path: str, rows: DataFrame) -> DataFrame:
    """Append codes for new towns to the mapping at ``path`` and return the full stored mapping."""
    spark = rows.sparkSession
    existing_df = read_if_present(spark, path, TOWN_CODE_SCHEMA)
    if rows.select("town").distinct().join(existing_df, "town", "left_anti").isEmpty():
        return existing_df
    assign_new_town_codes(existing_df, rows).write.parquet(path, mode="append")
    return read_if_present(spark, path, TOWN_CODE_SCHEMA)


def compare_with_refit(codes: DataFrame, n_existing: int) -> DataFrame:
    """Flag codes at or above ``n_existing`` as ``is_new`` and add ``refit_index``, the code a full refit would assign."""
    refit_df = town_codes(codes).withColumnRenamed("town_index", "refit_index")
    return codes.withColumn("is_new", col("town_index") >= n_existing).join(
        refit_df, "town"
    )


def with_town_index(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``town_index``, which is null for towns missing from the mapping."""
    return rows.join(with_join_hint(codes), "town", "left")


def get_top_town_by_sales(sales: DataFrame) -> Column:
    """Return the town with the most sales as a scalar subquery, breaking ties by ascending code point order."""
    counts_df = sales.groupBy("town").count()
    return counts_df.agg(min_by("town", struct(-col("count"), "town"))).scalar()
