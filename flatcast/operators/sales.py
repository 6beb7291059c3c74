"""Filtering, resampling and deduplication of sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from flatcast.functions.dates import month_start
from flatcast.functions.draws import DEFAULT_SEED, KeyedRandom
from flatcast.operators.frames import range_frame
from flatcast.operators.lookups import fits_broadcast
from flatcast.operators.numbering import with_position


def filter_latest_month(sales: DataFrame) -> DataFrame:
    """Return the sales from the latest calendar month in the table.

    The lower bound is a scalar subquery that is pushed down to the Parquet scan to skip older row groups.
    """
    return sales.filter(col("month") >= sales.agg(month_start(F.max("month"))).scalar())


def resample(
    sales: DataFrame, samples_per_sale: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``samples_per_sale`` times the input row count, uniformly with replacement, indexed by ``draw_no``."""
    numbered_df, n_sales = with_position(sales, ["row_id"], "position")
    sample_ids_df = range_frame(sales.sparkSession, samples_per_sale * n_sales).toDF(
        "draw_no"
    )
    positions_df = sample_ids_df.withColumn(
        "position", KeyedRandom(["draw_no"], seed).below("resample", n_sales)
    )
    return positions_df.join(numbered_df.hint("merge"), "position").drop("position")


def deduplicate_new_sales(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate incoming sales by ``row_id`` and drop those already in ``existing_df``."""
    return incoming_df.dropDuplicates(["row_id"]).join(
        get_candidate_duplicate_ids(incoming_df, existing_df), "row_id", "left_anti"
    )


def get_candidate_duplicate_ids(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return a superset of the existing IDs that appear in ``incoming_df``, pruned without a shuffle.

    IDs increase over time, so filtering on the incoming ID range skips most of the history during the scan.
    If the incoming IDs are small enough to broadcast, a semi join removes the remaining non-matches.
    """
    ids_df = incoming_df.select("row_id")
    min_id, max_id, n_ids = ids_df.agg(
        F.min("row_id"), F.max("row_id"), count("*")
    ).first()
    in_range_df = existing_df.select("row_id").filter(
        col("row_id").between(lit(min_id), lit(max_id))
    )
    return (
        in_range_df.join(broadcast(ids_df), "row_id", "left_semi")
        if fits_broadcast(ids_df, n_ids)
        else in_range_df
    )
