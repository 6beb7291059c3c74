"""Market summaries. Each uses a single pass of mergeable aggregates, so skew by town adds no extra cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from flatcast.functions.conditions import all_not_null

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 1000

# Each sketch retains 2^12 hashes: counts are exact up to that many buildings, with about 1.6% standard error above it.
_HLL_LG_CONFIG_K = 12


def prices_by_size_class(features: DataFrame) -> DataFrame:
    """Aggregate sales volume and prices by year, town and size class."""
    return features.groupBy("year", "town", "area_category").agg(
        count("*").alias("n_sales"),
        *price_range("resale_price"),
        avg("price_per_sqm").alias("mean_psm"),
        avg("storey_median").alias("mean_storey"),
    )


def price_range(price_col: str) -> list[Column]:
    """Return min, mean and max price aggregates, clamping the mean so floating-point error can't put it out of range."""
    min_price = F.min(price_col)
    max_price = F.max(price_col)
    mean_price = greatest(min_price, least(max_price, avg(price_col)))
    return [
        min_price.alias("min_price"),
        mean_price.alias("mean_price"),
        max_price.alias("max_price"),
    ]


def price_quantiles(features: DataFrame) -> DataFrame:
    """Compute approximate 10th, 50th and 90th price percentiles per town and year."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return quantiles_by(
        features, ["town", "year"], col("resale_price"), quantiles, "n_sales"
    )


def quantiles_by(
    df: DataFrame,
    group_cols: list[str],
    value: Column,
    quantiles: dict[str, float],
    count_col: str,
) -> DataFrame:
    """Compute each group's row count and named quantiles from one sketch. Quantiles are values observed in the group."""
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    aggregated_df = df.groupBy(*group_cols).agg(
        count("*").alias(count_col), estimates.alias("estimates")
    )
    quantile_cols = (
        get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    )
    return aggregated_df.select(*group_cols, count_col, *quantile_cols)


def estimate_blocks_traded(features: DataFrame) -> DataFrame:
    """Count sales and approximate distinct buildings per town and ``period`` (each year, plus ``all``).

    Sketches are built once per town and year, then merged for the ``all`` period.
    """
    building_hash = xxhash64("street_name", "block")
    yearly_df = (
        features.filter(all_not_null(["street_name", "block"]))
        .groupBy("town", "year")
        .agg(
            count("*").alias("n_sales"),
            theta_sketch_agg(building_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    periods_df = yearly_df.withColumn(
        "period", explode(array(col("year").cast("string"), lit("all")))
    )
    return periods_df.groupBy("town", "period").agg(
        F.sum("n_sales").alias("n_sales"),
        theta_sketch_estimate(theta_union_agg("sketch", _HLL_LG_CONFIG_K)).alias(
            "n_blocks"
        ),
    )
