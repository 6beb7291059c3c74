"""Summary statistics of historical sales by flat type and town, and imputation based on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from flatcast.operators.lookups import LookupTable
from flatcast.session import run_concurrently
from flatcast.sources.workspace import materialize

# Fallback values for flat types with no recorded area and towns with no recorded flat age.
DEFAULT_AREA_SQM = 90.0
DEFAULT_AGE_YEARS = 30


def get_area_stats_by_flat_type(sales: DataFrame) -> DataFrame:
    """Return the sales count, non-null area count and mean area per flat type."""
    return sales.groupBy("flat_type").agg(
        count("*").alias("n_sales"),
        count("floor_area_sqm").alias("n_areas"),
        avg("floor_area_sqm").alias("mean_area"),
    )


def get_age_stats_by_town(features: DataFrame) -> DataFrame:
    """Return the non-null age count and mean flat age, truncated to an integer, per town."""
    return features.groupBy("town").agg(
        count("flat_age").alias("n_ages"),
        avg("flat_age").cast("int").alias("avg_flat_age"),
    )


def storey_bounds(features: DataFrame) -> DataFrame:
    """Return one row with the min and max storey midpoints, truncated to integers, and the distinct midpoint count."""
    midpoints_df = features.select("storey_median").distinct()
    return midpoints_df.agg(
        F.min("storey_median").cast("int").alias("min_storey"),
        F.max("storey_median").cast("int").alias("max_storey"),
        count("storey_median").alias("n_midpoints"),
    )


def fill_defaults(flats: DataFrame, features: DataFrame) -> DataFrame:
    """Impute null areas with the flat type mean and null ages with the town mean, and flag imputed values."""
    area_lookup, age_lookup = run_concurrently(
        features.sparkSession,
        lambda: LookupTable(
            materialize(
                get_area_stats_by_flat_type(features).select("flat_type", "mean_area")
            ),
            "flat_type",
        ),
        lambda: LookupTable(
            materialize(get_age_stats_by_town(features).select("town", "avg_flat_age")),
            "town",
        ),
    )
    return (
        age_lookup.join(area_lookup.join(flats))
        .withColumns(
            {
                "area_filled": col("floor_area_sqm").isNull(),
                "age_filled": col("flat_age").isNull(),
                "floor_area_sqm": coalesce(
                    "floor_area_sqm", "mean_area", lit(DEFAULT_AREA_SQM)
                ),
                "flat_age": coalesce(
                    "flat_age", "avg_flat_age", lit(DEFAULT_AGE_YEARS)
                ),
            }
        )
        .select(*flats.columns, "area_filled", "age_filled")
    )
