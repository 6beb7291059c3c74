"""Build the feature table: cleaned sales with the derived columns used by all models."""

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, try_divide, year
from pyspark.sql.types import (
    BinaryType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from flatcast.functions import flats

_SCALAR_TYPES = (
    NumericType,
    StringType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast boolean and nested columns to strings so that any table can be exported to a flat file."""
    return df.select([_flatten_column(field) for field in df.schema])


def with_features(
    sales: DataFrame, age_year: int = flats.AGE_REFERENCE_YEAR
) -> DataFrame:
    """Add calendar, age, storey, size and unit-price features to every sale."""
    base_features, derived_features = _feature_columns(
        sales.sparkSession.sparkContext, age_year
    )
    return sales.withColumns(base_features).withColumns(derived_features)


@lru_cache(maxsize=4)
def _feature_columns(
    _context: SparkContext, age_year: int
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the feature expressions as two projections, so that the storey range is parsed only once.

    They are cached per SparkContext because nearly every job needs them and building them takes hundreds of JVM calls.
    """
    low, high = flats.parse_storey_range(col("storey_range"))
    base_features = {
        "year": year("month"),
        "month_num": month("month"),
        "flat_age": flats.flat_age(col("lease_commence_date"), age_year),
        "storey_low": low,
        "storey_high": high,
    }
    derived_features = {
        "storey_median": flats.storey_median(col("storey_low"), col("storey_high")),
        "area_category": flats.area_category(col("floor_area_sqm")),
        "price_per_sqm": try_divide("resale_price", "floor_area_sqm"),
    }
    return base_features, derived_features


def _flatten_column(field: StructField) -> Column:
    column = col("`{}`".format(field.name.replace("`", "``")))
    return (
        column
        if isinstance(field.dataType, _SCALAR_TYPES)
        else column.cast("string").alias(field.name)
    )
