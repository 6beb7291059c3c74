"""Monthly panel data: one row of means per series and calendar month with at least one sale.

A series is keyed by town, or by a finer key such as town and street. Sales are reduced by partial
aggregation, which avoids skew from high-volume towns. All window functions run on the panel, where
a series has at most one row per calendar month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lag, row_number, try_divide

from flatcast.functions.conditions import all_not_null
from flatcast.functions.dates import calendar_parts, month_ordinal, month_start
from flatcast.operators.towns import with_town_index
from flatcast.schemas import FLAT_PROFILE_COLUMNS, FORECAST_FEATURES, LAG_COLUMNS

TOWN_KEY = ("town",)
STREET_KEY = ("town", "street_name")

# Maps each mean column in the panel to its source feature column.
MEAN_COLUMNS = {
    "resale_price": "resale_price",
    "floor_area_sqm": "floor_area_sqm",
    "flat_age": "flat_age",
    "storey_median": "storey_median",
    "psm": "price_per_sqm",
}


def build_monthly_panel(
    features: DataFrame, series_key: Sequence[str] = TOWN_KEY
) -> DataFrame:
    """Compute ``n_sales`` and ``MEAN_COLUMNS`` per series and ``year_month``, excluding sales with a null series key."""
    grouped = features.filter(all_not_null(series_key)).groupBy(
        *series_key, month_start("month").alias("year_month")
    )
    return grouped.agg(
        count("*").alias("n_sales"),
        *(avg(source).alias(name) for name, source in MEAN_COLUMNS.items()),
    )


def with_lags(panel: DataFrame, series_key: Sequence[str] = TOWN_KEY) -> DataFrame:
    """Add the mean prices of the previous three observed months. Lags skip calendar gaps."""
    window = _series_window(series_key)
    return panel.withColumns(
        {
            name: lag("resale_price", offset).over(window)
            for offset, name in enumerate(LAG_COLUMNS, 1)
        }
    )


def build_training_rows(
    panel: DataFrame, codes: DataFrame, series_key: Sequence[str] = TOWN_KEY
) -> DataFrame:
    """Return the panel rows that have all ten forecaster features. Dropped months still contribute lag values."""
    features_df = with_town_index(with_lags(panel, series_key), codes).withColumns(
        calendar_parts("year_month")
    )
    columns = [
        *series_key,
        "year_month",
        *MEAN_COLUMNS,
        *LAG_COLUMNS,
        "month_num",
        "year",
        "town_index",
    ]
    return features_df.filter(all_not_null(FORECAST_FEATURES)).select(columns)


def get_latest_months(
    panel: DataFrame, series_key: Sequence[str] = TOWN_KEY
) -> DataFrame:
    """Return each series' latest observed months, one per lag column. Spark applies the limit before the shuffle."""
    recency_rank = row_number().over(
        Window.partitionBy(*series_key).orderBy(desc("year_month"))
    )
    return (
        panel.withColumn("recency", recency_rank)
        .filter(col("recency") <= len(LAG_COLUMNS))
        .drop("recency")
    )


def build_forecast_origins(
    panel: DataFrame, series_key: Sequence[str] = TOWN_KEY
) -> DataFrame:
    """Build a forecast origin for each month with at least two earlier observed months.

    An origin holds the month as ``last_month``, its price and the previous two as lags, and
    any flat profile columns present in the panel.
    """
    lag_cols = (
        lag("resale_price", offset).over(_series_window(series_key)).alias(name)
        for offset, name in enumerate(LAG_COLUMNS)
    )
    profile_cols = (name for name in FLAT_PROFILE_COLUMNS if name in panel.columns)
    origins_df = panel.select(
        *series_key, col("year_month").alias("last_month"), *lag_cols, *profile_cols
    )
    return origins_df.filter(all_not_null(LAG_COLUMNS))


def build_lag_snapshot(
    panel: DataFrame, series_key: Sequence[str] = TOWN_KEY
) -> DataFrame:
    """Return the latest forecast origin for each series with at least three observed months."""
    return build_forecast_origins(get_latest_months(panel, series_key), series_key)


def find_short_series(
    panel: DataFrame, series_key: Sequence[str] = TOWN_KEY
) -> DataFrame:
    """Return series with too few observed months for lags, with their month count, sales count and last month."""
    series_stats_df = panel.groupBy(*series_key).agg(
        count("*").alias("n_months"),
        F.sum("n_sales").alias("n_sales"),
        F.max("year_month").alias("last_month"),
    )
    return series_stats_df.filter(col("n_months") < len(LAG_COLUMNS))


def find_calendar_gaps(
    panel: DataFrame, series_key: Sequence[str] = TOWN_KEY
) -> DataFrame:
    """Return observed months that follow a gap in their series, with the number of missing months."""
    months_skipped = month_ordinal("year_month") - month_ordinal("previous_month") - 1
    return (
        panel.select(
            *series_key,
            "year_month",
            lag("year_month").over(_series_window(series_key)).alias("previous_month"),
        )
        .withColumn("months_skipped", months_skipped)
        .filter(col("months_skipped") > 0)
    )


def yearly_growth(panel: DataFrame, series_key: Sequence[str] = TOWN_KEY) -> DataFrame:
    """Compute year-over-year price and psm ratios against exactly twelve calendar months earlier."""
    prior_year_window = (
        Window.partitionBy(*series_key).orderBy("ordinal").rangeBetween(-12, -12)
    )
    return panel.withColumn("ordinal", month_ordinal("year_month")).select(
        *series_key,
        "year_month",
        "resale_price",
        "psm",
        try_divide("resale_price", F.max("resale_price").over(prior_year_window)).alias(
            "price_ratio"
        ),
        try_divide("psm", F.max("psm").over(prior_year_window)).alias("psm_ratio"),
    )


def _series_window(series_key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series_key).orderBy("year_month")
