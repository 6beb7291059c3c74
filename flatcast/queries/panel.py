"""Queries on the monthly town panel and the town code lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flatcast.operators import panel, splits, towns
from flatcast.plans import panel_store
from flatcast.queries import inputs
from flatcast.queries import sql_parts as sql
from flatcast.sources.tables import table_path
from flatcast.sources.workspace import new_workspace


def monthly_town_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales into monthly means per town. Months without sales are omitted."""
    return panel.build_monthly_panel(inputs.load_sale_features(spark, sf_dir))


MONTHLY_TOWN_PANEL_SQL = f"WITH {sql.PANEL_CTE} SELECT * FROM panel"


def upsert_town_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert new and late-arriving sales into the stored panel and return the result."""
    panel_path = new_workspace(spark)
    panel_store.store_town_panel(spark, table_path(sf_dir, "resales"), panel_path)
    return panel_store.upsert_town_panel(
        spark, table_path(sf_dir, "new_resales"), panel_path
    )


UPSERT_TOWN_PANEL_SQL = f"""
WITH {sql.ALL_SALES_CTE},
additions AS (SELECT town, date_trunc('month', month)::DATE AS year_month, count(*) AS n FROM added GROUP BY ALL)
SELECT p.*, coalesce(n, 0) AS n_added
FROM ({sql.monthly_panel_sql("all_features")}) p LEFT JOIN additions USING (town, year_month)"""


def town_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the town code lookup table, indexed alphabetically."""
    return panel_store.store_town_codes(
        spark, table_path(sf_dir, "resales"), new_workspace(spark)
    )


TOWN_CODES_SQL = f"WITH {sql.TOWN_CODES_CTE} SELECT * FROM codes"


def extend_town_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new towns to the stored lookup table and compare its codes with those from a full refit."""
    codes_path = new_workspace(spark)
    n_existing_towns = panel_store.store_town_codes(
        spark, table_path(sf_dir, "resales"), codes_path
    ).count()
    extended_codes_df = panel_store.extend_town_codes(
        spark, table_path(sf_dir, "new_resales"), codes_path
    )
    return towns.compare_with_refit(extended_codes_df, n_existing_towns)


EXTEND_TOWN_CODES_SQL = """
WITH towns AS (
    SELECT town, town NOT IN (SELECT town FROM resales) AS is_new
    FROM (SELECT town FROM resales UNION SELECT town FROM new_resales))
SELECT town, (row_number() OVER (ORDER BY is_new, town) - 1)::INT AS town_index, is_new,
    (row_number() OVER (ORDER BY town) - 1)::INT AS refit_index
FROM towns"""


def forecaster_training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the forecaster's training set: complete panel rows with three lags, calendar features and a town code."""
    panel_df = inputs.load_town_panel(spark, sf_dir)
    return panel.build_training_rows(panel_df, towns.town_codes(panel_df))


FORECASTER_TRAINING_ROWS_SQL = f"WITH {sql.TRAINING_ROWS_CTE} SELECT * FROM training"


def ordered_panel_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the training set 80/20 by row number, ordered by town for ``split`` and by time for ``time_split``."""
    keys_df = forecaster_training_rows(spark, sf_dir).select(*splits.ORDER_BY_TOWN)
    time_split_df = splits.ordered_split(keys_df, splits.ORDER_BY_TIME).select(
        *splits.ORDER_BY_TOWN, col("split").alias("time_split")
    )
    return splits.ordered_split(time_split_df, splits.ORDER_BY_TOWN).select(
        *splits.ORDER_BY_TOWN, "row_no", "split", "time_split"
    )


ORDERED_PANEL_SPLIT_SQL = f"""
WITH {sql.TRAINING_ROWS_CTE}
SELECT town, year_month, row_number() OVER by_town AS row_no,
    CASE WHEN 5 * row_number() OVER by_town <= 4 * count(*) OVER () THEN 'train' ELSE 'test' END AS split,
    CASE WHEN 5 * row_number() OVER by_time <= 4 * count(*) OVER () THEN 'train' ELSE 'test' END AS time_split
FROM training WINDOW by_town AS (ORDER BY town, year_month), by_time AS (ORDER BY year_month, town)"""


def lag_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each town's last three monthly prices and latest flat profile."""
    return panel.build_lag_snapshot(monthly_town_panel(spark, sf_dir))


LAG_SNAPSHOT_SQL = f"WITH {sql.SNAPSHOT_CTE} SELECT * FROM snapshot"


def short_history_towns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find towns excluded from forecasts and scoring requests because they have fewer than three months of data."""
    return panel.find_short_series(monthly_town_panel(spark, sf_dir))


SHORT_HISTORY_TOWNS_SQL = """
SELECT town, count(DISTINCT date_trunc('month', month)) AS n_months, count(*) AS n_sales,
    date_trunc('month', max(month))::DATE AS last_month
FROM resales GROUP BY town HAVING n_months < 3"""


def one_town_series(
    spark: SparkSession, sf_dir: str, town: str | None = None
) -> DataFrame:
    """Return monthly prices and their lags for one town, defaulting to the town with the most sales."""
    features_df = inputs.load_sale_features(spark, sf_dir)
    town_sales_df = features_df.filter(
        col("town")
        == (towns.get_top_town_by_sales(features_df) if town is None else town)
    )
    return panel.with_lags(
        panel.build_monthly_panel(town_sales_df).select(
            "town", "year_month", "n_sales", "resale_price"
        )
    )


ONE_TOWN_SERIES_SQL = f"""
WITH {sql.LAGGED_PANEL_CTE}
SELECT town, year_month, n_sales, resale_price, lag_1, lag_2, lag_3 FROM lagged
WHERE town = (SELECT town FROM resales GROUP BY town ORDER BY count(*) DESC, town LIMIT 1)"""


def panel_calendar_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in each town's monthly series, where row-based lags span more months than their offsets suggest."""
    return panel.find_calendar_gaps(monthly_town_panel(spark, sf_dir))


PANEL_CALENDAR_GAPS_SQL = f"""
WITH {sql.PANEL_CTE}
SELECT *, (date_diff('month', previous_month, year_month) - 1)::INT AS months_skipped
FROM (
    SELECT town, year_month, lag(year_month) OVER (PARTITION BY town ORDER BY year_month) AS previous_month FROM panel)
WHERE months_skipped > 0"""


def town_price_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute year-over-year price ratios for each town and month."""
    return panel.yearly_growth(monthly_town_panel(spark, sf_dir))


TOWN_PRICE_GROWTH_SQL = f"""
WITH {sql.PANEL_CTE}
SELECT p.town, p.year_month, p.resale_price, p.psm, p.resale_price / nullif(earlier.resale_price, 0) AS price_ratio,
    p.psm / nullif(earlier.psm, 0) AS psm_ratio
FROM panel p LEFT JOIN panel earlier ON earlier.town = p.town AND earlier.year_month + INTERVAL 1 YEAR = p.year_month"""
