"""Queries that profile and sample historical sales and validate their categorical labels."""

import math

from pyspark.sql import DataFrame, SparkSession

from flatcast.operators import labels, market, profiles, sales
from flatcast.plans import pricing
from flatcast.queries import inputs
from flatcast.queries import sql_parts as sql
from flatcast.sources.tables import read_table, table_path
from flatcast.sources.workspace import new_workspace

SCENARIO_MONTHS = 24
DRAWS_PER_SALE = 10


def category_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sales per flat type and per flat model, for use as sampling weights for scenario flats."""
    return labels.label_frequencies(
        read_table(spark, sf_dir, "resales"), ["flat_type", "flat_model"]
    )


CATEGORY_FREQUENCIES_SQL = f"""
SELECT column_name, label, count(*) AS n_sales, count(*) / (SELECT count(*) FROM resales) AS share
FROM ({sql.unpivot_labels_sql("resales", ("flat_type", "flat_model"))}) GROUP BY column_name, label"""


def label_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find town, flat type and flat model labels that differ only in case, spaces or hyphens."""
    return labels.find_spelling_variants(read_table(spark, sf_dir, "resales"))


LABEL_SPELLING_VARIANTS_SQL = f"""
WITH counts AS (
    SELECT column_name, label, trim(regexp_replace(upper(label), '[ -]+', ' ', 'g'), ' ') AS folded, count(*) AS n_sales
    FROM ({sql.unpivot_labels_sql("resales")}) WHERE label IS NOT NULL GROUP BY ALL)
SELECT *, first_value(label) OVER (PARTITION BY column_name, folded ORDER BY n_sales DESC, label) AS usual_label
FROM counts QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1"""


def unseen_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find candidate flat labels that are absent from historical sales and therefore unknown to the price model."""
    return labels.find_unseen_labels(
        read_table(spark, sf_dir, "candidate_flats"),
        read_table(spark, sf_dir, "resales"),
    )


UNSEEN_LABELS_SQL = f"""
SELECT column_name, label, count(*) AS n_flats, count(*) / (SELECT count(*) FROM candidate_flats) AS share
FROM ({sql.unpivot_labels_sql("candidate_flats")}) ANTI JOIN ({sql.unpivot_labels_sql("resales")}) USING (column_name, label)
WHERE label IS NOT NULL GROUP BY column_name, label"""


def area_by_flat_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean floor area per flat type."""
    return profiles.get_area_stats_by_flat_type(read_table(spark, sf_dir, "resales"))


AREA_BY_FLAT_TYPE_SQL = """
SELECT flat_type, count(*) AS n_sales, count(floor_area_sqm) AS n_areas, avg(floor_area_sqm) AS mean_area
FROM resales GROUP BY flat_type"""


def age_by_town(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean age of flats sold in each town, truncated to whole years."""
    return profiles.get_age_stats_by_town(inputs.load_sale_features(spark, sf_dir))


AGE_BY_TOWN_SQL = f"""
WITH {sql.FEATURES_CTE}
SELECT town, count(flat_age) AS n_ages, trunc(avg(flat_age))::INT AS avg_flat_age FROM features GROUP BY town"""


def storey_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the minimum and maximum storey range midpoint across all sales."""
    return profiles.storey_bounds(inputs.load_sale_features(spark, sf_dir))


STOREY_BOUNDS_SQL = f"""
WITH {sql.FEATURES_CTE}
SELECT trunc(min(storey_median))::INT AS min_storey, trunc(max(storey_median))::INT AS max_storey,
    count(DISTINCT storey_median) AS n_midpoints
FROM features"""


def fill_candidate_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing floor areas and ages of candidate flats from historical averages."""
    return profiles.fill_defaults(
        read_table(spark, sf_dir, "candidate_flats"),
        inputs.load_sale_features(spark, sf_dir),
    )


FILL_CANDIDATE_DEFAULTS_SQL = f"""
SELECT month, year, month_num, town, flat_type, flat_model, coalesce(c.floor_area_sqm, mean_area, 90) AS floor_area_sqm,
    storey_median, coalesce(c.flat_age, avg_flat_age, 30) AS flat_age,
    c.floor_area_sqm IS NULL AS area_filled, c.flat_age IS NULL AS age_filled
FROM candidate_flats c
LEFT JOIN ({AREA_BY_FLAT_TYPE_SQL}) USING (flat_type)
LEFT JOIN ({AGE_BY_TOWN_SQL}) USING (town)"""


def draw_scenarios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate and write a scenario table for the next 24 calendar months, sized to match the sales history."""
    flats_per_month = math.ceil(
        read_table(spark, sf_dir, "resales").count() / SCENARIO_MONTHS
    )
    history_path = table_path(sf_dir, "resales")
    return pricing.draw_scenarios(
        spark,
        history_path,
        new_workspace(spark),
        inputs.AS_OF,
        SCENARIO_MONTHS,
        flats_per_month,
    )


def latest_month_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sales from the latest calendar month across the whole table."""
    return sales.filter_latest_month(read_table(spark, sf_dir, "resales"))


LATEST_MONTH_SALES_SQL = """
SELECT * FROM resales WHERE date_trunc('month', month) = (SELECT date_trunc('month', max(month)) FROM resales)"""


def resample_latest_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the latest month's sales with replacement to exactly ten times the original row count."""
    return sales.resample(latest_month_sales(spark, sf_dir), DRAWS_PER_SALE)


def prices_by_size_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales volume and prices by year, town and size class (small, medium or large)."""
    return market.prices_by_size_class(inputs.load_sale_features(spark, sf_dir))


PRICES_BY_SIZE_CLASS_SQL = f"""
WITH {sql.FEATURES_CTE}
SELECT year, town, area_category, count(*) AS n_sales, min(resale_price) AS min_price, avg(resale_price) AS mean_price,
    max(resale_price) AS max_price, avg(price_per_sqm) AS mean_psm, avg(storey_median) AS mean_storey
FROM features GROUP BY ALL"""


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper price quantiles per town and year."""
    return market.price_quantiles(inputs.load_sale_features(spark, sf_dir))


def approx_blocks_traded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct blocks with sales in each town, per year and across all years."""
    return market.estimate_blocks_traded(inputs.load_sale_features(spark, sf_dir))
