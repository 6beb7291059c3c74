"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

import pytest

from flatcast.operators import market
from flatcast.queries import monitoring, profiles
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates_df, values_df, group_keys, count_column, quantiles):
    groups = dict(list(values_df.groupby(group_keys).value))
    assert len(estimates_df) == len(groups)
    for row in estimates_df.to_dict("records"):
        values = groups[tuple(row[key] for key in group_keys)]
        assert row[count_column] == len(values)
        for column, quantile in quantiles.items():
            assert (values == row[column]).any()
            assert (values < row[column]).mean() <= quantile + 0.01 and (
                values <= row[column]
            ).mean() >= quantile - 0.01


def test_price_quantiles(spark, folder):
    values_df = run_sql(
        folder, "SELECT town, year(month) AS year, resale_price AS value FROM resales"
    ).to_pandas()
    estimates_df = profiles.approx_price_quantiles(spark, folder).toPandas()
    assert_quantiles(
        estimates_df,
        values_df,
        ["town", "year"],
        "n_sales",
        {"p10": 0.1, "p50": 0.5, "p90": 0.9},
    )


def test_error_bands(spark, folder):
    ratios_sql = """SELECT town, resale_price / predicted_resale_price AS value FROM prediction_log
        WHERE town IS NOT NULL AND resale_price IS NOT NULL AND predicted_resale_price > 0"""
    values_df = run_sql(folder, ratios_sql).to_pandas()
    estimates_df = monitoring.approx_error_bands(spark, folder).toPandas()
    assert_quantiles(
        estimates_df,
        values_df,
        ["town"],
        "n_priced",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
    )


def test_distinct_block_count_is_exact_at_low_cardinality(spark, folder):
    exact_counts_sql = """SELECT town, coalesce(year(month)::VARCHAR, 'all'), count(*), count(DISTINCT (street_name, block))
        FROM resales WHERE street_name IS NOT NULL AND block IS NOT NULL
        GROUP BY GROUPING SETS ((town, year(month)), (town))"""
    assert_same_rows(
        profiles.approx_blocks_traded(spark, folder), run_sql(folder, exact_counts_sql)
    )


def test_high_cardinality_block_estimate_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    sales_df = spark.range(120000, numPartitions=1).selectExpr(
        "'A' AS town",
        "2020 + id % 2 AS year",
        "string(id div 100) AS street_name",
        "string(id % 100) AS block",
    )
    estimates = dict(
        market.estimate_blocks_traded(sales_df).select("period", "n_blocks").collect()
    )
    assert estimates == pytest.approx(
        {"2020": 60000, "2021": 60000, "all": 120000}, rel=0.05
    )
    duplicated_df = sales_df.union(sales_df).repartition(5)
    assert (
        dict(
            market.estimate_blocks_traded(duplicated_df)
            .select("period", "n_blocks")
            .collect()
        )
        == estimates
    )
