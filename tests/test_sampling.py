"""Tests for the distributions and reproducibility of random splits, resampling and scenario sampling."""

import math

import pytest
from pyspark.sql.functions import desc

from flatcast import schemas
from flatcast.operators.features import with_features
from flatcast.operators.sales import resample
from flatcast.operators.scenarios import ScenarioGrid, sample_flats
from flatcast.operators.splits import RandomSplit
from flatcast.queries import pricing, profiles
from tests.support import (
    assert_same_rows,
    assert_proportion,
    day,
    create_df,
    run_sql,
    sale,
)

# Covers a town with most of the sales, a town with only null ages, a flat type with only null areas, and a null flat_model.
HISTORY = [
    *(
        sale(
            row_id,
            town="BUSY",
            flat_type="BIG",
            floor_area_sqm=120.0,
            storey_range="01-04",
        )
        for row_id in range(14)
    ),
    *(
        sale(
            row_id,
            town="OLD",
            flat_type="TINY",
            floor_area_sqm=10.0,
            lease_commence_date=1900,
        )
        for row_id in (20, 21)
    ),
    *(
        sale(
            row_id,
            town="BLANK",
            flat_type="UNKNOWN",
            flat_model=None,
            floor_area_sqm=None,
            lease_commence_date=None,
        )
        for row_id in range(30, 34)
    ),
]
GRID = ScenarioGrid(day("2025-05"), steps=24, flats_per_step=1000)


@pytest.fixture(scope="module")
def flats(spark):
    return sample_flats(with_features(create_df(spark, HISTORY)), GRID).toArrow()


def assert_distribution(values, probabilities):
    counts = values.value_counts()
    assert set(counts.index) == set(probabilities)
    for value, probability in probabilities.items():
        assert_proportion(counts[value], len(values), probability)


def assert_normal(values, mean):
    assert abs(values.mean() - mean) < 5 * 5 / math.sqrt(len(values))
    assert values.std() == pytest.approx(5, rel=0.05)


def test_samples_towns_uniformly_and_types_and_models_independently_by_frequency(flats):
    sampled_pdf = flats.to_pandas().fillna({"flat_model": "none"})
    probabilities = {
        (town, flat_type, flat_model): type_prob * model_prob / 3
        for town in ("BUSY", "OLD", "BLANK")
        for flat_type, type_prob in {"BIG": 0.7, "TINY": 0.1, "UNKNOWN": 0.2}.items()
        for flat_model, model_prob in {"Standard": 0.8, "none": 0.2}.items()
    }
    assert_distribution(sampled_pdf[list(schemas.LABEL_COLUMNS)], probabilities)


def test_numeric_features_follow_profile_distributions(flats):
    sampled_pdf = flats.to_pandas()
    areas = sampled_pdf.groupby("flat_type").floor_area_sqm
    ages = sampled_pdf.groupby("town").flat_age
    assert_normal(areas.get_group("BIG"), 120)
    assert_normal(areas.get_group("UNKNOWN"), 90)
    assert_normal(ages.get_group("BUSY"), 34.5)
    assert_normal(ages.get_group("BLANK"), 29.5)
    assert set(areas.get_group("TINY")) == {35.0} and set(ages.get_group("OLD")) == {60}
    assert sampled_pdf.floor_area_sqm.equals(sampled_pdf.floor_area_sqm.round(1))
    assert_distribution(sampled_pdf.storey_median, dict.fromkeys(range(2, 12), 0.1))


def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, flats, as_on_a_cluster
):
    reordered_df = with_features(create_df(spark, HISTORY[::-1]).repartition(3))
    assert_same_rows(sample_flats(reordered_df, GRID), flats)


def test_30_day_steps_can_share_a_month_and_storey_can_be_null(spark):
    grid = ScenarioGrid(day("2025-01"), steps=4, flats_per_step=1, step_days=30)
    sampled_df = sample_flats(
        with_features(create_df(spark, [sale(storey_range="GROUND")])), grid, seed=7
    )
    months = ["2025-01", "2025-01", "2025-03", "2025-04"]
    assert_same_rows(
        sampled_df.select("step", "month", "storey_median"),
        [(step, m, None) for step, m in enumerate(months)],
    )


def test_scenario_row_count_scales_with_history(spark, market_dir):
    n_slots = math.ceil(run_sql(market_dir, "FROM resales").num_rows / 24)
    scenarios_df = profiles.draw_scenarios(spark, market_dir).select(
        "step", "slot", "year", "month_num"
    )
    months = {
        step: (2025 + (step + 4) // 12, (step + 4) % 12 + 1) for step in range(24)
    }
    assert_same_rows(
        scenarios_df,
        [(step, slot, *months[step]) for step in range(24) for slot in range(n_slots)],
    )


def test_resampling_is_uniform_with_replacement_in_any_input_order(
    spark, as_on_a_cluster
):
    sales = [sale(row_id * 17) for row_id in range(400)]
    resampled = resample(create_df(spark, sales), 10).toArrow()
    counts = (
        resampled.to_pandas()
        .row_id.value_counts()
        .reindex([row["row_id"] for row in sales], fill_value=0)
    )
    assert sorted(resampled["draw_no"].to_pylist()) == list(range(4000))
    assert abs(((counts - 10) ** 2 / 10).sum() - 399) < 5 * math.sqrt(2 * 399)
    assert_same_rows(
        resample(create_df(spark, sales[::-1]).repartition(3), 10), resampled
    )


def test_resample_contains_only_unmodified_rows_from_latest_month(spark, market_dir):
    latest_df = profiles.latest_month_sales(spark, market_dir)
    resampled_df = profiles.resample_latest_month(spark, market_dir)
    assert resampled_df.count() == 10 * latest_df.count()
    assert resampled_df.drop("draw_no").subtract(latest_df).isEmpty()


def test_split_holds_out_20_percent_per_town_regardless_of_partitioning(
    spark, market_dir
):
    split_df = pricing.random_sale_split(spark, market_dir)
    sales_pdf = split_df.toPandas()
    for group in [
        sales_pdf,
        *(
            town_pdf
            for _, town_pdf in sales_pdf.groupby("town")
            if len(town_pdf) >= 100
        ),
    ]:
        assert_proportion((group.split == "test").sum(), len(group), 0.2)
    reordered_df = (
        split_df.drop("split").repartition(7).sortWithinPartitions(desc("town"))
    )
    assert_same_rows(RandomSplit().apply(reordered_df), split_df)


def test_duplicate_sales_split_independently_only_with_row_ids(spark):
    duplicates_df = create_df(spark, [sale(row_id) for row_id in range(1000)])
    assert_proportion(
        RandomSplit().apply(duplicates_df).where("split = 'test'").count(), 1000, 0.2
    )
    assert (
        RandomSplit()
        .apply(duplicates_df.drop("row_id"))
        .select("split")
        .distinct()
        .count()
        == 1
    )
