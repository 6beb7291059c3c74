"""Tests for the monthly panel, its lags and splits, rule-based forecasts, the panel store, and town codes."""

import pytest
from pyspark.sql.functions import expr

from flatcast import schemas
from flatcast.operators import forecast, panel, splits, towns
from flatcast.operators.features import with_features
from flatcast.plans import panel_store
from flatcast.plans.panel_store import PanelStore
from flatcast.sources import files
from flatcast.sources.tables import read_parquet
from tests.support import (
    append_part_file,
    assert_same_rows,
    day,
    create_df,
    list_part_files,
    sale,
)

SALES_WITH_GAPS = [
    sale(i, f"2024-{month:02}", "A", i) for i, month in enumerate([1, 2, 5, 6], 1)
]


def build_panel(spark, sales):
    return panel.build_monthly_panel(with_features(create_df(spark, sales)))


def test_psm_is_mean_of_ratios(spark):
    sales = [
        sale(resale_price=100, floor_area_sqm=area) for area in (10.0, 40.0, 0.0, None)
    ]
    (row,) = build_panel(spark, sales).collect()
    assert (row.n_sales, row.psm) == (4, 6.25)


def test_lags_skip_calendar_gaps(spark):
    panel_df = build_panel(spark, SALES_WITH_GAPS)
    training_df = panel.build_training_rows(panel_df, towns.town_codes(panel_df))
    assert_same_rows(
        training_df.select("year_month", *schemas.LAG_COLUMNS),
        [(day("2024-06"), 3.0, 2.0, 1.0)],
    )


def test_ordered_split_holds_out_last_town(spark):
    panel_df = build_panel(
        spark,
        [
            sale(month=month, town=town)
            for town in "EDCBA"
            for month in ("2024-01", "2024-02")
        ],
    )
    assert_same_rows(
        splits.filter_split(splits.ordered_split(panel_df), "test").select(
            "town", "row_no"
        ),
        [("E", 9), ("E", 10)],
    )


def test_recursive_forecast_uses_previous_predictions_as_lags(spark):
    snapshot_df = panel.build_lag_snapshot(
        build_panel(spark, [*SALES_WITH_GAPS[:3], sale(9, "2024-05", "TOO SHORT")])
    )
    forecast_df = forecast.forecast_recursively(
        snapshot_df, forecast.lag_mean, 3
    ).select("town", "year_month", "flat_age", "resale_price")
    expected = [("2024-06", 1, 2.0), ("2024-07", 2, 7 / 3), ("2024-08", 3, 22 / 9)]
    assert_same_rows(
        forecast_df,
        [("A", day(month), 35 + step / 12, price) for month, step, price in expected],
    )


def test_custom_scorer_receives_updated_features_at_each_step(spark):
    def score(df):
        return df.withColumn(
            "prediction",
            expr("lag_1 - lag_3 / 2 + month_num + (year - 2024) * 100 + flat_age"),
        )

    prices = [2.0, 3.0, 4.0]
    for step in range(1, 11):
        year_offset, month_index = divmod(5 + step, 12)
        prices.append(
            prices[-1]
            - prices[-3] / 2
            + month_index
            + 1
            + year_offset * 100
            + 35
            + step / 12
        )
    forecast_df = forecast.forecast_recursively(
        panel.build_lag_snapshot(build_panel(spark, SALES_WITH_GAPS)), score, 10
    )
    assert_same_rows(
        forecast_df.select("step", "resale_price"), list(enumerate(prices[3:], 1))
    )


def test_forecast_rejects_zero_horizon(spark):
    with pytest.raises(ValueError, match="horizon"):
        forecast.forecast_recursively(
            panel.build_lag_snapshot(build_panel(spark, SALES_WITH_GAPS)),
            forecast.lag_mean,
            0,
        )


def test_panel_upsert_counts_each_sale_once_across_batches_and_interruptions(
    spark, tmp_path
):
    history = [*SALES_WITH_GAPS, sale(5, "2020-03", "A", 7, floor_area_sqm=None)]
    first_batch = [
        SALES_WITH_GAPS[0],
        sale(10, "2024-01-20", "A", 5, floor_area_sqm=None),
        sale(11, "2025-01", "B", 6),
    ]
    second_batch = [
        first_batch[1],
        sale(12, "2024-01", "A", 9),
        sale(12, "2024-01", "A", 9),
    ]
    store = PanelStore.create(with_features(create_df(spark, history)), str(tmp_path))
    original_files = list_part_files(tmp_path / "totals" / f"copy={2020 * 3}")

    store.upsert(create_df(spark, first_batch))
    store.upsert(create_df(spark, second_batch))
    # Simulate a crash after writing the new totals and IDs but before committing their manifest.
    files.write_text(spark, str(tmp_path / "manifest_2.json"), "")
    store.upsert(create_df(spark, second_batch))
    store.upsert(create_df(spark, second_batch))
    store.upsert(create_df(spark, []))

    assert_same_rows(
        store.read().drop("n_added"),
        build_panel(spark, [*history, *first_batch[1:], second_batch[1]]),
    )
    assert_same_rows(
        store.read().filter("n_added > 0").select("town", "n_added"),
        [("A", 2), ("B", 1)],
    )
    assert original_files and {f"file://{part}" for part in original_files} <= set(
        store.read().inputFiles()
    )


def test_extending_town_codes_preserves_existing_codes(spark, tmp_path):
    codes_path = str(tmp_path / "codes")
    history_path = append_part_file(
        tmp_path / "old", [sale(town=town) for town in ("T2", "a", "T10")]
    )
    panel_store.store_town_codes(spark, history_path, codes_path)
    feed_path = append_part_file(
        tmp_path / "new", [sale(town=town) for town in ("Z", "A", "T2", "A")]
    )
    assert [
        panel_store.extend_town_codes(spark, feed_path, codes_path).count()
        for _ in range(2)
    ] == [5, 5]
    assert dict(
        read_parquet(spark, codes_path, schemas.TOWN_CODE_SCHEMA).collect()
    ) == {"T10": 0, "T2": 1, "a": 2, "A": 3, "Z": 4}
