"""Tests that streaming lag features match a sequential reference implementation."""

import random
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq

from flatcast import schemas
from flatcast.functions.conditions import all_not_null
from flatcast.queries import streams
from flatcast.sources.tables import table_path
from flatcast.streaming import town_prices
from tests.support import (
    append_part_file,
    assert_same_rows,
    delete_last_commit,
    parse_utc_timestamp,
    median_relative_error,
    sale,
)


def compute_expected_lags(history, batches):
    """Return the row ID and expected lags of each streamed sale, processing one sale at a time."""
    prices = defaultdict(lambda: defaultdict(list))
    seen_ids = set()
    lags = {}

    def record_sale(row):
        if row["row_id"] not in seen_ids:
            seen_ids.add(row["row_id"])
            prices[row["town"]][row["month"].replace(day=1)].append(row["resale_price"])

    for row in history:
        record_sale(row)
    for batch in batches:
        for row in sorted(batch, key=lambda row: (row["registered_at"], row["row_id"])):
            prices_by_month = prices[row["town"]]
            means = [
                fmean(prices_by_month[month])
                for month in sorted(prices_by_month, reverse=True)[:3]
            ]
            lags.setdefault(row["row_id"], (*means, *[None] * (3 - len(means))))
            record_sale(row)
    return [(row_id, *values) for row_id, values in lags.items()]


def validate_and_get_lags(scored_df):
    """Validate the scored sales and return their row IDs and lag columns.

    Every sale must have a town code, and a prediction if and only if all its features are non-null.
    """
    has_prediction = scored_df.predicted_resale_price.isNotNull()
    assert scored_df.where(
        scored_df.town_index.isNull()
        | (has_prediction != all_not_null(schemas.FORECAST_FEATURES))
    ).isEmpty()
    return scored_df.select("row_id", *schemas.LAG_COLUMNS)


def test_lags_match_reference_with_skewed_town_across_restarts_and_replays(
    spark, forecaster_path, tmp_path, as_on_a_cluster
):
    rng = random.Random(11)

    def make_random_sale(row_id, month_numbers):
        return sale(
            row_id,
            f"2024-{rng.choice(month_numbers):02}-{rng.choice([1, 17]):02}",
            rng.choices(["A", "HOT", "Z", f"NEW {row_id // 200}"], [2, 12, 2, 1])[0],
            rng.randrange(10**6),
            floor_area_sqm=rng.choice([90.0, 0.0, None]),
            registered_at=parse_utc_timestamp(
                f"2025-05-01 10:{rng.choice([0, 0, 0, 1, 2]):02}"
            ),
        )

    history = [make_random_sale(row_id, [1, 3, 4]) for row_id in range(30)]
    first_batch = [
        make_random_sale(row_id, range(1, 2 + row_id // 50))
        for row_id in range(100, 350)
    ] + history[:5]
    second_batch = [
        make_random_sale(row_id, [2, 6, 7, 11]) for row_id in range(400, 500)
    ] + first_batch[:20] * 2
    history_path = append_part_file(tmp_path / "history", history)
    scores_path = str(tmp_path / "scores")
    for batch in (first_batch, second_batch):
        feed_path = append_part_file(
            tmp_path / "feed", batch, schemas.REGISTERED_SALE_SCHEMA
        )
        town_prices.score_with_live_lags(
            spark, feed_path, history_path, forecaster_path, scores_path, once=True
        )
    delete_last_commit(scores_path)
    town_prices.score_with_live_lags(
        spark, feed_path, history_path, forecaster_path, scores_path, once=True
    )

    scored_df = town_prices.read_live_scores(spark, scores_path)
    assert_same_rows(
        validate_and_get_lags(scored_df),
        compute_expected_lags(history, [first_batch, second_batch]),
    )


def test_full_feed_predictions_are_close_to_actual_prices(
    spark, market_dir, shared_forecaster
):
    history, feed = (
        pq.read_table(table_path(market_dir, name)).to_pylist()
        for name in ("resales", "new_resales")
    )
    scored_df = streams.stream_score_with_live_lags(spark, market_dir)
    assert_same_rows(
        validate_and_get_lags(scored_df), compute_expected_lags(history, [feed])
    )
    scored_pdf = scored_df.toPandas()
    assert (
        median_relative_error(
            scored_pdf.resale_price, scored_pdf.predicted_resale_price
        )
        < 0.25
    )
