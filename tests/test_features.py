"""Tests for per-sale features, type normalisation and error metrics."""

import pytest

from flatcast.functions.metrics import error_metrics
from flatcast.operators.features import normalize_types, with_features
from tests.support import create_df, sale


def compute_features(spark, column, values, *features):
    rows = (
        with_features(create_df(spark, [sale(**{column: value}) for value in values]))
        .select(*features)
        .collect()
    )
    return {value: tuple(row) for value, row in zip(values, rows)}


def test_parses_storeys_from_first_two_digit_sequences(spark):
    cases = {
        "10 TO 12": (10, 12, 11.0),
        "01 TO 04": (1, 4, 2.5),
        "05 TO 00": (5, 0, 5.0),
        "12-10": (12, 10, 11.0),
        "04 TO 06 TO 09": (4, 6, 5.0),
        "03 TO 99999999999": (3, None, 3.0),
        "99999999999 TO 03": (None, 3, None),
        "2147483647 TO 2147483647": (2**31 - 1, 2**31 - 1, 2.0**31 - 1),
        "07": (None, None, None),
        "１０ TO １２": (None, None, None),
        None: (None, None, None),
    }
    assert (
        compute_features(
            spark, "storey_range", cases, "storey_low", "storey_high", "storey_median"
        )
        == cases
    )


def test_area_category_and_price_per_sqm(spark):
    cases = {
        50.0: ("small", 8000.0),
        70.0: ("medium", 400000 / 70),
        99.9: ("medium", 400000 / 99.9),
        100.0: ("large", 4000.0),
        0.0: ("small", None),
        None: ("large", None),
    }
    assert (
        compute_features(
            spark, "floor_area_sqm", cases, "area_category", "price_per_sqm"
        )
        == cases
    )


def test_flat_age_uses_fixed_reference_year(spark):
    cases = {1990: (35,), 2031: (-6,), -(2**31): (None,), None: (None,)}
    assert compute_features(spark, "lease_commence_date", cases, "flat_age") == cases
    assert (
        with_features(create_df(spark, [sale()]), age_year=2030).first().flat_age == 40
    )


def test_casts_only_boolean_and_nested_columns_to_string(spark):
    df = spark.sql(
        """SELECT 5000000000 AS id, 1.5 AS amount, DATE '2025-05-01' AS `sold.on`, true AS `is first`,
            array('corner', NULL) AS remarks, struct('online', 4) AS origin, CAST(NULL AS ARRAY<INT>) AS nothing"""
    )
    normalized_df = normalize_types(df)
    assert (
        normalized_df.columns == df.columns
        and normalized_df.dtypes[:3] == df.dtypes[:3]
    )
    assert normalized_df.first()[3:] == ("true", "[corner, null]", "{online, 4}", None)
    assert normalize_types(normalized_df).collect() == normalized_df.collect()


def compute_metrics(spark, pairs):
    df = create_df(
        spark, pairs, {"actual": "double", "predicted": "double"}
    ).repartition(3)
    return tuple(df.agg(*error_metrics("actual", "predicted")).first())


def test_error_metrics(spark):
    assert compute_metrics(spark, [(100.0, 110.0), (200.0, 180.0)]) == pytest.approx(
        (250**0.5, 15, 0.9, 10)
    )


def test_undefined_metrics_are_null(spark):
    assert compute_metrics(spark, []) == (None, None, None, None)
    assert compute_metrics(spark, [(0.0, 2.0)]) == (2.0, 2.0, None, None)
    assert compute_metrics(spark, [(0.1, 0.2)] * 70)[2] is None
