"""Tests for ordinal regression on data with known parameters, and toxicity prediction on held-out documents."""

from itertools import product

import numpy as np
import pytest

from flatcast.llm import ordinal
from flatcast.llm.toxicity import SeverityModel, TrainingSettings
from tests.llm.corpus import (
    LABEL_SCHEMA,
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_documents,
    generate_text,
    collect_records,
)

# Synthetic insults, ordered from mild to severe.
TOXIC_WORDS = ["", "grumbug", "Skivvlock", "VUXWAMP"]


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2, 1, 0, 3])
    thresholds = np.array([0.5, 2, 4])
    features = rng.random((20_000, 4)) < 0.3
    grades = (
        (features @ weights + rng.logistic(size=20_000))[:, None] > thresholds
    ).sum(axis=1)
    examples = ordinal.Examples(*np.nonzero(features), grades, np.ones(20_000))
    fitted_params = ordinal.fit_ordinal(
        examples, n_features=4, n_grades=4, lasso=0, ridge=0
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_predicts_grades_of_held_out_documents(spark, as_if_large):
    def make_text(n, suffix):
        return f"{generate_text(n, 30)} “{TOXIC_WORDS[n % 4]}{suffix}”!! {generate_text(-n, 30, 'de')}"

    training_rows = [(n, make_text(n, generate_text(n, 1))) for n in range(400)]
    held_out = [(n, make_text(n, "zzy")) for n in range(400, 480)] + [
        (483, f"{generate_text('padding', 20_000)} vuxwamp")
    ]
    labels = [(n, 10 * (n % 4)) for n in range(400)]
    labels += [(3, 0), (None, 30), (5, None), (9001, 30), (9009, 0), (7777, 20)]
    documents = create_df(spark, training_rows + held_out + make_edge_case_documents())
    model = SeverityModel.fit(
        documents,
        create_df(spark, labels, LABEL_SCHEMA),
        TrainingSettings(rows_per_grade=80),
    )
    assert model.grades == [0, 10, 20, 30] and (np.diff(model.thresholds) > 0).all()

    predictions = collect_records(model.predict(documents))
    assert len(predictions) == len(
        training_rows + held_out + make_edge_case_documents()
    )
    for row in predictions:
        grade = 10 * (row["doc_id"] % 4) if row["doc_id"] in range(500) else 0
        assert (row["grade"], row["toxic"]) == (grade, grade > 0)
        assert row["expected_severity"] == pytest.approx(grade, abs=3)
    assert_extra_columns_preserved(predictions)


def test_learns_every_word_of_large_toxic_vocabulary(spark):
    # 2,401 synthetic insults, each with a distinct stem.
    insults = ["".join(letters) + "wamp" for letters in product("bgjkqvz", repeat=4)]
    training_rows = [(f"you are a {word}", 1) for word in insults] * 3 + [
        ("you are a friend", 0)
    ] * 7_900
    documents = create_df(
        spark, [(n, text) for n, (text, _) in enumerate(training_rows)]
    )
    model = SeverityModel.fit(
        documents,
        create_df(
            spark,
            [(n, grade) for n, (_, grade) in enumerate(training_rows)],
            LABEL_SCHEMA,
        ),
    )

    held_out_df = create_df(
        spark, list(enumerate(f"such a {word}" for word in [*insults, "friend"]))
    )
    assert [
        row.text for row in model.predict(held_out_df).filter("NOT toxic").collect()
    ] == ["such a friend"]


@pytest.mark.parametrize("labels, grade", [([], 0), ([(9004, 2)], 2)])
def test_predicts_non_toxic_with_fewer_than_two_grades(spark, labels, grade):
    documents = create_df(spark, make_edge_case_documents())
    predictions = SeverityModel.fit(
        documents, create_df(spark, labels, LABEL_SCHEMA)
    ).predict(documents)
    assert set(
        map(tuple, predictions.select("expected_severity", "grade", "toxic").collect())
    ) == {(grade, grade, False)}
