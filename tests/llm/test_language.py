"""Tests for language identification: the forward algorithm against enumerated segmentations, and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from flatcast.llm.language import LanguageModel
from flatcast.llm.lattice import Lattice, read_model, vocabulary_of
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_documents,
    generate_text,
    collect_records,
)
from tests.llm.pieces import all_segmentations

TRAINING_DOCUMENTS = [
    (n, generate_text(n, 60, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (500, None, "xx"),
        (501, "123", "yy"),
        (502, generate_text(1), None),
    ]
    return LanguageModel.fit(
        create_df(spark, TRAINING_DOCUMENTS + invalid_rows), sample_rows=20
    )


def test_likelihood_sums_over_all_segmentations(model):
    for text in ["einung the", "ñ𝄞 что"]:
        scores = [
            model.log_probabilities[:, list(ids)].sum(axis=1)
            for ids in all_segmentations(text)
        ]
        assert model.log_likelihoods(pa.array([text]))[0] == pytest.approx(
            np.logaddexp.reduce(scores)
        )


def test_expected_counts_average_over_all_segmentations():
    vocabulary = vocabulary_of(read_model())
    lattice = Lattice(vocabulary, vocabulary.cut(pa.array(["another thing"])).distinct)
    edge_posteriors = lattice.edge_shares(
        0.1 * vocabulary.log_probabilities[lattice.piece]
    )
    expected = np.zeros(vocabulary.size)
    total_weight = 0
    for ids in map(list, all_segmentations("another thing")):
        total_weight += (
            weight := np.exp(0.1 * vocabulary.log_probabilities[ids].sum())
        )
        np.add.at(expected, ids, weight)
    assert np.allclose(
        np.bincount(lattice.piece, edge_posteriors, vocabulary.size),
        expected / total_weight,
    )


def test_predicts_language_of_held_out_and_edge_case_texts(spark, model):
    held_out = [
        (1000 + n, generate_text(1000 + n, 8, lang).upper(), lang)
        for n, lang in enumerate([*SYLLABLES] * 25)
    ]
    held_out += [
        (2000, f"{generate_text(1, 2000, 'en')} {generate_text(2, 9000, 'de')}", "de")
    ]
    predictions = collect_records(
        model.predict(create_df(spark, held_out + make_edge_case_documents()))
    )
    assert model.languages == sorted(SYLLABLES) and len(predictions) == len(
        held_out + make_edge_case_documents()
    )
    for row in predictions:
        if row["doc_id"] in (9001, 9002, 9003, -5):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
        else:
            assert row["lang_pred"] in model.languages and 0.25 <= row["score"] <= 1
            assert (
                row["doc_id"] not in range(1000, 2001)
                or row["lang_pred"] == row["lang"]
            )
    assert_extra_columns_preserved(predictions)


def test_fit_is_independent_of_partitioning(spark, model, as_if_large):
    refit_model = LanguageModel.fit(
        create_df(spark, TRAINING_DOCUMENTS[::-1], partitions=5), sample_rows=20
    )
    assert np.array_equal(refit_model.log_probabilities, model.log_probabilities)


def test_rows_without_letters_are_excluded_from_sample_and_priors(spark, model):
    non_alphabetic_rows = [
        (n, [None, "", "12 34"][n % 3], "ru") for n in range(1000, 4000)
    ]
    refit_model = LanguageModel.fit(
        create_df(spark, TRAINING_DOCUMENTS + non_alphabetic_rows), sample_rows=20
    )
    assert refit_model.languages == model.languages and np.array_equal(
        refit_model.log_priors, model.log_priors
    )
    assert np.array_equal(refit_model.log_probabilities, model.log_probabilities)


def test_predicts_undetermined_for_batch_without_letters_or_empty_model(spark, model):
    for language_model, text in (
        (model, None),
        (LanguageModel.fit(create_df(spark, [])), "words"),
    ):
        assert language_model.predict(create_df(spark, [(1, text)])).select(
            "lang_pred", "score"
        ).collect() == [("und", 0)]
