"""Language identification using unigram models over a fixed, shared SentencePiece vocabulary.

Each language has its own piece probabilities. The forward algorithm sums a text's likelihood over
all of its segmentations, so no language depends on one particular tokenization. The probabilities
are trained by expectation maximization (EM) on the same lattices.

Texts are lowercased and never truncated. Standalone digits and ASCII punctuation are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from flatcast.functions.draws import DEFAULT_SEED
from flatcast.llm.batches import (
    iter_chunk_slices,
    offsets_to_parent_indices,
    prepare_workers,
    to_bytes,
)
from flatcast.llm.columns import pack_rows, unpack_rows
from flatcast.llm.lattice import Lattice, Vocabulary, read_model, vocabulary_of
from flatcast.llm.sampling import sample_classes
from flatcast.sources.workspace import materialize

UNDETERMINED = "und"
SAMPLE_ROWS = 2_000
ITERATIONS = 3

# Probability mass spread uniformly over all pieces, so an unseen piece has the same penalty in every language.
_SMOOTHING = 0.01
# Expected counts are summed in fixed point at this resolution, so summation order can't change the model.
_COUNT_RESOLUTION = 2**-16


@dataclass(frozen=True)
class LanguageModel:
    """A serialized SentencePiece model with per-language log priors and piece log probabilities."""

    pieces: bytes
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        model_path: str | None = None,
        sample_rows: int = SAMPLE_ROWS,
        iterations: int = ITERATIONS,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Train on ``text`` and ``lang`` from about ``sample_rows`` documents per language, sampled by ``doc_id``.

        Rows with no language label or no letters are ignored. If no rows remain, the model has no languages.
        """
        model_bytes = read_model(model_path)
        prepare_workers(documents.sparkSession)
        labelled_df = documents.select("doc_id", "lang", make_valid_utf8("text")).toDF(
            "key", "label", "text"
        )
        sample = sample_classes(
            labelled_df.filter(col("text").rlike(r"\p{L}")), sample_rows, seed
        )
        unit_counts = materialize(_count_units_by_language(sample.rows, model_bytes))

        counts = np.zeros((len(sample.classes), vocabulary_of(model_bytes).size))
        for _ in range(iterations):
            counts = _expected_counts(
                unit_counts, model_bytes, _smoothed_log_probabilities(counts)
            )
        trained_indices = np.flatnonzero(counts.any(axis=1))
        log_priors = np.log(np.array(sample.sizes, float)[trained_indices])
        languages = [sample.classes[i] for i in trained_indices]
        return cls(
            model_bytes,
            languages,
            log_priors,
            _smoothed_log_probabilities(counts[trained_indices]),
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of ``text``, and its posterior probability as ``score``.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties resolve to the first language in ``languages``.
        """
        prepare_workers(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value._identify(texts[chunk])
                    for chunk in iter_chunk_slices(texts)
                ]
            )

        predictions_df = pack_rows(documents, verdict=identify(make_valid_utf8("text")))
        return unpack_rows(
            predictions_df.select("*", "verdict.*"), "lang_pred", "score"
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each text under each language, marginalized over all segmentations."""
        vocabulary = vocabulary_of(self.pieces)
        distinct_units, unit_indices, text_indices = _extract_word_units(
            vocabulary, texts
        )
        lattice = Lattice(vocabulary, distinct_units)
        totals = np.zeros((len(texts), len(self.languages)))
        for language_index, log_probabilities in enumerate(self.log_probabilities):
            unit_log_likelihoods = lattice.forward(
                log_probabilities.take(lattice.piece)
            )[lattice.n_inner :]
            totals[:, language_index] = np.bincount(
                text_indices, unit_log_likelihoods.take(unit_indices), len(texts)
            )
        return totals

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        predicted_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            log_joint = (self.log_likelihoods(texts) + self.log_priors)[has_letter]
            predicted_indices[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED], pa.string()).take(
            predicted_indices
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def _extract_word_units(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct units with a letter or non-ASCII character, and each occurrence's unit and text index."""
    units = vocabulary.cut(pc.utf8_lower(texts))
    data, offsets = to_bytes(units.distinct)
    is_word = np.logical_or.reduceat(
        (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80), offsets[:-1]
    )
    word_positions = np.flatnonzero(is_word.take(units.sequence))
    remapped_indices = np.cumsum(is_word) - 1
    return (
        units.distinct.filter(is_word),
        remapped_indices.take(units.sequence.take(word_positions)),
        offsets_to_parent_indices(units.offsets).take(word_positions),
    )


def _count_units_by_language(labelled_df: DataFrame, model_bytes: bytes) -> DataFrame:
    """Count unit occurrences per language, so the texts are scanned once regardless of the number of EM iterations."""

    def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                distinct_units, unit_indices, text_indices = _extract_word_units(
                    vocabulary_of(model_bytes), batch["text"][chunk]
                )
                labels = batch["label"][chunk].to_numpy().astype(np.int64)[text_indices]
                packed_keys, counts = np.unique(
                    labels << 32 | unit_indices, return_counts=True
                )
                units = distinct_units.take(packed_keys & 0xFFFFFFFF).cast(pa.binary())
                yield pa.record_batch(
                    {"label": packed_keys >> 32, "unit": units, "n": counts}
                )

    partial_counts_df = labelled_df.select("label", "text").mapInArrow(
        count_units, "label bigint, unit binary, n bigint"
    )
    return partial_counts_df.groupBy("label", "unit").agg(F.sum("n").alias("n"))


def _expected_counts(
    unit_counts: DataFrame, model_bytes: bytes, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language over all segmentations under the given probabilities (E-step)."""
    broadcast_log_probs = unit_counts.sparkSession.sparkContext.broadcast(
        log_probabilities
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(broadcast_log_probs.value.shape, np.int64)
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                units = batch.filter(pc.equal(batch["label"], label))
                lattice = Lattice(vocabulary_of(model_bytes), units["unit"])
                edge_posteriors = lattice.edge_shares(
                    broadcast_log_probs.value[label].take(lattice.piece)
                )
                fixed_point_counts = np.rint(
                    edge_posteriors / _COUNT_RESOLUTION
                ).astype(np.int64)
                np.add.at(
                    totals[label],
                    lattice.piece,
                    fixed_point_counts * units["n"].to_numpy()[lattice.edge_units()],
                )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch({"cell": flat_indices, "uses": totals.take(flat_indices)})

    totals_table = (
        unit_counts.mapInArrow(compute_partial_counts, "cell bigint, uses bigint")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    broadcast_log_probs.destroy()
    counts = np.zeros(log_probabilities.shape)
    counts.put(
        totals_table[0].to_numpy(), totals_table[1].to_numpy() * _COUNT_RESOLUTION
    )
    return counts


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    probabilities = counts / np.maximum(
        counts.sum(axis=1, keepdims=True), _COUNT_RESOLUTION
    )
    return np.log((1 - _SMOOTHING) * probabilities + _SMOOTHING / counts.shape[1])
