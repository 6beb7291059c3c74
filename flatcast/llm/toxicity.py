"""Toxicity scoring as an expected severity grade, using ordinal regression on bag-of-words features.

Each binary feature indicates the presence of a word or word prefix. Prefixes generalize to
inflections not seen in training. Weights are sparse and non-negative, so padding a text can't
mask abuse, and the model is interpretable as a weighted word list.

The training vocabulary is never collected to the driver. Each iteration ranks the features outside
the active set by how much they would reduce the current model's error, adds the best and refits.
Training stops only when no remaining feature's gain exceeds the L1 penalty.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, make_valid_utf8, sqrt, xxhash64

from flatcast.functions.draws import DEFAULT_SEED
from flatcast.llm import ordinal
from flatcast.llm.batches import iter_chunk_slices, sizes_to_offsets, prepare_workers
from flatcast.llm.columns import pack_rows, unpack_rows
from flatcast.llm.sampling import sample_classes
from flatcast.operators.lookups import with_join_hint
from flatcast.sources.workspace import materialize

STEM_LENGTHS = (4, 5, 6, 7)

_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
# End-of-word marker that distinguishes a whole word from a prefix of a longer word.
_WORD_END = "."


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Training uses about ``rows_per_grade`` texts per grade and every feature that improves the fit.

    Each iteration adds up to ``candidates`` features, or up to the size of the active set if that is larger.
    """

    rows_per_grade: int = 8_000
    candidates: int = 1_000
    lasso: float = 0.5
    ridge: float = 0.01
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: ascending grades, the thresholds between them, and the selected features and weights."""

    grades: list[int]
    thresholds: np.ndarray
    features: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> Self:
        """Train on the documents (``doc_id``, ``text``) that have an integer ``grade`` in ``labels``.

        A document with multiple labels uses the highest, and labels with a null grade or id are ignored.
        If there is only one grade, the model always predicts it. If there are none, it predicts grade 0.
        """
        prepare_workers(documents.sparkSession)
        doc_labels = labels.filter(col("doc_id").isNotNull()).groupBy(
            col("doc_id").alias("key")
        )
        doc_labels = materialize(
            doc_labels.agg(F.max(col("grade").cast("int")).alias("label"))
        )
        sample = sample_classes(doc_labels, settings.rows_per_grade, settings.seed)
        if len(sample.classes) < 2:
            return cls(sample.classes or [0], np.zeros(0), [], np.zeros(0))

        train_df = documents.select(col("doc_id").alias("key"), "text").join(
            with_join_hint(sample.rows), "key"
        )
        train_df = train_df.groupBy("key", "label").agg(
            make_valid_utf8(F.max("text")).alias("text")
        )
        train_df = materialize(train_df.filter(col("text").isNotNull()).drop("key"))

        # Reweight rows to restore the class distribution before sampling, normalized to a mean weight of 1.
        class_sizes = np.array(sample.sizes)
        sample_sizes = np.minimum(class_sizes, settings.rows_per_grade)
        class_weights = (
            class_sizes / sample_sizes * sample_sizes.sum() / class_sizes.sum()
        )
        model = cls(
            sample.classes, ordinal.base_thresholds(class_sizes), [], np.zeros(0)
        )
        features = sorted(
            model._promising_features(train_df, [], class_weights, settings)
        )
        while True:
            examples = _collect_examples(train_df, features, class_weights)
            weights, thresholds = ordinal.fit_ordinal(
                examples,
                len(features),
                len(class_sizes),
                settings.lasso,
                settings.ridge,
            )
            nonzero = np.flatnonzero(weights)
            model = replace(
                model,
                thresholds=thresholds,
                features=[features[i] for i in nonzero],
                weights=weights[nonzero],
            )
            if not (
                new_features := model._promising_features(
                    train_df, features, class_weights, settings
                )
            ):
                return model
            # Zero-weight features stay in the active set, so none is added twice and the loop must terminate.
            features = sorted(features + new_features)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Score each full ``text``, adding its ``expected_severity``, median ``grade`` and a ``toxic`` flag.

        A text is toxic if its median grade is above the lowest grade. Null and empty texts have no features, so they
        get the model's minimum severity.
        """
        prepare_workers(documents.sparkSession)

        @arrow_udf("expected_severity double, grade int")
        def predict_batch(texts: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [
                    self._scores(_tokenize(texts[chunk]))
                    for chunk in iter_chunk_slices(texts)
                ]
            )
            exceedance_probs = ordinal.exceedance_probabilities(scores, self.thresholds)
            expected = self.grades[0] + (exceedance_probs * np.diff(self.grades)).sum(
                axis=1
            )
            median = np.array(self.grades, np.int32)[
                (exceedance_probs > 0.5).sum(axis=1)
            ]
            return pa.StructArray.from_arrays(
                [expected, median], ["expected_severity", "grade"]
            )

        # Mark the UDF nondeterministic so that filter pushdown on the prediction doesn't evaluate it twice.
        scored_df = pack_rows(
            documents,
            verdict=predict_batch.asNondeterministic()(make_valid_utf8("text")),
        )
        scored_df = scored_df.select("*", "verdict.*").withColumn(
            "toxic", col("grade") > self.grades[0]
        )
        return unpack_rows(scored_df, "expected_severity", "grade", "toxic")

    def _scores(self, words: "_Words") -> np.ndarray:
        rows, feature_ids = words.occurrences(pa.array(self.features, pa.string()))
        return np.bincount(rows, self.weights[feature_ids], words.n_texts).astype(float)

    def _promising_features(
        self,
        train_df: DataFrame,
        active_features: list[str],
        class_weights: np.ndarray,
        settings: TrainingSettings,
    ) -> list[str]:
        """Return the features outside ``active_features`` whose texts the model most strongly underpredicts."""

        def sum_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            active_names = pa.array(active_features, pa.string())
            for batch in batches:
                for chunk in iter_chunk_slices(batch["text"]):
                    words = _tokenize(batch["text"][chunk])
                    grades = batch["label"][chunk].to_numpy()
                    residuals = ordinal.score_residuals(
                        self._scores(words), grades, self.thresholds
                    )
                    names = words.features.unique()
                    names = names.filter(pc.invert(pc.is_in(names, active_names)))
                    rows, ids = words.occurrences(names)
                    residual_sum = np.bincount(
                        ids, (class_weights[grades] * residuals)[rows], len(names)
                    ).astype(float)
                    weight_sum = np.bincount(
                        ids, class_weights[grades][rows], len(names)
                    ).astype(float)
                    yield pa.record_batch(
                        {"feature": names, "pull": residual_sum, "mass": weight_sum}
                    )

        by_feature = train_df.mapInArrow(
            sum_residuals, "feature string, pull double, mass double"
        ).groupBy("feature")
        gain = F.round((F.sum("pull") - settings.lasso) / sqrt(F.sum("mass")), 6).alias(
            "promise"
        )
        ranked_df = (
            by_feature.agg(gain)
            .filter("promise > 0")
            .orderBy(desc("promise"), "feature")
        )
        return [
            row.feature
            for row in ranked_df.take(max(settings.candidates, len(active_features)))
        ]


class _Words(NamedTuple):
    """Tokenized texts. Text ``rows[k]`` contains token ``tokens[k]``; token ``t``'s features start at ``offsets[t]``."""

    n_texts: int
    rows: np.ndarray
    tokens: np.ndarray
    features: pa.Array
    offsets: np.ndarray

    def occurrences(self, feature_names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct (text index, index into ``feature_names``) pairs for the features in each text."""
        feature_ids = pc.index_in(self.features, feature_names).fill_null(-1).to_numpy()
        offsets = sizes_to_offsets(feature_ids >= 0)[self.offsets]
        hits = np.flatnonzero(np.diff(offsets).take(self.tokens))
        matches = pa.LargeListArray.from_arrays(
            offsets, feature_ids[feature_ids >= 0]
        ).take(self.tokens[hits])
        pairs = np.sort(
            self.rows[hits][matches.value_parent_indices().to_numpy()] << 32
            | matches.flatten().to_numpy()
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF


def _tokenize(texts: pa.Array) -> _Words:
    """Extract word and prefix features. Split on whitespace first so expensive steps run once per distinct token."""
    split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    tokens = split.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(tokens.dictionary), _NON_WORD_PATTERN)
    words = parts.flatten()
    lengths = pc.utf8_length(words).to_numpy()

    forms = [pc.binary_join_element_wise(words, _WORD_END, "")]
    forms += [pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS]
    is_long_enough = lengths[:, None] >= np.array([1, *STEM_LENGTHS])
    word_indices, form_indices = np.nonzero(is_long_enough)
    features = pa.concat_arrays(forms).take(form_indices * len(words) + word_indices)
    offsets = sizes_to_offsets(is_long_enough.sum(axis=1))[parts.offsets.to_numpy()]
    return _Words(
        len(texts),
        split.value_parent_indices().to_numpy(),
        tokens.indices.to_numpy(),
        features,
        offsets,
    )


def _collect_examples(
    train_df: DataFrame, features: list[str], class_weights: np.ndarray
) -> ordinal.Examples:
    """Collect sparse training examples, merging texts with the same features and grade into one weighted row."""

    @arrow_udf("array<int>")
    def extract_feature_ids(batch: pa.Array) -> pa.Array:
        id_lists = []
        for chunk in iter_chunk_slices(batch):
            words = _tokenize(batch[chunk])
            rows, feature_ids = words.occurrences(pa.array(features, pa.string()))
            offsets = sizes_to_offsets(np.bincount(rows, minlength=words.n_texts))
            id_lists.append(
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), feature_ids.astype(np.int32)
                )
            )
        return pa.concat_arrays(id_lists)

    example_counts = train_df.groupBy(
        "label", extract_feature_ids("text").alias("features")
    ).count()
    table = (
        example_counts.withColumn("order", xxhash64("label", "features"))
        .toArrow()
        .sort_by("order")
    )
    id_lists = table["features"].combine_chunks()
    grades = table["label"].to_numpy()
    weights = table["count"].to_numpy() * class_weights[grades]
    return ordinal.Examples(
        id_lists.value_parent_indices().to_numpy(),
        id_lists.flatten().to_numpy(),
        grades,
        weights,
    )
