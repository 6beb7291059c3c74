"""Quality filtering: two fixed rules, followed by outlier detection within each language and source.

Each document is represented by a few transformed text statistics. A minimum covariance
determinant (MCD) model, which is robust to low-quality documents, is fitted per peer group, and
documents whose Mahalanobis distance exceeds a threshold are rejected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    length,
    lit,
    min_by,
    sequence,
    sort_array,
    split,
    sqrt,
    to_json,
    transform,
    when,
)

from flatcast.llm import robust
from flatcast.llm.columns import (
    INPUT_ROW_COL,
    SYMBOLS,
    WORD_PATTERN,
    count_matching_chars,
    pack_rows,
    unpack_rows,
    split_words,
)
from flatcast.operators.lookups import join_lookup
from flatcast.sources.workspace import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PEERS = 50
INLIER_QUANTILE = 0.999

# Maps each feature expression to the scale below which differences are negligible. The arcsine square root
# transform stabilizes the variance of a proportion.
_FEATURE_MIN_SCALES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.1,
}


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each full ``text``, without a shuffle. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word, and
    ``n_dup_lines`` those lines that duplicate an earlier one. ``n_repeat_words`` counts the words
    covered by repeated word trigrams, including the first occurrence.
    """
    text = coalesce("text", lit(""))
    df = pack_rows(
        documents,
        words=split_words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        n_symbols=count_matching_chars(text, SYMBOLS),
        n_capitals=count_matching_chars(text, r"\p{Lu}"),
    )
    counts = {
        "n_words": array_size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_lines": array_size("lines"),
        "n_dup_lines": array_size("lines") - array_size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    df = df.withColumn("windows", _sorted_trigrams(col("words")))
    return unpack_rows(
        df.withColumns({name: value.cast("bigint") for name, value in counts.items()}),
        *STATISTICS,
    )


def judge_quality(
    statistics: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_peers: int = MIN_PEERS,
    kept_share: float = INLIER_QUANTILE,
) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to rows with text statistics.

    The input is materialized, so drop the text column first.

    Documents with fewer than 50 words, or over half of their words repeated, fail the fixed rules and get a
    null distance. The rest are kept if their squared distance is within the ``kept_share`` chi-square
    quantile. Feature vectors are deduplicated before fitting, so duplicate documents cannot bias the model.

    Null is treated as a regular language or source. Groups with fewer than ``min_peers`` documents fall back to
    the model for their language, then for the corpus. If the corpus is also too small, no outliers are rejected.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = ~((col("n_words") >= MIN_WORDS) & ~too_repetitive).eqNullSafe(True)
    features = {
        f"x{i}": when(~base_failed, F.expr(expr))
        for i, expr in enumerate(_FEATURE_MIN_SCALES)
    }
    labels = array(*(col(name).cast("string") for name in group_cols)).cast(
        "array<string>"
    )
    rollup_keys = array(
        *(
            to_json(F.slice(labels, 1, depth))
            for depth in reversed(range(len(group_cols) + 1))
        )
    )
    # Materialize first to avoid recomputing the statistics in every expression that references them.
    df = pack_rows(
        materialize(statistics),
        base_failed=base_failed,
        circles=rollup_keys,
        **features,
    )

    grouped = df.select(
        INPUT_ROW_COL, "base_failed", *features, col("circles")[0].alias("group")
    )
    scored = join_lookup(
        grouped,
        _fit_peer_group_models(df, list(features), min_peers),
        "group",
        uses="n_rows",
    )
    scored = scored.withColumn(
        "distance", sqrt(robust.squared_mahalanobis_distance(len(features)))
    )
    is_outlier = col("distance") > math.sqrt(
        robust.chi_square_quantile(kept_share, len(features))
    )
    is_kept = ~col("base_failed") & ~is_outlier.eqNullSafe(True)
    return unpack_rows(
        scored.withColumn("kept", is_kept), "base_failed", "distance", "kept"
    )


def _fit_peer_group_models(
    df: DataFrame, feature_cols: Sequence[str], min_peers: int
) -> DataFrame:
    """Fit each group's model at the most specific rollup level with enough peers. Unused levels are not fitted."""
    distinct = materialize(
        df.filter("NOT base_failed").select("circles", *feature_cols).distinct()
    )
    points = distinct.select(explode("circles").alias("peers"), *feature_cols)
    eligible_levels = materialize(
        points.groupBy("peers").count().filter(col("count") >= min_peers)
    )

    groups = df.groupBy("circles").agg(
        count("*").alias("n_rows"), bool_and("base_failed").alias("all_failed")
    )
    levels = groups.selectExpr(
        "circles[0] AS group",
        "n_rows",
        "all_failed",
        "posexplode(circles) AS (width, peers)",
    )
    levels = join_lookup(materialize(levels), eligible_levels, "peers", "inner")
    most_specific = min_by(when(~col("all_failed"), col("peers")), "width").alias(
        "peers"
    )
    selected = materialize(levels.groupBy("group", "n_rows").agg(most_specific))

    train_points = materialize(
        join_lookup(
            points, materialize(selected.select("peers").distinct()), "peers", "inner"
        )
    )
    return materialize(
        join_lookup(
            selected,
            robust.fit_mcd(train_points, list(_FEATURE_MIN_SCALES.values())),
            "peers",
        )
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = greatest(array_size(words) - 2, lit(0))
    shifted = (
        F.slice(words, start, n_trigrams).alias(f"word_{start}") for start in (1, 2, 3)
    )
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams)
    return sort_array(arrays_zip(*shifted, positions.alias("place")))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        first, second, third = (
            trigrams[index][f"word_{n}"] == trigrams[index - 1][f"word_{n}"]
            for n in (1, 2, 3)
        )
        return third & second & first

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                trigrams[index - lag]["place"] + offset
                for lag in (0, 1)
                for offset in (0, 1, 2)
            )
        )

    duplicate_indices = F.filter(
        sequence(lit(1), array_size(trigrams) - 1), equals_previous
    )
    n_repeated = array_size(
        array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
    )
    return when(array_size(trigrams) > 1, n_repeated).otherwise(0)
