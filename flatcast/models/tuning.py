"""Hyperparameter tuning of the price model's depth and tree count on a validation set."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from flatcast.functions.draws import DEFAULT_SEED
from flatcast.functions.metrics import variance
from flatcast.models.boosting import TARGET, WEIGHT
from flatcast.models.price import (
    PRICE_FEATURES,
    PRICE_TREES,
    CategoryEncoder,
    PriceModel,
    filter_usable_sales,
    build_weighted_sales,
)
from flatcast.models.tree_tables import make_staged_scorer
from flatcast.operators.frames import report_frame
from flatcast.operators.splits import RandomSplit, filter_split
from flatcast.session import run_concurrently

DEPTHS = (4, 7, 10)
TREE_COUNTS = (10, 20)
VALIDATION_FRACTION = 0.25

_SCORE_SCHEMA = {
    "max_depth": "int",
    "n_trees": "int",
    "n_usable": "bigint",
    "n_validation": "bigint",
    "rmse": "double",
    "r2": "double",
    "is_best": "boolean",
}


class TuningResult(NamedTuple):
    """The best model and one row of validation metrics per parameter combination."""

    best: PriceModel
    scores: DataFrame


def split_train_validation(features: DataFrame, split: RandomSplit) -> DataFrame:
    """Subdivide the training sales of ``split`` into ``train`` for fitting and ``test`` for validation."""
    train = filter_split(split.apply(filter_usable_sales(features)), "train")
    return RandomSplit(1 - VALIDATION_FRACTION, split.seed, "validation").apply(train)


def tune(
    features: DataFrame,
    depths: Sequence[int] = DEPTHS,
    tree_counts: Sequence[int] = TREE_COUNTS,
    seed: int = DEFAULT_SEED,
) -> TuningResult:
    """Grid search depth and tree count, validating on a fixed 25% of the training sales. The test set is not used.

    The first n trees of a boosted model equal the n-tree model, so each depth is trained once and all candidates
    are evaluated in one pass over the validation set. Depths are trained concurrently unless a single fit
    saturates the cores. The lowest error wins, with ties broken by lower depth, then fewer trees.
    """
    spark = features.sparkSession
    split = RandomSplit(seed=seed)
    folds = split_train_validation(features, split)
    train = build_weighted_sales(filter_split(folds, "train"))
    encoder = CategoryEncoder.learn(train, WEIGHT)
    training_set = encoder.training_set(train)
    validation = filter_split(folds, "test")
    if validation.isEmpty():
        raise ValueError("There are too few sales to hold any out for validation.")

    def fit_trees(depth: int, n_trees: int) -> GBTRegressionModel:
        return training_set.fit(
            replace(PRICE_TREES, trees=n_trees, depth=depth, seed=seed)
        )

    def fit_and_predict(depth: int) -> tuple[GBTRegressionModel, Column]:
        trees = fit_trees(depth, max(tree_counts))
        return trees, make_staged_scorer(spark, trees, tree_counts)(PRICE_FEATURES)

    fit_tasks = [partial(fit_and_predict, depth) for depth in depths]
    fits_by_depth = dict(
        zip(
            depths,
            (
                [task() for task in fit_tasks]
                if training_set.fills_cores
                else run_concurrently(spark, *fit_tasks)
            ),
        )
    )
    errors = {
        (depth, n): predictions[index] - col(TARGET)
        for depth, (_, predictions) in fits_by_depth.items()
        for index, n in enumerate(tree_counts)
    }
    agg_exprs = (
        count("*"),
        variance(col(TARGET)),
        *(avg(error**2) for error in errors.values()),
    )
    n_validation, price_variance, *mse_values = (
        encoder.encode(validation).agg(*agg_exprs).first()
    )
    mse_by_params = dict(zip(errors, mse_values))
    best_params = best_depth, best_count = min(
        sorted(mse_by_params), key=mse_by_params.get
    )
    best_trees = (
        fits_by_depth[best_depth][0]
        if best_count == max(tree_counts)
        else fit_trees(best_depth, best_count)
    )

    n_usable = filter_usable_sales(features).count()
    score_rows = []
    for params, mse in mse_by_params.items():
        r2 = 1 - mse / price_variance if price_variance else None
        score_rows.append(
            (*params, n_usable, n_validation, math.sqrt(mse), r2, params == best_params)
        )
    return TuningResult(
        PriceModel(best_trees, encoder, split),
        report_frame(spark, score_rows, _SCORE_SCHEMA),
    )
