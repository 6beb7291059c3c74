"""Regression metrics as aggregate expressions, so any combination is computed in one pass, per group or overall."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when


def bias(actual: Column, predicted: Column) -> Column:
    """Compute the mean signed error (predicted minus actual)."""
    return avg(predicted - actual)


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(predicted - actual))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(_mean_squared_error(predicted - actual))


def r2(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination, or null if the actual values have zero variance."""
    return 1 - try_divide(_mean_squared_error(predicted - actual), variance(actual))


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error, excluding rows where the actual value is 0."""
    return 100 * avg(F.abs(try_divide(predicted - actual, actual)))


def variance(value: Column) -> Column:
    """Compute the population variance, returning exactly 0 for constant input.

    Merging partial aggregates can otherwise leave a small floating-point error.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


_METRICS = {"bias": bias, "mae": mae, "rmse": rmse, "r2": r2, "mape": mape}


def error_metrics(
    actual: str, predicted: str, metrics: Sequence[str] = ("rmse", "mae", "r2", "mape")
) -> list[Column]:
    """Return an aggregate expression for each requested metric, aliased to the metric name."""
    return [_METRICS[name](col(actual), col(predicted)).alias(name) for name in metrics]


def _mean_squared_error(error: Column) -> Column:
    return avg(error * error)
