"""Recursive multi-step forecasting: all series advance together, with each prediction feeding the next step."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    sequence,
    size,
)

from flatcast.functions.dates import calendar_parts
from flatcast.functions.metrics import error_metrics
from flatcast.operators.frames import union_by_name
from flatcast.operators.panel import TOWN_KEY, build_forecast_origins
from flatcast.schemas import LAG_COLUMNS
from flatcast.sources.workspace import materialize

# A scorer takes a DataFrame of forecaster features and returns it with a ``prediction`` column.
Scorer = Callable[[DataFrame], DataFrame]

HORIZON_MONTHS = 24

# Number of steps chained into one stage. Truncating the lineage there keeps plan analysis and compilation fast.
_STEPS_PER_STAGE = 8


def lag_mean(rows: DataFrame) -> DataFrame:
    """Baseline scorer: predict next month's price as the mean of the three lags."""
    return rows.withColumn("prediction", recent_price())


def recent_price() -> Column:
    """Return the mean of the three lags."""
    return (col("lag_1") + col("lag_2") + col("lag_3")) / 3


def forecast_recursively(
    origins: DataFrame, scorer: Scorer, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast ``horizon`` months from each origin, such as the rows of a lag snapshot.

    Returns one row per origin and ``step`` with the step's ``year_month``, its features and the
    forecast as ``resale_price``. ``flat_age`` increases by one month per step; the origin's other
    columns are unchanged. Each origin is a single row that accumulates its prices in an array,
    so the steps are plain projections and need no shuffle.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}.")
    static_cols = [
        name for name in origins.columns if name not in (*LAG_COLUMNS, "flat_age")
    ]
    state = origins.select(
        *static_cols,
        col("flat_age").alias("first_age"),
        array(*reversed(LAG_COLUMNS)).alias("prices"),
    )

    next_inputs = _step_inputs(size("prices") - (len(LAG_COLUMNS) - 1))
    next_state_cols = [
        *map(col, static_cols),
        col("first_age"),
        concat("prices", array("prediction")).alias("prices"),
    ]
    for steps_done in range(horizon):
        if steps_done and steps_done % _STEPS_PER_STAGE == 0:
            state = materialize(state)
        state = scorer(state.select("*", *next_inputs)).select(next_state_cols)

    step = col("step")
    steps = state.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps.select(
        *static_cols, step, *_step_inputs(step), _price_at(step).alias("resale_price")
    )


def with_actuals(
    forecast: DataFrame, panel: DataFrame, series_keys: Sequence[str] = TOWN_KEY
) -> DataFrame:
    """Add the observed mean price of each forecast month as ``actual``, or null if the month had no sales."""
    actuals = panel.select(
        *series_keys, "year_month", col("resale_price").alias("actual")
    )
    return forecast.join(actuals.hint("merge"), [*series_keys, "year_month"], "left")


def errors_by_step(
    panel: DataFrame,
    scorer: Scorer,
    horizon: int = HORIZON_MONTHS,
    series_keys: Sequence[str] = TOWN_KEY,
) -> DataFrame:
    """Backtest the forecast from every past month of a materialized panel and compute errors per series and step."""
    backtest = with_actuals(
        forecast_recursively(
            build_forecast_origins(panel, series_keys), scorer, horizon
        ),
        panel,
        series_keys,
    )
    grouped = backtest.filter(col("actual").isNotNull()).groupBy(*series_keys, "step")
    return grouped.agg(
        count("*").alias("n_origins"),
        *error_metrics("actual", "resale_price", ("mae", "rmse")),
    )


def union_with_history(
    forecast: DataFrame, panel: DataFrame, series_keys: Sequence[str] = TOWN_KEY
) -> DataFrame:
    """Union observed and forecast months, distinguished by the ``kind`` column."""
    return union_by_name(
        df.select(
            *series_keys,
            "year_month",
            lit(kind).alias("kind"),
            col("resale_price").alias(f"{kind}_price"),
        )
        for kind, df in (("observed", panel), ("forecast", forecast))
    )


def _price_at(step: Column) -> Column:
    """Return the price at ``step``, where step 0 is the last observed month."""
    return get("prices", step + (len(LAG_COLUMNS) - 1))


def _step_inputs(step: Column) -> list[Column]:
    month = add_months("last_month", step)
    inputs = {
        "year_month": month,
        **{lag: _price_at(step - offset) for offset, lag in enumerate(LAG_COLUMNS, 1)},
        "flat_age": col("first_age") + step / 12,
        **calendar_parts(month),
    }
    return [expr.alias(name) for name, expr in inputs.items()]
