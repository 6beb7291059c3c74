"""Point-in-time lag features per town, as of just before each sale in a batch arrived.

This is a running total per town, but the data is skewed: one town may hold a third of all sales. The batch
is therefore partitioned into sorted runs of similar size, with a hot key spanning many runs. Each run is
initialized with the monthly totals of everything before it, and all runs are then processed in parallel.

Monthly totals are rows of ``town``, ``year_month``, ``price_sum`` and ``n_sales``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from flatcast.functions.dates import month_start
from flatcast.operators.frames import union_by_name
from flatcast.operators.numbering import (
    RUN_POSITION_COL,
    RUN_COL,
    partition_into_sorted_runs,
)
from flatcast.operators.panel import get_latest_months
from flatcast.schemas import LAG_COLUMNS

MONTHLY_TOTAL_SCHEMA = {
    "town": "string",
    "year_month": "date",
    "price_sum": "double",
    "n_sales": "bigint",
}

_INITIAL_STATE_POSITION = -1


def recent_totals(
    sales: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Return the totals for each town's latest three months, combining ``sales`` with any ``previous_totals``.

    No other state is needed: a month that drops out of the latest three can never re-enter them.
    """
    totals = (
        _to_monthly_totals(sales)
        if previous_totals is None
        else _to_monthly_totals(sales).unionByName(previous_totals)
    )
    return get_latest_months(_sum_monthly_totals(totals))


def with_live_lags(sales: DataFrame, initial_totals: DataFrame) -> DataFrame:
    """Add lags computed from ``initial_totals`` and all earlier sales, null where a town has too few months.

    Sales are ordered by ``registered_at``, then ``row_id``. Only those flagged ``is_new``
    update the lags; the others are already included in ``initial_totals``.
    """
    runs = partition_into_sorted_runs(sales, ["town", "registered_at", "row_id"])
    increments = _to_monthly_totals(runs.filter("is_new"), RUN_COL, RUN_POSITION_COL)
    partial_totals = increments.unionByName(
        _totals_before_runs(runs, increments, initial_totals)
    )
    sale_keys = ["town", RUN_COL, RUN_POSITION_COL]

    run_window = (
        Window.partitionBy("town", RUN_COL)
        .orderBy(RUN_POSITION_COL)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    latest_months = F.slice(
        sort_array(collect_set("year_month").over(run_window), asc=False),
        1,
        len(LAG_COLUMNS),
    )
    lag_lookups = (
        union_by_name([partial_totals, runs.filter(~col("is_new")).select(sale_keys)])
        .withColumn("months", latest_months)
        .select(*sale_keys, posexplode("months").alias("lag_no", "year_month"))
    )

    month_window = run_window.partitionBy("town", RUN_COL, "year_month")
    running_mean = F.sum("price_sum").over(month_window) / F.sum("n_sales").over(
        month_window
    )
    lag_values = (
        union_by_name([partial_totals, lag_lookups])
        .withColumn("mean", running_mean)
        .filter(col("lag_no").isNotNull())
    )
    lags = lag_values.groupBy(sale_keys).agg(
        *(
            F.max(when(col("lag_no") == lag_no, col("mean"))).alias(lag)
            for lag_no, lag in enumerate(LAG_COLUMNS)
        )
    )
    return runs.join(lags.hint("merge"), sale_keys, "left").drop(
        RUN_COL, RUN_POSITION_COL
    )


def _totals_before_runs(
    runs: DataFrame, increments: DataFrame, initial_totals: DataFrame
) -> DataFrame:
    """Return the cumulative monthly totals at the start of each run, for each town in that run."""
    deltas = union_by_name(
        [
            initial_totals.withColumn("from_run", lit(0)),
            _sum_monthly_totals(
                increments.withColumn("from_run", col(RUN_COL) + 1), "from_run"
            ),
        ]
    )
    cumulative_window = Window.partitionBy("town", "year_month").orderBy("from_run")
    cumulative_totals = deltas.withColumns(
        {
            "price_sum": F.sum("price_sum").over(cumulative_window),
            "n_sales": F.sum("n_sales").over(cumulative_window),
            "to_run": lead("from_run").over(cumulative_window) - 1,
        }
    )
    run_ranges = runs.groupBy("town").agg(
        F.min(RUN_COL).alias("first_run"), F.max(RUN_COL).alias("last_run")
    )
    start_run = greatest("from_run", "first_run")
    end_run = coalesce("to_run", "last_run")
    return (
        cumulative_totals.join(run_ranges, "town")
        .filter(start_run <= end_run)
        .select(
            *MONTHLY_TOTAL_SCHEMA, explode(sequence(start_run, end_run)).alias(RUN_COL)
        )
        .withColumn(RUN_POSITION_COL, lit(_INITIAL_STATE_POSITION))
    )


def _to_monthly_totals(sales: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project each sale to the monthly totals schema, with ``n_sales`` set to 1."""
    return sales.select(
        "town",
        month_start("month").alias("year_month"),
        col("resale_price").alias("price_sum"),
        lit(1).cast("bigint").alias("n_sales"),
        *passthrough_cols,
    )


def _sum_monthly_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    grouped = totals.groupBy("town", "year_month", *extra_keys)
    return grouped.agg(
        F.sum("price_sum").alias("price_sum"), F.sum("n_sales").alias("n_sales")
    )
