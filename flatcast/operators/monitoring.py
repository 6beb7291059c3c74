"""Monitoring for model serving: quality of incoming requests and accuracy of logged predictions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    desc,
    inline,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from flatcast.functions.conditions import all_not_null
from flatcast.functions.dates import month_start, utc_date, utc_hour
from flatcast.functions.metrics import error_metrics
from flatcast.functions.parsing import parse_day
from flatcast.operators.market import quantiles_by
from flatcast.operators.towns import with_town_index
from flatcast.schemas import FORECAST_FEATURES

PRICE_COL = "resale_price"
PREDICTION_COL = "predicted_resale_price"


def audit_town_codes(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Count requests per town and sent code, flagged ``ok``, ``stale`` or ``unknown_town`` against ``codes``."""
    counts_df = requests.groupBy("town", col("town_index").alias("sent_index")).agg(
        count("*").alias("n_messages")
    )
    current_index = col("town_index")
    status = (
        when(current_index.isNull(), "unknown_town")
        .when(current_index == col("sent_index"), "ok")
        .otherwise("stale")
    )
    return with_town_index(counts_df, codes).select(
        "town",
        "sent_index",
        current_index.alias("current_index"),
        status.alias("status"),
        "n_messages",
    )


def audit_lags(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Summarize request ``lag_1`` values per town, including the ratio of their mean to the snapshot value."""
    lag_stats_df = requests.groupBy("town").agg(
        count("*").alias("n_messages"),
        F.min("lag_1").alias("min_sent"),
        avg("lag_1").alias("mean_sent"),
        F.max("lag_1").alias("max_sent"),
    )
    current_lags_df = snapshot.select("town", col("lag_1").alias("current_lag"))
    return lag_stats_df.join(current_lags_df, "town", "left").withColumn(
        "sent_ratio", try_divide("mean_sent", "current_lag")
    )


def range_drift(requests: DataFrame, training_df: DataFrame) -> DataFrame:
    """Report each forecaster feature's training range, training and request means, and out-of-range request counts."""
    stat_exprs = (
        array(F.min(name), F.max(name), avg(name)).alias(name)
        for name in FORECAST_FEATURES
    )
    training_stats = training_df.agg(*stat_exprs).first()

    def build_drift_stats(feature: str) -> Column:
        train_min, train_max, train_mean = (
            lit(value).cast("double") for value in training_stats[feature]
        )
        return struct(
            lit(feature).alias("feature"),
            train_min.alias("train_min"),
            train_max.alias("train_max"),
            train_mean.alias("train_mean"),
            avg(feature).alias("request_mean"),
            count_if(col(feature) < train_min).alias("n_below"),
            count_if(col(feature) > train_max).alias("n_above"),
        )

    return requests.agg(
        array(*map(build_drift_stats, FORECAST_FEATURES)).alias("features")
    ).select(inline("features"))


def lateness_by_day(validated_df: DataFrame) -> DataFrame:
    """Count rejected, undated, late and future-dated messages per UTC day of receipt."""
    is_valid = col("is_valid")
    days_late = col("days_late")
    delays_df = validated_df.select(
        utc_date("received_at").alias("received_on"),
        col("reason").isNull().alias("is_valid"),
        "timestamp",
    ).withColumn(
        "days_late",
        when(is_valid, datediff("received_on", parse_day(col("timestamp")))),
    )
    return delays_df.groupBy("received_on").agg(
        count("*").alias("n_messages"),
        count_if(~is_valid).alias("n_rejected"),
        count_if(is_valid & days_late.isNull()).alias("n_undated"),
        count_if(days_late > 0).alias("n_late"),
        count_if(days_late < 0).alias("n_early"),
        F.max(when(days_late > 0, days_late)).alias("max_days_late"),
    )


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate request counts and mean prices by UTC hour of receipt and town."""
    return requests.groupBy(utc_hour("received_at").alias("hour_start"), "town").agg(
        count("*").alias("n_requests"),
        count(PRICE_COL).alias("n_priced"),
        avg(PRICE_COL).alias("mean_price"),
        avg("psm").alias("mean_psm"),
    )


def overall_error(predictions: DataFrame) -> DataFrame:
    """Return one row of error metrics over all predictions with a reported price."""
    labeled_df = predictions.filter(col(PRICE_COL).isNotNull())
    return labeled_df.agg(
        count("*").alias("n_priced"), *error_metrics(PRICE_COL, PREDICTION_COL)
    )


def error_by_town(predictions: DataFrame) -> DataFrame:
    """Compute mean prices and error metrics per town for predictions with a positive reported price."""
    labeled_df = predictions.filter(col(PRICE_COL) > 0)
    return labeled_df.groupBy("town").agg(
        *_price_aggregates(), *error_metrics(PRICE_COL, PREDICTION_COL, ("mae", "rmse"))
    )


def error_by_town_month(predictions: DataFrame) -> DataFrame:
    """Compute mean prices and error metrics per town and send month for predictions with a reported price."""
    dated_df = predictions.withColumn(
        "year_month", month_start(parse_day(col("timestamp")))
    )
    grouped = dated_df.filter(all_not_null(["town", PRICE_COL, "year_month"])).groupBy(
        "town", "year_month"
    )
    return grouped.agg(
        *_price_aggregates(),
        *error_metrics(PRICE_COL, PREDICTION_COL, ("rmse", "mae", "mape"))
    )


def worst_predictions(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each town's ``top_n`` distinct predictions by absolute error, including ties.

    Spark applies the dense rank limit within each partition before the shuffle, so a skewed
    town shuffles only its top rows per partition. Only those rows are deduplicated and ranked.
    """
    error_window = Window.partitionBy("town").orderBy(desc("abs_error"))
    return (
        predictions.filter(all_not_null(["town", PRICE_COL]))
        .select(
            "town",
            "timestamp",
            PRICE_COL,
            PREDICTION_COL,
            F.abs(col(PRICE_COL) - col(PREDICTION_COL)).alias("abs_error"),
        )
        .withColumn("error_rank", dense_rank().over(error_window))
        .filter(col("error_rank") <= top_n)
        .distinct()
        .withColumn("error_rank", rank().over(error_window))
        .filter(col("error_rank") <= top_n)
    )


def error_bands(predictions: DataFrame) -> DataFrame:
    """Estimate quantiles of the reported-to-predicted price ratio per town, using only positive predictions."""
    labeled_df = predictions.filter(
        all_not_null(["town", PRICE_COL]) & (col(PREDICTION_COL) > 0)
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return quantiles_by(
        labeled_df,
        ["town"],
        col(PRICE_COL) / col(PREDICTION_COL),
        quantiles,
        "n_priced",
    )


def _price_aggregates() -> list[Column]:
    return [
        count("*").alias("n_priced"),
        avg(PRICE_COL).alias("mean_price"),
        avg(PREDICTION_COL).alias("mean_prediction"),
    ]
