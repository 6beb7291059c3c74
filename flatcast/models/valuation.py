"""Batch scoring reports for the price model: residuals, predicted price summaries and errors by segment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from flatcast.functions.conditions import all_not_null
from flatcast.functions.metrics import error_metrics
from flatcast.models.price import PriceModel, is_usable, filter_usable_sales
from flatcast.operators.market import price_range


def compute_residuals(features: DataFrame, model: PriceModel) -> DataFrame:
    """Return the actual price, prediction and ``residual`` (actual minus predicted) for each usable sale."""
    residual = col("resale_price") - col("prediction")
    scored = model.predict(filter_usable_sales(features))
    return scored.select(
        "row_id", "town", "resale_price", "prediction", residual.alias("residual")
    )


def summarize_predicted_prices(flats: DataFrame, model: PriceModel) -> DataFrame:
    """Summarize the predicted price range of usable flats by year, town and flat type."""
    scored = model.predict(
        flats.filter(is_usable() & all_not_null(["town", "flat_type"]))
    )
    return scored.groupBy("year", "town", "flat_type").agg(
        count("*").alias("n_flats"),
        avg("floor_area_sqm").alias("mean_area"),
        *price_range("prediction"),
    )


def error_by_segment(features: DataFrame, model: PriceModel) -> DataFrame:
    """Summarize usable sales by town and area category, with error metrics computed on the test split only."""
    is_test = col("split") == "test"
    scored = model.predict(model.split_sales(features)).withColumn(
        "prediction", when(is_test, col("prediction"))
    )
    return scored.groupBy("town", "area_category").agg(
        count("*").alias("n_usable"),
        avg("resale_price").alias("mean_price"),
        count_if(is_test).alias("n_test"),
        *error_metrics("resale_price", "prediction", ("bias", "mae", "rmse")),
    )
