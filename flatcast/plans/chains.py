"""End-to-end pipelines. Each job reads the outputs of upstream jobs from a shared project directory."""

import datetime
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flatcast.models.forecaster import FORECAST_TREES
from flatcast.models.price import PRICE_TREES
from flatcast.operators.forecast import HORIZON_MONTHS
from flatcast.plans import forecasts, ingestion, pricing
from flatcast.sources import files
from flatcast.streaming import publishing, scoring
from flatcast.streaming.prediction_log import PredictionLog

log = logging.getLogger(__name__)

# A job function followed by the positional arguments to pass after the SparkSession.
Step = tuple[Callable[..., object], *tuple[object, ...]]


class Project:
    """Output paths and step completion tracking for a pipeline."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._progress = f"{path}/finished_steps.txt"
        self.cleaned = f"{path}/cleaned"
        self.cleaned_csv = f"{path}/cleaned_csv"
        self.features = f"{path}/features"
        self.town_codes = f"{path}/town_codes"
        self.price_model = f"{path}/models/price"
        self.forecaster = f"{path}/models/forecaster"
        self.price_report = f"{path}/reports/price"
        self.forecaster_report = f"{path}/reports/forecaster"
        self.scenarios = f"{path}/scenarios"
        self.scenario_prices = f"{path}/scenario_prices"
        self.forecast = f"{path}/forecast"
        self.requests = f"{path}/requests"
        self.published = f"{path}/published"
        self.prediction_log = f"{path}/prediction_log"

    def ingestion_steps(
        self, extract_paths: Sequence[str], multiline: bool
    ) -> list[Step]:
        """Return the steps that ingest raw extracts and build the feature table."""
        return [
            (
                ingestion.ingest_extracts,
                list(extract_paths),
                self.cleaned,
                self.cleaned_csv,
                multiline,
            ),
            (ingestion.build_feature_table, self.cleaned, self.features),
        ]

    def forecaster_step(self, features_path: str, trees: int, depth: int) -> Step:
        """Return the step that trains the forecaster using the project's town code mapping."""
        output_paths = self.forecaster, self.forecaster_report
        return (
            forecasts.train_town_forecaster,
            features_path,
            *output_paths,
            trees,
            depth,
            self.town_codes,
        )

    def run(self, steps: Sequence[Step], resume: bool) -> None:
        """Run the steps in order. With ``resume``, start at the first step not yet completed with the same arguments."""
        completed_steps = (
            files.read_text(self._spark, self._progress).splitlines() if resume else []
        )
        serialized_steps = [
            json.dumps([job.__name__, *args], default=str) for job, *args in steps
        ]
        for index, (job, *args) in enumerate(steps):
            if completed_steps[: index + 1] == serialized_steps[: index + 1]:
                log.info("Step %s is already done", job.__name__)
                continue
            log.info("Running step %s", job.__name__)
            files.write_text(
                self._spark, self._progress, "\n".join(serialized_steps[:index])
            )
            job(self._spark, *args)
            files.write_text(
                self._spark, self._progress, "\n".join(serialized_steps[: index + 1])
            )


def run_extracts_to_scenario_prices(
    spark: SparkSession,
    extract_paths: Sequence[str],
    project_path: str,
    start: datetime.date | None = None,
    trees: int = PRICE_TREES.trees,
    depth: int = PRICE_TREES.depth,
    resume: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Ingest extracts, build features, train and evaluate the price model, and export scenario prices."""
    project = Project(spark, project_path)
    features_path = project.features
    model_path = project.price_model
    steps = [
        *project.ingestion_steps(extract_paths, multiline),
        (pricing.train_price_model, features_path, model_path, trees, depth),
        (pricing.check_price_model, features_path, model_path, project.price_report),
    ]
    project.run(steps, resume)
    scenarios_path = project.scenarios
    prices_path = project.scenario_prices
    return pricing.generate_and_price_scenarios(
        spark, features_path, model_path, scenarios_path, prices_path, start
    )


def run_extracts_to_forecast(
    spark: SparkSession,
    extract_paths: Sequence[str],
    project_path: str,
    horizon: int = HORIZON_MONTHS,
    trees: int = FORECAST_TREES.trees,
    depth: int = FORECAST_TREES.depth,
    resume: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Ingest extracts, build features, train the forecaster and write the town forecast."""
    project = Project(spark, project_path)
    training_step = project.forecaster_step(project.features, trees, depth)
    project.run(
        [*project.ingestion_steps(extract_paths, multiline), training_step], resume
    )
    return forecasts.forecast_town_prices(
        spark, project.features, project.forecaster, project.forecast, horizon
    )


def run_sales_to_prediction_log(
    spark: SparkSession,
    features_path: str,
    project_path: str,
    sent_on: datetime.date | None = None,
    trees: int = FORECAST_TREES.trees,
    depth: int = FORECAST_TREES.depth,
    resume: bool = False,
) -> DataFrame:
    """Train the forecaster, publish the latest month's sales with its town codes, then score them and log predictions.

    Publishing is idempotent per send date, so reruns and interruptions don't create duplicate log rows.
    """
    project = Project(spark, project_path)
    model_path = project.forecaster
    sent_on = sent_on or datetime.date.today()
    publish_step = (
        publishing.publish_scoring_requests,
        features_path,
        project.requests,
        sent_on,
        model_path,
        project.published,
    )
    project.run(
        [project.forecaster_step(features_path, trees, depth), publish_step], resume
    )
    scoring.score_requests(
        spark, project.requests, model_path, project.prediction_log, once=True
    )
    return PredictionLog(spark, project.prediction_log).read()
