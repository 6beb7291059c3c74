"""Command-line interface. Each job is a subcommand whose options are generated from the job's parameters."""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flatcast.plans import (
    chains,
    forecasts,
    ingestion,
    log_reviews,
    panel_store,
    pricing,
)
from flatcast.queries.catalog import get_named_queries
from flatcast.session import job_session
from flatcast.sources.tables import write_parquet
from flatcast.streaming import landing, monitors, publishing, scoring, town_prices


def run_query(
    spark: SparkSession, name: str, data_path: str, output_path: str | None = None
) -> None:
    """Run a named query on a data directory and write the result to Parquet or show its first rows."""
    queries = get_named_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_path)
    if output_path:
        write_parquet(result, output_path)
    else:
        result.show()


JOBS: tuple[Callable[..., DataFrame | None], ...] = (
    ingestion.ingest_extracts,
    ingestion.quarantine_extract_rows,
    ingestion.build_feature_table,
    ingestion.merge_new_sales,
    ingestion.register_deliveries,
    ingestion.store_sales_by_month,
    ingestion.reconcile_reissued_months,
    ingestion.replace_reissued_months,
    ingestion.export_table,
    panel_store.store_town_panel,
    panel_store.upsert_town_panel,
    panel_store.store_town_codes,
    panel_store.extend_town_codes,
    pricing.train_price_model,
    pricing.check_price_model,
    pricing.tune_price_model,
    pricing.export_price_model,
    pricing.draw_scenarios,
    pricing.generate_and_price_scenarios,
    pricing.price_flats,
    pricing.price_new_sales,
    forecasts.train_town_forecaster,
    forecasts.forecast_town_prices,
    forecasts.history_with_forecast,
    forecasts.refresh_forecast,
    forecasts.forecast_street_prices,
    publishing.publish_scoring_requests,
    publishing.enrich_new_sales,
    scoring.score_requests,
    scoring.decode_requests,
    scoring.quarantine_messages,
    monitors.track_hourly_requests,
    monitors.track_prediction_error,
    town_prices.track_lag_snapshot,
    town_prices.score_with_live_lags,
    landing.ingest_deliveries,
    log_reviews.report_log_metrics,
    log_reviews.export_log,
    log_reviews.rescore_log,
    chains.run_extracts_to_scenario_prices,
    chains.run_extracts_to_forecast,
    chains.run_sales_to_prediction_log,
    run_query,
)


def build_parser(
    prog: str = "flatcast",
    description: str = "Clean, price and forecast flat resales on Spark.",
    jobs: Sequence[Callable[..., DataFrame | None]] = JOBS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=job_doc.splitlines()[0],
            description=job_doc,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", **_argument_kwargs(parameter)
            )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    paths = [
        path.rstrip("/")
        for name, path in options.items()
        if name.endswith("_path") and path
    ]
    paths += {path.rstrip("/") for path in options.get("extract_paths", ())}
    if len(set(paths)) < len(paths):
        parser.error("two options name the same path, so one would overwrite the other")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flatcast").setLevel(logging.INFO)
    try:
        job(job_session(f"flatcast {_to_kebab_case(job.__name__)}"), **options)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error
    except KeyboardInterrupt as interrupt:
        raise SystemExit("Interrupted.") from interrupt


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    return kwargs | {
        "type": (
            datetime.date.fromisoformat if value_type is datetime.date else value_type
        )
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
