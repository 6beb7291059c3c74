"""Shared fixtures: the Spark session, test data directories and saved models."""

import os
from contextlib import contextmanager
from dataclasses import replace

import pytest

from flatcast.queries import inputs
from flatcast.session import create_local_session
from flatcast.sources.tables import table_path
from tests.market_tables import make_market_tables
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, write_data_folder


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def market_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("market"), make_market_tables())


@contextmanager
def growing_few_trees():
    """Reduce tree counts for tests of how a model is used. Accuracy tests keep the queries' actual tree counts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            inputs, "COMPACT_PRICE_TREES", replace(inputs.COMPACT_PRICE_TREES, trees=4)
        )
        patch.setattr(
            inputs,
            "COMPACT_FORECAST_TREES",
            replace(inputs.COMPACT_FORECAST_TREES, trees=5),
        )
        yield


@pytest.fixture
def few_trees():
    with growing_few_trees():
        yield


@pytest.fixture(scope="session")
def price_model_path(spark, market_dir, tmp_path_factory):
    with growing_few_trees():
        return inputs.saved_price_model(
            spark,
            table_path(market_dir, "resales"),
            str(tmp_path_factory.mktemp("price")),
        )


@pytest.fixture(scope="session")
def forecaster_path(spark, market_dir, tmp_path_factory):
    with growing_few_trees():
        return inputs.saved_forecaster(
            spark,
            table_path(market_dir, "resales"),
            str(tmp_path_factory.mktemp("towns")),
        )


@pytest.fixture
def shared_forecaster(monkeypatch, forecaster_path):
    """Patch queries to load the shared forecaster instead of training a new one."""
    for name in ("saved_forecaster", "saved_panel_forecaster"):
        monkeypatch.setattr(inputs, name, lambda *_: forecaster_path)
    return forecaster_path


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    configure(LARGE_TABLE_SETTINGS)
