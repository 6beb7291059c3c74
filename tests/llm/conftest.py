"""Fixtures that configure Spark to exercise large-corpus code paths on small test data."""

import pytest

from flatcast.operators.lookups import HOT_ROWS_SETTING


@pytest.fixture
def as_if_large(as_on_a_cluster, configure):
    """Disable broadcasting and coalescing, lower the hot key threshold, and use several Arrow batches per task."""
    configure(
        {HOT_ROWS_SETTING: "10", "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    )


@pytest.fixture
def without_skew_handling(as_if_large, configure):
    """Disable AQE so that a hot key an operator fails to handle shows up as one oversized partition."""
    configure({"spark.sql.adaptive.enabled": "false"})
