"""SparkSession builders for CLI jobs and local mode, plus session utilities.

The library works with any session but is tuned for these settings.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use Kryo because tree training shuffles JVM objects at every level of every tree.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Capturing the Python call site for every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Prevent long-running streams from accumulating unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_MAX_CONCURRENT_ACTIONS = 8


def job_session(app_name: str) -> SparkSession:
    """Get or create a session for a submitted job. The cluster configures master, memory and shuffle partitions."""
    return SparkSession.builder.appName(app_name).config(map=JOB_SETTINGS).getOrCreate()


def create_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session sized for tables of up to a few million rows."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.openCostInBytes": str(512 * 1024),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("flatcast")
    return builder.config(map=JOB_SETTINGS | local_settings).getOrCreate()


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a new session with the configuration of ``spark`` and the given overrides."""
    session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - session.conf.getAll.items()),
        *overrides.items(),
    ]:
        session.conf.set(key, value)
    return session


def with_shuffle_partitions(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Clone the session with the given number of shuffle partitions."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": n_partitions})


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use otherwise idle cores.

    Returns results in submission order. If an action fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
