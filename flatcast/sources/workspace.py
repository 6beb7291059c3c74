"""Manage the folder shared by all executors, which holds checkpoints and each run's working files."""

import io
import re
import tempfile
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import flatcast
from flatcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()
_ship_library_lock = threading.Lock()
_applications_with_library: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        folder = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
        )
        if not folder:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
                )
            folder = tempfile.mkdtemp(prefix="flatcast-")
        if not context.getCheckpointDir():
            context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/flatcast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder, so they are computed once and survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, so Python workers can import it even if only the driver has it installed."""
    context = spark.sparkContext
    package_dir = Path(flatcast.__file__).parent
    with _ship_library_lock:
        if (
            context.applicationId in _applications_with_library
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_workspace(spark)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _applications_with_library.add(context.applicationId)
