"""Set up the executors' Python workers to run the text operators."""

import io
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

import tillbook
from tillbook.sources.filesystem import Folder
from tillbook.sources.scratch import scratch_path

_ARCHIVE = "tillbook-workers.zip"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

_initialized_applications: set[str] = set()
_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is configured.

    Each batch (64 MB by default) is held in several off-heap copies, in both the JVM and Python.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library's source to all current and future executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(tillbook.__file__).parent
    with _lock:
        # If the package is not a directory, it came from an archive that spark-submit distributes.
        if sc.applicationId in _initialized_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        folder = Folder(spark, scratch_path(spark, "library"))
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder / _ARCHIVE)
        _initialized_applications.add(sc.applicationId)
