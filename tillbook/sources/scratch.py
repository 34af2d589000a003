"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.filesystem import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_running_writes: Counter[SparkSession] = Counter()
_lock = Lock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return f"{_get_application_folder(spark)}/{label}-{uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def materialize(
    rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage, frees upstream shuffle files, and gives Spark an accurate table
    size for choosing a join strategy. The table is kept until :func:`release` is called or the
    application exits.
    """
    return _write(rows.sparkSession, rows, label, partition_by)


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def replace(previous_df: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` and release ``previous_df``, so that a loop keeps only one copy."""
    materialized_df = materialize(rows, label)
    release(previous_df)
    return materialized_df


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for one ``with`` block, so long-running jobs do not accumulate files.

    The rows are read back through ``spark``, which detaches a micro-batch from its stream's session.
    """
    staged_df = _write(spark, rows, "staged")
    try:
        yield staged_df
    finally:
        release(staged_df)


def _write(
    spark: SparkSession, rows: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    folder, cleanup = Folder(spark, _get_application_folder(spark)).removable_subfolder(
        label
    )
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(f"{folder}/rows", partitionBy=partition_by)
    df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    if partition_by:
        df = df.select(rows.columns)
    _cleanup_callbacks[df] = cleanup
    return df


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query finishes, unless the session sets this option explicitly.

    By default, Spark keeps them until a later garbage collection.
    """
    with _lock:
        is_managed = (
            spark in _running_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if is_managed:
            _running_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if is_managed:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _get_application_folder(spark: SparkSession) -> str:
    base_dir = shared_folder(spark)
    key = (spark.sparkContext.applicationId, base_dir)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = Folder(spark, base_dir).subfolder_until_exit(
                "tillbook"
            )
        return _application_folders[key]
