"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardlight.storage import Location

Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows planning significantly.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share one class loader across sessions so generated code is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str = "wardlight",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if that is higher."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. It may be left unset only in local
    mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wardlight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/wardlight/{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create a folder under the shared folder that is deleted when the application exits."""
    folder = Location(spark, new_work_path(spark, prefix))
    folder.create_until_exit()
    return folder


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared folder and read it back.

    Like a checkpoint, the table survives executor loss. It is also compressed, supports column
    pruning and gives the optimizer size statistics. It is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, prefix).child("rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it came from an archive the executors already have.
        if sc.applicationId in _shipped_app_ids or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        zip_file = create_scratch_folder(spark, "code").child(
            f"{package.name}-{uuid.uuid4().hex}.zip"
        )
        zip_file.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_file.path)
        _shipped_app_ids.add(sc.applicationId)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, job: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run a Spark job in a background thread and wait for it when the ``with`` block exits."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        yield future
    future.result()
