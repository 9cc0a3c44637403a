"""Cluster utilities: shared storage that survives executor loss, package distribution and concurrent jobs."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import ConfigurationError
from ticketmill.session import is_local
from ticketmill.sources import files

SHARED_DIR_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")
_package_upload_lock = threading.Lock()
_uploaded_app_ids: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(sc.master):
            raise ConfigurationError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketmill-"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/ticketmill/{spark.sparkContext.applicationId}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the application directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_application_dir(spark)}/run-{uuid.uuid4().hex[:12]}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def upload_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""

    def iter_source_files(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
        for entry in directory.iterdir():
            if entry.is_dir():
                yield from iter_source_files(entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                yield f"{prefix}/{entry.name}", entry.read_bytes()

    with _package_upload_lock:
        app_dir = get_application_dir(spark)
        if app_dir in _uploaded_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        zip_path = f"{app_dir}/{__package__}-{uuid.uuid4().hex[:8]}.zip"
        files.write_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _uploaded_app_ids.add(app_dir)


def concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to make use of otherwise idle executors."""

    def run_step(step: Callable[[], Result]) -> Result:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return step()

    # Register Spark ML's picklers up front: lazy registration would silently truncate another thread's `collect`.
    spark._jvm.org.apache.spark.ml.python.MLSerDe.initialize()
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_step), step)
            for step in steps
        ]
        return [future.result() for future in futures]
