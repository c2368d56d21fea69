"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``.

A result that is read several times, or that feeds the next step of a loop, is written there as
Parquet. That cuts its lineage, outlives any executor and tells the optimizer its true size.
"""

import atexit
import gc
import re
import shutil
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartweave.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Minimum interval between garbage collections, and the maximum fraction of time spent on them.
RELEASE_SECONDS = 5
RELEASE_SHARE = 0.03

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which also holds MLlib's checkpoints.

    It may be left unset only in local mode, where it defaults to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _get_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{_scope_folder.get() or get_shared_root(spark)}/cartweave-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder``, or a new scratch path if it is None."""
    return new_scratch_path(spark) if folder is None else str(folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back with ``spark`` or its own session."""
    spark = spark or rows.sparkSession
    return _store(rows, spark, new_scratch_path(spark))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _store(step(), spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage in a loop. Faster than :func:`materialize`, but gives no size statistics."""
    get_shared_root(rows.sparkSession)
    df = rows.checkpoint()
    _materialized_folders[df] = (
        df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return df


def delete_materialized(*dfs: DataFrame | None) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize` or :func:`checkpoint`.

    Any other DataFrame is ignored, even one derived from these.
    """
    for df in dfs:
        if df is not None and (folder := _materialized_folders.pop(df, None)):
            filesystem, hadoop_path = resolve_hadoop_path(df.sparkSession, folder)
            filesystem.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new folder that is deleted on exit.

    DataFrames built inside the block must not be used outside it.
    """
    scratch_folder = new_scratch_path(spark)
    filesystem, hadoop_path = resolve_hadoop_path(spark, scratch_folder)
    filesystem.mkdirs(hadoop_path)
    token = _scope_folder.set(scratch_folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Run periodic garbage collection so Spark frees unused shuffle files and cached blocks.

    Spark frees them only after a GC in the driver JVM, which may not happen for half an hour.
    While the block runs, this requests one every few seconds, backing off when GC is slow.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        gc_seconds = 0.0
        while not stop_event.wait(max(RELEASE_SECONDS, gc_seconds / RELEASE_SHARE)):
            start_time = time.monotonic()
            gc.collect()
            spark._jvm.System.gc()
            gc_seconds = time.monotonic() - start_time

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


def _store(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[df] = path
    return df


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="cartweave-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
