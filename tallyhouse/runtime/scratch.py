"""Intermediate data, kept where it outlives any executor: under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from typing import ParamSpec
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

P = ParamSpec("P")

_pending_cleanup: ContextVar[list[Folder]] = ContextVar("to_free")


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a uniquely named folder accessible to all executors, without creating it."""
    return (
        Folder(spark, _get_scratch_root(spark)) / f"{purpose}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Create a scratch folder and delete it when the context exits."""
    folder = scratch_folder(spark, purpose).create()
    try:
        yield folder
    finally:
        _delete_scratch_folder(folder)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the data that ``checkpoint_to_scratch`` and ``materialize`` wrote within the context.

    Use this to wrap a job that writes its own output. DataFrames created inside cannot be used after exit.
    """
    folders: list[Folder] = []
    token = _pending_cleanup.set(folders)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for folder in folders:
            _delete_scratch_folder(folder)


def stores_result(compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate scratch data."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with freeing_scratch():
            folder, materialized_df = _write_scratch_parquet(compute(*args, **kwargs))
        _register_cleanup(folder)
        return materialized_df

    return wrapper


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared scratch storage, preserving its partitions."""
    spark = rows.sparkSession
    root = _get_scratch_root(spark)
    if urlparse(root).path not in (spark.sparkContext.getCheckpointDir() or ""):
        spark.sparkContext.setCheckpointDir(root)
    checkpointed_df = rows.checkpoint()
    _register_cleanup(
        Folder(
            spark,
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get(),
        )
    )
    return checkpointed_df


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as scratch Parquet. Unlike a checkpoint, this gives Spark accurate size statistics."""
    folder, materialized_df = _write_scratch_parquet(rows)
    _register_cleanup(folder)
    return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the context exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _write_scratch_parquet(rows: DataFrame) -> tuple[Folder, DataFrame]:
    folder = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(folder.path)
    return folder, rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def _register_cleanup(folder: Folder) -> None:
    _pending_cleanup.get([]).append(folder)


def _delete_scratch_folder(folder: Folder) -> None:
    """Recursively delete a uniquely named scratch folder created by this module."""
    fs, path = folder.hadoop()
    fs.delete(path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(_get_local_temp_dir().name).as_uri()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
