"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They are written as tables rather than cached, so they survive the loss of any executor. They last
until the enclosing `scratch_scope` ends or, outside of one, until the application does.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import make_temporary_folder, temporary_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, as with `local[8]`."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    folder = _scope_folder.get()
    return (
        f"{folder}/{prefix}-{uuid4().hex}"
        if folder
        else make_application_scratch_path(spark, prefix)
    )


def make_application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Like `make_scratch_path`, but valid until application exit, even inside a `scratch_scope`."""
    return f"{_application_folder(spark, _shared_folder(spark))}/{prefix}-{uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to Parquet and return a DataFrame that reads the result.

    This truncates the lineage, makes generated IDs stable, and gives the optimizer accurate size
    statistics. Later scans benefit from column pruning, which a row-based checkpoint would prevent.
    """
    path = make_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in this context, instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, invalidating DataFrames materialized in it."""
    with temporary_folder(spark, _shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _application_folder(spark: SparkSession, shared_folder: str) -> str:
    return make_temporary_folder(spark, shared_folder)
