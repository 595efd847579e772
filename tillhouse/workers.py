"""Set up the executors' Python workers for the few steps that run in Python."""

import io
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

import tillhouse
from tillhouse.storage import files
from tillhouse.storage.scratch import make_application_scratch_path

_ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to the executors so it doesn't need to be installed there.

    Also cap Arrow batches at 4 MB unless the session already sets a byte limit. Spark's default
    limit is row-based, so a batch of long strings could exhaust a worker's memory.
    """
    if spark.conf.get(_ARROW_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BATCH_BYTES_KEY, "4MB")
    archive_path = f"{make_application_scratch_path(spark, tillhouse.__name__)}.zip"
    files.create_file_atomically(spark, archive_path, _zip_package())
    spark.sparkContext.addPyFile(files.to_qualified_uri(spark, archive_path))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, source in _iter_source_files(
            resources.files(tillhouse), tillhouse.__name__
        ):
            archive.writestr(path, source)
    return buffer.getvalue()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    """Recursively yield the archive path and contents of each Python file in `folder`.

    Files are read as resources because the package may itself be running from a zip.
    """
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
