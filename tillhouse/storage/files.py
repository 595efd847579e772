"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify `location` using Spark's default file system and working directory."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the result of `qualify_path` as a percent-encoded URI."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, location: str) -> str:
    """Convert `location` to an Arrow file system URI, which differs from Hadoop's only for S3."""
    return re.sub("^s3[an]:", "s3:", to_qualified_uri(spark, location))


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of each path matching the glob, in path order."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(path) or ()]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches the glob, or None if nothing matches."""
    fs, path = _resolve(spark, pattern)
    statuses = fs.globStatus(path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a UTF-8 text file using `create_file_atomically`."""
    create_file_atomically(spark, location, text.encode())


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, path = _resolve(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    location = f"{parent}/tillhouse-{uuid4().hex}"
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Like `make_temporary_folder`, but delete the folder as soon as the context exits."""
    location = make_temporary_folder(spark, parent)
    fs, path = _resolve(spark, location)
    try:
        yield location
    finally:
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
