"""Read delivered CSV files from a folder or from rows archived in `sale_files.parquet`.

Both sources list their files as rows of `file_name`, `delivered_at` and `size` (in bytes), in
batch or streaming mode. Files are then split on record boundaries into *chunks*, usually one per
file, and the chunks are read. Each chunk is structured like a small file, so the same validation
rules apply to all file sizes:

- `content` starts with a header, which is empty for all but a file's first chunk;
- `offset` and `records_before` give the chunk's position in its file;
- `bad_offset` is the file offset of the chunk's first invalid UTF-8 byte, if any.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, substr

from tillhouse.schemas.flat import SALE_FILES
from tillhouse.sources.folders import Folder
from tillhouse.sources.large_files import split_into_chunks
from tillhouse.sources.tables import (
    FILES_PER_BATCH,
    get_extract_name,
    make_file_stream_reader,
    read_extract,
    stream_extract,
)
from tillhouse.storage.files import exists, qualify_path
from tillhouse.storage.scratch import pin

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class DeliveryFolder:
    """Delivered files in a folder and its subfolders, identified by relative path.

    Files larger than `large_bytes` are read in chunks of about that size, never loaded whole.
    """

    spark: SparkSession
    folder: str
    large_bytes: int = 16 << 20

    def files(self) -> DataFrame:
        """Return one row per file."""
        return self._folder.files()

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream one row per file, excluding empty files and hidden files (see `unannounced`)."""
        reader = make_file_stream_reader(self.spark, self.folder, files_per_batch)
        prefix = lit(f"{qualify_path(self.spark, self.folder)}/")
        stream_df = reader.load(
            self.folder, "binaryFile", _BINARY_FILE, recursiveFileLookup=True
        )
        return stream_df.select(
            substr("path", length(prefix) + 1).alias("file_name"),
            col("modificationTime").alias("delivered_at"),
            col("length").alias("size"),
        )

    def unannounced(self) -> DataFrame:
        """List hidden CSV files, which Spark's file stream skips due to a `_` or `.` prefix.

        Other hidden files are assumed to be uploads in progress.
        """
        return self.files().filter(
            col("file_name").rlike(r"(?is)(\A|/)(?=[_.]).*\.csv\z")
        )

    def pieces(self, files_df: DataFrame) -> DataFrame:
        """Return one row per chunk, without its content so that joins stay cheap."""
        is_large = col("size") > self.large_bytes
        single_chunks_df = _as_single_chunk(files_df.filter(~is_large))
        if files_df.filter(is_large).isEmpty():
            return single_chunks_df
        split_df = split_into_chunks(
            self._folder, files_df.filter(is_large), self.large_bytes
        )
        return single_chunks_df.unionByName(pin(split_df))

    def read(self, chunks_df: DataFrame) -> DataFrame:
        """Add each chunk's `content` and `bad_offset`."""
        return (
            self._folder.read(chunks_df)
            .withColumn("content", col("content").cast("string"))
            .withColumn("bad_offset", _invalid_utf8_offset())
            .withColumn("content", expr(r"if(offset = 0, content, '\n' || content)"))
        )

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.folder)


@dataclass(frozen=True)
class DeliveryArchive:
    """Files archived as rows of `<folder>/sale_files.parquet`. Each row is read by one task."""

    spark: SparkSession
    folder: str

    def files(self) -> DataFrame:
        """Return one row per file."""
        return _with_size(read_extract(self.spark, self.folder, SALE_FILES))

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream one row per delivered file from the archive's Parquet files."""
        return _with_size(
            stream_extract(self.spark, self.folder, SALE_FILES, files_per_batch)
        )

    def pieces(self, files_df: DataFrame) -> DataFrame:
        """Return one row per chunk, treating each file as a single chunk."""
        # Text compresses so well that a small archive has too few partitions for parallel parsing.
        parallelism = self.spark.sparkContext.defaultParallelism
        if files_df.rdd.getNumPartitions() < parallelism:
            files_df = files_df.repartition(parallelism, "file_name")
        return _as_single_chunk(files_df)

    def read(self, chunks_df: DataFrame) -> DataFrame:
        """Add `bad_offset`. Archived chunks already include their `content`."""
        return chunks_df.withColumn("bad_offset", _invalid_utf8_offset())


Deliveries = DeliveryFolder | DeliveryArchive


def open_deliveries(spark: SparkSession, folder: str) -> Deliveries:
    """Return a `DeliveryArchive` if `folder` contains an archive, otherwise a `DeliveryFolder`."""
    has_archive = exists(spark, f"{folder}/{get_extract_name(SALE_FILES)}")
    return (DeliveryArchive if has_archive else DeliveryFolder)(spark, folder)


def _with_size(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "file_name", "delivered_at", "bigint(octet_length(content)) as size", "content"
    )


def _as_single_chunk(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "*", "0L as offset", "size as length", "0L as records_before"
    )


def _invalid_utf8_offset() -> Column:
    """Return the file offset of the first invalid UTF-8 byte, or null if there is none.

    This locates the first U+FFFD inserted by `make_valid_utf8`, after masking any existing U+FFFD
    with three other bytes to preserve offsets.
    """
    repaired = r"make_valid_utf8(replace(content, '�', '...'))"
    valid_prefix_length = rf"octet_length(substring_index({repaired}, '�', 1))"
    return expr(f"if(is_valid_utf8(content), null, offset + {valid_prefix_length})")
