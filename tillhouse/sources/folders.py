"""List and read a folder's files on the executors, including hidden and empty files.

Spark's built-in file sources silently skip empty files and names starting with `_` or `.`, and
can't read arbitrary byte ranges. Arrow's file systems have neither limitation.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tillhouse.operators.combine import create_literal_df
from tillhouse.storage.files import to_arrow_uri
from tillhouse.storage.scratch import pin
from tillhouse.workers import prepare_workers

_ENTRY_DDL = "file_name string, delivered_at timestamp, size bigint"
_ENTRY_ARROW_TYPE = pa.struct(
    {
        "file_name": pa.string(),
        "delivered_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_TASK = 128 << 20


@dataclass(frozen=True)
class Folder:
    """A folder and its subfolders, with files identified by relative path."""

    spark: SparkSession
    location: str

    def files(self) -> DataFrame:
        """List the current files as rows of (`file_name`, `delivered_at`, `size`).

        One task lists the top level, then the subfolders are listed in parallel.
        """
        root_df = create_literal_df(self.spark, [{"file_name": ""}], _ENTRY_DDL)
        top_level_df = self._opened(root_df, recursive=False).repartition(self._cores)
        return pin(self._opened(top_level_df, recursive=True))

    def read(self, ranges_df: DataFrame) -> DataFrame:
        """Add a `content` column with `length` bytes read from `file_name` at `offset`."""
        uri = self._uri

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)

            def read_range(file_name: str, offset: int, length: int) -> bytes:
                with fs.open_input_file(f"{root}/{file_name}") as file:
                    if file.size() < offset + length:
                        raise OSError(f"{file_name} has shrunk since it was listed")
                    return file.read_at(length, offset)

            for batch in _split_batches_by_size(batches):
                ranges = batch.select(["file_name", "offset", "length"]).to_pylist()
                yield batch.append_column(
                    "content", pa.array(read_range(**row) for row in ranges)
                )

        total_bytes = ranges_df.agg(F.sum("length")).first()[0] or 0
        df = ranges_df.repartition(max(self._cores, total_bytes // _BYTES_PER_TASK))
        return df.mapInArrow(
            read_ranges, StructType(list(ranges_df.schema)).add("content", BinaryType())
        )

    def _opened(self, entries_df: DataFrame, recursive: bool) -> DataFrame:
        """Expand each folder entry (null `size`) into its contents, keeping file entries as is."""
        uri = self._uri
        file_types = (
            {FileType.File} if recursive else {FileType.File, FileType.Directory}
        )

        def expand_folders(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(batch["size"].is_valid()).cast(
                    pa.schema(_ENTRY_ARROW_TYPE)
                )
                for name in (
                    batch["file_name"].filter(batch["size"].is_null()).to_pylist()
                ):
                    # Allow missing subfolders: a temporary upload folder may have been deleted.
                    selector = FileSelector(f"{root}/{name}", bool(name), recursive)
                    entries = (
                        (entry.path.removeprefix(f"{root}/"), entry.mtime, entry.size)
                        for entry in fs.get_file_info(selector)
                        if entry.type in file_types
                    )
                    for rows in batched(entries, _ENTRIES_PER_BATCH):
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(rows, _ENTRY_ARROW_TYPE)
                        )

        return entries_df.mapInArrow(expand_folders, _ENTRY_DDL)

    @property
    def _uri(self) -> str:
        prepare_workers(self.spark)
        return to_arrow_uri(self.spark, self.location)

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism


def _split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, num_bytes = 0, 0
        for end, length in enumerate(batch["length"].to_pylist(), 1):
            num_bytes += length
            if num_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[start:end]
                start, num_bytes = end, 0
