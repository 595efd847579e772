"""Read and write token ids as Simple-8b encoded binary shards, in document order.

A shard is a sequence of little-endian 64-bit integers:

    data: the packed words
    block offsets: the index of each block's first word, then the total word count
    document offsets: the index of each document's first token, then the total token count
    document ids: every non-null doc_id; documents with a null id are stored last
    footer: the lengths of these four sections, the block size, and the magic bytes `SIMPLE8B`

Each task attempt writes uniquely named shards. The `manifest` table, which Spark commits last,
lists only shards from successful attempts, so files orphaned by a lost executor are never read.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tillhouse.llm import arrays as A
from tillhouse.llm import simple8b
from tillhouse.llm.documents import pin_and_clean_shuffles
from tillhouse.llm.tokenizing import BatchFunction
from tillhouse.operators.ranking import with_running_total
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.files import to_arrow_uri, exists
from tillhouse.workers import prepare_workers

IDS_PER_BLOCK = 512

_INT64_LE = np.dtype("<i8")
_MAGIC = int.from_bytes(b"SIMPLE8B", "little")
_FOOTER_FIELD_COUNT = 6
_IDS_PER_READ = 1 << 19


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    encode: BatchFunction | None = None,
    shard_ids: int = 1 << 27,
) -> DataFrame:
    """Write token ids to a new `output_dir` in ascending `doc_id` order and return the manifest.

    If `encode` is given, it tokenizes `text` after the sort. Otherwise the 32-bit integers in the
    `ids` column are written. A shard rolls over at about `shard_ids` tokens. The manifest lists each
    shard's `file`, `n_documents`, `n_ids` and `start`, the total token count of all preceding
    shards.

    Every row is written, including duplicates. Ties on `doc_id` are broken by a content hash, and
    null ids sort last. Null arrays are treated as empty, and null elements are skipped. Other
    columns are ignored, and empty input gives an empty manifest. Texts are never truncated.
    """
    spark = documents.sparkSession
    if exists(spark, f"{output_dir}/manifest"):
        raise FileExistsError(f"{output_dir} holds token files already")
    prepare_workers(spark)
    uri = to_arrow_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        if encode:
            batches = (
                batch.append_column("ids", encode(batch["text"])) for batch in batches
            )
        for _, shard_batches in groupby(
            _assign_shards(batches, shard_ids), itemgetter(0)
        ):
            file_name = f"shard-{uuid4().hex}.s8b"
            with fs.open_output_stream(f"{path}/{file_name}") as sink:
                n_documents, n_ids = _write_shard(
                    map(itemgetter(1), shard_batches), sink
                )
            yield pa.record_batch(
                {"file": [file_name], "n_documents": [n_documents], "n_ids": [n_ids]}
            )

    content_col = "text" if encode else "ids"
    # The last sort key only mitigates skew: it lets a heavily duplicated row span several tasks.
    sort_keys = asc_nulls_last("doc_id"), xxhash64(content_col), spark_partition_id()
    shards_df = pin_and_clean_shuffles(
        documents.select(col("doc_id").cast("bigint"), content_col)
        .orderBy(*sort_keys)
        .mapInArrow(write_partition, "file string, n_documents bigint, n_ids bigint")
        .withColumn("place", monotonically_increasing_id())
    )
    with_running_total(shards_df, ["place"], "n_ids").selectExpr(
        "file", "n_documents", "n_ids", "running_total - n_ids as start"
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, *, packed: bool = False
) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset (`start`) and token `ids`.

    If `packed` is true, `ids` is a single binary value of little-endian 32-bit integers.
    """
    build_ids_column, ids_type = (
        (A.packed, "binary") if packed else (A.lists, "array<int>")
    )
    prepare_workers(spark)
    uri = to_arrow_uri(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['file']}") as source:
                reader = ShardReader(source)
                for row_slice in A.iter_row_slices(reader.bounds, _IDS_PER_READ):
                    bounds = reader.bounds[row_slice.start : row_slice.stop + 1]
                    token_ids = reader.ids(bounds[0], bounds[-1]).astype(np.int32)
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[row_slice],
                            "start": entry["start"] + bounds[:-1],
                            "ids": build_ids_column(token_ids, bounds - bounds[0]),
                        }
                    )

    manifest_df = spark.read.parquet(f"{input_dir}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    return manifest_df.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, ids {ids_type}"
    )


class ShardReader:
    """Random-access reader for a single shard, suitable for a training loop.

    Document n has the id `doc_ids[n]`, and its tokens span `bounds[n]` to `bounds[n + 1]`.
    """

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_start = source.size() // _INT64_LE.itemsize - _FOOTER_FIELD_COUNT
        footer = (
            self._numbers(footer_start, footer_start + _FOOTER_FIELD_COUNT)
            if footer_start >= 0
            else [None]
        )
        if footer[-1] != _MAGIC or sum(footer[:4]) != footer_start:
            raise ValueError("this is no complete shard of token ids")
        section_bounds = A.bounds_from_sizes(footer[:4])
        self._block = footer[4]
        self._offsets, self.bounds, non_null_ids = map(
            self._numbers, section_bounds[1:], section_bounds[2:]
        )
        null_ids = pa.nulls(len(self.bounds) - 1 - len(non_null_ids), pa.int64())
        self.doc_ids = pa.concat_arrays([pa.array(non_null_ids), null_ids])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, reading only the blocks that overlap the range."""
        start_block = start // self._block
        end_block = -(-end // self._block)
        words = self._numbers(
            self._offsets[start_block], self._offsets[end_block]
        ).astype(np.uint64)
        return simple8b.unpack(words)[start - start_block * self._block :][
            : end - start
        ]

    def _numbers(self, start: int, end: int) -> np.ndarray:
        item_size = _INT64_LE.itemsize
        return np.frombuffer(
            self._source.read_at((end - start) * item_size, start * item_size),
            _INT64_LE,
        )


def _assign_shards(
    batches: Iterable[pa.RecordBatch], shard_ids: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split the input into small batches and yield each with its shard index within the task."""
    token_offset = 0
    for batch in batches:
        bounds = token_offset + A.flatten_lists(batch["ids"])[1]
        for row_slice in A.iter_row_slices(bounds, min(shard_ids, _IDS_PER_READ)):
            yield bounds[row_slice.start] // shard_ids, batch[row_slice]
        token_offset = bounds[-1]


def _write_shard(
    batches: Iterable[pa.RecordBatch], sink: pa.NativeFile
) -> tuple[int, int]:
    """Write one shard, flushing blocks as they fill. Only the index is buffered until the end."""
    block_offsets, doc_lengths, doc_ids = [], [], []

    def get_word_offset() -> int:
        return sink.tell() // _INT64_LE.itemsize

    def write_blocks(token_ids: np.ndarray) -> None:
        words, block_starts = simple8b.pack(token_ids, IDS_PER_BLOCK)
        block_offsets.append(get_word_offset() + block_starts)
        sink.write(words.astype(_INT64_LE))

    pending = np.empty(0, np.int32)
    for batch in batches:
        token_ids, bounds = A.flatten_lists(batch["ids"])
        if token_ids.null_count:
            token_ids, bounds = (
                token_ids.drop_null(),
                A.bounds_from_sizes(np.asarray(token_ids.is_valid()))[bounds],
            )
        doc_lengths.append(np.diff(bounds))
        doc_ids.append(batch["doc_id"].drop_null().to_numpy())
        pending = np.concatenate([pending, token_ids.to_numpy()])
        full_blocks, pending = np.split(
            pending, [len(pending) // IDS_PER_BLOCK * IDS_PER_BLOCK]
        )
        write_blocks(full_blocks)
    write_blocks(pending)
    n_words = get_word_offset()
    bounds = A.bounds_from_sizes(np.concatenate(doc_lengths))
    index = [
        np.concatenate([*block_offsets, [n_words]]),
        bounds,
        np.concatenate(doc_ids),
    ]
    footer = [n_words, *map(len, index), IDS_PER_BLOCK, _MAGIC]
    sink.write(np.concatenate([*index, footer]).astype(_INT64_LE))
    return len(bounds) - 1, int(bounds[-1])
