"""Dictionary encoding of wide tables, for jobs that shuffle often and only compare for equality.

Each value is replaced by an integer code. Within a column, two values share a code if and only if
their string representations are equal. Null is encoded as 0.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import freeing_shuffles, make_scratch_path, scratch_scope
from tillhouse.workers import prepare_workers

# Approximate size of a block of rows. Each distinct value is looked up only once per block.
_BLOCK_BYTES = 48 << 20
# Number of parts to split each shuffle into. Only one part's shuffle files are on disk at a time.
_NUM_WRITE_PARTS = 3


def dictionary_encode_rows(
    df: DataFrame, exposed_indices: Sequence[int]
) -> tuple[DataFrame, np.dtype]:
    """Return a materialized DataFrame of packed `codes` per row, and the dtype for `unpack_codes`.

    Codes for the columns at `exposed_indices` also get their own columns, named by
    `code_column_name`.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    output_path = make_scratch_path(spark, "coded")
    parts = range(_NUM_WRITE_PARTS)
    with scratch_scope(spark), freeing_shuffles(spark):
        blocks = _materialize_parts(
            [_encode_blocks(df)], make_scratch_path(spark, "blocks")
        )
        code_parts = (
            _assign_global_codes(blocks.filter(col("place") % _NUM_WRITE_PARTS == part))
            for part in parts
        )
        codes = _materialize_parts(code_parts, make_scratch_path(spark, "codes"))
        max_codes = dict(codes.groupBy("place").agg(F.max("code")).collect())
        col_indices = range(len(df.columns))
        record_dtype = np.dtype(
            [
                (code_column_name(i), np.min_scalar_type(max_codes.get(i, 0)))
                for i in col_indices
            ]
        )
        part_filters = (
            pmod(xxhash64("block"), lit(_NUM_WRITE_PARTS)) == part for part in parts
        )
        packed = (
            _pack_codes(
                blocks.filter(in_part),
                codes.filter(in_part),
                record_dtype,
                exposed_indices,
            )
            for in_part in part_filters
        )
        return _materialize_parts(packed, output_path), record_dtype


def code_column_name(col_index: int) -> str:
    """Return the code column name for the source column at `col_index`."""
    return f"code_{col_index}"


def unpack_codes(codes: pa.Array, record_dtype: np.dtype) -> np.ndarray:
    """Unpack `codes` into a structured array with one field per column."""
    records = codes.cast(pa.binary(record_dtype.itemsize))
    return np.frombuffer(
        records.buffers()[1],
        record_dtype,
        len(codes),
        records.offset * record_dtype.itemsize,
    )


def _materialize_parts(parts: Iterable[DataFrame], path: str) -> DataFrame:
    """Materialize like `pin`, but write the parts sequentially and with stronger compression."""
    for part in parts:
        part.write.parquet(path, mode="append", compression="zstd")
    return part.sparkSession.read.schema(part.schema).parquet(path)


def _encode_blocks(df: DataFrame) -> DataFrame:
    """Dictionary-encode each block's columns as distinct `values` and per-row indices (`picks`)."""
    col_indices = np.arange(len(df.columns), dtype=np.int32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _buffer_batches(batch["cells"].flatten() for batch in batches):
            values, value_indices = [], []
            for col_index in col_indices:
                column = pa.concat_arrays(
                    [cells[col_index :: len(col_indices)] for cells in block]
                )
                encoded = column.dictionary_encode(null_encoding="encode")
                values.append(encoded.dictionary.cast(pa.string()))
                index_dtype = np.min_scalar_type(len(encoded.dictionary))
                value_indices.append(
                    encoded.indices.to_numpy().astype(index_dtype).tobytes()
                )
            offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
            dictionaries = pa.ListArray.from_arrays(offsets, pa.concat_arrays(values))
            yield pa.record_batch(
                {"place": col_indices, "values": dictionaries, "picks": value_indices}
            )

    return (
        df.select(
            array(*(col(name).cast("string") for name in df.columns)).alias("cells")
        ).mapInArrow(encode, "place int, values array<string>, picks binary")
        # A block's columns are emitted as consecutive rows, so they all get the first row's id.
        .withColumn("block", monotonically_increasing_id() - col("place"))
    )


def _buffer_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BLOCK_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _assign_global_codes(blocks: DataFrame) -> DataFrame:
    """Assign a global `code` to the value at each `position` of a block's column dictionary.

    A column's values are hashed into n buckets. Each bucket is ranked independently and uses every
    nth code.
    """
    num_buckets = get_shuffle_partitions(blocks.sparkSession)
    rank = (
        dense_rank()
        .over(Window.partitionBy("share").orderBy("hash", "value"))
        .cast("bigint")
    )
    code = when(isnull("value"), 0).otherwise(
        rank * num_buckets - col("share") % num_buckets
    )
    return (
        blocks.select("block", "place", posexplode("values").alias("position", "value"))
        .withColumn("hash", F.hash("value"))
        .withColumn(
            "share", col("place") * num_buckets + pmod("hash", lit(num_buckets))
        )
        .repartition("share")
        # Presorting on one integer is fast, and leaves the window only equal hashes to order.
        .sortWithinPartitions(expr("shiftleft(bigint(share), 32) + hash"))
        .select("block", "place", "position", code.alias("code"))
    )


def _pack_codes(
    blocks: DataFrame,
    codes: DataFrame,
    record_dtype: np.dtype,
    exposed_indices: Sequence[int],
) -> DataFrame:
    """Rebuild each block's rows with packed global codes in place of the values."""
    exposed_names = [code_column_name(col_index) for col_index in exposed_indices]

    def pack(block: pa.Table, block_codes: pa.Table) -> pa.Table:
        col_index, position, code = (
            block_codes[name].to_numpy() for name in ("place", "position", "code")
        )
        sizes = np.bincount(col_index)
        starts = np.cumsum(sizes) - sizes
        code_lookup = np.empty_like(code)
        code_lookup[starts[col_index] + position] = code
        columns = [
            code_lookup[start:][
                np.frombuffer(value_indices.as_buffer(), np.min_scalar_type(size))
            ]
            for start, size, value_indices in zip(
                starts, sizes, block.sort_by("place")["picks"]
            )
        ]
        records = np.rec.fromarrays(columns, dtype=record_dtype)
        packed = pa.Array.from_buffers(
            pa.binary(record_dtype.itemsize),
            len(records),
            [None, pa.py_buffer(records.tobytes())],
        )
        exposed_columns = {
            name: records[name].astype(np.int64) for name in exposed_names
        }
        return pa.table({"codes": packed.cast(pa.binary()), **exposed_columns})

    return (
        blocks.drop("values")
        .groupBy("block")
        .cogroup(codes.groupBy("block"))
        .applyInArrow(
            pack,
            ", ".join(["codes binary", *(f"{name} bigint" for name in exposed_names)]),
        )
    )
