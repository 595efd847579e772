"""Bucketed shuffles for records that are too small and numerous to store as individual rows.

Each task packs its fixed-width records for a bucket into one binary value, and Spark groups these
values by bucket. The bucket count is chosen so that each bucket fits in a Python worker's memory.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from tillhouse.llm.arrays import (
    isin_sorted,
    to_binary_array,
    flatten_bytes,
    run_bounds,
    split_text_batches,
)
from tillhouse.llm.documents import pin_and_clean_shuffles
from tillhouse.llm.hashing import mix
from tillhouse.session import get_shuffle_partitions

PACKED = "bucket int, records binary"
OUTCOMES = f"{PACKED}, decided boolean"

_BUCKET_BYTES = 8 << 20
# Fraction of texts sampled to detect hot keys. It affects only partitioning, never the results.
_PROBE_FRACTION = 0.01
_BUSY_FROM = 5_000
_MOST_BUSY_KEYS = 50_000


@dataclass(frozen=True)
class BusyKeys:
    """Sorted hot `keys` and the number of salt buckets for each."""

    keys: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, texts: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
    ) -> "BusyKeys":
        """Detect hot keys from a sample of `texts`.

        A key seen n times gets sqrt(n) buckets, which limits both its records per bucket and its
        partial results to sqrt(n).
        """

        def to_key_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"key": extract_keys(batch)})
                for batch in split_text_batches(batches)
            )

        hot_keys = pin_and_clean_shuffles(
            texts.sample(_PROBE_FRACTION, seed=1)
            .mapInArrow(to_key_batches, "key bigint")
            .groupBy("key")
            .agg((count("*") / _PROBE_FRACTION).alias("seen"))
            .filter(col("seen") >= _BUSY_FROM)
            .orderBy(desc("seen"))
            .limit(_MOST_BUSY_KEYS)
        )
        keys, estimated_counts = (
            column.to_numpy() for column in hot_keys.toArrow().sort_by("key").columns
        )
        return cls(keys, np.ceil(np.sqrt(estimated_counts)).astype(np.uint64))

    def salted(self, keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the shuffle keys, with hot keys salted by document id."""
        hot_indices = np.flatnonzero(isin_sorted(keys, self.keys))
        salted_keys = keys.astype(np.uint64)
        salted_keys[hot_indices] += (
            mix(doc_ids[hot_indices])
            % self.shares[np.searchsorted(self.keys, keys[hot_indices])]
        )
        return salted_keys


def bucket_count(spark: SparkSession, records: float, layout: np.dtype) -> int:
    """Return the bucket count for an estimated record count, as a multiple of the shuffle partitions."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * max(
        1, math.ceil(records * layout.itemsize / _BUCKET_BYTES / num_partitions)
    )


def make_records(layout: np.dtype, **columns: np.ndarray) -> np.ndarray:
    """Build a structured array from the given columns."""
    records = np.zeros(len(next(iter(columns.values()))), layout)
    for name, column in columns.items():
        records[name] = column
    return records


def pack(records: np.ndarray, keys: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition records into `PACKED` rows, so that equal keys share a bucket."""
    bucket_ids = (mix(keys) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    payloads = to_binary_array(
        records.take(order).view(np.uint8), bounds * records.itemsize
    )
    unique_bucket_ids = bucket_ids[order[bounds[:-1]]].astype(np.int32)
    return pa.record_batch(
        {"bucket": unique_bucket_ids, "records": payloads.cast(pa.binary())}
    )


def pack_texts(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    num_buckets: int,
) -> DataFrame:
    """Apply `extract_records` to small text batches and pack the records by key into `PACKED` rows.

    Each task buffers a bucket's worth of records before packing them, so that it emits fewer,
    larger rows.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for records, keys in map(extract_records, split_text_batches(batches)):
            buffer.append((records, keys))
            buffered_bytes += records.nbytes
            if buffered_bytes >= _BUCKET_BYTES:
                yield pack(*map(np.concatenate, zip(*buffer)), num_buckets)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pack(*map(np.concatenate, zip(*buffer)), num_buckets)

    return texts.mapInArrow(pack_partition, PACKED)


def unpack(packed: pa.Table | pa.RecordBatch, layout: np.dtype) -> np.ndarray:
    """Unpack `PACKED` rows into a structured array of records."""
    return flatten_bytes(packed["records"])[0].view(layout)


def make_outcomes_batch(
    resolved: pa.RecordBatch, deferred: pa.RecordBatch
) -> pa.RecordBatch:
    """Combine a bucket's packed results and the records deferred to the hot-key pass as `OUTCOMES`."""
    combined = pa.concat_batches([resolved, deferred])
    return combined.append_column(
        "decided", pa.array(np.arange(len(combined)) < len(resolved))
    )


def for_each_bucket(
    packed: DataFrame,
    layout: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `func` once per bucket with all of that bucket's records."""

    def process_bucket(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(unpack(table, layout))])

    repartitioned = packed.repartitionById(
        get_shuffle_partitions(packed.sparkSession), "bucket"
    )
    return repartitioned.groupBy("bucket").applyInArrow(process_bucket, schema)
