"""Profile functional dependencies between candidate keys and the other columns of a flat table.

If a key determines a column, that column is an attribute of the entity the key identifies. The
report therefore shows which dimensions a flat table contains, and how many rows conflict with them.

Grouping by key, column and value would shuffle every cell as a separate row, once per key. Instead,
dictionary-encoded rows are sorted by key, so most key values can be evaluated within one batch.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.operators.codes import (
    code_column_name,
    dictionary_encode_rows,
    unpack_codes,
)
from tillhouse.operators.combine import create_literal_df, union_by_name
from tillhouse.storage.scratch import freeing_shuffles, pin

# The indices of a key's columns in the table.
Key = tuple[int, ...]

_COUNTS = ("row_count", "key_values", "conflicting_keys", "minority_rows")

# Concatenate Arrow batches into larger chunks so that fewer key values span a boundary.
_BATCHES_PER_CHUNK = 4

# If `of` is set, the only count is `row_count`: how often that key value occurs with `value`. If it
# is null, the row has all counts for a set of key values that are already fully evaluated.
_PARTIAL_COUNTS_SCHEMA = pa.schema(
    {"of": pa.string()} | dict.fromkeys(("key", "place", "value", *_COUNTS), pa.int64())
)


def profile_functional_dependencies(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return dependency metrics for each pair of key and non-key column, using a single scan.

    `conflicting_keys` counts the `key_values` with multiple values in the column, including null.
    `minority_rows` counts the rows, out of `row_count`, that differ from their key's most frequent
    value. Rows with a null in a key are excluded for that key. Keys are processed sequentially, and
    each releases its disk space before the next starts.
    """
    spark, columns = df.sparkSession, df.columns
    key_indices = [tuple(map(columns.index, key)) for key in keys]
    encoded_df, record_dtype = dictionary_encode_rows(
        df, sorted(set().union(*key_indices))
    )
    with freeing_shuffles(spark):
        counts_df = union_by_name(
            pin(
                _merge_partial_counts(
                    _compute_sorted_counts(
                        encoded_df, record_dtype, sort_key, keys_by_id
                    )
                )
            )
            for sort_key, keys_by_id in _group_keys_by_sort_order(key_indices).items()
        )
    key_column_pairs = (
        {
            "key": key_id,
            "place": col_idx,
            "key_name": ",".join(key),
            "column_name": column,
        }
        for key_id, key in enumerate(keys)
        for col_idx, column in enumerate(columns)
        if column not in key
    )
    ddl = "key bigint, place bigint, key_name string, column_name string"
    return (
        create_literal_df(spark, key_column_pairs, ddl)
        .join(counts_df, ["key", "place"], "left")
        .select("key_name", "column_name", *_COUNTS)
        .fillna(0)
    )


def _group_keys_by_sort_order(keys: Sequence[Key]) -> dict[Key, dict[int, Key]]:
    """Group keys and their ids by sort order. A prefix of a longer key reuses that key's order."""
    groups = defaultdict(dict)
    for key_id, key in enumerate(keys):
        sort_key = max((other for other in keys if other[: len(key)] == key), key=len)
        groups[sort_key][key_id] = key
    return groups


def _compute_sorted_counts(
    encoded_df: DataFrame,
    record_dtype: np.dtype,
    sort_key: Key,
    keys_by_id: Mapping[int, Key],
) -> DataFrame:
    """Sort by `sort_key` and compute per-batch partial counts for every key and column.

    A row's position in the stored table is the tiebreaker for range partitioning. This spreads a hot
    key over several tasks and keeps the partitioning deterministic when a task is retried.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            records = unpack_codes(
                pa.concat_arrays([batch["codes"] for batch in chunk]), record_dtype
            )
            for key_id, key in keys_by_id.items():
                yield from _compute_batch_counts(records, key_id, key).to_batches()

    sort_columns = [code_column_name(col_idx) for col_idx in sort_key]
    return (
        encoded_df.where(col(sort_columns[0]) != 0)
        .select(*sort_columns, "codes", monotonically_increasing_id().alias("position"))
        .repartitionByRange(*sort_columns, "position")
        .sortWithinPartitions(*sort_columns)
        .select("codes")
        .mapInArrow(count_partition, from_arrow_schema(_PARTIAL_COUNTS_SCHEMA))
    )


def _compute_batch_counts(records: np.ndarray, key_id: int, key: Key) -> pa.Table:
    """Compute dependency metrics for the key values fully contained in a sorted batch.

    The first and last key values may span other batches or tasks, so they only get value counts.
    """
    key_codes = np.array(
        [records[code_column_name(col_idx)] for col_idx in key], np.int64
    )
    is_run_start = np.diff(key_codes, prepend=-1).any(axis=0)
    run_ids = np.cumsum(is_run_start) - 1
    run_starts = np.flatnonzero(is_run_start)
    has_key = key_codes.all(axis=0)
    is_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
    is_complete = (has_key & ~is_boundary)[run_starts]
    boundary_rows = np.flatnonzero(has_key & is_boundary)
    run_lengths = np.diff(run_starts, append=len(records))[is_complete]

    complete_counts, boundary_counts = [], []
    for col_idx, name in enumerate(records.dtype.names):
        values, frequencies = _count_codes_per_run(run_ids, records[name])
        minority = (
            run_lengths - np.maximum.reduceat(frequencies, run_starts)[is_complete]
        )
        counts = (
            run_lengths.sum(),
            len(run_lengths),
            np.count_nonzero(minority),
            minority.sum(),
        )
        complete_counts.append(
            {"key": key_id, "place": col_idx, **dict(zip(_COUNTS, counts))}
        )
        indices = boundary_rows[frequencies[boundary_rows] > 0]
        boundary_counts.append(
            [
                np.full(len(indices), col_idx),
                run_ids[indices],
                values[indices],
                frequencies[indices],
            ]
        )

    col_idx, run_id, value, frequencies = np.concatenate(boundary_counts, axis=1)
    boundary_keys = pa.array([str(key_codes[:, row].tolist()) for row in (0, -1)]).take(
        np.minimum(run_id, 1)
    )
    boundary_columns = {
        "key": np.full(len(boundary_keys), key_id),
        "of": boundary_keys,
        "place": col_idx,
        "value": value,
    }
    tables = [
        pa.Table.from_pylist(complete_counts, _PARTIAL_COUNTS_SCHEMA),
        pa.table(boundary_columns | {"row_count": frequencies}),
    ]
    return pa.concat_tables(tables, promote_options="default").combine_chunks()


def _count_codes_per_run(
    run_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `codes` sorted within each run, and each code's frequency at its first occurrence."""
    codes = np.ascontiguousarray(codes)
    stride = int(codes.max()) + 1
    dtype = np.int32 if stride * (int(run_ids[-1]) + 1) < 2**31 else np.int64
    offsets = run_ids.astype(dtype) * stride
    pairs = np.sort(offsets + codes.astype(dtype))
    bounds = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1], [True]]))
    frequencies = np.zeros(len(codes), np.int32)
    frequencies[bounds[:-1]] = np.diff(bounds)
    return pairs - offsets, frequencies


def _merge_partial_counts(partial_counts_df: DataFrame) -> DataFrame:
    """Evaluate the key values at batch boundaries, then sum all counts per key and column."""
    metric_sums = [F.sum(metric).alias(metric) for metric in _COUNTS[1:]]
    return (
        partial_counts_df.groupBy("key", "of", "place", "value")
        .agg(F.sum("row_count").alias("copies"), *metric_sums)
        .groupBy("key", "of", "place")
        .agg(
            F.sum("copies").alias("total"),
            F.max("copies").alias("commonest"),
            *metric_sums
        )
        .groupBy("key", "place")
        .agg(
            expr("sum(total) as row_count"),
            expr("sum(coalesce(key_values, 1)) as key_values"),
            expr(
                "sum(coalesce(conflicting_keys, int(total > commonest))) as conflicting_keys"
            ),
            expr("sum(coalesce(minority_rows, total - commonest)) as minority_rows"),
        )
    )
