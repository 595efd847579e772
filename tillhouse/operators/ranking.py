"""Global row numbers, ranks and running totals without a single-partition window.

An ordered window with no partitioning runs in a single task. Here the table is range-partitioned
into slices, and each slice is numbered independently and then offset by the size of the preceding
slices. At most two small rows per slice are collected to the driver.

The slices are materialized before their offsets are computed, because range boundaries are sampled
and could change on recomputation.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    element_at,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import pin

POSITION = "position"

_SLICE = "_slice"
# monotonically_increasing_id() stores the partition id above a 33-bit row number.
_ROW_BITS = 33


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str = POSITION
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order_by` must not produce ties."""
    partitioned = pin(
        rows.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    position = col(name) % (1 << _ROW_BITS) + 1
    if len(partitioned.inputFiles()) > 1:
        slice_id = shiftright(name, _ROW_BITS)
        position += _compute_slice_offsets(partitioned, slice_id, lit(1))[slice_id]
    return partitioned.withColumn(name, position)


def with_rank(rows: DataFrame, measure: str, key: str, name: str) -> DataFrame:
    """Rank rows by `measure` descending, nulls last. Ties share a rank and leave gaps.

    The unique `key` breaks ties for `position`. It is also part of the range partitioning, so the
    work stays distributed even when most rows are tied.
    """
    order_by = {measure: desc(measure), key: asc(key)}
    return _with_ranks(rows, order_by, {name: [measure]})


def with_group_rank(
    rows: DataFrame, group_col: str, measure: str, key: str, name: str
) -> DataFrame:
    """Rank rows like `with_rank`, restarting at 1 in each group. Groups can be of any size."""
    order_by = {group_col: asc(group_col), measure: desc(measure), key: asc(key)}
    ranked = _with_ranks(
        rows, order_by, {name: [group_col, measure], "_group_start": [group_col]}
    )
    group_rank = col(name) - col("_group_start") + 1
    return ranked.withColumn(name, group_rank).drop(POSITION, "_group_start")


def with_running_total(
    rows: DataFrame, order_by: Sequence[Column | str], weight: str
) -> DataFrame:
    """Add the inclusive `running_total` and the `grand_total` of the integer column `weight`.

    `order_by` must not produce ties.
    """
    partitioned = pin(_range_partition(rows, order_by))
    offsets = _compute_slice_offsets(partitioned, col(_SLICE), col(weight))
    local_total = F.sum(weight).over(Window.partitionBy(_SLICE).orderBy(*order_by))
    return _repartition_by_slice(partitioned).select(
        *rows.columns,
        (offsets[col(_SLICE)] + local_total).alias("running_total"),
        element_at(offsets, -1).alias("grand_total"),
    )


def get_top_n(
    rows: DataFrame, count: int, measure: str, key: str, name: str
) -> DataFrame:
    """Select and rank the top `count` rows by `measure`, preferring the smaller `key` on ties.

    Each task emits only its local top rows, so the window sees at most `count` rows.
    """
    top_rows = rows.orderBy(desc(measure), key).limit(count)
    return top_rows.withColumn(name, F.rank().over(Window.orderBy(desc(measure))))


def _range_partition(rows: DataFrame, order_by: Iterable[Column | str]) -> DataFrame:
    return rows.repartitionByRange(*order_by).withColumn(_SLICE, spark_partition_id())


def _repartition_by_slice(partitioned: DataFrame) -> DataFrame:
    """Give each slice its own partition. A window's hash partitioning could put several in one."""
    return partitioned.repartitionById(
        get_shuffle_partitions(partitioned.sparkSession), _SLICE
    )


def _with_ranks(
    rows: DataFrame,
    order_by: Mapping[str, Column],
    rank_specs: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add the `position` under `order_by`, and each rank in `rank_specs` over a prefix of it."""

    def make_slice_window(by: Iterable[str]) -> WindowSpec:
        return Window.partitionBy(_SLICE).orderBy(*map(order_by.get, by))

    local_columns = {
        POSITION: row_number().over(make_slice_window(order_by)).cast("bigint"),
        "_is_last": lead(_SLICE).over(make_slice_window(order_by)).isNull(),
        **{
            name: F.rank().over(make_slice_window(by)).cast("bigint")
            for name, by in rank_specs.items()
        },
    }
    ranked = pin(
        _repartition_by_slice(_range_partition(rows, order_by.values())).withColumns(
            local_columns
        )
    )
    if len(ranked.inputFiles()) > 1:
        boundaries = ranked.filter(f"{POSITION} = 1 or _is_last").select(
            _SLICE, POSITION, *order_by, *rank_specs
        )
        sorted_boundaries = sorted(
            boundaries.collect(), key=itemgetter(_SLICE, POSITION)
        )
        all_rank_specs = {POSITION: list(order_by), **rank_specs}
        ranked = ranked.withColumns(
            {
                name: _global_rank(name, by, sorted_boundaries)
                for name, by in all_rank_specs.items()
            }
        )
    return ranked.drop(_SLICE, "_is_last")


def _global_rank(rank: str, by: Sequence[str], ends: Sequence[Row]) -> Column:
    """Convert a per-slice rank to a global rank, given each slice's first and last row.

    If a tie spans slices, the tied rows at the start of a slice keep the previous slice's rank.
    """
    num_slices = ends[-1][_SLICE] + 1
    offsets = [0] * num_slices
    first_ranks = [0] * num_slices
    offset, prev_values, prev_rank = 0, None, 0
    for slice_id, (first, *rest) in groupby(ends, itemgetter(_SLICE)):
        last = rest[0] if rest else first
        offsets[slice_id] = offset
        first_ranks[slice_id] = (
            prev_rank if [first[column] for column in by] == prev_values else offset + 1
        )
        prev_values = [last[column] for column in by]
        prev_rank = first_ranks[slice_id] if last[rank] == 1 else offset + last[rank]
        offset += last[POSITION]
    slice_col = col(_SLICE)
    return when(col(rank) == 1, _long_array_literal(first_ranks)[slice_col]).otherwise(
        _long_array_literal(offsets)[slice_col] + col(rank)
    )


def _compute_slice_offsets(
    partitioned: DataFrame, slice_id: Column, weight: Column
) -> Column:
    """Return an array literal of the cumulative weight before each slice, then the grand total."""
    totals = dict(partitioned.groupBy(slice_id).agg(F.sum(weight)).collect())
    ordered_totals = (totals.get(i, 0) for i in range(max(totals, default=0) + 1))
    return _long_array_literal(accumulate(ordered_totals, initial=0))


def _long_array_literal(numbers: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{number}L' for number in numbers)})")
