"""Many-to-one joins that handle skewed join keys.

Lookup tables within the session's broadcast threshold are left for Spark to broadcast. Larger ones
use a shuffle join, with each skewed key salted across several tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillhouse.operators.combine import join_on
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import pin

# Fraction of rows sampled to detect skewed keys. It affects only partitioning, never the result.
_PROBE_FRACTION = 0.01
# A key gets one task per this many sampled rows.
_SAMPLE_ROWS_PER_TASK = 100


@dataclass(frozen=True)
class LookupSpec:
    """A lookup table and its join options. `members` must be unique on the join key `on`."""

    members: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False


def lookup(df: DataFrame, *specs: LookupSpec, costly: bool = False) -> DataFrame:
    """Join `df` to each lookup table in turn. All join keys must be in `df` itself.

    For each table too large to broadcast, the join keys of `df` are scanned once more to detect
    skew. Set `costly` if `df` is more than a simple view of a stored table, so that it is
    materialized before those scans.
    """
    broadcast_flags = [fits_broadcast(spec.members) for spec in specs]
    if costly and not all(broadcast_flags):
        df = pin(df)
    result = df
    for spec, can_broadcast in zip(specs, broadcast_flags):
        if can_broadcast:
            result = join_on(
                result, spec.members, spec.on, spec.how, nulls_match=spec.nulls_match
            )
        else:
            result = _salted_join(result, spec, _find_skewed_keys(df, spec.on))
    return result


def build_aggregate_lookup(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> LookupSpec:
    """Build a null-safe lookup that adds each group's aggregates to its rows.

    This replaces an aggregate over `Window.partitionBy(group_cols)`, which would move a whole group
    to one task. Here the groups are partially aggregated before the shuffle.
    """
    aggregated = df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return LookupSpec(ensure_size_estimate(aggregated), group_cols, nulls_match=True)


def prefilter_by_keys(lookup_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `lookup_df` with a null-safe match on `keys`. Unmatched rows may remain.

    If only the keys are small enough to broadcast, unmatched rows are dropped during the scan. A
    later join then scales with the number of keys instead of shuffling the whole lookup table.
    """
    distinct_keys = keys.distinct()
    if fits_broadcast(lookup_df) or not fits_broadcast(distinct_keys):
        return lookup_df
    return join_on(
        lookup_df, distinct_keys, keys.columns, "left_semi", nulls_match=True
    )


def ensure_size_estimate(df: DataFrame) -> DataFrame:
    """Return `df` with a size estimate that is reliable for join planning.

    Spark estimates an aggregate to be about as large as its input. Unless that estimate is already
    within the broadcast threshold, `df` is materialized to expose its actual size.
    """
    return df if fits_broadcast(df) else pin(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts the size of `rows` within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def _find_skewed_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hashes of the most skewed keys and the number of tasks to spread each across.

    The result has at most one 12-byte row per shuffle partition. Any key left out has fewer rows
    than an average partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_tasks = least(ceil(count("*") / _SAMPLE_ROWS_PER_TASK), lit(num_partitions))
    return pin(
        df.select(*join_keys)
        .sample(_PROBE_FRACTION, seed=1)
        .groupBy(xxhash64(*join_keys).alias("_key_hash"))
        .agg(num_tasks.cast("int").alias("_tasks"), count("*").alias("_rows"))
        .filter("_tasks > 1")
        .orderBy(desc("_rows"))
        .limit(num_partitions)
        .drop("_rows")
    )


def _salted_join(df: DataFrame, spec: LookupSpec, skewed_keys: DataFrame) -> DataFrame:
    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            broadcast(skewed_keys), xxhash64(*spec.on) == col("_key_hash"), "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_tasks")

    # Salt by input partition id: unlike a random number it is stable across task retries, and
    # unlike a row hash it also separates identical rows.
    num_tasks = coalesce("_tasks", lit(1))
    salted = with_salt(df, spark_partition_id() % num_tasks)
    replicated = with_salt(spec.members, explode(sequence(lit(0), num_tasks - 1)))
    join_keys = [*spec.on, "_salt"]
    return join_on(
        salted, replicated, join_keys, spec.how, nulls_match=spec.nulls_match
    ).drop("_salt")
