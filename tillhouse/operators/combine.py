"""Union, join and upsert helpers for combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit, max_by, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    # Each union re-analyses its inputs, so a balanced tree is cheaper than a linear chain.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(union_by_name(dfs[mid:]))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame of literal rows in the JVM. Columns missing from a row are null."""
    schema = f"array<struct<{ddl}>>"
    values = from_json(lit(json.dumps(list(rows))), schema)
    return spark.range(0, 1, 1, 1).select(inline(values))


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left join keys. `nulls_match` makes it null-safe."""
    aliases = {column: f"_right_{column}" for column in on}
    operator = "<=>" if nulls_match else "="
    condition = " and ".join(
        f"`{column}` {operator} `{alias}`" for column, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def upsert_layers(layers: Sequence[DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Upsert the layers in order, keeping the latest row per key. Keys must be unique per layer.

    The first layer is assumed to be the largest, so it is only filtered and never aggregated.
    """
    base, *deltas = layers
    if not deltas:
        return base
    changes = deltas[0]
    if len(deltas) > 1:
        changes = (
            union_by_name(
                layer.withColumn("_layer", lit(i)) for i, layer in enumerate(deltas)
            )
            .groupBy(*key_cols)
            .agg(max_by(struct(*base.columns), "_layer").alias("_newest"))
            .select("_newest.*")
        )
    unchanged = join_on(
        base, changes.select(*key_cols), key_cols, "left_anti", nulls_match=True
    )
    return unchanged.unionByName(changes)
