"""Deduplication by key and surrogate key generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_completeness(
    df: DataFrame, key_cols: Sequence[str], prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key, including null keys. Values from different rows are never merged.

    Rows are prioritized by the smallest non-null values in the `prefer` columns, then the fewest
    null or empty values, then the smallest values overall, so the result is independent of row
    order. Partial aggregation means each task emits one candidate per key, even for skewed keys.
    """
    preference_exprs = [
        expr for column in prefer for expr in (f"`{column}` is null", f"`{column}`")
    ]
    missing_count_expr = " + ".join(
        (
            f"int(coalesce(`{column}`, '') = '')"
            if dtype == "string"
            else f"int(`{column}` is null)"
        )
        for column, dtype in df.dtypes
        if column not in key_cols
    )
    return _select_row_per_key(
        df, key_cols, "min", [*preference_exprs, missing_count_expr]
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's greatest row by `order_by`, then by its other columns. Nulls rank lowest."""
    return _select_row_per_key(
        df, key_cols, "max", [f"`{column}`" for column in order_by]
    )


def with_surrogate_key(df: DataFrame, name: str) -> DataFrame:
    """Prepend a unique, positive surrogate key without a shuffle. The keys are not consecutive.

    The keys depend on the partitioning, so materialize the result before referencing them.
    """
    return df.selectExpr(f"monotonically_increasing_id() + 1 as `{name}`", "*")


def _select_row_per_key(
    df: DataFrame, key_cols: Sequence[str], agg_func: str, order_exprs: Sequence[str]
) -> DataFrame:
    fields = [f"{expr} as _by_{i}" for i, expr in enumerate(order_exprs)]
    fields += [f"`{column}`" for column in df.columns if column not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        F.expr(f"{agg_func}(struct({', '.join(fields)})) as _chosen")
    )
    return deduplicated.selectExpr(
        *(
            f"`{column}`" if column in key_cols else f"_chosen.`{column}`"
            for column in df.columns
        )
    )
