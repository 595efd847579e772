"""Uniqueness, not-null and foreign key checks across multiple tables.

All tables share the same few stages, and equal values are pre-aggregated before the shuffle, so hot
keys do not cause skew. Reports contain one row per constraint, whether or not it is violated.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    expr,
    max_by,
    posexplode,
    shiftright,
)

from tillhouse.functions.money import money_sum, money_sum_or_zero
from tillhouse.operators.combine import create_literal_df, union_by_name
from tillhouse.schemas.table import Table


class ConstraintError(ValueError):
    """Raised when tables violate their declared constraints."""


@dataclass(frozen=True)
class TableColumns:
    """A named table and the columns to check in it."""

    table_name: str
    rows: DataFrame
    names: Sequence[str]


def count_duplicate_keys(keys: Sequence[TableColumns]) -> DataFrame:
    """For each key, count the duplicated values and the rows beyond each value's first occurrence.

    A null single-column key is never a duplicate. In a composite key, null is treated as a value.
    """
    key_values_df = union_by_name(
        key.rows.selectExpr(
            f"{i} as rule",
            f"struct({_normalized_key_expr(key.rows, key.names)}) as value",
        )
        for i, key in enumerate(keys)
    )
    is_duplicate = "copies > 1 and (number is not null or text is not null)"
    metrics_df = (
        key_values_df.select("rule", "value.*")
        .groupBy("rule", "number", "text")
        .agg(count("*").alias("copies"))
        .groupBy("rule")
        .agg(
            expr("sum(copies) as row_count"),
            expr(f"count_if({is_duplicate}) as repeated_values"),
            expr(f"sum(if({is_duplicate}, copies - 1, 0)) as surplus_rows"),
        )
    )
    rules = [
        {"table_name": key.table_name, "column_name": ",".join(key.names)}
        for key in keys
    ]
    return _attach_rule_names(rules, metrics_df)


def count_required_nulls(requirements: Sequence[TableColumns]) -> DataFrame:
    """Return the table's row count and the null count for each required column."""

    def count_nulls(required: TableColumns) -> DataFrame:
        map_entries = ", ".join(
            f"'{name}', count_if(`{name}` is null)" for name in required.names
        )
        totals_df = required.rows.selectExpr(
            "count(*) as row_count", f"map({map_entries}) as nulls"
        )
        return totals_df.selectExpr(
            f"'{required.table_name}' as table_name",
            "row_count",
            "explode(nulls) as (column_name, null_rows)",
        )

    null_counts_df = union_by_name(map(count_nulls, requirements))
    return null_counts_df.select("table_name", "column_name", "row_count", "null_rows")


def foreign_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], amount: str = "0"
) -> DataFrame:
    """For each foreign key, count nulls and orphans, and sum `amount` over the orphan rows.

    `parents` maps each foreign key column to its parent table, which must use the same column name.
    """
    child_keys_df = (
        df.select(posexplode(array(*parents)), expr(amount))
        .toDF("rule", "value", "amount")
        .groupBy("rule", "value")
        .agg(count("*").alias("uses"), money_sum("amount").alias("amount"))
    )
    parent_keys_df = union_by_name(
        parent.selectExpr(f"{i} as rule", f"`{column}` as value", "true as is_known")
        for i, (column, parent) in enumerate(parents.items())
    )
    # Avoid an anti join: Spark would push it below the aggregate and shuffle every row on a skewed key.
    metrics_df = (
        child_keys_df.join(parent_keys_df, ["rule", "value"], "left")
        .filter("is_known is null")
        .groupBy("rule")
        .agg(
            expr("sum(if(value is null, uses, 0)) as null_rows"),
            expr("sum(if(value is null, 0, uses)) as orphan_rows"),
            expr("count(value) as orphan_values"),
            money_sum_or_zero("if(value is null, null, amount)").alias(
                "orphan_revenue"
            ),
        )
    )
    return _attach_rule_names(
        [{"column_name": column} for column in parents], metrics_df
    )


def enforce_constraints(tables: Mapping[Table, DataFrame]) -> None:
    """Raise `ConstraintError` if any table violates a declared constraint.

    Each table is scanned once to emit the key values that its rows define or reference. A single
    shuffle then finds values that are duplicated, or referenced but never defined.
    """
    usages = [
        usage for table, df in tables.items() for usage in _iter_key_usages(table, df)
    ]
    # Encode keys and rules as indices into these lists to keep the shuffle small.
    keys = [usage.key for usage in usages]

    def explode_key_usages(table: Table) -> DataFrame:
        usage_exprs = ", ".join(
            f"""if({usage.when}, struct({keys.index(usage.key)} as key, {usage.value},
                                          {usage.holds} as holds, {rule_id} as rule), null)"""
            for rule_id, usage in enumerate(usages)
            if usage.table is table
        )
        return tables[table].selectExpr(f"inline(array({usage_exprs}))")

    usages_df = union_by_name(map(explode_key_usages, tables)).filter(
        "number is not null or text is not null"
    )
    if not _all_keys_exist_once(usages_df):
        violations = (
            usages[rule_id] for (rule_id,) in _find_violations(usages_df).collect()
        )
        raise ConstraintError(
            "; ".join(sorted(f"{v.table.name} {v.fault}" for v in violations))
        )


def _all_keys_exist_once(usages_df: DataFrame) -> bool:
    """Return whether every key value is defined exactly once.

    Integer keys are packed into 64-bit bitmaps, so sequential surrogate keys shuffle very little.
    """
    bitmask = "shiftleft(1L, int(coalesce(number, 0) & 63))"
    return (
        usages_df.groupBy("key", shiftright("number", 6), "text")
        .agg(
            count_if("holds").alias("holders"),
            expr(f"bit_or(if(holds, {bitmask}, 0)) as held"),
            expr(f"bit_or({bitmask}) as mentioned"),
        )
        .filter("held <> mentioned or holders <> bit_count(held)")
        .isEmpty()
    )


def _find_violations(usages_df: DataFrame) -> DataFrame:
    return (
        usages_df.groupBy("key", "number", "text")
        .agg(count_if("holds").alias("holders"), max_by("rule", "holds").alias("rule"))
        .filter("holders <> 1")
        .select("rule")
        .distinct()
    )


@dataclass(frozen=True)
class _KeyUsage:
    """Rows of `table` matching `when` define a `value` of `key` if `holds`, else reference it."""

    table: Table
    fault: str
    key: tuple
    value: str
    holds: bool = False
    when: str = "true"


def _iter_key_usages(table: Table, df: DataFrame) -> Iterator[_KeyUsage]:
    for key in filter(None, (table.key, table.natural_key)):
        message = f"repeats a {'/'.join(key)}"
        yield _KeyUsage(
            table, message, (table, key), _normalized_key_expr(df, key), holds=True
        )
    for column, parent in table.parents.items():
        message = f"has a {column} that {parent.name} lacks"
        value_expr = _normalized_key_expr(df, [column])
        yield _KeyUsage(table, message, (parent, parent.key), value_expr)
    for column in (*table.key, *table.required):
        # Model a not-null violation as a reference to a key that no table defines.
        message = f"has a null {column}"
        value_expr = "0L as number, '' as text"
        yield _KeyUsage(
            table, message, (table, message), value_expr, when=f"`{column}` is null"
        )


def _normalized_key_expr(df: DataFrame, key_columns: Sequence[str]) -> str:
    """Build SQL that casts a key to `number` or `text`, so all keys share a two-column schema."""
    quoted = ", ".join(f"`{name}`" for name in key_columns)
    if len(key_columns) > 1:
        return f"bigint(null) as number, to_json(struct({quoted})) as text"
    if dict(df.dtypes)[key_columns[0]].endswith("int"):
        return f"bigint({quoted}) as number, string(null) as text"
    return f"bigint(null) as number, string({quoted}) as text"


def _attach_rule_names(
    rules: Sequence[Mapping[str, str]], metrics_df: DataFrame
) -> DataFrame:
    """Join rule names to their metrics, filling in zeros for rules with no metrics."""
    rules_df = create_literal_df(
        metrics_df.sparkSession,
        ({"rule": i, **rule} for i, rule in enumerate(rules)),
        ", ".join(["rule int", *(f"{name} string" for name in rules[0])]),
    )
    return rules_df.join(metrics_df, "rule", "left").drop("rule").fillna(0)
