"""Strict casting of staged string columns to numbers and dates.

Spark's casts accept formats that are invalid in point-of-sale exports (`1e3`, `2024-03-05`, tabs
around digits), and whether they raise depends on ANSI mode. These expressions validate the format
first and never raise.
"""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_MONTH_DAY_YEAR = r"\A(?:0?[1-9]|1[0-2])/(?:0?[1-9]|[12][0-9]|3[01])/(?!0000)[0-9]{4}\z"
# More casts per projection would push Spark's generated code past the JVM's JIT size limit.
_CONVERSIONS_PER_STEP = 6


def convert(column: str, sql_type: str) -> Column:
    """Cast a string column to `sql_type`, returning null for missing or invalid values.

    Numbers are optionally signed digits, with surrounding spaces ignored. Decimals may have a
    fraction, which is rounded half away from zero. The result must fit the type. Dates must be
    valid calendar dates in month/day/year format, with or without leading zeros.
    """
    return expr(_conversion_sql(column, sql_type))


def with_typed_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add `typed_<column>` for each string column in `column_types`, cast to its target type.

    Use this before a filter or join. Spark inlines a projected column's expression into every
    predicate on it, but can't inline generator output, so each value is parsed only once.
    """
    for batch in batched(column_types.items(), _CONVERSIONS_PER_STEP):
        fields = ", ".join(
            f"{_conversion_sql(name, dtype)} as `typed_{name}`" for name, dtype in batch
        )
        df = df.selectExpr("*", f"inline(array(struct({fields})))")
    return df


def is_well_formed(column: str, sql_type: str) -> Column:
    """Return true where the value matches the format of `sql_type`, ignoring numeric overflow."""
    if sql_type == "date":
        return convert(column, sql_type).isNotNull()
    return expr(f"coalesce({_format_check_sql(column, sql_type)}, false)")


def _conversion_sql(column: str, sql_type: str) -> str:
    value_sql = f"`{column}`"
    if sql_type == "date":
        month_day_sql = f"replace(substring_index({value_sql}, '/', 2), '/', '-')"
        value_sql = (
            f"concat(substring_index({value_sql}, '/', -1), '-', {month_day_sql})"
        )
    return f"if({_format_check_sql(column, sql_type)}, try_cast({value_sql} as {sql_type}), null)"


def _format_check_sql(column: str, sql_type: str) -> str:
    if sql_type == "date":
        pattern = _MONTH_DAY_YEAR
    elif sql_type.startswith("decimal"):
        pattern = _DECIMAL
    elif sql_type.endswith("int"):
        pattern = _INTEGER
    else:
        raise ValueError(f"there is no rule for reading text as {sql_type}")
    return f"`{column}` rlike r'{pattern}'"
