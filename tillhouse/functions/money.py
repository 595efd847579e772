"""Exact arithmetic on monetary amounts, so that totals and ranks don't depend on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

MONEY = "decimal(20,2)"


def money_sum(amount: str) -> Column:
    """Return the exact sum of a two-decimal amount, or null if there are no non-null values.

    `amount` is a column name or SQL expression. Cents are summed as 64-bit integers, which is
    faster than Spark's wide decimal sum. Overflow beyond 92 quadrillion raises an error regardless
    of ANSI mode.
    """
    return expr(_money_sum_sql(amount))


def money_sum_or_zero(amount: str) -> Column:
    """Return the same total as `money_sum`, or 0 if there are no non-null values."""
    return expr(f"coalesce({_money_sum_sql(amount)}, 0)")


def mean_amount(total_col: str, count_col: str) -> Column:
    """Divide an exact total by its count, rounding half up to six decimals; null for a zero count."""
    return expr(f"cast(try_divide(`{total_col}`, `{count_col}`) as decimal(14,6))")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio as a double, or null if either input is null or `denominator` is 0."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Apply only after computing exact sums and ranks."""
    return df.selectExpr(
        *(
            (
                f"double(`{column}`) as `{column}`"
                if dtype.startswith("decimal")
                else f"`{column}`"
            )
            for column, dtype in df.dtypes
        )
    )


def _money_sum_sql(amount: str) -> str:
    overflow = "raise_error('an amount of money is too large to be summed')"
    cents = f"coalesce(try_cast(({amount}) * 100 as bigint), nvl2({amount}, {overflow}, null))"
    total = f"coalesce(try_sum({cents}), if(count({amount}) > 0, {overflow}, null))"
    return f"cast({total} * 0.01 as {MONEY})"
