"""Predicates for null and empty-string checks."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_non_empty(*columns: str) -> Column:
    """Return true where none of the string columns is null or empty. The result is never null."""
    return expr(
        " and ".join(f"`{name}` is not null and `{name}` <> ''" for name in columns)
    )


def all_not_null(*columns: str) -> Column:
    """Return true where none of the columns is null. Empty strings count as non-null."""
    return expr(" and ".join(f"`{name}` is not null" for name in columns))
