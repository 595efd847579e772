"""Table schema and constraint definition."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's columns, keys and constraints.

    `columns` maps names to SQL types. A `varchar(n)` is stored as a plain string; its length is
    validated by the data quality checks, so oversized values are reported instead of failing a
    write. `parents` maps each foreign key column to the table it references.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, "Table"] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column."""
        return {
            column: _VARCHAR.sub("string", dtype)
            for column, dtype in self.columns.items()
        }

    @property
    def non_text(self) -> dict[str, str]:
        """The Spark type of each non-string column."""
        return {
            column: dtype for column, dtype in self.types.items() if dtype != "string"
        }

    @property
    def limits(self) -> dict[str, int]:
        """The maximum length, in characters, of each `varchar(n)` column."""
        matches = {
            column: _VARCHAR.fullmatch(dtype) for column, dtype in self.columns.items()
        }
        return {column: int(match[1]) for column, match in matches.items() if match}

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{column}` {dtype}" for column, dtype in self.types.items())

    def conform(self, df: DataFrame, *leading_columns: str) -> DataFrame:
        """Select `leading_columns`, then the table's columns in order, cast to their types."""
        cast_exprs = (
            f"cast(`{name}` as {dtype}) as `{name}`"
            for name, dtype in self.types.items()
        )
        return df.selectExpr(*leading_columns, *cast_exprs)
