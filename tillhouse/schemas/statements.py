"""`CREATE TABLE` statements for databases that require a schema before data is loaded.

The DDL is generated from the same table definitions as the Spark schemas to prevent schema drift.
"""

from collections.abc import Iterable, Mapping, Sequence

from tillhouse.schemas.table import Table

# Mappings from Spark types to each dialect's types, where the names differ.
_RELATIONAL_TYPES = {"string": "text", "double": "double precision"}
_EMBEDDED_TYPES = {"string": "clob"}
_COLUMNAR_TYPES = {
    "int": "Int32",
    "bigint": "Int64",
    "double": "Float64",
    "string": "String",
}
_WIDE_COLUMN_TYPES = {"string": "text"}


def relational(table: Table) -> str:
    """Build PostgreSQL DDL with primary key, unique, not-null, length and foreign key constraints."""
    types = {
        column: _RELATIONAL_TYPES.get(dtype, dtype)
        for column, dtype in table.columns.items()
    }
    return _build_constrained_ddl(table, types, table.natural_key)


def embedded(table: Table) -> str:
    """Build Derby DDL that matches the PostgreSQL constraints as closely as Derby allows.

    Derby counts a character beyond U+FFFF twice. It ignores trailing spaces in comparisons, so
    unique constraints on strings include a generated length column. Spark can write a null string
    only to a `clob`, which can't be part of a unique key.
    """
    types = {
        column: _EMBEDDED_TYPES.get(dtype, dtype)
        for column, dtype in table.columns.items()
    }
    for column, max_length in table.limits.items():
        types[column] = (
            f"{'varchar' if column in table.required else 'clob'}({2 * max_length})"
        )
    unique_columns = (
        table.natural_key if set(table.natural_key) <= set(table.required) else ()
    )
    length_columns = {
        f"{column}_length": f'int GENERATED ALWAYS AS (LENGTH("{column}"))'
        for column in unique_columns
        if column in table.limits
    }
    statement = _build_constrained_ddl(
        table, types | length_columns, (*unique_columns, *length_columns)
    )
    return statement.replace(" IF NOT EXISTS", "", 1)


def columnar(table: Table) -> str:
    """Build ClickHouse DDL for a mart, sorted by its key. All non-key columns are nullable."""
    types = {column: _COLUMNAR_TYPES[dtype] for column, dtype in table.types.items()}
    definitions = (
        f'"{column}" {dtype if column in table.key else f"Nullable({dtype})"}'
        for column, dtype in types.items()
    )
    return f"{_build_create_table(table.name, definitions)} ENGINE = MergeTree ORDER BY ({_quoted(table.key)})"


def wide_column(table: Table) -> str:
    """Build Cassandra DDL for a mart.

    The first key column is the partition key; the rest are clustering columns.
    """
    definitions = [
        f'"{name}" {_WIDE_COLUMN_TYPES.get(dtype, dtype)}'
        for name, dtype in table.types.items()
    ]
    return _build_create_table(
        table.name, [*definitions, f"PRIMARY KEY ({_quoted(table.key)})"]
    )


DIALECTS = {"relational": relational, "columnar": columnar, "wide_column": wide_column}


def _build_constrained_ddl(
    table: Table, types: Mapping[str, str], unique_columns: Sequence[str]
) -> str:
    required_columns = {*table.key, *table.required}
    definitions = [
        f'"{name}" {dtype}{" NOT NULL" * (name in required_columns)}'
        for name, dtype in types.items()
    ]
    definitions.append(f"PRIMARY KEY ({_quoted(table.key)})")
    if unique_columns:
        definitions.append(f"UNIQUE ({_quoted(unique_columns)})")
    definitions += (
        f'FOREIGN KEY ("{column}") REFERENCES {parent.name} ({_quoted(parent.key)})'
        for column, parent in table.parents.items()
    )
    return _build_create_table(table.name, definitions)


def _build_create_table(table_name: str, definitions: Iterable[str]) -> str:
    body = ",\n  ".join(definitions)
    return f"CREATE TABLE IF NOT EXISTS {table_name} (\n  {body}\n)"


def _quoted(columns: Iterable[str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)
