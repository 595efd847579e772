"""Key-value sink: string hashes keyed by `<report>:<id>`, and one ordered key list per report.

Publishing fully overwrites the key list and each hash it writes. Other hashes are retained but no
longer appear in the key list.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.combine import create_literal_df
from tillhouse.operators.ranking import POSITION
from tillhouse.schemas.marts import Mart
from tillhouse.storage.tables import Transaction, Snapshot


def to_hashes(mart: Mart, rows: DataFrame) -> DataFrame:
    """Convert each row to (`hash_key`, `fields`), using the mart columns present in `rows`.

    Nulls become empty strings, and decimals keep their full scale. A composite year-month ID is
    also stored in a separate `period_id` field.
    """
    columns = [column for column in mart.table.columns if column in rows.columns]
    field_exprs = [f"'{column}', coalesce(string({column}), '')" for column in columns]
    if len(mart.table.key) > 1:
        field_exprs.append(f"'period_id', {mart.row_id}")
    return rows.selectExpr(
        _hash_key_expr(mart), f"map({', '.join(field_exprs)}) as fields"
    )


def to_key_list(mart: Mart, rows: DataFrame) -> DataFrame:
    """Return (`list_position`, `hash_key`) for each row, zero-indexed in the mart's sort order."""
    return rows.selectExpr(f"{POSITION} - 1 as list_position", _hash_key_expr(mart))


def write(txn: Transaction, mart: Mart, rows: DataFrame) -> None:
    """Upsert the mart's hashes and rebuild its key list."""
    key_list_df = to_key_list(mart, rows).sortWithinPartitions("list_position")
    run_concurrently(
        txn.spark,
        lambda: write_hashes(txn, mart, rows),
        lambda: txn.replace(_key_list_name(mart), key_list_df),
    )


def write_hashes(txn: Transaction, mart: Mart, rows: DataFrame) -> None:
    """Upsert the hashes for `rows`, leaving other hashes and the key list unchanged."""
    txn.upsert(mart.table.name, to_hashes(mart, rows), ["hash_key"])


def read_hashes(snapshot: Snapshot, mart: Mart) -> DataFrame:
    """Return all of the mart's hashes with their `list_position` (null if not in the key list)."""
    return snapshot.read(mart.table.name).join(
        snapshot.read(_key_list_name(mart)), "hash_key", "left"
    )


def read_hash(snapshot: Snapshot, hash_key: str) -> DataFrame:
    """Return one hash as (`hash_key`, `field`, `field_value`) rows; empty if the key is missing."""
    table_name = hash_key.partition(":")[0]
    if table_name in snapshot.tables and "fields" in snapshot.schema(table_name).names:
        hash_df = snapshot.read(table_name).filter(col("hash_key") == hash_key)
    else:
        hash_df = create_literal_df(
            snapshot.spark, [], "hash_key string, fields map<string, string>"
        )
    return hash_df.selectExpr("hash_key", "explode(fields) as (field, field_value)")


def read_keys(snapshot: Snapshot, mart: Mart, first: int, last: int) -> DataFrame:
    """Return (`list_position`, `hash_key`) for key list positions `first` to `last`, inclusive."""
    return snapshot.read(_key_list_name(mart)).filter(
        col("list_position").between(first, last)
    )


def read_range(snapshot: Snapshot, mart: Mart, first: int, last: int) -> DataFrame:
    """Return the hashes for the keys selected by `read_keys`."""
    keys_df = read_keys(snapshot, mart, first, last)
    # The limit drops no rows; it gives the optimizer an upper bound on the number of join keys.
    return snapshot.read(mart.table.name).join(
        keys_df.limit(last - first + 1), "hash_key"
    )


def read(snapshot: Snapshot, mart: Mart) -> DataFrame:
    """Return the hash fields as typed columns. Empty strings and nulls are both read as null."""
    return snapshot.read(mart.table.name).selectExpr(
        *(
            f"cast(nullif(fields['{column}'], '') as {dtype}) as {column}"
            for column, dtype in mart.table.types.items()
        )
    )


def _key_list_name(mart: Mart) -> str:
    return f"{mart.table.name}_keys"


def _hash_key_expr(mart: Mart) -> str:
    return f"'{mart.table.name}:' || {mart.row_id} as hash_key"
