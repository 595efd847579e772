"""Wide-column tables that are created once and then reloaded. Publishing replaces only the rows.

The first column of a composite key is the partition key; the others are clustering columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.quality.constraints import enforce_constraints
from tillhouse.schemas.marts import Mart
from tillhouse.storage.tables import Transaction, Snapshot


def write(txn: Transaction, mart: Mart, rows: DataFrame) -> None:
    """Reload the mart's table, creating it first if it doesn't exist.

    Rows that don't match the stored schema are rejected, as are null or duplicate keys: a
    wide-column store would silently keep only one row per key.
    """
    table = mart.table
    partition_by = table.key[:1] if len(table.key) > 1 else ()
    if table.name not in txn.tables:
        txn.declare(
            table.name, StructType.fromDDL(table.ddl), partition_by=partition_by
        )
    typed_df = table.conform(rows)
    if partition_by:
        typed_df = typed_df.repartition(*partition_by)
    enforce_constraints(
        {table: txn.reload(table.name, typed_df.sortWithinPartitions(*table.key))}
    )


def read(snapshot: Snapshot, mart: Mart) -> DataFrame:
    """Read the mart's table from the snapshot."""
    return snapshot.read(mart.table.name)
