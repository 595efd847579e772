"""Columnar sink: typed tables sorted by key. Publishing overwrites both schema and data."""

from pyspark.sql import DataFrame

from tillhouse.schemas.marts import Mart
from tillhouse.storage.tables import Transaction, Snapshot


def write(txn: Transaction, mart: Mart, rows: DataFrame) -> None:
    """Write the mart to files with disjoint key ranges, so a key lookup reads only one file."""
    txn.replace(mart.table.name, mart.table.conform(rows).orderBy(*mart.table.key))


def read(snapshot: Snapshot, mart: Mart) -> DataFrame:
    """Read the mart's table from the snapshot."""
    return snapshot.read(mart.table.name)
