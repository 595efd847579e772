"""Graph sink: labelled nodes without edges. Publishing upserts by key and retains other nodes."""

from pyspark.sql import DataFrame

from tillhouse.schemas.marts import Mart
from tillhouse.storage.tables import Transaction, Snapshot


def write(txn: Transaction, mart: Mart, rows: DataFrame) -> None:
    """Upsert one node per row under the mart's label.

    Graph stores have no decimal type, so amounts are cast to double. A null represents an absent
    property. `written_in` is the store version in which the node was last written.
    """
    nodes_df = mart.table.conform(rows).selectExpr(
        f"'{mart.label}' as label",
        f"concat_ws(',', {', '.join(mart.table.key)}) as node_key",
        "struct(*) as properties",
        f"{txn.number}L as written_in",
    )
    txn.upsert(mart.label, nodes_df, ["node_key"])


def read_nodes(snapshot: Snapshot, mart: Mart) -> DataFrame:
    """Return the mart's nodes with `label`, `node_key`, `properties` and `written_in` columns."""
    return snapshot.read(mart.label)


def read(snapshot: Snapshot, mart: Mart) -> DataFrame:
    """Return the node properties as columns."""
    return read_nodes(snapshot, mart).select("properties.*")


def diff_nodes(before: Snapshot, after: Snapshot, mart: Mart) -> DataFrame:
    """Return each node's properties in `after` with a `status`: 'inserted', 'updated' or 'stale'.

    A node is stale if it has not been upserted since `before`.
    """
    previous_df = read_nodes(before, mart).selectExpr(
        "node_key", "written_in as first_seen"
    )
    status_expr = """
        case when first_seen is null then 'inserted'
             when written_in > first_seen then 'updated'
             else 'stale' end as status
    """
    joined_df = read_nodes(after, mart).join(previous_df, "node_key", "left")
    return joined_df.selectExpr("properties.*", status_expr)
