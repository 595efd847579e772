"""Sinks that publish marts in five data models.

Each sink is a module with `write(txn, mart, rows)` and `read(snapshot, mart)`, which returns the
stored rows with the mart's columns. These sinks are file-based; `servers` publishes the same marts
to live databases.
"""

from tillhouse.sinks import columnar, documents, graph, key_value, wide_column

SINKS_BY_DATA_MODEL = {
    "columnar": columnar,
    "wide_column": wide_column,
    "graph": graph,
    "document": documents,
    "key_value": key_value,
}
