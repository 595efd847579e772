"""Sinks that write marts to external databases. The caller supplies the connection.

All rows are written by the executors. Writes are idempotent, so task retries leave no duplicates.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import Any, Protocol
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tillhouse.schemas import statements
from tillhouse.schemas.marts import Mart
from tillhouse.sinks.key_value import to_hashes, to_key_list


class MartSink(Protocol):
    """Interface for writing a computed mart to a destination."""

    def send(self, mart: Mart, df: DataFrame) -> None:
        """Write the mart's rows, overwriting any previous data."""


@dataclass(frozen=True)
class Connector:
    """A sink backed by a Spark data source, which must be on the session's classpath.

    Values in `options` may use the placeholders `{table}`, `{label}` and `{key}` for the mart's
    table name, node label and comma-separated key columns. The store must keep one row per key;
    if it identifies rows by its own ID field, set `id_field` to that field's name.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    id_field: str | None = None

    @classmethod
    def named(cls, name: str, options: Mapping[str, str]) -> "Connector":
        """Build a connector from a `KNOWN_CONNECTORS` key or format name, merging in `options`."""
        base = KNOWN_CONNECTORS.get(name, cls(name))
        return replace(base, options={**base.options, **options})

    def send(self, mart: Mart, df: DataFrame) -> None:
        """Overwrite the mart's table, collection or nodes, using its published schema."""
        options = {
            name: value.replace("{table}", mart.table.name)
            .replace("{label}", mart.label)
            .replace("{key}", ",".join(mart.table.key))
            for name, value in self.options.items()
        }
        typed_df = mart.table.conform(df)
        if self.id_field:
            typed_df = typed_df.selectExpr(f"{mart.row_id} as `{self.id_field}`", "*")
        typed_df.write.options(**options).save(format=self.format, mode="overwrite")


# Default data source and option templates for each type of store.
KNOWN_CONNECTORS = {
    "wide_column": Connector(
        "org.apache.spark.sql.cassandra",
        {"table": "{table}", "confirm.truncate": "true"},
    ),
    "graph": Connector(
        "org.neo4j.spark.DataSource", {"labels": ":{label}", "node.keys": "{key}"}
    ),
    "document": Connector("mongodb", {"collection": "{table}"}, id_field="_id"),
}


@dataclass(frozen=True)
class ColumnarSink:
    """A ClickHouse sink. `connect` runs in each task and returns a `clickhouse-connect` client."""

    connect: Callable[[], Any] = field(repr=False)
    batches_per_insert: int = 50

    def send(self, mart: Mart, df: DataFrame) -> None:
        """Load a staging table, then atomically swap it with the mart's table."""
        table = mart.table
        staging = replace(table, name=f"{table.name}_{uuid4().hex}")
        with self.connect() as client:
            client.command(statements.columnar(staging))
            try:
                expected_count = self._insert(staging.name, table.conform(df))
                if (
                    int(client.command(f"SELECT count() FROM {staging.name}"))
                    > expected_count
                ):
                    client.command(f"OPTIMIZE TABLE {staging.name} FINAL DEDUPLICATE")
                client.command(statements.columnar(table))
                client.command(f"EXCHANGE TABLES {staging.name} AND {table.name}")
            finally:
                client.command(f"DROP TABLE {staging.name}")

    def _insert(self, table_name: str, df: DataFrame) -> int:
        """Insert the rows as Arrow batches and return the row count."""
        connect = self.connect
        batches_per_insert = self.batches_per_insert

        def insert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with connect() as client:
                for block in map(
                    pa.Table.from_batches, batched(batches, batches_per_insert)
                ):
                    client.insert_arrow(table_name, block)
                    yield pa.record_batch({"sent": [block.num_rows]})

        insert_counts_df = df.mapInArrow(insert_partition, "sent bigint")
        return insert_counts_df.selectExpr("coalesce(sum(sent), 0)").first()[0]


@dataclass(frozen=True)
class KeyValueSink:
    """A Redis hash sink. `connect` runs in each task and returns a `redis-py`-compatible client.

    A report's key list is stored under its name: `LRANGE <report> 0 9` returns the first ten keys.
    """

    connect: Callable[[], Any] = field(repr=False)
    rows_per_request: int = 1000

    def send(self, mart: Mart, df: DataFrame) -> None:
        """Overwrite each row's hash, then atomically replace the key list.

        Parallel tasks can't append to one list in order. They write to a sorted set scored by
        position instead, which the server then copies into the list.
        """
        sorted_set_key = f"{mart.table.name}.{uuid4().hex}"

        def replace_hash(pipeline: Any, row: Row) -> None:
            pipeline.delete(row.hash_key)
            pipeline.hset(row.hash_key, mapping=row.fields)

        def add_to_sorted_set(pipeline: Any, row: Row) -> None:
            pipeline.zadd(sorted_set_key, {row.hash_key: row.list_position})

        self._for_each(to_hashes(mart, df), replace_hash)
        with self.connect() as client:
            try:
                self._for_each(to_key_list(mart, df), add_to_sorted_set)
                client.sort(sorted_set_key, by="nosort", store=mart.table.name)
            finally:
                client.delete(sorted_set_key)

    def _for_each(
        self, df: DataFrame, queue_commands: Callable[[Any, Row], None]
    ) -> None:
        connect = self.connect
        rows_per_request = self.rows_per_request

        def write_partition(partition: Iterable[Row]) -> None:
            with connect() as client:
                for batch in batched(partition, rows_per_request):
                    pipeline = client.pipeline(transaction=False)
                    for row in batch:
                        queue_commands(pipeline, row)
                    pipeline.execute()

        df.foreachPartition(write_partition)
