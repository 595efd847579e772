"""Read and write relational database tables from the executors over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.schemas import statements
from tillhouse.schemas.table import Table
from tillhouse.storage.scratch import is_local_mode, make_scratch_path

SETTINGS_PREFIX = "spark.tillhouse.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC database with connection settings supplied by the caller.

    `properties` are passed unchanged to Spark's JDBC source: `user`, `password`, `batchsize`, or
    `truncate` to preserve indexes and grants on overwrite. `connections` limits the number of
    concurrent tasks per table. `names` overrides the name a table has in the database.
    `range_columns` maps a table to an indexed integer column for range-partitioned reads. Without
    one, each connection causes a full table scan.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    names: Mapping[str, str] = field(default_factory=dict)
    range_columns: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(
        cls, spark: SparkSession, url: str | None = None
    ) -> "Database | None":
        """The database that the session's `spark.tillhouse.jdbc.*` settings describe, if any.

        They are `url`, `connections`, `name.<table>`, `range.<table>` and any JDBC property.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(SETTINGS_PREFIX)
        }
        configured_url = settings.pop("url", None)
        if not (url or configured_url):
            return None
        connections = int(settings.pop("connections", cls.connections))

        def pop_table_settings(prefix: str) -> dict[str, str]:
            matching_keys = [key for key in settings if key.startswith(prefix)]
            return {
                key.removeprefix(prefix): settings.pop(key) for key in matching_keys
            }

        names = pop_table_settings("name.")
        range_columns = pop_table_settings("range.")
        return cls(url or configured_url, settings, connections, names, range_columns)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in the run's scratch space, for trial runs and tests.

        It needs no server but is visible only to the driver process, so this raises an error on a
        cluster.
        """
        scratch_uri = urlparse(make_scratch_path(spark, "database"))
        if not is_local_mode(spark) or scratch_uri.scheme not in ("", "file"):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        # Derby would otherwise write its log to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{scratch_uri.path}.log"
        )
        return cls(f"jdbc:derby:{scratch_uri.path};create=true")

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`, using one transaction per task.

        If the write creates the table, its range column is also indexed.
        """
        self._write(table, df, "overwrite")
        if (
            table.name in self.range_columns
            and self.properties.get("truncate") != "true"
        ):
            name = self._name(table)
            column = self._quoted(self.range_columns[table.name])
            index_ddl = (
                f"CREATE INDEX {name.rpartition('.')[2]}_ranges ON {name} ({column})"
            )
            with self._transaction(df.sparkSession) as connection:
                connection.createStatement().executeUpdate(index_ddl)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table, keeping its definition and using one transaction per task."""
        self._write(table, df, "append")

    def recreate(self, spark: SparkSession, tables: Sequence[Table]) -> None:
        """Drop and recreate `tables` with their keys in one transaction. List parents first."""
        is_embedded = self.url.startswith("jdbc:derby")
        build_ddl = statements.embedded if is_embedded else statements.relational

        def resolve_names(table: Table) -> Table:
            parents = {
                column: resolve_names(parent)
                for column, parent in table.parents.items()
            }
            return replace(table, name=self._name(table), parents=parents)

        with self._transaction(spark) as connection:
            statement = connection.createStatement()
            for table in reversed(tables):
                if self._catalogued(
                    connection, "getColumns", table, "COLUMN_NAME", "%"
                ):
                    statement.executeUpdate(f"DROP TABLE {self._name(table)}")
            for table in tables:
                statement.executeUpdate(build_ddl(resolve_names(table)))

    def declared_keys(
        self, spark: SparkSession, table: Table
    ) -> tuple[list[str], list[str]]:
        """Return the table's primary key and foreign key columns from the database metadata."""
        with self._transaction(spark) as connection:
            return (
                self._catalogued(connection, "getPrimaryKeys", table, "COLUMN_NAME"),
                self._catalogued(connection, "getImportedKeys", table, "FKCOLUMN_NAME"),
            )

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the full table over parallel connections."""
        options = {"fetchsize": "10000", **self.properties}
        has_range_column = table.name in self.range_columns
        predicates = (
            self._ranges(spark, table) if has_range_column else self._remainders(table)
        )
        df = spark.read.jdbc(
            self.url, self._name(table), predicates=predicates, properties=options
        )
        return table.conform(df).coalesce(self.connections)

    def count(self, spark: SparkSession, table: Table) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        return int(self._aggregate(spark, table, "COUNT(*) AS total")[0])

    def _write(self, table: Table, df: DataFrame, mode: str) -> None:
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.properties,
        }
        table.conform(df).write.jdbc(self.url, self._name(table), mode, options)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a transaction for DDL and metadata queries, using Spark's connection factory."""
        jvm = spark._jvm
        params = {**self.properties, "url": self.url, "dbtable": "unused"}
        sql = jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(params)
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def _catalogued(
        self,
        connection: JavaObject,
        method_name: str,
        table: Table,
        column: str,
        *args: str,
    ) -> list[str]:
        """Call a JDBC `DatabaseMetaData` method for the table and return one result column."""
        metadata = connection.getMetaData()
        name = self._name(table)
        identifier = (
            name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
        )
        schema, _, identifier = identifier.rpartition(".")
        method = getattr(metadata, method_name)
        with closing(
            method(None, schema or connection.getSchema(), identifier, *args)
        ) as results:
            return [results.getString(column) for _ in iter(results.next, False)]

    def _aggregate(self, spark: SparkSession, table: Table, aggregates: str) -> Row:
        query = f"(SELECT {aggregates} FROM {self._name(table)}) aggregated"
        return spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        ).first()

    def _name(self, table: Table) -> str:
        return self.names.get(table.name, table.name)

    def _quoted(self, column: str) -> str:
        quote = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return f"{quote}{column}{quote}"

    def _ranges(self, spark: SparkSession, table: Table) -> list[str]:
        """Build equal-width range predicates, the outer two unbounded, plus one for nulls."""
        column = self._quoted(self.range_columns[table.name])
        bounds = self._aggregate(
            spark, table, f"MIN({column}) AS low, MAX({column}) AS high"
        )
        low, high = (int(bound or 0) for bound in bounds)
        num_ranges = max(self.connections - 1, 2)
        splits = sorted(
            {low + (high + 1 - low) * i // num_ranges for i in range(1, num_ranges)}
        )
        inner = (
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(splits)
        )
        return [
            f"{column} IS NULL",
            f"{column} < {splits[0]}",
            *inner,
            f"{column} >= {splits[-1]}",
        ]

    def _remainders(self, table: Table) -> list[str]:
        """Build one modulo predicate per connection; each row matches exactly one.

        ID ranges would be skewed by large gaps and hot keys. Bucketing on the sum of all integer
        columns distributes rows evenly and needs no bounds query. Tables without integer columns
        use the lengths of their values instead.
        """
        num_buckets = self.connections
        column_types = {
            self._quoted(column): dtype for column, dtype in table.types.items()
        }
        integer_cols = [
            column for column, dtype in column_types.items() if dtype.endswith("int")
        ]
        terms = integer_cols or [f"LENGTH({column})" for column in column_types]
        sum_sql = " + ".join(
            f"MOD(COALESCE({term}, 0), {num_buckets})" for term in terms
        )
        return [
            f"ABS(MOD({sum_sql}, {num_buckets})) = {bucket}"
            for bucket in range(num_buckets)
        ]
