"""Versioned table storage with atomic multi-table commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failure in between
loses the table, and readers of a multi-table model can see a mix of old and new data. Here every
write goes to a new folder, and a small JSON manifest, written last, lists the current folders:

    <location>/_versions/0000000007.json
    <location>/<table>/<folder>/part-*.parquet

Each location supports one writer at a time. Superseded folders are retained because readers may
still be using them; `TableStore.unused_folders` lists them so callers can apply a retention policy.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.combine import upsert_layers
from tillhouse.storage import files

# Compact an upserted table once it has this many folders, since each one adds read overhead.
MOST_LAYERS = 16

_log = logging.getLogger(__name__)


class Snapshot:
    """A point-in-time view of the tables in a store."""

    def __init__(self, spark: SparkSession, location: str, listing: dict[str, Any]):
        self.spark = spark
        self.location = location
        self.number: int = listing["number"]
        self.tables: dict[str, dict[str, Any]] = listing["tables"]
        self.marks: dict[str, Any] = listing["marks"]

    def schema(self, name: str) -> StructType:
        """Return the table's declared schema."""
        return StructType.fromJson(self._table(name)["schema"])

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's data folders, oldest first."""
        return [
            f"{self.location}/{name}/{folder}"
            for folder in self._table(name)["folders"]
        ]

    def read(self, name: str) -> DataFrame:
        """Read the table, merging any upserts by key."""
        key = self._table(name).get("key")
        if key:
            return upsert_layers(
                [self._scan(name, [folder]) for folder in self.folders(name)], key
            )
        return self._scan(name, self.folders(name))

    def create_views(self) -> None:
        """Register each table as a temporary view for SQL queries."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def has_applied(self, name: str, input_id: str) -> bool:
        """Return whether `input_id` has already been applied to the table."""
        return input_id in self._table(name)["applied"]

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self.tables:
            raise LookupError(f"there is no table {name} in {self.location}")
        return self.tables[name]

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        metadata = self._table(name)
        schema = self.schema(name)
        df = self.spark.read.load(folders, format=metadata["format"], schema=schema)
        return df.select(*schema.names) if metadata["partition_by"] else df


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Different tables may be written concurrently."""

    def declare(
        self,
        name: str,
        schema: StructType,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create or reset the table, leaving it with no rows and no applied input IDs."""
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "format": file_format,
            "partition_by": list(partition_by),
            "folders": [],
            "applied": [],
        }

    def claim(self, name: str, input_id: str) -> bool:
        """Mark `input_id` as applied to the table. Return False if it was already applied."""
        if self.has_applied(name, input_id):
            return False
        self.tables[name]["applied"].append(input_id)
        return True

    def reload(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table's data, keeping its definition, and return the stored rows."""
        self.tables[name]["folders"] = [self._write(name, rows)]
        return self.read(name)

    def replace(
        self, name: str, rows: DataFrame, *, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the table's data and schema with those of `rows`, and return the stored rows."""
        self.declare(name, rows.schema, file_format=file_format)
        return self.reload(name, rows)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` without rewriting existing data, and return the newly stored rows."""
        if name not in self.tables:
            return self.replace(name, rows)
        if self.tables[name]["partition_by"]:
            raise ValueError(f"{name} is partitioned, so it can only be reloaded")
        self.tables[name]["folders"].append(self._write(name, rows))
        return self._scan(name, self.folders(name)[-1:])

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert `rows` by `key`, leaving other stored rows unchanged.

        Only `rows` are written (merge-on-read), so the cost scales with the change, not the table.
        """
        self.append(name, rows)
        self.tables[name]["key"] = list(key)
        if len(self.tables[name]["folders"]) >= MOST_LAYERS:
            self.compact(name)

    def compact(self, name: str) -> None:
        """Compact the table's incremental writes into a single folder of well-sized files."""
        self.reload(name, self.read(name).hint("rebalance"))

    def _write(self, name: str, rows: DataFrame) -> str:
        expected = self.schema(name).simpleString()
        actual = rows.schema.simpleString()
        if actual != expected:
            raise ValueError(
                f"{name} is declared as {expected}, but the rows are {actual}"
            )
        folder = f"{self.number:010d}-{uuid4().hex[:12]}"
        rows.write.save(
            f"{self.location}/{name}/{folder}",
            format=self.tables[name]["format"],
            partitionBy=self.tables[name]["partition_by"] or None,
        )
        return folder


class TableStore:
    """A versioned set of tables at `location`, which may be any path that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._last_seen = 0

    def child(self, name: str) -> "TableStore":
        """Return an independent store in a subfolder of this one."""
        return TableStore(self.spark, f"{self.location}/{name}")

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, which gives consistent reads across tables."""
        return Snapshot(self.spark, self.location, self._listing())

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.current().read(name)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the block exits without an error.

        The transaction's `marks` are part of the same commit. Jobs record their progress there
        so that a rerun can detect work that is already done.
        """
        txn = Transaction(self.spark, self.location, self._listing())
        txn.number += 1
        yield txn
        manifest = {"number": txn.number, "tables": txn.tables, "marks": txn.marks}
        files.create_text(
            self.spark, self._version_file(txn.number), json.dumps(manifest)
        )
        _log.info("committed version %d of %s", txn.number, self.location)

    def unused_folders(self) -> list[str]:
        """List folders from earlier or aborted runs that the current version doesn't reference.

        Folders belonging to an in-progress transaction are excluded.
        """
        snapshot = self.current()
        return [
            f"{self.location}/{name}/{folder}"
            for name, metadata in snapshot.tables.items()
            for folder in files.list_matching_names(
                self.spark, f"{self.location}/{name}/[0-9]*-*"
            )
            if folder not in metadata["folders"]
            and int(folder.split("-")[0]) <= snapshot.number
        ]

    def _listing(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are listed once; later calls probe for newer ones."""
        version = self._last_seen
        if not (version and files.exists(self.spark, self._version_file(version))):
            latest_path = files.last_match(
                self.spark, f"{self.location}/_versions/*.json"
            )
            if latest_path is None:
                return {"number": 0, "tables": {}, "marks": {}}
            version = int(PurePosixPath(latest_path).stem)
        while files.exists(self.spark, self._version_file(version + 1)):
            version += 1
        self._last_seen = version
        return json.loads(files.read_text(self.spark, self._version_file(version)))

    def _version_file(self, number: int) -> str:
        return f"{self.location}/_versions/{number:010d}.json"
