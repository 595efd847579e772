"""File-backed fakes for external data stores. They need no server or network port."""

import json
import re
import sqlite3
from contextlib import closing
from pathlib import Path
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


class RecordingSource(DataSource):
    """Spark data source that records each task's options and rows in the `log` directory."""

    @classmethod
    def name(cls):
        return "recording"

    def writer(self, schema, overwrite):
        return _RecordingDataSourceWriter({**self.options, "overwrite": overwrite})


class _RecordingDataSourceWriter(DataSourceWriter):
    def __init__(self, options):
        self.options = options

    def write(self, iterator):
        log_entry = {**self.options, "rows": [list(row) for row in iterator]}
        (Path(self.options["log"]) / uuid4().hex).write_text(json.dumps(log_entry))
        return WriterCommitMessage()


class FakeColumnarClient:
    """Fake columnar client for table replacement, backed by a SQLite file shared by all tasks.

    If `unsteady` is set, each task's first attempt fails right after inserting its first batch.
    """

    def __init__(self, path: str, unsteady: bool = False):
        self.database = sqlite3.connect(path, timeout=120, isolation_level=None)
        self.database.execute("pragma synchronous = off")
        self.unsteady = unsteady

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        self.database.close()

    def command(self, statement):
        match statement.split():
            case ["SELECT", *_]:
                return self.database.execute(statement).fetchone()[0]
            case ["OPTIMIZE", "TABLE", name, "FINAL", "DEDUPLICATE"]:
                script = f"""create table aside as select distinct * from {name}; drop table {name};
                             alter table aside rename to {name}"""
            case ["EXCHANGE", "TABLES", left_table, "AND", right_table]:
                renames = [
                    (left_table, "aside"),
                    (right_table, left_table),
                    ("aside", right_table),
                ]
                script = ";".join(
                    f"alter table {old} rename to {new}" for old, new in renames
                )
            case _:
                script = re.sub(r"Nullable\(\w+\)|ENGINE = .*", "", statement)
        self.database.executescript(script)

    def insert_arrow(self, name, batch):
        statement = f"insert into {name} values (:{', :'.join(batch.column_names)})"
        self.database.executemany(statement, batch.to_pylist())
        if self.unsteady and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    def tables(self):
        names = self.database.execute("select name from sqlite_master").fetchall()
        return {
            name: sorted(self.database.execute(f"select * from {name}"))
            for (name,) in names
        }


class FakeKeyValueClient:
    """Fake client for hashes, sorted sets and lists, backed by a SQLite file shared by all tasks."""

    def __init__(self, path: str):
        self.path = path
        self.queued = None
        self._run(
            "create table if not exists data (key, field, value, primary key (key, field))"
        )

    def __enter__(self):
        return self

    def __exit__(self, *exc_info):
        return False

    def pipeline(self, transaction):
        pipe = FakeKeyValueClient(self.path)
        pipe.queued = []
        return pipe

    def execute(self):
        with closing(sqlite3.connect(self.path, timeout=120)) as conn, conn:
            conn.execute("pragma synchronous = off")
            return [conn.execute(*command).fetchall() for command in self.queued]

    def delete(self, key):
        self._run("delete from data where key = ?", key)

    def hset(self, key, mapping):
        for field, value in mapping.items():
            self._run("replace into data values (?, ?, ?)", key, field, value)

    zadd = hset

    def sort(self, key, by, store):
        scores = self.hgetall(key)
        self.delete(store)
        self.hset(store, dict(enumerate(sorted(scores, key=scores.get))))

    def keys(self):
        return {key for (key,) in self._run("select key from data")}

    def hgetall(self, key):
        return dict(self._run("select field, value from data where key = ?", key))

    def lrange(self, key, first, last):
        return [value for _, value in sorted(self.hgetall(key).items())][
            first : last + 1
        ]

    def _run(self, statement, *values):
        if self.queued is not None:
            return self.queued.append((statement, values))
        with closing(sqlite3.connect(self.path, timeout=120)) as conn, conn:
            return conn.execute(statement, values).fetchall()
