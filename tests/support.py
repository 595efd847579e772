"""Building small inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partialmethod
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import star
from tillhouse.schemas.flat import SALE_FILES, STAGE_TEXT, STAGE_TYPED
from tillhouse.schemas.table import Table
from tillhouse.sources.tables import Star, get_extract_name
from tillhouse.storage import files

EXTRACT_TABLES = (SALE_FILES, STAGE_TEXT, STAGE_TYPED, *star.TABLES)

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_commit(location: str = ""):
    """Expect the block to die when it has written its tables at `location`, but not their list."""
    create_text = files.create_text

    def stop(spark: SparkSession, path: str, text: str) -> None:
        if path.startswith(location):
            raise InterruptedError("stopped by the test")
        create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_text", stop)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def make_arrow_table(rows: Iterable, ddl: str) -> pa.Table:
    """Rows given as tuples, or as dicts in which a column that isn't named is null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    named = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(named, schema)


def make_df(spark: SparkSession, rows: Iterable, schema: Table | str) -> DataFrame:
    ddl = schema.ddl if isinstance(schema, Table) else schema
    return spark.createDataFrame(make_arrow_table(rows, ddl))


def make_star(spark: SparkSession, tables: Mapping[Table, Iterable]) -> Star:
    """A star with the given rows. Tables that aren't given are empty."""
    return Star(spark, lambda table: make_df(spark, tables.get(table, []), table))


def write_extract(
    folder: Path, tables: Mapping[Table, Iterable], leave_out: Table | None = None
) -> str:
    """A folder of extracts with the given rows. Tables that aren't given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in EXTRACT_TABLES:
        if table is not leave_out:
            rows = make_arrow_table(tables.get(table, []), table.ddl)
            pq.write_table(rows, folder / get_extract_name(table), row_group_size=5000)
    return str(folder)


def run_sql(folder: Path | str, statement: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows that DuckDB gives for a statement over a folder of extracts."""
    with duckdb.connect() as database:
        for table in EXTRACT_TABLES:
            path = Path(folder) / get_extract_name(table)
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = database.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def rows_of(rows: DataFrame | Iterable) -> list[tuple]:
    """The rows as tuples in a fixed order, nulls first. Doubles decide the order last."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    tuples = [tuple(row) for row in collected]
    inexact = {
        n for row in tuples for n, value in enumerate(row) if isinstance(value, float)
    }

    def order(row: tuple) -> list:
        columns = sorted(range(len(row)), key=inexact.__contains__)
        return [(row[n] is not None, row[n]) for n in columns]

    return sorted(tuples, key=order)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Equal as multisets. Doubles may differ by rounding, everything else not at all."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert all(
            _values_equal(a, b) for a, b in zip(got, wanted, strict=True)
        ), f"{got} != {wanted}"


def assert_matches_sql(result: DataFrame, folder: Path | str, statement: str) -> None:
    names, expected = run_sql(folder, statement)
    assert result.columns == names, f"{result.columns} != {names}"
    assert_same_rows(result, expected)


def get_executed_plan(rows: DataFrame) -> str:
    """The physical plan that Spark ran for `rows`."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Gather the physical plan of every write in the block, those that pin a step included."""
    plans = []

    def record(writer: DataFrameWriter, write, *arguments, **options) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, *arguments, **options)

    with pytest.MonkeyPatch.context() as patch:
        for write in (DataFrameWriter.save, DataFrameWriter.parquet):
            patch.setattr(DataFrameWriter, write.__name__, partialmethod(record, write))
        yield plans


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
    return type(a) is type(b) and a == b
