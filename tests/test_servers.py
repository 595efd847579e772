"""Test writing marts from the executors to external data stores."""

import json
from functools import partial

import pytest
from pyspark import cloudpickle

from tests import stand_ins
from tests.support import assert_same_rows, make_df, run_sql
from tillhouse.jobs.reports import send_reports
from tillhouse.queries.marts_sql import MART_TIME
from tillhouse.schemas.marts import MARTS, STORES, TIME
from tillhouse.sinks.servers import ColumnarSink, Connector, KeyValueSink


@pytest.fixture(scope="module", autouse=True)
def stand_ins_travel_with_the_tasks():
    cloudpickle.register_pickle_by_value(stand_ins)
    yield
    cloudpickle.unregister_pickle_by_value(stand_ins)


def test_connector_writes_each_mart_with_resolved_options(
    spark, unruly_extract, tmp_path
):
    spark.dataSource.register(stand_ins.RecordingSource)
    options = {
        "log": str(tmp_path),
        "table": "{table}",
        "labels": ":{label}",
        "keys": "{key}",
    }
    send_reports(spark, unruly_extract, Connector("recording", options))

    writes = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert {write["table"] for write in writes} == {mart.table.name for mart in MARTS}
    assert all(write["overwrite"] for write in writes)
    time_mart_writes = [
        write for write in writes if write["labels"] == ":ReportTimeSales"
    ]
    assert {write["keys"] for write in time_mart_writes} == {"year,month"}
    _, expected = run_sql(unruly_extract, MART_TIME)
    assert_same_rows(
        [row for write in time_mart_writes for row in write["rows"]], expected
    )


def test_key_value_sink_overwrites_hashes_and_rebuilds_key_list(spark, tmp_path):
    connect = partial(stand_ins.FakeKeyValueClient, str(tmp_path / "store.db"))
    sink = KeyValueSink(connect, rows_per_request=2)
    client = connect()
    report = STORES.table.name

    initial_rows = [(store_id, "Oslo", 13 - store_id) for store_id in range(1, 13)]
    sink.send(
        STORES,
        make_df(spark, initial_rows, "store_id int, store_city string, position int"),
    )
    assert client.lrange(report, 0, 10) == [f"{report}:{n}" for n in range(12, 1, -1)]

    ddl = "store_id int, store_name string, position int"
    sink.send(STORES, make_df(spark, [(1, None, 2), (20, "Paws", 1)], ddl))
    assert client.lrange(report, 0, 9) == [f"{report}:20", f"{report}:1"]
    assert client.hgetall(f"{report}:1") == {"store_id": "1", "store_name": ""}
    assert client.hgetall(f"{report}:2") == {"store_id": "2", "store_city": "Oslo"}

    sink.send(STORES, make_df(spark, [], ddl))
    assert client.lrange(report, 0, 9) == []
    assert all(key.startswith(f"{report}:") for key in client.keys())


def test_named_connector_merges_defaults_with_user_options():
    graph = Connector.named(
        "graph", {"url": "bolt://graph.example.com", "labels": ":Own{label}"}
    )
    assert graph.options == {
        "url": "bolt://graph.example.com",
        "labels": ":Own{label}",
        "node.keys": "{key}",
    }
    assert Connector.named("orc", {"path": "{table}"}) == Connector(
        "orc", {"path": "{table}"}
    )


def test_connector_derives_id_column_from_key(spark, tmp_path):
    path = str(tmp_path / "months")
    Connector("json", {"path": path}, "_id").send(
        TIME, make_df(spark, [(2021, 3)], TIME.table)
    )
    assert [row["_id"] for row in spark.read.json(path).collect()] == ["2021_3"]


def test_columnar_sink_replaces_table_atomically_despite_task_retries(spark, tmp_path):
    connect = partial(
        stand_ins.FakeColumnarClient, str(tmp_path / "store.db"), unsteady=True
    )
    versions = [
        [(2020, 1, 5.0, 1, 5.0)],
        [],
        [(2021, 1, None, 2, None), (2021, 2, 0.5, 1, 0.5)],
    ]
    with connect() as client:
        for rows in versions:
            ColumnarSink(connect).send(TIME, make_df(spark, rows, TIME.table))
            assert client.tables() == {TIME.table.name: rows}

        failing_df = spark.range(1).selectExpr(
            *(
                f"int(raise_error('stopped by the test')) as {name}"
                for name in TIME.table.columns
            )
        )
        with pytest.raises(Exception, match="stopped by the test"):
            ColumnarSink(connect).send(TIME, failing_df)
        assert client.tables() == {TIME.table.name: versions[-1]}
