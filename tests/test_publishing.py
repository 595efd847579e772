"""Tests for what each sink stores and how it handles republishing."""

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    make_df,
    rows_of,
    run_sql,
    settings,
)
from tillhouse.jobs.reports import publish_reports
from tillhouse.plans import publishing
from tillhouse.quality.constraints import ConstraintError
from tillhouse.queries import marts_sql
from tillhouse.schemas.marts import MARTS, PRODUCTS, TIME
from tillhouse.sinks import SINKS_BY_DATA_MODEL, documents, graph, key_value


@pytest.fixture(scope="module")
def published(spark, unruly_extract, tmp_path_factory):
    with settings(spark, FORCE_SHUFFLE_CONF):
        return publish_reports(
            spark, unruly_extract, str(tmp_path_factory.mktemp("reports"))
        )


def months(spark, *rows):
    """Build a time mart DataFrame from (year, month, orders) tuples."""
    ddl = "year int, month int, total_orders bigint, position bigint"
    df = make_df(spark, [(*row, position) for position, row in enumerate(rows, 1)], ddl)
    return df.withColumns(
        {
            "total_revenue": lit(Decimal("7.50")),
            "avg_order_value": lit(None).cast("double"),
        }
    )


def parquet_files(report_store, data_model, mart) -> list[Path]:
    (table_dir,) = report_store.child(data_model).current().folders(mart.table.name)
    return sorted(Path(table_dir).rglob("*.parquet"))


@pytest.mark.parametrize("shape", SINKS_BY_DATA_MODEL)
def test_all_mart_columns_round_trip(published, unruly_extract, shape):
    for mart in MARTS:
        _, expected = run_sql(
            unruly_extract, getattr(marts_sql, f"MART_{mart.subject.upper()}")
        )
        if shape == "key_value":
            expected = [
                [None if value == "" else value for value in row] for row in expected
            ]
        report_df = publishing.read_report(published, shape, mart)
        assert report_df.dtypes == list(mart.table.types.items())
        assert_same_rows(report_df, expected)


def test_columnar_files_are_range_partitioned_and_sorted_by_key(published):
    files = parquet_files(published, "columnar", PRODUCTS)
    keys = [
        key for file in files for key in pq.read_table(file)["product_id"].to_pylist()
    ]
    assert len(files) > 1
    assert keys == sorted(keys)


def test_wide_column_time_table_is_partitioned_by_year_and_sorted_by_month(published):
    files = parquet_files(published, "wide_column", TIME)
    assert [file.parent.name for file in files] == [
        "year=2021",
        "year=2022",
        "year=2023",
    ]
    for file in files:
        stored_months = pq.ParquetFile(file).read()["month"].to_pylist()
        assert stored_months == sorted(stored_months)


def test_json_documents_preserve_numeric_types(published, unruly_extract):
    columns, rows = run_sql(unruly_extract, marts_sql.EXACT_PRODUCTS)
    expected = {
        row[0]: {k: v for k, v in zip(columns, row) if v is not None} for row in rows
    }
    actual = documents.read_documents(
        published.child("document").current(), PRODUCTS
    ).collect()
    assert {
        r.product_id: json.loads(r.document, parse_float=Decimal) for r in actual
    } == expected


@pytest.mark.parametrize("shape", SINKS_BY_DATA_MODEL)
def test_republishing_overwrites_or_upserts_depending_on_sink(spark, store, shape):
    for batch in ([(2021, 12, 1), (2022, 1, 1)], [(2022, 10, 2), (2022, 1, 2)]):
        publishing.publish({TIME: months(spark, *batch)}, store, [shape])
    stale_rows = [(2021, 12, 1)] if shape in ("graph", "key_value") else []
    report_df = publishing.read_report(store, shape, TIME).select(
        "year", "month", "total_orders"
    )
    assert report_df.collect() == [*stale_rows, (2022, 1, 2), (2022, 10, 2)]


def test_month_is_stored_as_one_graph_node_and_one_hash(spark, store):
    publishing.publish(
        {TIME: months(spark, (2021, 3, 2))}, store, ["graph", "key_value"]
    )
    nodes_df = graph.read_nodes(store.child("graph").current(), TIME).drop("written_in")
    assert rows_of(nodes_df) == [("ReportTimeSales", "2021,3", (2021, 3, 7.5, 2, None))]
    snapshot = store.child("key_value").current()
    assert all(
        key_value.read_hash(snapshot, key).isEmpty()
        for key in ("report_time_sales:2021_4", "report_time_sales_keys:0", "nothing")
    )
    fields_df = key_value.read_hash(snapshot, "report_time_sales:2021_3").drop(
        "hash_key"
    )
    assert dict(fields_df.collect()) == {
        "period_id": "2021_3",
        "year": "2021",
        "month": "3",
        "total_revenue": "7.50",
        "total_orders": "2",
        "avg_order_value": "",
    }


@pytest.mark.parametrize(
    "rows", [[(2021, 3, 1), (2021, 3, 2)], [(2021, None, 1)], [(None, 3, 1)]]
)
def test_duplicate_or_null_key_blocks_publishing_to_all_sinks(spark, store, rows):
    with pytest.raises(ConstraintError):
        publishing.publish(
            {TIME: months(spark, *rows)}, store, ["columnar", "wide_column"]
        )
    assert store.child("columnar").current().tables == {}


def test_wide_column_sink_enforces_schema_and_columnar_sink_overwrites_it(spark, store):
    for data_model in ("wide_column", "columnar"):
        with store.child(data_model).update() as transaction:
            transaction.declare(TIME.table.name, StructType.fromDDL("year string"))
    reports = {TIME: months(spark, (2021, 3, 1))}
    with pytest.raises(ValueError, match="is declared as"):
        publishing.publish(reports, store, ["wide_column"])
    publishing.publish(reports, store, ["columnar"])
    assert publishing.read_report(store, "columnar", TIME).columns == list(
        TIME.table.columns
    )


def test_publish_rejects_unknown_data_model(store):
    with pytest.raises(ValueError, match="spreadsheet"):
        publishing.publish({}, store, ["spreadsheet"])


def test_sink_consistency_error_lists_mismatched_reports(spark):
    rows = [
        ("graph", "time", 2, 1.0),
        ("document", "time", 2, None),
        ("graph", "stores", 1, 1.0),
    ]
    totals_df = make_df(
        spark, rows, "sink string, report string, row_count int, revenue double"
    )
    with pytest.raises(ConstraintError, match=r"\['time'\]"):
        publishing.validate_sink_consistency(totals_df)
