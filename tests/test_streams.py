"""Test that streaming output is independent of batching, restarts, replays and file timestamps."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    rows_of,
    settings,
    stopped_before_commit,
    write_extract,
)
from tests.unruly_data import csv_text, make_dirty_tables
from tillhouse.jobs import streams
from tillhouse.plans.staging import REJECTED_FILES, REJECTED_SALES
from tillhouse.plans.star import denormalize_sales
from tillhouse.queries import streams_sql
from tillhouse.schemas.flat import SALE_FILES, STAGE_TYPED
from tillhouse.schemas.marts import CUSTOMERS, TIME
from tillhouse.schemas.star import DIM_PRODUCT, FACT_SALES
from tillhouse.sources.tables import Star, get_extract_name
from tillhouse.storage import files
from tillhouse.storage.tables import Snapshot
from tillhouse.streaming import ingest, totals

# For each stream: its source table, its target table, and the SQL for the expected output.
STREAMS = {
    streams.ingest_files: (SALE_FILES, ingest.SALES, streams_sql.STREAM_FILE_INGEST),
    streams.drop_repeats: (
        STAGE_TYPED,
        ingest.DISTINCT_ROWS,
        streams_sql.STREAM_DEDUPLICATE,
    ),
    streams.daily_store_sales: (
        STAGE_TYPED,
        totals.DAILY_STORE_SALES,
        streams_sql.STREAM_DAILY_STORE_SALES,
    ),
    streams.time_mart: (FACT_SALES, TIME.table.name, streams_sql.STREAM_MART_TIME),
    streams.customer_totals: (
        FACT_SALES,
        CUSTOMERS.table.name,
        streams_sql.STREAM_CUSTOMER_TOTALS,
    ),
    streams.top_products: (
        FACT_SALES,
        totals.TOP_PRODUCTS,
        streams_sql.STREAM_TOP_PRODUCTS,
    ),
}


@pytest.fixture(autouse=True)
def little_state(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def backdate_file(path: Path, years: int) -> None:
    os.utime(path, (time.time() - years * 365 * 86_400,) * 2)


@pytest.mark.parametrize("start", STREAMS)
def test_restarts_and_backdated_files_do_not_affect_output(
    spark, tmp_path, store, start
):
    source_table, target_name, expected_sql = STREAMS[start]
    tables = make_dirty_tables(seed=2)
    extract_dir = write_extract(tmp_path / "extract", tables, leave_out=source_table)
    landing_dir = Path(extract_dir) / get_extract_name(source_table)
    landing_dir.mkdir()
    original_create_text = files.create_text

    def write_input_file(part: int) -> None:
        arrow_table = make_arrow_table(tables[source_table][part::3], source_table.ddl)
        pq.write_table(arrow_table, landing_dir / f"{part}.parquet")
        backdate_file(landing_dir / f"{part}.parquet", part)

    def run_stream() -> None:
        start(spark, extract_dir, store.location).awaitTermination()

    def commit_then_fail(*args) -> None:
        original_create_text(*args)
        raise InterruptedError

    write_input_file(0)
    run_stream()
    write_input_file(1)
    with stopped_before_commit():
        run_stream()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", commit_then_fail)
        run_stream()
    write_input_file(2)
    run_stream()

    result_df = store.read(target_name)
    if "fields" in result_df.columns:
        fields = (
            f"fields.{name}" for name in ("country", "order_count", "total_spent")
        )
        result_df = result_df.select("hash_key", *fields)
    assert store.current().number == 3
    assert_matches_sql(result_df, extract_dir, expected_sql)


def test_running_stream_ingests_csv_files_on_arrival(spark, tmp_path, store):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    sale = {column: 1 for column in STAGE_TYPED.columns} | {"sale_date": "1/5/2024"}
    # The corruption in these files is synthetic.
    contents = {
        "first.csv": csv_text([sale, sale | {"sale_quantity": "n/a"}]),
        "cut off.csv": csv_text([sale]) + '"',
        "_till.csv": csv_text([sale]),
        ".upload.csv.part": csv_text([sale]),
        "again.csv": csv_text([sale]),
        "day=2/a [%20+]/again.csv": csv_text([sale]),
    }
    query = streams.ingest_files(
        spark, str(landing_dir), store.location, every="100 milliseconds"
    )
    try:
        for age, (name, content) in enumerate(contents.items()):
            (tmp_path / str(age)).write_text(content)
            backdate_file(tmp_path / str(age), age)
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).hardlink_to(tmp_path / str(age))
            query.processAllAvailable()
    finally:
        query.stop()
    ingested_files = [
        name for (name,) in rows_of(store.read(ingest.SALES).select("file_name"))
    ]
    assert ingested_files == [
        "_till.csv",
        "again.csv",
        "day=2/a [%20+]/again.csv",
        "first.csv",
    ]
    for table, expected in [
        (REJECTED_FILES, ("cut off.csv", "broken quoting")),
        (REJECTED_SALES, ("first.csv", "missing or unreadable: sale_quantity")),
    ]:
        assert rows_of(store.read(table).select("file_name", "reason")) == [expected]


def test_lone_file_ignored_by_spark_is_ingested_exactly_once(spark, tmp_path, store):
    (tmp_path / "in").mkdir()
    sale = dict.fromkeys(STAGE_TYPED.columns, 1) | {"sale_date": "1/5/2024"}
    (tmp_path / "in" / "_till.csv").write_text(csv_text([sale]))
    for _ in range(2):
        streams.ingest_files(
            spark, str(tmp_path / "in"), store.location
        ).awaitTermination()
    assert rows_of(store.read(ingest.SALES).select("file_name")) == [("_till.csv",)]


@pytest.mark.parametrize("start", STREAMS)
def test_stream_rejects_table_store_as_source(spark, tmp_path, store, start):
    with store.update():
        pass
    with pytest.raises(ValueError, match="is a table store"):
        start(spark, store.location, str(tmp_path / "live"))


def test_full_rerank_runs_only_when_top_product_units_decrease(
    spark, tmp_path, store, monkeypatch
):
    products = [
        {"product_id": n, "category": None if n < 20 else "cats"} for n in range(22)
    ]
    extract_dir = write_extract(
        tmp_path / "extract", {DIM_PRODUCT: products}, leave_out=FACT_SALES
    )
    landing_dir = Path(extract_dir) / get_extract_name(FACT_SALES)
    landing_dir.mkdir()
    read, tables_read = Snapshot.read, []
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda self, name: tables_read.append(name) or read(self, name),
    )

    def process_sales(units: dict[int, int]) -> tuple[list[int], bool]:
        sales = [
            {"product_id": n, "quantity": quantity} for n, quantity in units.items()
        ]
        pq.write_table(
            make_arrow_table(sales, FACT_SALES.ddl),
            landing_dir / f"{len(units)}.parquet",
        )
        tables_read.clear()
        streams.top_products(spark, extract_dir, store.location).awaitTermination()
        ranked_rows = (
            store.read(totals.TOP_PRODUCTS).orderBy("category", "place").collect()
        )
        return [
            row.product_id for row in ranked_rows
        ], totals.PRODUCT_UNITS in tables_read

    assert process_sales({n: 100 - n for n in range(22)})[0] == [*range(10), 20, 21]
    assert process_sales({15: 50, 3: 2, 10: -5}) == (
        [15, 0, 1, 3, 2, 4, 5, 6, 7, 8, 20, 21],
        False,
    )
    assert process_sales({15: -50, 0: -100}) == (
        [1, 3, 2, 4, 5, 6, 7, 8, 9, 11, 20, 21],
        True,
    )


def test_star_stream_preserves_ids_and_upserts_by_sale_date(spark, tmp_path, store):
    def make_sale(sale_date: str, email: str | None, store_name: str | None) -> dict:
        overrides = {
            "sale_date": sale_date,
            "customer_email": email,
            "store_name": store_name,
        }
        return dict.fromkeys(STAGE_TYPED.columns, 1) | overrides

    def write_input_file(name: str, *sales: dict) -> None:
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text(csv_text(sales))

    def run_stream() -> list[tuple]:
        streams.keep_star(
            spark, str(tmp_path / "in"), store.location
        ).awaitTermination()
        sales_df = denormalize_sales(Star.open(spark, store.location))
        return rows_of(sales_df.select("store_id", "store_name", "customer_email"))

    write_input_file("march.csv", make_sale("3/1/2024", "march", "Tails"))
    assert run_stream() == [(1, "Tails", "march")]
    write_input_file("late.csv", make_sale("1/1/2024", "january", "Claws"))
    write_input_file(
        "unfit.csv", make_sale("9/1/2024", "never", "Paws") | {"id": "n/a"}
    )
    with stopped_before_commit(store.location):
        run_stream()
    assert run_stream() == [(1, "Tails", "march"), (2, "Claws", "march")]
    write_input_file("no fact.csv", make_sale("4/1/2024", None, None))
    assert run_stream() == [(1, "Tails", None), (2, "Claws", None)]
    assert rows_of(store.read(REJECTED_FILES).select("file_name")) == [("unfit.csv",)]
