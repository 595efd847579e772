"""Queries that run a stream to completion over an extract and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs import streams
from tillhouse.schemas.marts import CUSTOMERS, TIME
from tillhouse.storage.scratch import make_scratch_path
from tillhouse.storage.tables import TableStore
from tillhouse.streaming import ingest, totals


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each incoming CSV file exactly once into a typed sales table."""
    return _run_stream_to_completion(streams.ingest_files, spark, folder).read(
        ingest.SALES
    )


def stream_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the input stream, regardless of how late a duplicate arrives."""
    return _run_stream_to_completion(streams.drop_repeats, spark, folder).read(
        ingest.DISTINCT_ROWS
    )


def stream_daily_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily totals per store from flat sales records, including late-arriving data."""
    return _run_stream_to_completion(streams.daily_store_sales, spark, folder).read(
        totals.DAILY_STORE_SALES
    )


def stream_mart_time(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the monthly mart from a stream of fact rows."""
    return _run_stream_to_completion(streams.time_mart, spark, folder).read(
        TIME.table.name
    )


def stream_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each customer's cumulative spend in key-value hashes."""
    hashes_df = _run_stream_to_completion(streams.customer_totals, spark, folder).read(
        CUSTOMERS.table.name
    )
    return hashes_df.select(
        "hash_key", "fields.country", "fields.order_count", "fields.total_spent"
    )


def stream_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a ranking of the ten best-selling products in each category."""
    return _run_stream_to_completion(streams.top_products, spark, folder).read(
        totals.TOP_PRODUCTS
    )


def _run_stream_to_completion(
    start: Callable[[SparkSession, str, str], StreamingQuery],
    spark: SparkSession,
    folder: str,
) -> TableStore:
    output_path = make_scratch_path(spark, "stream")
    start(spark, folder, output_path).awaitTermination()
    return TableStore(spark, output_path)
