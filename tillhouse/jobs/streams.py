"""Streaming jobs that each read new files from a directory into a dedicated table store.

With a trigger interval in `every`, such as "1 minute", a query runs indefinitely. Otherwise it stops
after processing the available files, and the next run resumes where it left off.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schemas.flat import STAGE_TYPED
from tillhouse.schemas.star import FACT_SALES
from tillhouse.sources.deliveries import open_deliveries
from tillhouse.sources.tables import Star, stream_extract
from tillhouse.storage.tables import TableStore
from tillhouse.streaming import ingest, totals


def ingest_files(
    spark: SparkSession, folder: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Append sales from incoming CSV files, processing each file exactly once."""
    return ingest.ingest_files(
        open_deliveries(spark, folder), TableStore(spark, target), every
    )


def keep_star(
    spark: SparkSession, folder: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update a full star schema from incoming CSV files."""
    return ingest.start_star_ingest(
        open_deliveries(spark, folder), TableStore(spark, target), every
    )


def drop_repeats(
    spark: SparkSession, folder: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the typed staging stream, appending only previously unseen rows."""
    staging = stream_extract(spark, folder, STAGE_TYPED)
    return ingest.drop_repeats(staging, TableStore(spark, target), every)


def daily_store_sales(
    spark: SparkSession, folder: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily revenue per store from the typed staging stream."""
    staging = stream_extract(spark, folder, STAGE_TYPED)
    return totals.daily_store_sales(staging, TableStore(spark, target), every)


def time_mart(
    spark: SparkSession, folder: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the monthly mart from incoming fact rows."""
    sales = stream_extract(spark, folder, FACT_SALES)
    dates = Star.open(spark, folder).dates
    return totals.time_mart(sales, dates, TableStore(spark, target), every)


def customer_totals(
    spark: SparkSession, folder: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain order and spend totals per customer from incoming fact rows."""
    sales = stream_extract(spark, folder, FACT_SALES)
    customers = Star.open(spark, folder).customers
    return totals.customer_totals(sales, customers, TableStore(spark, target), every)


def top_products(
    spark: SparkSession, folder: str, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ten best-selling products per category from incoming fact rows."""
    sales = stream_extract(spark, folder, FACT_SALES)
    products = Star.open(spark, folder).products
    return totals.top_products(sales, products, TableStore(spark, target), every)
