"""Incremental loads that merge typed staging, as one delivery, into a copy of a warehouse extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import decimals_to_doubles
from tillhouse.jobs.copies import import_tables
from tillhouse.jobs.merges import keep_marts, merge_delivery
from tillhouse.operators.combine import union_by_name
from tillhouse.plans import increments, products
from tillhouse.plans.star import SURROGATE_KEY_DIMENSIONS
from tillhouse.quality.control_totals import control_totals
from tillhouse.schemas.flat import STAGE_TYPED
from tillhouse.schemas.star import DIM_CUSTOMER, FACT_SALES, TABLES
from tillhouse.schemas.table import Table
from tillhouse.sources.tables import Star, read_table
from tillhouse.storage.scratch import make_scratch_path
from tillhouse.storage.tables import TableStore

_DELIVERY_ID = STAGE_TYPED.name


def merge_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivery's customers and return the dimension with each row's merge status."""
    store = _copy_warehouse_tables(spark, folder, DIM_CUSTOMER)
    with store.update() as txn:
        changes_df = increments.merge_members(
            _read_delivery(spark, folder), DIM_CUSTOMER, txn
        )
    return (
        store.read(DIM_CUSTOMER.name)
        .filter("customer_id is not null")
        .join(changes_df.select("customer_id", "status"), "customer_id", "left")
        .fillna({"status": "unchanged"})
    )


def merge_store_supplier_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the delivery's new stores and suppliers, preserving existing surrogate keys."""
    store = _copy_warehouse_tables(spark, folder, *SURROGATE_KEY_DIMENSIONS)
    delivery_df = _read_delivery(spark, folder)
    with store.update() as txn:
        previous_max_ids = map_concurrently(
            spark,
            lambda table: increments.append_new_members(delivery_df, table, txn),
            SURROGATE_KEY_DIMENSIONS,
        )
    snapshot = store.current()
    return union_by_name(
        increments.get_surrogate_key_map(snapshot.read(table.name), table)
        .toDF("key_1", "key_2", "member_id")
        .selectExpr(
            f"'{table.name.removeprefix('dim_')}' as dimension",
            "*",
            f"member_id > {previous_max_id} as is_new",
        )
        for table, previous_max_id in previous_max_ids.items()
    )


def append_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivery to the fact table exactly once, and report daily control totals."""
    store = _copy_warehouse_tables(spark, folder, FACT_SALES, *SURROGATE_KEY_DIMENSIONS)
    with store.update() as txn:
        increments.append_sales(_read_delivery(spark, folder), _DELIVERY_ID, txn)
    return increments.daily_control_totals(store.current(), _DELIVERY_ID)


def star_merge_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivery into all seven tables atomically, and report their control totals."""
    store = _copy_warehouse_tables(spark, folder, *TABLES)
    snapshot = merge_delivery(spark, folder, store.location, _DELIVERY_ID)
    tables = {table.name: snapshot.read(table.name) for table in TABLES}
    return control_totals(tables, {FACT_SALES.name: "total_price"})


def marts_merge_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the six marts, merge the delivery into them, and report the rank changes."""
    store = _copy_warehouse_tables(spark, folder, *TABLES)
    before = keep_marts(spark, store.location)
    after = merge_delivery(spark, folder, store.location, _DELIVERY_ID)
    return increments.compare_mart_ranks(before, after)


def mart_time_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the monthly mart, then update it incrementally using only the delivery."""
    store = TableStore(spark, make_scratch_path(spark, "months"))
    with store.update() as txn:
        increments.init_monthly_totals(Star.open(spark, folder), txn)
    with store.update() as txn:
        increments.add_to_monthly_totals(
            _read_delivery(spark, folder), _DELIVERY_ID, txn
        )
    return decimals_to_doubles(
        increments.get_monthly_changes(store.current(), _DELIVERY_ID)
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 list price history that a one-row-per-product dimension discards."""
    return products.build_price_history(_read_delivery(spark, folder))


def _copy_warehouse_tables(
    spark: SparkSession, folder: str, *tables: Table
) -> TableStore:
    store = TableStore(spark, make_scratch_path(spark, "star"))
    import_tables(spark, folder, store.location, tables)
    return store


def _read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGE_TYPED)
