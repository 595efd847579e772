"""Streaming aggregations that maintain running totals.

Facts are aggregated by their own keys before any dimension join, which runs once per changed key.
Hot keys are therefore partially aggregated before the shuffle, and no join runs on the full stream.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.missing import all_not_null
from tillhouse.functions.money import money_sum
from tillhouse.operators.combine import upsert_layers
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.plans.staging import cast_staging_columns
from tillhouse.plans.totals import roll_up_to_months, aggregate_orders
from tillhouse.schemas import marts
from tillhouse.sinks import key_value
from tillhouse.storage.scratch import pin
from tillhouse.storage.tables import Transaction, TableStore
from tillhouse.streaming.runner import start_stream

DAILY_STORE_SALES = "daily_store_sales"
PRODUCT_UNITS = "product_units"
TOP_PRODUCTS = "top_products"


def daily_store_sales(
    staged_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain daily orders, units and revenue per store; late sales update their original day."""
    key = ("store_name", "store_city", "sale_day")
    daily_df = (
        cast_staging_columns(staged_df, "sale_date")
        .withColumnRenamed("sale_date", "sale_day")
        .filter(all_not_null(*key))
        .groupBy(*key)
        .agg(
            count("*").alias("total_orders"),
            F.sum("sale_quantity").alias("total_quantity"),
            money_sum("sale_total_price").alias("total_revenue"),
        )
    )

    def upsert(updates_df: DataFrame, txn: Transaction) -> None:
        txn.upsert(DAILY_STORE_SALES, updates_df, key)

    return start_stream(
        daily_df, store, DAILY_STORE_SALES, upsert, mode="update", every=every
    )


def time_mart(
    sales_df: DataFrame,
    dates_df: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the monthly mart, rebuilding it from the running daily totals after each batch."""
    table = marts.TIME.table

    def rebuild_mart(daily_df: DataFrame, txn: Transaction) -> None:
        txn.replace(table.name, table.conform(roll_up_to_months(daily_df, dates_df)))

    daily_df = aggregate_orders(sales_df.filter(all_not_null("date_id")), "date_id")
    return start_stream(
        daily_df, store, table.name, rebuild_mart, mode="complete", every=every
    )


def customer_totals(
    sales_df: DataFrame,
    customers_df: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a key-value hash of country, order count and spend for each customer with sales."""
    table = marts.CUSTOMERS.table
    totals_df = (
        sales_df.filter(all_not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            money_sum("total_price").alias("total_spent"),
        )
    )

    def upsert(updates_df: DataFrame, txn: Transaction) -> None:
        enriched_df = updates_df.join(
            customers_df.select("customer_id", "country"), "customer_id"
        )
        key_value.write_hashes(txn, marts.CUSTOMERS, enriched_df)

    return start_stream(
        totals_df, store, table.name, upsert, mode="update", every=every
    )


def top_products(
    sales_df: DataFrame,
    products_df: DataFrame,
    store: TableStore,
    every: str | None = None,
    top_n: int = 10,
) -> StreamingQuery:
    """Maintain the `top_n` products in each category by units sold.

    Each batch ranks only the current top products and those it updates. A refund can drop a
    product out of the top N, so the totals for all products are stored as well.
    """
    units_df = (
        sales_df.filter(all_not_null("product_id", "quantity"))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("total_quantity_sold"))
    )
    product_lookup_df = products_df.selectExpr(
        "product_id", "name as product_name", "category"
    )
    window = Window.partitionBy("category").orderBy(
        desc("total_quantity_sold"), "product_id"
    )

    def refresh_ranking(updates_df: DataFrame, txn: Transaction) -> None:
        updates_df = pin(updates_df.join(product_lookup_df, "product_id"))
        txn.upsert(PRODUCT_UNITS, updates_df, ["product_id"])
        # Spark applies the limit in each task before the shuffle, so no category is fully shuffled.
        top_df = (
            _get_top_product_candidates(updates_df, txn)
            .withColumn("place", row_number().over(window))
            .filter(col("place") <= top_n)
            .select(
                "category", "place", "product_id", "product_name", "total_quantity_sold"
            )
        )
        txn.replace(TOP_PRODUCTS, top_df)

    return start_stream(
        units_df, store, TOP_PRODUCTS, refresh_ranking, mode="update", every=every
    )


def _get_top_product_candidates(updates_df: DataFrame, txn: Transaction) -> DataFrame:
    """Return the candidate products for the next ranking.

    A whole category is included only if one of its top products lost units or changed category.
    """
    if TOP_PRODUCTS not in txn.tables:
        return updates_df
    top_df = txn.read(TOP_PRODUCTS).select(*updates_df.columns)
    new_df = updates_df.selectExpr(
        "product_id", "total_quantity_sold as units", "category as now_in"
    )
    stale_categories_df = pin(
        top_df.join(new_df, "product_id")
        .filter("units < total_quantity_sold or not now_in <=> category")
        .select("category")
        .distinct()
    )
    candidates_df = upsert_layers([top_df, updates_df], ["product_id"])
    if stale_categories_df.isEmpty():
        return candidates_df
    category_filter = LookupSpec(
        stale_categories_df, ["category"], "left_semi", nulls_match=True
    )
    return candidates_df.unionByName(
        lookup(txn.read(PRODUCT_UNITS), category_filter)
    ).distinct()
