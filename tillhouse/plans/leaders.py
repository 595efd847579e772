"""Top-N products, customers, stores and suppliers, and seller rankings within each country."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillhouse.operators.ranking import get_top_n, with_group_rank
from tillhouse.plans import totals
from tillhouse.sources.tables import Star


def top_products(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` products by units sold."""
    products = totals.aggregate_by_product(star).select(
        "product_id", "product_name", "category", "total_quantity_sold", "total_revenue"
    )
    return get_top_n(products, n, "total_quantity_sold", "product_id", "sales_rank")


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """The customers who spent the most."""
    customers = totals.aggregate_by_customer(star).select(
        "customer_id",
        "first_name",
        "last_name",
        "country",
        "total_spent",
        "order_count",
    )
    return get_top_n(customers, n, "total_spent", "customer_id", "customer_rank")


def top_stores(star: Star, n: int = 5) -> DataFrame:
    """Return the top `n` stores by revenue."""
    stores = totals.aggregate_by_store(star).select(
        "store_id",
        "store_name",
        "store_city",
        "store_country",
        "total_revenue",
        "total_orders",
    )
    return get_top_n(stores, n, "total_revenue", "store_id", "store_rank")


def get_top_suppliers(star: Star, n: int = 5) -> DataFrame:
    """Return the top `n` suppliers by revenue."""
    suppliers = totals.aggregate_by_supplier(star).select(
        "supplier_id",
        "supplier_name",
        "supplier_country",
        "total_revenue",
        "total_orders",
    )
    return get_top_n(suppliers, n, "total_revenue", "supplier_id", "supplier_rank")


def seller_performance(star: Star) -> DataFrame:
    """Return revenue, orders and distinct customers per seller, ranked within each country."""
    seller_totals = (
        totals.aggregate_orders(star.sales, "seller_id", "customer_id")
        .groupBy("seller_id")
        .agg(*totals.rollup_aggregates(), count("customer_id").alias("customer_count"))
        .drop("priced_orders")
    )
    sellers = star.sellers.select("seller_id", "first_name", "last_name", "country")
    ranked = with_group_rank(
        sellers.join(seller_totals, "seller_id"),
        "country",
        "total_revenue",
        "seller_id",
        "country_rank",
    )
    return ranked.withColumn("country_rank", col("country_rank").cast("int"))
