"""Discount and refund metrics per store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tillhouse.functions.money import MONEY, money_sum_or_zero, ratio
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.sources.tables import Star


def compute_discounts_and_refunds(star: Star) -> DataFrame:
    """Compute each store's discount rate against list price, and its refund totals.

    The discount rate covers non-refund sales with a positive quantity, an amount and a product
    list price. It is negative when a store charges more than list price.
    """
    price_lookup = LookupSpec(
        star.products.select("product_id", "price"), ["product_id"]
    )
    is_comparable = "total_price >= 0 and quantity > 0 and price is not null"
    # A mistyped quantity could overflow the list value if it were summed as 64-bit integer cents.
    list_value_sql = (
        f"coalesce(sum(price * quantity) filter (where {is_comparable}), 0)"
    )
    metrics = (
        lookup(star.sales, price_lookup)
        .groupBy("store_id")
        .agg(
            count("*").alias("total_orders"),
            expr(list_value_sql).cast(MONEY).alias("list_value"),
            money_sum_or_zero(f"if({is_comparable}, total_price, null)").alias(
                "paid_value"
            ),
            expr("count_if(total_price < 0) as refund_count"),
            money_sum_or_zero("if(total_price < 0, -total_price, null)").alias(
                "refunded"
            ),
        )
        .withColumn("discount_rate", ratio("list_value - paid_value", "list_value"))
    )
    return star.stores.select("store_id", "store_name", "store_city").join(
        metrics, "store_id"
    )
