"""Sales aggregations by dimension, shared by the marts and reports.

The fact table is always aggregated to one row per key before it is joined to a dimension. This
minimizes the join input, and reduces a skewed key, such as the walk-in customer, to one row per
task before any shuffle. The join drops sales with a null or unmatched key. An order is one fact
row. Amounts stay exact decimals. Passing `preaggregated` sales avoids scanning the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.money import mean_amount, money_sum
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.sources.tables import Star

# All marts can be derived from `aggregate_orders_and_units` at these grains. Its totals are additive.
BY_SUPPLY, BY_CUSTOMER, BY_STORE, BY_DAY = GRAINS = (
    ("supplier_id", "product_id"),
    ("customer_id",),
    ("store_id",),
    ("date_id",),
)


def aggregate_orders(
    sales: DataFrame, *group_keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Compute `total_revenue`, `total_orders` and `priced_orders` (non-null amounts) per group."""
    return sales.groupBy(*group_keys).agg(
        money_sum("total_price").alias("total_revenue"),
        count("*").alias("total_orders"),
        count("total_price").alias("priced_orders"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up `aggregate_orders` output to a coarser grain."""
    return [
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("priced_orders").alias("priced_orders"),
    ]


def with_avg_order_value(totals: DataFrame) -> DataFrame:
    """Add `avg_order_value`, the average over orders with a non-null amount."""
    return totals.withColumn(
        "avg_order_value", mean_amount("total_revenue", "priced_orders")
    )


def aggregate_orders_and_units(sales: DataFrame, *group_keys: str) -> DataFrame:
    """Compute order totals and `quantity` per group."""
    return aggregate_orders(sales, *group_keys, quantity=F.sum("quantity"))


def preaggregate_supplier_products(star: Star) -> DataFrame:
    """Compute order totals and `quantity` per supplier id and product id.

    Materialize the result and pass it as `preaggregated` to save a fact table scan in both
    `aggregate_by_product` and `aggregate_by_supplier`.
    """
    return aggregate_orders_and_units(star.sales, *BY_SUPPLY)


def aggregate_by_product(
    star: Star, preaggregated: DataFrame | None = None
) -> DataFrame:
    """Compute units and revenue per sold product, along with its rating and review count."""
    sales = star.sales
    if preaggregated is not None:
        sales = preaggregated.withColumnRenamed("total_revenue", "total_price")
    product_totals = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        money_sum("total_price").alias("total_revenue"),
    )
    attributes = star.products.selectExpr(
        "product_id",
        "name as product_name",
        "category",
        "rating",
        "bigint(reviews) as review_count",
    )
    return product_totals.join(attributes, "product_id")


def aggregate_by_customer(
    star: Star, preaggregated: DataFrame | None = None
) -> DataFrame:
    """Compute spend, order count and average order value for each customer with sales."""
    attributes = star.customers.select(
        "customer_id", "first_name", "last_name", "country"
    )
    return (
        with_avg_order_value(
            preaggregated or aggregate_orders(star.sales, *BY_CUSTOMER)
        )
        .selectExpr(
            "customer_id",
            "total_revenue as total_spent",
            "total_orders as order_count",
            "avg_order_value",
        )
        .join(attributes, "customer_id")
    )


def aggregate_by_store(star: Star, preaggregated: DataFrame | None = None) -> DataFrame:
    """Compute revenue, order count and average order value for each store with sales."""
    attributes = star.stores.select(
        "store_id", "store_name", "store_city", "store_country"
    )
    store_totals = with_avg_order_value(
        preaggregated or aggregate_orders(star.sales, *BY_STORE)
    )
    return store_totals.join(attributes, "store_id")


def aggregate_by_supplier_product(
    star: Star, preaggregated: DataFrame | None = None
) -> DataFrame:
    """Compute order totals per supplier id and known product, along with the product's `price`."""
    totals = (
        preaggregate_supplier_products(star) if preaggregated is None else preaggregated
    )
    price_lookup = LookupSpec(
        star.products.select("product_id", "price"), ["product_id"], "inner"
    )
    return lookup(totals, price_lookup, costly=preaggregated is None)


def aggregate_by_supplier(
    star: Star, preaggregated: DataFrame | None = None
) -> DataFrame:
    """Compute revenue and order count per supplier, over the sales of known products.

    `avg_product_price` is the average list price, weighted by each product's order count.
    """
    attributes = star.suppliers.select(
        "supplier_id", "supplier_name", "supplier_country"
    )
    return (
        aggregate_by_supplier_product(star, preaggregated)
        .groupBy("supplier_id")
        .agg(
            *rollup_aggregates(),
            money_sum("price * total_orders").alias("listed_value"),
            expr("sum(if(price is null, 0, total_orders)) as listed_orders"),
        )
        .withColumn("avg_product_price", mean_amount("listed_value", "listed_orders"))
        .drop("listed_value", "listed_orders")
        .join(attributes, "supplier_id")
    )


def aggregate_by_month(star: Star, preaggregated: DataFrame | None = None) -> DataFrame:
    """Compute revenue, order count and average order value for each month with sales."""
    return roll_up_to_months(
        preaggregated or aggregate_orders(star.sales, *BY_DAY), star.dates
    )


def roll_up_to_months(daily_totals: DataFrame, dates: DataFrame) -> DataFrame:
    """Roll up order totals from `date_id` to year and month using the date dimension."""
    months = dates.select("date_id", "year", "month").dropna()
    return with_avg_order_value(
        daily_totals.join(months, "date_id")
        .groupBy("year", "month")
        .agg(*rollup_aggregates())
    )


def aggregate_by_day(star: Star) -> DataFrame:
    """Compute order totals for each date dimension row with sales and a non-null `full_date`."""
    return aggregate_orders(star.sales, "date_id").join(
        sale_date_lookup(star).members, "date_id"
    )


def sale_date_lookup(star: Star) -> LookupSpec:
    """Return an inner-join lookup that adds `full_date` to sales and drops those without one."""
    return LookupSpec(
        star.dates.select("date_id", "full_date").dropna(), ["date_id"], "inner"
    )
