"""Sales and customer breakdowns by category and location. Nulls form their own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillhouse.functions.money import money_sum, ratio
from tillhouse.plans import totals
from tillhouse.sources.tables import Star
from tillhouse.storage.scratch import pin


def category_revenue(star: Star) -> DataFrame:
    """Return the number of products sold, units sold and revenue per category."""
    return (
        totals.aggregate_by_product(star)
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum("total_quantity_sold").alias("total_quantity_sold"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )


def customers_by_country(star: Star) -> DataFrame:
    """Return the count and share of purchasing customers per country."""
    customer_counts = (
        totals.aggregate_by_customer(star)
        .groupBy("country")
        .agg(count("*").alias("customer_count"))
    )
    return _with_share(customer_counts, "customer_count", "customer_share")


def sales_by_city_country(star: Star) -> DataFrame:
    """Roll up revenue and orders by store city, country and grand total, as labelled in `grain`."""
    grain = "case grouping_id() when 0 then 'city' when 1 then 'country' else 'total' end as grain"
    location_totals = (
        totals.aggregate_by_store(star)
        .rollup("store_country", "store_city")
        .agg(expr(grain), *totals.rollup_aggregates())
        .select("grain", "store_country", "store_city", "total_revenue", "total_orders")
    )
    return _with_share(
        location_totals, "total_revenue", "revenue_share", of_rows="grain = 'total'"
    )


def sales_by_supplier_country(star: Star) -> DataFrame:
    """Return the supplier count, revenue, orders and revenue share per supplier country."""
    country_totals = (
        totals.aggregate_by_supplier(star)
        .groupBy("supplier_country")
        .agg(count("*").alias("supplier_count"), *totals.rollup_aggregates())
        .drop("priced_orders")
    )
    return _with_share(country_totals, "total_revenue", "revenue_share")


def _with_share(
    aggregated: DataFrame, measure: str, name: str, of_rows: str = "true"
) -> DataFrame:
    # The aggregates are used twice, so materialize them to scan the underlying sales only once.
    aggregated = pin(aggregated)
    grand_total = aggregated.filter(of_rows).select(F.sum(measure)).scalar()
    shares = aggregated.withColumn("_whole", grand_total).withColumn(
        name, ratio(measure, "_whole")
    )
    return shares.drop("_whole")
