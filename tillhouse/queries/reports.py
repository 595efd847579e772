"""Reporting queries over a warehouse extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import decimals_to_doubles
from tillhouse.plans import (
    breakdowns,
    customers,
    leaders,
    products,
    ratings,
    stores,
    suppliers,
    trends,
)
from tillhouse.sources.tables import Star


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return decimals_to_doubles(leaders.top_products(Star.open(spark, folder)))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers who spent the most."""
    return decimals_to_doubles(leaders.top_customers(Star.open(spark, folder)))


def top_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five stores by revenue."""
    return decimals_to_doubles(leaders.top_stores(Star.open(spark, folder)))


def top_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five suppliers by revenue."""
    return decimals_to_doubles(leaders.get_top_suppliers(Star.open(spark, folder)))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, order count and customer count per seller, ranked within each country."""
    return decimals_to_doubles(leaders.seller_performance(Star.open(spark, folder)))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate distinct products sold, units and revenue by product category."""
    return decimals_to_doubles(breakdowns.category_revenue(Star.open(spark, folder)))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of purchasing customers by country."""
    return breakdowns.customers_by_country(Star.open(spark, folder))


def sales_by_city_country(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by store country and city, with subtotals."""
    return decimals_to_doubles(
        breakdowns.sales_by_city_country(Star.open(spark, folder))
    )


def sales_by_supplier_country(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by supplier country."""
    return decimals_to_doubles(
        breakdowns.sales_by_supplier_country(Star.open(spark, folder))
    )


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly and yearly revenue, order count and average order value."""
    return decimals_to_doubles(trends.sales_trend(Star.open(spark, folder)))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compute period-over-period and year-over-year revenue change by month, quarter and year."""
    return decimals_to_doubles(trends.period_comparison(Star.open(spark, folder)))


def category_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seasonal index for each category and month of the year."""
    return trends.compute_category_seasonality(Star.open(spark, folder))


def rating_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest- and lowest-rated products among those with sales."""
    return decimals_to_doubles(ratings.rating_extremes(Star.open(spark, folder)))


def rating_volume_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between rating and units sold, overall and per category."""
    return ratings.compute_rating_volume_correlation(Star.open(spark, folder))


def most_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by review count among those with sales."""
    return decimals_to_doubles(ratings.most_reviewed_products(Star.open(spark, folder)))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each customer."""
    return customers.compute_rfm_scores(Star.open(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer cohort retention and revenue by months since first purchase."""
    return decimals_to_doubles(
        customers.compute_cohort_retention(Star.open(spark, folder))
    )


def store_discounts_and_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's discount rate against list price and its refund totals."""
    return stores.compute_discounts_and_refunds(Star.open(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue: top 80%, next 15% and the rest."""
    return products.compute_abc_classes(Star.open(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets."""
    return products.find_copurchased_products(Star.open(spark, folder).sales)


def supplier_product_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute list price statistics over each supplier's distinct products."""
    return suppliers.compute_product_price_stats(Star.open(spark, folder))


def supplier_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve duplicate supplier records into entities and compute revenue per entity."""
    return suppliers.resolve_supplier_identities(Star.open(spark, folder))
