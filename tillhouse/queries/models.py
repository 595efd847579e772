"""Approximate aggregations and machine learning queries on a warehouse extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.offers import recommend_products
from tillhouse.learning.segments import segment_customers
from tillhouse.learning.volume import expected_volumes
from tillhouse.plans import estimates
from tillhouse.plans.customers import compute_rfm_metrics
from tillhouse.plans.trends import compute_monthly_category_revenue
from tillhouse.sources.tables import Star


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct customer count for each store country, per month and overall."""
    return estimates.estimate_distinct_customers(Star.open(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per store."""
    return estimates.estimate_order_value_quantiles(Star.open(spark, folder).sales)


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the heavy hitters in sales: customers, sellers, products, stores and suppliers."""
    return estimates.estimate_frequent_keys(Star.open(spark, folder).sales)


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(compute_rfm_metrics(Star.open(spark, folder)))


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's revenue for the next twelve months from trend and seasonality."""
    return forecast_revenue(compute_monthly_category_revenue(Star.open(spark, folder)))


def sales_volume_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's units sold from its rating, price and review count."""
    return expected_volumes(Star.open(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five products to each customer, excluding those already purchased."""
    return recommend_products(Star.open(spark, folder))
