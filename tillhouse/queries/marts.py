"""Queries that build the six marts from a warehouse extract, using their published column types."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import totals
from tillhouse.plans.marts import compute_mart
from tillhouse.schemas.marts import (
    CUSTOMERS,
    PRODUCTS,
    QUALITY,
    STORES,
    SUPPLIERS,
    TIME,
)
from tillhouse.sources.tables import Star


def mart_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold, revenue, rating, reviews, category revenue and rank per product."""
    return compute_mart(Star.open(spark, folder), PRODUCTS)


def mart_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's spend, orders, average order value, rank and country's buyer count."""
    return compute_mart(Star.open(spark, folder), CUSTOMERS)


def mart_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count and average order value per month."""
    return TIME.table.conform(totals.aggregate_by_month(Star.open(spark, folder)))


def mart_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count, average order value and rank per store."""
    return compute_mart(Star.open(spark, folder), STORES)


def mart_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count, sale-weighted average list price and rank per supplier."""
    return compute_mart(Star.open(spark, folder), SUPPLIERS)


def mart_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return rating, review count, units sold and revenue per product, ranked by rating."""
    return compute_mart(Star.open(spark, folder), QUALITY)
