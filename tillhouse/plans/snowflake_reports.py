"""Reports over the snowflake's dimension hierarchies. Sales with no dimension match are kept."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, quarter, year

from tillhouse.functions.missing import all_non_empty
from tillhouse.functions.money import money_sum
from tillhouse.operators.lookup import LookupSpec, lookup, ensure_size_estimate
from tillhouse.plans.staging import cast_staging_columns, parse_valid_sales
from tillhouse.schemas import snowflake as model
from tillhouse.schemas.table import Table
from tillhouse.storage.tables import Snapshot

_TOTAL_COLUMNS = ("total_orders", "total_quantity", "total_revenue")


def compute_monthly_store_sales(snowflake: Snapshot) -> DataFrame:
    """Compute orders, units and revenue per month and store name from a snowflake snapshot."""
    months = snowflake.read(model.DIM_DATE.name).selectExpr(
        "date_id", "int(year) as year", "int(month) as month"
    )
    sales = lookup(
        snowflake.read(model.FACT_SALES.name), LookupSpec(months, ["date_id"])
    )
    store_names = snowflake.read(model.DIM_STORE.name).selectExpr(
        "store_id", "name as store_name"
    )
    return (
        _aggregate_sales(sales, "year", "month", "store_id")
        .join(store_names, "store_id", "left")
        .select("year", "month", "store_name", *_TOTAL_COLUMNS)
    )


def compute_weekday_sales(snowflake: Snapshot) -> DataFrame:
    """Compute orders, units and revenue per product category and day of week (0 is Sunday)."""

    def build_dimension_lookup(table: Table, attribute: str) -> LookupSpec:
        return LookupSpec(
            snowflake.read(table.name).select(*table.key, attribute), table.key
        )

    sales = lookup(
        snowflake.read(model.FACT_SALES.name),
        build_dimension_lookup(model.DIM_DATE, "day_of_week"),
        build_dimension_lookup(model.DIM_PRODUCT, "category_id"),
    )
    categories = snowflake.read(model.DIM_PRODUCT_CATEGORY.name)
    return (
        _aggregate_sales(sales, "category_id", "day_of_week")
        .join(categories, "category_id", "left")
        .select("category_name", "day_of_week", *_TOTAL_COLUMNS)
    )


def compute_sales_by_origin(staging: DataFrame) -> DataFrame:
    """Compute orders and revenue per quarter and supplier location, including unknown locations.

    Follows the same relationships as the stored model (product, supplier, city, country), but
    derives them from the nine staging columns involved instead of building the tables.
    """
    product_suppliers = (
        cast_staging_columns(
            staging.filter(all_non_empty("supplier_name")), "sale_product_id"
        )
        .groupBy(col("sale_product_id").alias("product_id"))
        .agg(F.min("supplier_name").alias("supplier_name"))
    )
    supplier_locations = (
        staging.filter(
            all_non_empty("supplier_name", "supplier_city", "supplier_country")
        )
        .groupBy("supplier_name")
        .agg(expr("min(struct(supplier_country, supplier_city)) as place"))
        .selectExpr(
            "supplier_name",
            "place.supplier_country as country_name",
            "place.supplier_city as city_name",
        )
    )
    quarterly_product_sales = (
        parse_valid_sales(staging)
        .groupBy(
            "product_id",
            year("sale_date").alias("year"),
            quarter("sale_date").alias("quarter"),
        )
        .agg(count("*").alias("orders"), money_sum("total_price").alias("revenue"))
        .join(product_suppliers, "product_id", "left")
    )
    return (
        lookup(
            quarterly_product_sales,
            LookupSpec(ensure_size_estimate(supplier_locations), ["supplier_name"]),
            costly=True,
        )
        .groupBy("country_name", "city_name", "year", "quarter")
        .agg(
            F.sum("orders").alias("total_orders"),
            money_sum("revenue").alias("total_revenue"),
        )
    )


def _aggregate_sales(sales: DataFrame, *group_keys: str) -> DataFrame:
    totals = sales.groupBy(*group_keys).agg(
        count("*"), F.sum("quantity"), money_sum("total_price")
    )
    return totals.toDF(*group_keys, *_TOTAL_COLUMNS)
