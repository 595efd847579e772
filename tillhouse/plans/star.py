"""Build the star schema from typed staging.

Validation is lenient: null ids, unparseable dates and missing amounts are kept as nulls. A sale is
dropped only if its store or supplier natural key contains a null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, month, year

from tillhouse.concurrency import once, map_concurrently
from tillhouse.functions.conversion import convert
from tillhouse.functions.dates import calendar_parts, date_key
from tillhouse.functions.missing import all_not_null
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.operators.ranking import with_row_number
from tillhouse.operators.survivors import deduplicate_by_completeness
from tillhouse.plans import totals
from tillhouse.schemas.flat import STAGE_TYPED
from tillhouse.schemas.star import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    FACT_SALES,
    TABLES,
)
from tillhouse.schemas.table import Table
from tillhouse.sources.tables import Star
from tillhouse.storage.tables import Transaction

# Customer, seller and product ids come from the tills. Stores and suppliers get surrogate keys.
SOURCE_KEY_DIMENSIONS = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT)
SURROGATE_KEY_DIMENSIONS = (DIM_STORE, DIM_SUPPLIER)
_NATURAL_KEY_COLUMNS = (*DIM_STORE.natural_key, *DIM_SUPPLIER.natural_key)


def write_star(staging: DataFrame, txn: Transaction) -> None:
    """Overwrite all seven tables. Facts take store and supplier ids from the stored dimensions."""

    @once
    def materialize(table: Table) -> DataFrame:
        if table is FACT_SALES:
            df = fact_sales(staging, materialize(DIM_STORE), materialize(DIM_SUPPLIER))
        else:
            df = build_dimension(staging, table)
        return txn.replace(table.name, df)

    map_concurrently(txn.spark, materialize, TABLES)


def build_dimension(staging: DataFrame, table: Table) -> DataFrame:
    """Build one of the six dimensions, keeping the most complete staging row for each member.

    A null id or name also counts as a member. Store and supplier surrogate keys are assigned from 1
    in natural key order, so they are deterministic for a given input.
    """
    if table is DIM_DATE:
        return _build_date_dimension(staging)
    if table in SOURCE_KEY_DIMENSIONS:
        return deduplicate_by_completeness(
            select_dimension_attributes(staging, table), table.key
        )
    members = deduplicate_by_completeness(
        select_dimension_attributes(staging, table), table.natural_key
    )
    return table.conform(with_row_number(members, table.natural_key, table.key[0]))


def select_dimension_attributes(
    staging: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Select a dimension's attributes from staging, renamed to the dimension's column names."""
    entity = table.name.removeprefix("dim_")
    alias_exprs = [
        f"{source_column} as {column}"
        for column in table.columns
        for source_column in (f"sale_{column}", f"{entity}_{column}", column)
        if source_column in STAGE_TYPED.columns
    ]
    return staging.selectExpr(*alias_exprs, *extra_columns)


def fact_sales(
    staging: DataFrame, stores: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Build the fact table. The dimensions must hold each staged store and supplier exactly once."""
    lookup_specs = [
        LookupSpec(dimension.select(*table.natural_key, *table.key), table.natural_key)
        for table, dimension in zip(SURROGATE_KEY_DIMENSIONS, (stores, suppliers))
    ]
    return FACT_SALES.conform(
        lookup(_select_facts_with_natural_keys(staging), *lookup_specs)
    )


def denormalize_sales(star: Star) -> DataFrame:
    """Join each fact to the dimension attributes used to validate a load."""
    return lookup(
        star.sales,
        LookupSpec(star.dates.select("date_id", "full_date"), DIM_DATE.key),
        LookupSpec(
            star.customers.selectExpr("customer_id", "email customer_email"),
            DIM_CUSTOMER.key,
        ),
        LookupSpec(
            star.sellers.selectExpr("seller_id", "email seller_email"), DIM_SELLER.key
        ),
        LookupSpec(
            star.products.selectExpr("product_id", "price product_price"),
            DIM_PRODUCT.key,
        ),
        *(
            LookupSpec(star.read(t).select(*t.key, *t.natural_key), t.key)
            for t in SURROGATE_KEY_DIMENSIONS
        ),
    )


def aggregate_staging_by_month(staging: DataFrame) -> DataFrame:
    """Compute the star's monthly order totals directly from `staging`, in a single pass.

    Sales are pre-aggregated by raw date string, so each distinct string is parsed only once.
    """
    sales = staging.filter(all_not_null(*_NATURAL_KEY_COLUMNS)).selectExpr(
        "sale_date", "sale_total_price as total_price"
    )
    parsed_date = convert("sale_date", "date")
    monthly_totals = (
        totals.aggregate_orders(sales, "sale_date")
        .groupBy(year(parsed_date).alias("year"), month(parsed_date).alias("month"))
        .agg(*totals.rollup_aggregates(), count(parsed_date).alias("days"))
    )
    return totals.with_avg_order_value(monthly_totals.filter("days > 0").drop("days"))


def build_star_view(staging: DataFrame) -> Star:
    """Build an unmaterialized star over `staging`, for reports by customer, seller or product.

    Its sales omit store and supplier ids, which avoids generating those surrogate keys.
    """
    return Star(
        staging.sparkSession,
        lambda table: (
            _select_facts_with_natural_keys(staging)
            if table is FACT_SALES
            else build_dimension(staging, table)
        ),
    )


def _select_facts_with_natural_keys(staging: DataFrame) -> DataFrame:
    """Select the fact rows, with store and supplier still identified by natural key."""
    return (
        staging.filter(all_not_null(*_NATURAL_KEY_COLUMNS))
        .withColumn("sale_day", convert("sale_date", "date"))
        .withColumn("date_id", date_key("sale_day"))
        .selectExpr(
            "id as sale_id",
            "sale_customer_id as customer_id",
            "sale_seller_id as seller_id",
            "sale_product_id as product_id",
            "date_id",
            "sale_quantity as quantity",
            "sale_total_price as total_price",
            *_NATURAL_KEY_COLUMNS,
        )
    )


def _build_date_dimension(staging: DataFrame) -> DataFrame:
    # Parse each distinct string once. Different strings may parse to the same date, or to null.
    date_strings = staging.select("sale_date").distinct()
    days = date_strings.select(
        convert("sale_date", "date").alias("full_date")
    ).distinct()
    return DIM_DATE.conform(days.withColumns(calendar_parts("full_date")))
