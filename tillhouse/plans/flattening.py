"""Denormalize the snowflake schema into a star schema so marts and reports run on either model.

Each dimension is joined to its parent tables. The snowflake schema links suppliers to products
rather than to sales, so each sale gets its product's supplier. No rows are dropped: unmatched
foreign keys produce nulls.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format, lit

from tillhouse.operators.lookup import LookupSpec, lookup, ensure_size_estimate
from tillhouse.schemas import snowflake, star
from tillhouse.schemas.table import Table

TableReader = Callable[[Table], DataFrame]


def build_star_table(read: TableReader, table: Table) -> DataFrame:
    """Build one star schema table from the snowflake tables loaded by `read`."""
    builders = {
        star.DIM_CUSTOMER: lambda: _flatten_customers(read),
        star.DIM_SELLER: lambda: lookup(
            read(snowflake.DIM_SELLER), _country_lookup(read)
        ),
        star.DIM_PRODUCT: lambda: _flatten_products(read),
        star.DIM_STORE: lambda: _flatten_businesses(read, snowflake.DIM_STORE, "store"),
        star.DIM_SUPPLIER: lambda: _flatten_businesses(
            read, snowflake.DIM_SUPPLIER, "supplier"
        ),
        star.DIM_DATE: lambda: read(snowflake.DIM_DATE),
        star.FACT_SALES: lambda: _flatten_sales(read),
    }
    return table.conform(builders[table]())


def _flatten_sales(read: TableReader) -> DataFrame:
    return lookup(
        read(snowflake.FACT_SALES),
        _parent_lookup(read, snowflake.DIM_PRODUCT, "supplier_id"),
    )


def _flatten_customers(read: TableReader) -> DataFrame:
    pet_lookup = _parent_lookup(
        read, snowflake.DIM_PET, "pet_type", "pet_name", "pet_breed"
    )
    return lookup(read(snowflake.DIM_CUSTOMER), _country_lookup(read), pet_lookup)


def _flatten_products(read: TableReader) -> DataFrame:
    """Denormalize products. The star stores dates as text; the snowflake has no `pet_category`."""
    products = lookup(
        read(snowflake.DIM_PRODUCT),
        _parent_lookup(
            read, snowflake.DIM_PRODUCT_CATEGORY, "category_name as category"
        ),
        _parent_lookup(read, snowflake.DIM_BRAND, "brand_name as brand"),
    )
    formatted_dates = {
        column: date_format(column, "M/d/yyyy")
        for column in ("release_date", "expiry_date")
    }
    return products.withColumns({**formatted_dates, "pet_category": lit(None)})


def _flatten_businesses(read: TableReader, table: Table, prefix: str) -> DataFrame:
    locations = lookup(read(snowflake.DIM_CITY), _country_lookup(read)).selectExpr(
        "city_id", "city_name as city", "state", "country"
    )
    enriched = lookup(
        read(table), LookupSpec(ensure_size_estimate(locations), ["city_id"])
    )
    return enriched.withColumnsRenamed(
        {
            column: f"{prefix}_{column}"
            for column in enriched.columns
            if column not in table.key
        }
    )


def _country_lookup(read: TableReader) -> LookupSpec:
    return _parent_lookup(read, snowflake.DIM_COUNTRY, "country_name as country")


def _parent_lookup(read: TableReader, table: Table, *attributes: str) -> LookupSpec:
    return LookupSpec(read(table).selectExpr(*table.key, *attributes), table.key)
