"""Build the six reporting marts from the star schema.

Amounts are computed and ranked as exact decimals; `Table.conform` casts them to the doubles that
most stores use. Ranks start at 1 in descending order: ties share a rank, and nulls tie for last.
Ranked marts also have a `position` column, the row number ordered by rank and then id.

Row numbering materializes a mart in scratch storage, so later reads never rescan the sales.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillhouse.concurrency import once, map_concurrently
from tillhouse.functions.money import money_sum
from tillhouse.operators.lookup import build_aggregate_lookup, lookup
from tillhouse.operators.ranking import with_row_number, with_rank
from tillhouse.plans import totals
from tillhouse.plans.totals import BY_CUSTOMER, BY_DAY, BY_STORE, BY_SUPPLY
from tillhouse.schemas import marts
from tillhouse.schemas.marts import Mart
from tillhouse.sources.tables import Star
from tillhouse.storage.scratch import pin


def build_product_mart(product_totals: DataFrame) -> DataFrame:
    """Rank sold products by units and add the total revenue of each product's category."""
    ranked = with_rank(
        product_totals, "total_quantity_sold", "product_id", "sales_rank"
    )
    category_revenue = build_aggregate_lookup(
        ranked, ["category"], category_total_revenue=money_sum("total_revenue")
    )
    return lookup(ranked, category_revenue).withColumnsRenamed(
        {"rating": "avg_rating", "review_count": "total_reviews"}
    )


def build_quality_mart(product_totals: DataFrame) -> DataFrame:
    """Rank sold products by rating."""
    return with_rank(product_totals, "rating", "product_id", "quality_rank")


def build_customer_mart(customer_totals: DataFrame) -> DataFrame:
    """Rank customers with purchases by spend and add the count of such customers per country."""
    ranked = with_rank(customer_totals, "total_spent", "customer_id", "customer_rank")
    return lookup(
        ranked,
        build_aggregate_lookup(ranked, ["country"], customers_in_country=count("*")),
    )


def build_store_mart(store_totals: DataFrame) -> DataFrame:
    """Rank stores by revenue."""
    return with_rank(store_totals, "total_revenue", "store_id", "store_rank")


def build_supplier_mart(supplier_totals: DataFrame) -> DataFrame:
    """Rank suppliers by revenue."""
    return with_rank(supplier_totals, "total_revenue", "supplier_id", "supplier_rank")


def time_mart(month_totals: DataFrame) -> DataFrame:
    """Return the months with sales, with a chronological `position` and no rank."""
    return with_row_number(month_totals, ["year", "month"])


def compute_marts(
    star: Star,
    requested_marts: Iterable[Mart] = marts.MARTS,
    summed: Mapping[tuple[str, ...], DataFrame] | None = None,
) -> dict[Mart, DataFrame]:
    """Compute marts concurrently. The three product-based marts share one scan of the sales.

    The scan is skipped for any grain with precomputed totals in `summed`.
    """
    requested_marts = list(requested_marts)
    get_precomputed = (summed or {}).get
    product_marts = {marts.PRODUCTS, marts.QUALITY, marts.SUPPLIERS}.intersection(
        requested_marts
    )

    @once
    def get_supply_totals() -> DataFrame | None:
        if get_precomputed(BY_SUPPLY) is None and len(product_marts) > 1:
            return pin(totals.preaggregate_supplier_products(star))
        return get_precomputed(BY_SUPPLY)

    builders = {
        marts.PRODUCTS: lambda: build_product_mart(
            totals.aggregate_by_product(star, get_supply_totals())
        ),
        marts.QUALITY: lambda: build_quality_mart(
            totals.aggregate_by_product(star, get_supply_totals())
        ),
        marts.SUPPLIERS: lambda: build_supplier_mart(
            totals.aggregate_by_supplier(star, get_supply_totals())
        ),
        marts.CUSTOMERS: lambda: build_customer_mart(
            totals.aggregate_by_customer(star, get_precomputed(BY_CUSTOMER))
        ),
        marts.STORES: lambda: build_store_mart(
            totals.aggregate_by_store(star, get_precomputed(BY_STORE))
        ),
        marts.TIME: lambda: time_mart(
            totals.aggregate_by_month(star, get_precomputed(BY_DAY))
        ),
    }
    return map_concurrently(star.spark, lambda mart: builders[mart](), requested_marts)


def compute_mart(star: Star, mart: Mart) -> DataFrame:
    """Compute one mart and conform it to its published schema."""
    return mart.table.conform(compute_marts(star, [mart])[mart])
