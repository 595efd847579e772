"""Supplier price statistics and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.missing import all_non_empty
from tillhouse.functions.money import mean_amount, money_sum, money_sum_or_zero
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import build_aggregate_lookup, lookup
from tillhouse.plans import totals
from tillhouse.sources.tables import Star
from tillhouse.storage.scratch import pin

_IDENTIFIERS = ("supplier_name", "supplier_email", "supplier_phone")


def compute_product_price_stats(star: Star) -> DataFrame:
    """Compute the average, minimum and maximum list price of each supplier's distinct products."""
    price_stats = (
        totals.aggregate_by_supplier_product(star)
        .groupBy("supplier_id")
        .agg(
            count("*").alias("product_count"),
            count("price").alias("priced"),
            money_sum("price").alias("summed"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    return price_stats.join(star.suppliers, "supplier_id").select(
        "supplier_id",
        "supplier_name",
        "product_count",
        mean_amount("summed", "priced").cast("double").alias("avg_price"),
        "min_price",
        "max_price",
    )


def resolve_supplier_identities(star: Star) -> DataFrame:
    """Group supplier records that are transitively linked by a shared name, email or phone.

    Each record gets its group's id (the minimum supplier id), size and total revenue.
    """
    components = connected_components(_build_identifier_edges(star.suppliers)).toDF(
        "supplier_id", "root"
    )
    group_members = pin(
        star.suppliers.join(components, "supplier_id", "left")
        .join(totals.aggregate_orders(star.sales, "supplier_id"), "supplier_id", "left")
        .selectExpr(
            "supplier_id", "coalesce(root, supplier_id) as group_id", "total_revenue"
        )
    )
    group_totals = build_aggregate_lookup(
        group_members,
        ["group_id"],
        group_size=count("*"),
        group_revenue=money_sum_or_zero("total_revenue"),
    )
    return lookup(group_members, group_totals).drop("total_revenue")


def _build_identifier_edges(suppliers: DataFrame) -> DataFrame:
    """Link each record to the minimum supplier id sharing each identifier (at most three edges)."""
    identifiers = suppliers.unpivot(
        "supplier_id", _IDENTIFIERS, "kind", "value"
    ).filter(all_non_empty("value"))
    min_id_lookup = build_aggregate_lookup(
        identifiers, ["kind", "value"], first_holder=F.min("supplier_id")
    )
    return lookup(identifiers, min_id_lookup).select("supplier_id", "first_holder")
