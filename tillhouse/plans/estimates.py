"""Approximate aggregations using mergeable sketches, where exact ones would shuffle every sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.plans import totals
from tillhouse.sources.tables import Star

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# With this many counters, a key's count is off by less than 0.1% of all rows.
_NUM_COUNTERS = 3000
# This threshold includes every key with at least 1% of the rows and excludes any with under 0.5%.
_MIN_FREQUENT_SHARE = 0.0075
_MAX_FREQUENT_KEYS = 200
# Per-task sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256

_KEY_COLUMNS = ("customer_id", "seller_id", "product_id", "store_id", "supplier_id")


def estimate_distinct_customers(star: Star) -> DataFrame:
    """Count orders and estimate distinct customers per store country and month.

    A null `month_start` marks the rollup over all months, computed by merging the monthly sketches.
    """
    country_lookup = LookupSpec(
        star.stores.select("store_id", "store_country"), ["store_id"], "inner"
    )
    monthly_sketches = (
        lookup(
            star.sales.filter("customer_id is not null"),
            totals.sale_date_lookup(star),
            country_lookup,
        )
        .groupBy("store_country", trunc("full_date", "month").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", _HLL_PRECISION).alias("sketch"),
        )
    )
    return (
        monthly_sketches.selectExpr("*", "explode(array(month, null)) as month_start")
        .groupBy("store_country", "month_start")
        .agg(
            F.sum("orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per store. Each is an observed value."""
    quantiles = percentile_approx("total_price", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        sales.filter("total_price is not null")
        .groupBy("store_id")
        .agg(count("*").alias("priced_orders"), quantiles.alias("q"))
        .selectExpr(
            "store_id", "priced_orders", "q[0] as p50", "q[1] as p90", "q[2] as p99"
        )
    )


def estimate_frequent_keys(sales: DataFrame) -> DataFrame:
    """Find heavy hitters (keys in about 1% or more of all sales) in a single pass."""
    bucketed_sales = sales.withColumn(
        "merge_group", spark_partition_id() % _MERGE_GROUPS
    )
    sketches = bucketed_sales.groupBy("merge_group").agg(
        count("*").alias("sales"),
        *(
            expr(f"approx_top_k_accumulate({key}, {_NUM_COUNTERS}) as {key}")
            for key in _KEY_COLUMNS
        ),
    )
    merged_sketch = f"approx_top_k_combine(sketch, {_NUM_COUNTERS})"
    return (
        sketches.unpivot("sales", _KEY_COLUMNS, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("sales").alias("sales"),
            expr(
                f"approx_top_k_estimate({merged_sketch}, {_MAX_FREQUENT_KEYS}) as top"
            ),
        )
        .selectExpr("column_name", "sales", "inline(top) as (key_value, approx_rows)")
        .filter(
            f"key_value is not null and approx_rows >= {_MIN_FREQUENT_SHARE} * sales"
        )
        .drop("sales")
    )
