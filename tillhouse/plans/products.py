"""Product analytics: ABC classification, market basket analysis and price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, lead, row_number, when

from tillhouse.functions.missing import all_not_null
from tillhouse.functions.money import ratio
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.ranking import with_running_total
from tillhouse.plans import totals
from tillhouse.plans.staging import cast_staging_columns
from tillhouse.sources.tables import Star

_BASKET_KEY = ("customer_id", "store_id", "date_id")
# Cumulative revenue cutoffs for classes A and B, in percent.
_CLASS_A, _CLASS_B = 80, 95


def compute_abc_classes(star: Star) -> DataFrame:
    """Classify products with positive revenue by cumulative revenue share, highest revenue first.

    Class A is the smallest set covering 80% of revenue, B extends it to 95%, and C is the rest.
    """
    product_totals = totals.aggregate_by_product(star).filter("total_revenue > 0")
    running_totals = with_running_total(
        product_totals.withColumn("cents", expr("bigint(total_revenue * 100)")),
        [desc("cents"), "product_id"],
        "cents",
    )
    preceding_percent = (
        "cast(running_total - cents as decimal(20)) * 100 div grand_total"
    )
    abc_class = (
        when(expr(preceding_percent) < _CLASS_A, "A")
        .when(expr(preceding_percent) < _CLASS_B, "B")
        .otherwise("C")
    )
    return running_totals.select(
        "product_id",
        "product_name",
        "category",
        "total_revenue",
        ratio("running_total", "grand_total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def find_copurchased_products(sales: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets (same customer, store and day)."""
    line_items = sales.filter(all_not_null(*_BASKET_KEY, "product_id"))
    pairs = find_frequent_pairs(line_items, _BASKET_KEY, "product_id")
    return pairs.toDF("product_a", "product_b", "basket_count", "lift")


def build_price_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of list prices; `valid_to` is exclusive and null if current.

    A product's daily price is its highest staged price that day. Each window partition has one
    row per day, regardless of sales volume.
    """
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    daily_prices = (
        cast_staging_columns(staging, "sale_date")
        .filter(all_not_null("sale_product_id", "product_price", "sale_date"))
        .groupBy(expr("sale_product_id as product_id"), expr("sale_date as valid_from"))
        .agg(F.max("product_price").alias("price"))
    )
    changes = daily_prices.withColumn(
        "before", lag("price").over(product_window)
    ).filter("not (price <=> before)")
    return changes.select(
        "product_id",
        row_number().over(product_window).alias("version"),
        "price",
        "valid_from",
        lead("valid_from").over(product_window).alias("valid_to"),
    )
