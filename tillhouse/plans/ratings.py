"""Rating and review analysis for products with sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, when

from tillhouse.operators.combine import create_literal_df
from tillhouse.operators.ranking import get_top_n
from tillhouse.plans import totals
from tillhouse.sources.tables import Star
from tillhouse.storage.scratch import pin

_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "rating", "review_count")


def rating_extremes(star: Star) -> DataFrame:
    """Return the highest-rated and lowest-rated sold products, including ties."""
    rated_products = pin(
        totals.aggregate_by_product(star)
        .filter("rating is not null")
        .select(*_PRODUCT_COLUMNS)
    )
    min_rating, max_rating = rated_products.agg(
        F.min("rating"), F.max("rating")
    ).first()
    rating = col("rating")
    labels = array(
        when(rating == max_rating, "highest"), when(rating == min_rating, "lowest")
    )
    return (
        rated_products.filter(rating.isin(min_rating, max_rating))
        .select(explode(labels).alias("extreme"), *_PRODUCT_COLUMNS)
        .filter("extreme is not null")
    )


def most_reviewed_products(star: Star, n: int = 10) -> DataFrame:
    """Return the top `n` sold products by review count."""
    reviewed_products = (
        totals.aggregate_by_product(star)
        .filter("review_count is not null")
        .select(*_PRODUCT_COLUMNS)
    )
    return get_top_n(reviewed_products, n, "review_count", "product_id", "review_rank")


def compute_rating_volume_correlation(star: Star) -> DataFrame:
    """Compute the Pearson correlation between rating and units sold, overall and per category.

    It is null if either variable is constant. The overall row is returned even for empty input.
    """
    observations = (
        totals.aggregate_by_product(star)
        .filter("rating is not null and total_quantity_sold is not null")
        .selectExpr(
            "stack(2, 'all', null, 'category', category) as (scope, category)",
            "double(rating) as x",
            "double(total_quantity_sold) as y",
        )
    )
    overall_placeholder = create_literal_df(
        star.spark, [{"scope": "all"}], observations.schema.toDDL()
    )
    # Rounding error can give a constant column a nonzero variance, so compare min and max instead.
    correlation_expr = """
        if(min(x) < max(x) and min(y) < max(y),
           greatest(-1, least(1, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))),
           null) as correlation
    """
    return (
        observations.unionByName(overall_placeholder)
        .groupBy("scope", "category")
        .agg(count("x").alias("product_count"), expr(correlation_expr))
    )
