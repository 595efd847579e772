"""Product recommendations for each customer.

Customers mostly buy for the pets they own, so products are grouped by pet category (the `shelf`
column). A product's score for a customer is

    the customer's interest in its category * its share of that category's buyers
    + INTEREST_SMOOTHING * its share of all buyers

Interest is the number of products purchased in the category, plus `PET_PRIOR_WEIGHT` for the most
popular category among owners of the same pet type. This prior also covers cold-start customers.

Within a category, scores follow the bestseller list. The top recommendations are therefore among the
first unpurchased products in the customer's category lists and in the overall list. Only these
candidates are scored, which gives the same result as scoring every customer-product pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, row_number

from tillhouse.operators.combine import union_by_name
from tillhouse.operators.lookup import LookupSpec, build_aggregate_lookup, lookup
from tillhouse.operators.ranking import POSITION, with_row_number
from tillhouse.sources.tables import Star
from tillhouse.storage.scratch import pin

# Both weights are pseudo-counts of purchases.
PET_PRIOR_WEIGHT = 8.0
INTEREST_SMOOTHING = 4.0

_LIST_BOUNDS = ("list_start", "list_end")


def recommend_products(star: Star, top_n: int = 5) -> DataFrame:
    """Return each customer's top unpurchased products as (`customer_id`, `place`, `product_id`, `score`)."""
    customers = star.customers.select("customer_id", "pet_type").dropna(
        subset="customer_id"
    )
    purchases = pin(star.sales.select("customer_id", "product_id").dropna().distinct())
    bestsellers = _build_bestseller_lists(star.products, purchases)
    purchased_positions = pin(
        lookup(
            purchases.selectExpr("*", "explode(array(true, false)) as overall"),
            LookupSpec(customers, ["customer_id"], "inner"),
            LookupSpec(
                bestsellers.drop("list_share", "overall_share"),
                ["product_id", "overall"],
                "inner",
            ),
        ).drop("product_id")
    )
    candidates = _find_candidate_positions(
        _compute_interests(customers, purchased_positions, bestsellers),
        purchased_positions,
        top_n,
    )
    scored = lookup(
        candidates,
        LookupSpec(bestsellers.drop(*_LIST_BOUNDS), [POSITION], "inner"),
        costly=True,
    )
    score = expr(
        f"interest * list_share + {INTEREST_SMOOTHING}d * overall_share as score"
    )
    # A product can appear in both its category list and the overall list. The former has the full score.
    shortlist = _select_top_offers(
        scored.select("customer_id", "product_id", score), 2 * top_n
    )
    deduplicated = shortlist.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    return _select_top_offers(deduplicated, top_n)


def _select_top_offers(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` highest-scoring offers per customer.

    Spark applies the limit in each task first, which avoids shuffling all of a customer's rows.
    """
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        scored.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("customer_id", "place", "product_id", "score")
    )


def _build_bestseller_lists(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank each product overall and within its category. Each list is a contiguous position range."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    list_entries = (
        products.dropna(subset="product_id")
        .join(buyer_counts, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(buyers, 0) as buyers",
            "stack(2, true, null, false, pet_category) as (overall, shelf)",
        )
    )
    ranked = with_row_number(
        list_entries, [desc("overall"), "shelf", desc("buyers"), "product_id"]
    )
    list_stats = build_aggregate_lookup(
        ranked,
        ["overall", "shelf"],
        list_start=F.min(POSITION),
        list_end=F.max(POSITION),
        list_buyers=F.sum("buyers"),
    )
    all_buyers = ranked.filter("overall").select(F.sum("buyers")).scalar()
    return pin(
        lookup(ranked, list_stats)
        .withColumn("all_buyers", all_buyers)
        .selectExpr(
            "product_id",
            "overall",
            POSITION,
            *_LIST_BOUNDS,
            "buyers / greatest(list_buyers, 1) as list_share",
            "buyers / greatest(all_buyers, 1) as overall_share",
        )
    )


def _compute_interests(
    customers: DataFrame, purchased_positions: DataFrame, bestsellers: DataFrame
) -> DataFrame:
    """Return the lists to search per customer, with the `interest` in each (0 for the overall list)."""
    category_purchases = purchased_positions.filter("not overall")
    by_pet_type = category_purchases.groupBy("pet_type", *_LIST_BOUNDS).agg(
        count("*").alias("purchases")
    )
    top_category = expr(
        "max_by(struct(list_start, list_end), struct(purchases, -list_start))"
    )
    favourites = lookup(
        customers,
        build_aggregate_lookup(by_pet_type, ["pet_type"], favourite=top_category),
    )
    overall_size = bestsellers.filter("overall").count()
    interest_components = [
        category_purchases.selectExpr("customer_id", *_LIST_BOUNDS, "1d as interest"),
        favourites.filter("favourite is not null").selectExpr(
            "customer_id", "favourite.*", f"{PET_PRIOR_WEIGHT}d as interest"
        ),
        customers.selectExpr(
            "customer_id",
            "1L as list_start",
            f"{overall_size}L as list_end",
            "0d as interest",
        ),
    ]
    interests = (
        union_by_name(interest_components)
        .groupBy("customer_id", *_LIST_BOUNDS)
        .agg(F.sum("interest").alias("interest"))
    )
    return pin(interests)


def _find_candidate_positions(
    interests: DataFrame, purchased_positions: DataFrame, top_n: int
) -> DataFrame:
    """Return a superset of the first `top_n` unpurchased positions in each of a customer's lists.

    Lists are scanned in pages. The first page is always read, as is any page that follows one with
    fewer than `top_n` unpurchased products. The work is therefore linear in a customer's purchases,
    and is distributed across tasks even for a customer who has purchased nearly every product.
    """
    page_size = 2 * top_n
    page_start = expr(f"{POSITION} - ({POSITION} - list_start) % {page_size}")
    purchased_positions = purchased_positions.withColumn("page_start", page_start)
    next_pages = (
        purchased_positions.groupBy("customer_id", *_LIST_BOUNDS, "page_start")
        .agg(count("*").alias("taken"))
        .filter(
            f"{page_size} - taken < {top_n} and page_start + {page_size} <= list_end"
        )
        .selectExpr(
            "customer_id", *_LIST_BOUNDS, f"page_start + {page_size} as page_start"
        )
    )
    pages = interests.withColumn("page_start", col("list_start")).unionByName(
        lookup(
            next_pages,
            LookupSpec(interests, ["customer_id", *_LIST_BOUNDS], "inner"),
            costly=True,
        )
    )
    purchased_by_page = purchased_positions.groupBy("customer_id", "page_start").agg(
        collect_list(POSITION).alias("taken")
    )
    page_positions = (
        f"sequence(page_start, least(page_start + {page_size - 1}, list_end))"
    )
    unpurchased = (
        f"if(taken is null, {page_positions}, array_except({page_positions}, taken))"
    )
    return pages.join(
        purchased_by_page, ["customer_id", "page_start"], "left"
    ).selectExpr(
        "customer_id",
        "interest",
        f"explode(slice({unpurchased}, 1, {top_n})) as {POSITION}",
    )
