"""Exact co-occurrence counts for item pairs that share at least two baskets, of any size.

Enumerating a basket's pairs is quadratic in its size, so it is only done up to a size threshold.
Pairs from larger baskets are never exploded into rows. Instead, items are hashed into buckets
(strips), and each pair of strips forms a tile that receives the large-basket lines for its items.
All co-occurrences of a pair then fall in one tile, whose task counts them locally and emits only
the pairs that occur more than once.

A pair is sent to a tile only if both items occur in large baskets. All others stay in the JVM.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from tillhouse.operators import pair_tiles
from tillhouse.operators.lookup import (
    LookupSpec,
    build_aggregate_lookup,
    lookup,
    ensure_size_estimate,
)
from tillhouse.operators.survivors import with_surrogate_key
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import pin

# Maximum number of lines in a basket whose pairs are enumerated directly.
SMALL_BASKET = 64
_LINES_PER_STRIP = 1_000_000
_LISTED_PAIRS_PER_TILE = 1_000_000

# Pickle the module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(pair_tiles)


def find_frequent_pairs(
    lines: DataFrame,
    basket: Sequence[str],
    item: str,
    size_threshold: int = SMALL_BASKET,
) -> DataFrame:
    """Return (`a`, `b`, `together`, `lift`) for all items a < b that share two or more baskets.

    `lines` may contain duplicates. The `basket` and `item` columns must be non-null, and `item`
    must be a bigint. `lift` is the ratio of observed co-occurrences to the number expected if the
    items were independent.
    """
    lines = lines.select(*basket, col(item).alias("item"))
    sizes = _compute_basket_sizes(lines, basket, size_threshold)
    basket_count, large_line_count = (
        sizes.agg(F.sum("baskets"), F.sum("size")).fillna(0).first()
    )
    if large_line_count:
        large_baskets = sizes.where("size is not null").select(*basket, "basket")
        small_basket_lines = lookup(
            lines, LookupSpec(large_baskets, basket, "left_anti")
        )
        large_basket_lines = lookup(
            lines, LookupSpec(large_baskets, basket, "inner")
        ).select("basket", "item")
        counts = _add_large_basket_counts(
            pin(large_basket_lines.distinct()),
            _count_small_basket_pairs(small_basket_lines, basket),
        )
    else:
        counts = _count_small_basket_pairs(lines, basket).where("together > 1")
    return _with_lift(pin(counts), basket_count)


def _compute_basket_sizes(
    lines: DataFrame, basket: Sequence[str], size_threshold: int
) -> DataFrame:
    """Return each large basket's surrogate key and `size`, plus one null row for all small ones."""
    sizes = lines.groupBy(*basket).agg(count("*").alias("size"))
    group_exprs = [
        expr(f"if(size > {size_threshold}, `{c}`, null) as `{c}`")
        for c in sizes.columns
    ]
    basket_counts = sizes.groupBy(*group_exprs).agg(count("*").alias("baskets"))
    return pin(with_surrogate_key(basket_counts, "basket"))


def _count_small_basket_pairs(lines: DataFrame, basket: Sequence[str]) -> DataFrame:
    """Count the pairs a <= b in small baskets. Self-pairs give each item's own basket count."""
    return (
        lines.groupBy(*basket)
        .agg(sort_array(collect_set("item")).alias("items"))
        .selectExpr("items", "posexplode(items) as (place, a)")
        .selectExpr("a", "explode(slice(items, place + 1, size(items))) as b")
        .groupBy("a", "b")
        .agg(count("*").alias("together"))
    )


def _add_large_basket_counts(large_lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Add large-basket counts to the small-basket counts in `listed`, keeping totals above one."""
    items = ensure_size_estimate(large_lines.select("item", lit(True)).distinct())
    flagged = lookup(
        listed,
        *(LookupSpec(items.toDF(side, f"{side}_in_large"), [side]) for side in "ab"),
        costly=True,
    ).selectExpr(*listed.columns, "(a_in_large and b_in_large) is true as may_grow")
    candidates = pin(flagged.where("may_grow or together > 1"))
    final_counts, partial_counts = (
        candidates.where(col("may_grow") == flag).drop("may_grow")
        for flag in (False, True)
    )
    # Use enough strips for about four tiles per task, and for both tile inputs to fit in memory.
    strips = max(
        isqrt(8 * get_shuffle_partitions(listed.sparkSession)),
        large_lines.count() // _LINES_PER_STRIP,
        isqrt(2 * partial_counts.count() // _LISTED_PAIRS_PER_TILE) + 1,
    )
    return final_counts.unionByName(_tiled_counts(large_lines, partial_counts, strips))


def _tiled_counts(large_lines: DataFrame, listed: DataFrame, strips: int) -> DataFrame:
    """Count large-basket pairs per tile, add the `listed` counts and keep totals above one."""

    def hash_to_strip(item: str) -> Column:
        return pmod(xxhash64(item), lit(strips))

    lines = large_lines.withColumn("strip", hash_to_strip("item"))
    lines_by_tile = (
        lookup(
            lines,
            build_aggregate_lookup(lines, ["basket"], filled=collect_set("strip")),
        )
        .selectExpr("* except (filled)", "explode(filled) as beside")
        .selectExpr(
            "* except (beside)", "least(strip, beside) x", "greatest(strip, beside) y"
        )
    )
    is_ordered = hash_to_strip("a") <= hash_to_strip("b")
    counts_by_tile = listed.select(
        when(is_ordered, col("a")).otherwise(col("b")).alias("one"),
        when(is_ordered, col("b")).otherwise(col("a")).alias("other"),
        "together",
    ).withColumns({"x": hash_to_strip("one"), "y": hash_to_strip("other")})

    # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
    num_partitions = get_shuffle_partitions(listed.sparkSession)
    line_groups, count_groups = (
        side.repartition(num_partitions, "x", "y").groupBy("x", "y")
        for side in (lines_by_tile, counts_by_tile)
    )
    return (
        line_groups.cogroup(count_groups)
        .applyInPandas(
            pair_tiles.count_tile, "one bigint, other bigint, together bigint"
        )
        .selectExpr("least(one, other) as a", "greatest(one, other) as b", "together")
    )


def _with_lift(counts: DataFrame, basket_count: int) -> DataFrame:
    item_counts = ensure_size_estimate(counts.where("a = b").select("a", "together"))
    pairs = lookup(
        counts.where("a < b"),
        LookupSpec(item_counts.toDF("a", "with_a"), ["a"]),
        LookupSpec(item_counts.toDF("b", "with_b"), ["b"]),
    )
    lift = f"double(together) * {basket_count}L / (double(with_a) * with_b) as lift"
    return pairs.selectExpr("a", "b", "together", lift)
