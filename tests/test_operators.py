"""Distributed operators match naive reference implementations without a single-task bottleneck."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    desc,
    input_file_name,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tests.support import assert_same_rows, make_df, get_executed_plan, rows_of
from tillhouse.operators import cooccurrence, pair_tiles
from tillhouse.operators.combine import join_on, upsert_layers
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_frequent_pairs
from tillhouse.operators.lookup import (
    LookupSpec,
    build_aggregate_lookup,
    lookup,
    prefilter_by_keys,
)
from tillhouse.operators.ranking import (
    get_top_n,
    with_group_rank,
    with_rank,
    with_running_total,
)
from tillhouse.operators.survivors import (
    deduplicate_by_completeness,
    get_latest_per_key,
)


@pytest.fixture
def scores(spark):
    """Return scores where over half the rows tie, so the tie spans several range partitions."""
    rng = Random(1)
    values = [None, 5, 5, 5, 5, 5, -1, 9]
    rows = [
        (n, rng.choice([None, "a", "a", "b"]), rng.choice(values)) for n in range(400)
    ]
    return make_df(spark, rows, "id bigint, team string, score int")


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_ranks_and_positions_match_global_window(either_way, scores):
    expected_df = scores.select(
        "id",
        rank().over(Window.orderBy(desc("score"))),
        row_number().over(Window.orderBy(desc("score"), "id")),
    )
    ranked_df = with_rank(scores, "score", "id", "rank")
    assert_same_rows(ranked_df.select("id", "rank", "position"), expected_df)
    assert "SinglePartition" not in get_executed_plan(ranked_df)


@pytest.mark.parametrize("values", [[], [None], [None, None, None], [3, 3, 1, None]])
def test_ranks_continue_across_single_row_partitions(spread_out, values):
    ranked_df = with_rank(
        make_df(spread_out, enumerate(values), "id int, x int"), "x", "id", "rank"
    )
    expected = [
        (n, value, n + 1, values.index(value) + 1) for n, value in enumerate(values)
    ]
    assert rows_of(ranked_df) == expected


def test_ranking_stays_distributed_when_all_rows_tie(spread_out):
    ranked_df = with_rank(
        spread_out.range(5000).selectExpr("id", "id * 0 as x"), "x", "id", "rank"
    )
    sizes = [size for _, size in ranked_df.groupBy(input_file_name()).count().collect()]
    assert max(sizes) < 1500
    assert ranked_df.where("rank = 1 and position = id + 1").count() == 5000


def test_ranks_are_correct_after_task_retries(spread_out, scores):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    ranked_df = with_rank(
        scores.mapInArrow(fail_first_attempt, scores.schema), "score", "id", "rank"
    )
    assert_same_rows(ranked_df, with_rank(scores, "score", "id", "rank"))


def test_group_ranks_match_partitioned_window(either_way, scores):
    expected_df = scores.withColumn(
        "rank", rank().over(Window.partitionBy("team").orderBy(desc("score")))
    )
    assert_same_rows(
        with_group_rank(scores, "team", "score", "id", "rank"), expected_df
    )


def test_running_totals_continue_across_partitions(either_way):
    weights = Random(2).choices(range(-5, 50), k=300)
    df = make_df(either_way, enumerate(weights), "id int, weight int")
    expected = zip(range(300), weights, accumulate(weights), [sum(weights)] * 300)
    assert_same_rows(with_running_total(df, ["id"], "weight"), expected)


def test_top_n_breaks_ties_by_key_and_preserves_rank(spark):
    df = make_df(
        spark, [(4, 7), (3, 7), (2, 7), (9, 8), (1, None)], "id int, score int"
    )
    assert rows_of(get_top_n(df, 3, "score", "id", "rank")) == [
        (2, 7, 2),
        (3, 7, 2),
        (9, 8, 1),
    ]


@pytest.fixture
def lopsided(spark):
    """Return skewed data: a third of the rows share one hot key, and a third have a null key."""
    key_expr = "case id % 3 when 0 then 1 when 1 then null else id % 500 end as k"
    return spark.range(0, 300_000, 1, 10).selectExpr("id", key_expr)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spread_out, lopsided, how, nulls_match):
    dim_df = make_df(
        spread_out, [(k, f"v{k}") for k in [None, *range(400)]], "k bigint, v string"
    )

    def summarize(joined_df):
        return joined_df.groupBy(*joined_df.columns[1:]).agg(F.count("*"), F.sum("id"))

    assert_same_rows(
        summarize(lookup(lopsided, LookupSpec(dim_df, ["k"], how, nulls_match))),
        summarize(join_on(lopsided, dim_df, ["k"], how, nulls_match=nulls_match)),
    )


def test_lookup_spreads_hot_key_across_partitions(spread_out):
    fact_df = spread_out.range(0, 300_000, 1, 10).selectExpr(
        "if(id % 10 = 0, id, 1) as k"
    )
    dim_df = spread_out.range(1000).selectExpr("id as k", "id as v")
    assert largest_partition_share(fact_df.join(dim_df, "k", "left")) > 0.9
    assert largest_partition_share(lookup(fact_df, LookupSpec(dim_df, ["k"]))) < 0.6


def test_lookup_broadcasts_small_table_without_shuffle(spark):
    dim_df = spark.range(10).withColumn("v", lit(1))
    plan = get_executed_plan(lookup(spark.range(100), LookupSpec(dim_df, ["id"])))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_prefilter_applies_broadcast_join_only_for_small_key_sets(spark):
    dim_df = spark.range(5_000_000).selectExpr("nullif(id, 0) as k")
    filtered_df = prefilter_by_keys(
        dim_df, make_df(spark, [(7,), (7,), (None,), (-1,)], "k bigint")
    )
    assert rows_of(filtered_df) == [(None,), (7,)]
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)
    assert prefilter_by_keys(dim_df, dim_df) is dim_df


def test_aggregate_lookup_matches_window_aggregate(either_way, scores):
    expected_df = scores.withColumn(
        "total", F.sum("score").over(Window.partitionBy("team"))
    )
    assert_same_rows(
        lookup(scores, build_aggregate_lookup(scores, ["team"], total=F.sum("score"))),
        expected_df,
    )


DESCRIPTIONS = [
    (1, None, "z"),
    (1, "b", "y"),
    (1, "c", "x"),
    (1, "a", ""),
    (None, "", None),
]


@pytest.mark.parametrize("rows", [DESCRIPTIONS, DESCRIPTIONS[::-1]])
def test_deduplication_keeps_one_intact_row_per_key_regardless_of_order(spark, rows):
    df = make_df(spark, rows, "id int, first string, second string")
    null_key_row = (None, "", None)
    assert rows_of(deduplicate_by_completeness(df, ["id"])) == [
        null_key_row,
        (1, "b", "y"),
    ]
    assert rows_of(deduplicate_by_completeness(df, ["id"], ["first"])) == [
        null_key_row,
        (1, "a", ""),
    ]
    assert rows_of(get_latest_per_key(df, ["id"], ["second"])) == [
        null_key_row,
        (1, None, "z"),
    ]


def test_upsert_keeps_row_from_latest_layer_per_key(spark):
    layers = [
        [(1, "old"), (2, "old"), (None, "old")],
        [(2, "mid"), (3, "mid")],
        [(None, None)],
    ]
    merged_df = upsert_layers(
        [make_df(spark, rows, "k int, v string") for rows in layers], ["k"]
    )
    assert rows_of(merged_df) == [(None, None), (1, "old"), (2, "mid"), (3, "mid")]


def brute_force_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


def test_connected_components_handles_long_chains_hubs_and_cycles(either_way):
    rng = Random(3)
    shuffled_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, n + 1) for n in range(200, 260)),
        *((399, n) for n in range(300, 399)),
        *((rng.randint(-80, -1), rng.randint(-80, -1)) for _ in range(60)),
        (500, 500),
    ]
    components_df = connected_components(
        make_df(either_way, edges, "a bigint, b bigint")
    )
    assert_same_rows(components_df, brute_force_components(edges))


def brute_force_basket_pairs(line_items):
    baskets = defaultdict(set)
    for basket, item in line_items:
        baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    return [
        (a, b, count, count * len(baskets) / (item_counts[a] * item_counts[b]))
        for (a, b), count in pair_counts.items()
        if count > 1
    ]


@pytest.mark.parametrize("small_basket", [4, 1000])
def test_pair_counts_are_exact_for_baskets_of_any_size(either_way, small_basket):
    rng = Random(4)
    sizes = [1, 2, 3, 4] * 10 + [5, 9, 9, 30, 30, 80]
    line_items = [
        (n, rng.randrange(40)) for n, size in enumerate(sizes) for _ in range(size)
    ]
    df = make_df(either_way, line_items, "visit bigint, product bigint")
    pairs_df = find_frequent_pairs(df, ["visit"], "product", small_basket)
    assert_same_rows(pairs_df, brute_force_basket_pairs(line_items))


@pytest.mark.parametrize("first_item", [0, 1000], ids=["same items", "unrelated items"])
def test_tiles_stay_small_and_receive_only_pairs_of_large_basket_items(
    spark, monkeypatch, first_item
):
    rng = Random(5)
    original_tiled_counts = cooccurrence._tiled_counts
    tile_sizes = []
    line_items = [(n // 6, rng.randrange(65)) for n in range(3000)]
    line_items += [(-1, first_item + n) for n in range(65)]

    def spy(large_baskets_df, pair_counts_df, num_buckets):
        tile = array_sort(
            array(*(pmod(xxhash64(col), lit(num_buckets)) for col in "ab"))
        )
        tile_sizes.extend(
            row["count"] for row in pair_counts_df.groupBy(tile).count().collect()
        )
        return original_tiled_counts(large_baskets_df, pair_counts_df, num_buckets)

    monkeypatch.setattr(cooccurrence, "_tiled_counts", spy)
    monkeypatch.setattr(cooccurrence, "_LISTED_PAIRS_PER_TILE", 10)
    pairs_df = find_frequent_pairs(
        make_df(spark, line_items, "visit bigint, item bigint"), ["visit"], "item"
    )
    assert_same_rows(pairs_df, brute_force_basket_pairs(line_items))
    assert (
        tile_sizes == []
        if first_item
        else sum(tile_sizes) > 2000 and max(tile_sizes) < 50
    )


@pytest.mark.parametrize("seed", range(20))
def test_tile_counts_are_exact_for_any_number_of_chunks(monkeypatch, seed):
    monkeypatch.setattr(pair_tiles, "_PAIRS_IN_MEMORY", 50)
    rng = Random(seed)
    line_items = {
        (rng.randrange(6), 2**62 + rng.randrange(25)) for _ in range(5 * seed)
    }
    tile_pdf = pd.DataFrame(
        line_items, columns=["basket", "item"], dtype="int64"
    ).assign(strip=0)
    empty_pairs_pdf = pd.DataFrame(columns=["one", "other", "together"], dtype="int64")
    counts_pdf = pair_tiles.count_tile((0, 0), tile_pdf, empty_pairs_pdf).query(
        "one < other"
    )
    assert_same_rows(
        counts_pdf.to_numpy().tolist(),
        [pair[:3] for pair in brute_force_basket_pairs(line_items)],
    )


def test_huge_basket_does_not_materialize_all_pairs(spark):
    huge_basket_df = spark.range(200_000).selectExpr("0L as visit", "id as product")
    df = huge_basket_df.union(
        make_df(spark, [(1, 5), (1, 6)], "visit bigint, product bigint")
    )
    assert rows_of(find_frequent_pairs(df, ["visit"], "product")) == [(5, 6, 2, 1.0)]
