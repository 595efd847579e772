"""The dependency profile is exact for any batching or partitioning, and shuffles little data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from tests.support import assert_same_rows, make_df, settings
from tillhouse.operators import codes
from tillhouse.quality.dependencies import (
    _count_codes_per_run,
    profile_functional_dependencies,
)


def brute_force_dependencies(rows, columns, keys):
    for key in keys:
        for column in set(columns) - set(key):
            counts_by_key = defaultdict(Counter)
            for row in (dict(zip(columns, row)) for row in rows):
                if None not in (key_value := tuple(row[key_col] for key_col in key)):
                    counts_by_key[key_value][row[column]] += 1
            violations = [
                counts.total() - max(counts.values())
                for counts in counts_by_key.values()
            ]
            total = sum(counts.total() for counts in counts_by_key.values())
            conflicts = sum(map(bool, violations))
            yield ",".join(key), column, total, len(counts_by_key), conflicts, sum(
                violations
            )


def total_shuffle_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_counts_are_exact_when_keys_span_batches_and_partitions(spread_out, batch_rows):
    choice = random.Random(1).choice
    texts = [
        None,
        "",
        " ",
        "null",
        "a",
        "A",
        "a ",
        "a,b",
        "\x00",
        "\u00e9",
        "e\u0301",
        "🐈",
    ]
    buyers = [None, 0, -1, 2**63 - 1, *[1] * 20, *range(2, 40)]
    rows = [
        (n, choice(buyers), choice(texts), choice(texts), choice(texts[:3]), None)
        for n in range(400)
    ]
    rows += rows[:60]
    ddl = "id int, buyer bigint, name string, city string, note string, unused string"
    df = make_df(spread_out, rows, ddl).repartition(4)
    keys = [["id"], ["buyer"], ["name"], ["name", "city"], ["unused"]]
    with settings(
        spread_out, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert_same_rows(
            profile_functional_dependencies(df, keys),
            brute_force_dependencies(rows, df.columns, keys),
        )


def test_shuffle_size_is_under_eight_bytes_per_cell_and_key(spark):
    num_rows = 20_000
    num_cols = 30
    keys = [[f"field_{n}"] for n in range(4)]
    exprs = (
        f"md5(string(pmod(hash(id, {n}), 500))) as field_{n}" for n in range(num_cols)
    )
    bytes_before = total_shuffle_bytes(spark)
    report = profile_functional_dependencies(
        spark.range(0, num_rows, 1, 2).selectExpr(*exprs), keys
    ).collect()
    assert {(row.row_count, row.key_values) for row in report} == {(num_rows, 500)}
    assert (
        0
        < total_shuffle_bytes(spark) - bytes_before
        < 8 * num_rows * num_cols * len(keys)
    )


def test_dictionary_codes_are_consistent_across_blocks_of_a_partition(spark):
    num_rows = 120
    text_length = codes._BLOCK_BYTES // 50
    exprs = ("id", f"repeat(string(nullif(id % 3, 0)), {text_length})", "id % 3")
    df = spark.range(0, num_rows, 1, 1).selectExpr(*exprs).toDF("id", "text", "kind")
    encoded_df, layout = codes.dictionary_encode_rows(df, [])
    records = codes.unpack_codes(
        encoded_df.toArrow()["codes"].combine_chunks(), layout
    ).tolist()
    assert len({id_code for id_code, _, _ in records}) == num_rows
    pair_counts = Counter((text_code, kind_code) for _, text_code, kind_code in records)
    assert list(pair_counts.values()) == [num_rows // 3] * 3
    assert sorted(code > 0 for code in {code for code, _ in pair_counts}) == [
        False,
        True,
        True,
    ]


def test_hash_collisions_do_not_merge_distinct_values(spark):
    texts_df = spark.range(300_000).selectExpr("md5(string(id)) as text")
    by_hash_df = texts_df.groupBy(F.hash("text")).agg(
        collect_list("text").alias("alike")
    )
    colliding_texts = by_hash_df.filter("size(alike) = 2").first().alike
    df = make_df(spark, [(1, text) for text in colliding_texts], "id int, text string")
    assert_same_rows(
        profile_functional_dependencies(df, [["id"]]), [("id", "text", 2, 1, 1, 1)]
    )


def test_codes_wider_than_32_bits_are_not_truncated():
    values, counts = _count_codes_per_run(
        np.array([0, 0, 0, 1]), np.array([2**32 + 1, 1, 1, 1], np.uint64)
    )
    assert (values.tolist(), counts.tolist()) == ([1, 1, 2**32 + 1, 1], [2, 0, 1, 1])
