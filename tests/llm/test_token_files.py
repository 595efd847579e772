import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    concat,
    length,
    lit,
    sequence,
    split,
    transform,
    xxhash64,
)

from tests.llm.corpus import documents, make_edge_case_rows, random_text
from tillhouse.llm import simple8b
from tillhouse.llm.token_files import ShardReader, read_token_files, write_token_files

VALUES = st.integers(0, 63).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
) | st.sampled_from(
    [
        -(2**63),
        -100,
        -1,
        2**30 - 1,
        2**30,
        2**32 - 1,
        2**32,
        2**60 - 1,
        2**60,
        2**63 - 1,
    ]
)


def encoded(spark, rows):
    """Build a documents DataFrame that uses word lengths as fake token IDs."""
    word_lengths = transform(split("text", " "), lambda word: length(word))
    return documents(spark, rows).withColumn("ids", word_lengths)


@given(
    st.lists(st.tuples(VALUES, st.sampled_from([1, 1, 1, 2, 9, 70]))),
    st.integers(1, 130),
)
@settings(deadline=None, database=None, max_examples=300)
def test_blocks_decode_independently(runs, block_size):
    values = np.array([value for value, count in runs for _ in range(count)], np.int64)
    words, offsets = simple8b.pack(values, block_size)
    assert simple8b.unpack(words).tolist() == values.tolist()
    for n, block in enumerate(np.split(words, offsets)[1:]):
        assert (
            simple8b.unpack(block).tolist()
            == values[n * block_size :][:block_size].tolist()
        )


@pytest.mark.parametrize("count", simple8b.COUNTS[2:].tolist())
def test_each_selector_packs_words_to_capacity(count):
    max_value = 2 ** (60 // count) - 1
    words, _ = simple8b.pack(np.resize([max_value, max_value - 1], 840), 840)
    assert len(words) == 840 // count


def test_runs_and_wide_values_use_escape_selectors():
    words, _ = simple8b.pack(np.array([50_256] * 500 + [-100]), 512)
    assert (words >> 60).tolist() == [simple8b.RUN, simple8b.WIDE, 15]


def test_shards_round_trip_in_document_order(either_way, tmp_path):
    rng = random.Random(1)
    output_dir = str(tmp_path / "token ids")
    rows = [
        (rng.randrange(-(10**12), 10**12), random_text(rng, n)) for n in range(200)
    ] + make_edge_case_rows(rng)
    input_df = encoded(either_way, rows)
    manifest = write_token_files(input_df, output_dir, shard_ids=1500)
    assert manifest.count() > 8

    ordered_rows = input_df.orderBy(asc_nulls_last("doc_id"), xxhash64("ids")).collect()
    ids = [
        [] if row.text is None else list(map(len, row.text.split(" ")))
        for row in ordered_rows
    ]
    expected = zip(
        (row.doc_id for row in ordered_rows), accumulate(map(len, ids), initial=0), ids
    )
    actual = map(tuple, read_token_files(either_way, output_dir).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    with pytest.raises(FileExistsError):
        write_token_files(input_df, output_dir)


def test_shard_reader_supports_range_reads_and_detects_corruption(spark, tmp_path):
    ids = concat(array(lit(None)), sequence(lit(-3), lit(2996)))
    manifest = write_token_files(
        documents(spark, [(7, "")]).withColumn("ids", ids), str(tmp_path)
    )
    path = tmp_path / manifest.first().file
    shard = ShardReader(pa.BufferReader(path.read_bytes()))
    assert (shard.doc_ids.to_pylist(), shard.bounds.tolist()) == ([7], [0, 3000])
    for start, end in [(0, 0), (0, 3000), (511, 513), (1024, 1536), (2999, 3000)]:
        assert shard.ids(start, end).tolist() == list(range(start - 3, end - 3))
    with pytest.raises(ValueError, match="no complete shard"):
        ShardReader(pa.BufferReader(path.read_bytes()[8:]))


def test_reader_ignores_output_of_failed_task_attempts(spark, tmp_path):
    def flaky_encode(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and texts[-1].as_py() == "24999":
            raise OSError("a made-up fault")
        return pa.array([[int(text)] for text in texts.to_pylist()])

    input_df = spark.range(25_000).selectExpr("id as doc_id", "string(id) as text")
    manifest = write_token_files(input_df.repartition(2), str(tmp_path), flaky_encode)
    assert len(list(tmp_path.glob("*.s8b"))) > manifest.count()
    actual = read_token_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == [(n, n, [n]) for n in range(25_000)]


def test_handles_empty_input(spark, tmp_path):
    assert write_token_files(encoded(spark, []), str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
