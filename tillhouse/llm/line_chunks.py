"""Deduplicate blocks of lines across the corpus, such as menus and licence notices.

Texts are split by content-defined chunking: a rolling hash over the last few line hashes selects
boundary lines. The hash depends only on those lines, so a block splits the same way wherever it
appears. Each chunk includes both of its boundary lines, so it has at least two lines and there are
no gaps between adjacent chunks.

Chunks are first counted by hash. Only chunks with a duplicate hash have their content shuffled for
an exact comparison. Both steps are aggregations, so even a very common chunk shuffles only one row
per task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import expressions as E
from tillhouse.llm.documents import (
    KEY,
    left_join_results,
    keyed_texts,
    pin_and_clean_shuffles,
    temp_column_name,
)
from tillhouse.operators.lookup import LookupSpec, lookup


def remove_duplicate_chunks(
    documents: DataFrame, *, spacing: int = 2, window: int = 2, min_bytes: int = 32
) -> DataFrame:
    """Remove duplicate chunks from `text` and record their line spans in `removed_lines`.

    About one in every `spacing` lines is a boundary, based on the hash of the trailing `window`
    lines. Blank lines are never boundaries. Regardless of size, every occurrence of a chunk after
    the first (ordered by `doc_id`, then line) is a duplicate, including within the same document.
    Overlapping or adjacent duplicates are merged into a block, which is removed if it totals at
    least `min_bytes`.

    All rows are returned. Null, empty and single-line texts are unchanged. Null ids sort last. Rows
    with the same id and text count as one document and get the same result; other ties on id are
    broken by text hash. Other columns pass through, and an existing `removed_lines` column is
    overwritten. Texts are never truncated, and empty input produces an empty result.
    """
    duplicates_df = _find_duplicate_chunks(documents, spacing, window)
    return (
        left_join_results(documents, duplicates_df)
        .withColumn(
            "removed_lines", _filter_spans_by_size(col("removed_lines"), min_bytes)
        )
        .withColumn("text", _remove_line_spans(col("removed_lines")))
        .withColumn("removed_lines", E.or_empty_array("removed_lines"))
    )


def dedupe_lines(
    documents: DataFrame, *, spacing: int = 2, window: int = 2, min_bytes: int = 32
) -> DataFrame:
    """Like `remove_duplicate_chunks`, but add no column and drop rows that become blank."""
    removed_col = temp_column_name("removed_lines")
    duplicates_df = _find_duplicate_chunks(documents, spacing, window)
    return (
        left_join_results(
            documents, duplicates_df.withColumnRenamed("removed_lines", removed_col)
        )
        .withColumn(removed_col, _filter_spans_by_size(col(removed_col), min_bytes))
        .withColumn("text", _remove_line_spans(col(removed_col)))
        .filter(col(removed_col).isNull() | col("text").rlike(r"\S"))
        .drop(removed_col)
    )


def chunk_spans(lines: Column, spacing: int, window: int) -> Column:
    """Return the spans of the content-defined chunks in an array of lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hashed_line = struct(line_number.alias("number"), xxhash64(line).alias("hash"))
        return when(line.rlike(r"\S"), hashed_line)

    def find_boundaries(nonblank: Column) -> Column:
        def is_boundary(line: Column, i: Column) -> Column:
            hashes = [get(nonblank, i - lag)["hash"] for lag in range(max(window, 2))]
            hash_hit = pmod(_rolling_hash(hashes[:window]), lit(spacing)) == 0
            # The rolling hash is constant over identical lines and might never select a boundary.
            return (
                (i == 0)
                | (i == size(nonblank) - 1)
                | hash_hit
                | (line["hash"] == hashes[1])
            )

        return F.filter(nonblank, is_boundary)["number"]

    def to_spans(bounds: Column) -> Column:
        return transform(
            E.indexes(size(bounds) - 1), lambda i: E.span(bounds[i], bounds[i + 1] + 1)
        )

    return E.let(
        E.let(array_compact(transform(lines, hash_line)), find_boundaries), to_spans
    )


def _find_duplicate_chunks(
    documents: DataFrame, spacing: int, window: int
) -> DataFrame:
    """Return the key and merged `removed_lines` spans of each document with duplicate chunks."""
    texts_df = keyed_texts(documents)

    def hash_chunks(lines: Column) -> Column:
        def with_hash(span: Column) -> Column:
            return struct(
                span.alias("span"), _chunk_hash(_join_lines(lines, span)).alias("hash")
            )

        return transform(chunk_spans(lines, spacing, window), with_hash)

    def extract_chunk_contents(lines: Column) -> Column:
        return transform(
            "spans",
            lambda span: struct(
                span.alias("span"), _join_lines(lines, span).alias("content")
            ),
        )

    chunks_df = pin_and_clean_shuffles(
        texts_df.select(*KEY, inline(E.let(_split_lines(), hash_chunks)))
    )
    duplicate_hashes_df = pin_and_clean_shuffles(
        chunks_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates_df = pin_and_clean_shuffles(
        lookup(chunks_df, LookupSpec(duplicate_hashes_df, ["hash"], "left_semi"))
        .groupBy(*KEY)
        .agg(collect_set("span").alias("spans"))
    )
    sort_key = struct(col("doc_id").isNull().alias("last"), *KEY, "span")
    first_occurrences_df = (
        left_join_results(texts_df, candidates_df)
        .dropna(subset="spans")
        .select(*KEY, inline(E.let(_split_lines(), extract_chunk_contents)))
        .groupBy("content")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
    )
    return pin_and_clean_shuffles(
        candidates_df.select(*KEY, explode("spans").alias("span"))
        .subtract(first_occurrences_df.select(*KEY, "span"))
        .groupBy(*KEY)
        .agg(E.merged(collect_list("span")).alias("removed_lines"))
    )


def _rolling_hash(line_hashes: Sequence[Column]) -> Column:
    """Compute a cyclic polynomial hash (buzhash): XOR the line hashes, each rotated by its lag."""

    def rotate_hash(lag: int) -> Column:
        value = zeroifnull(line_hashes[lag])
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, -lag % 64))

    return reduce(
        lambda acc, x: acc.bitwiseXOR(x), map(rotate_hash, range(len(line_hashes)))
    )


def _filter_spans_by_size(spans: Column, min_bytes: int) -> Column:
    def filter_spans(lines: Column) -> Column:
        return F.filter(
            spans, lambda span: octet_length(_join_lines(lines, span)) >= min_bytes
        )

    return when(spans.isNotNull(), E.let(_split_lines(), filter_spans))


def _remove_line_spans(spans: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = transform(
            E.gaps(spans, size(lines)), lambda gap: E.elements(lines, gap)
        )
        return array_join(flatten(remaining), "\n")

    return when(spans.isNull(), col("text")).otherwise(
        E.let(_split_lines(), join_remaining)
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _join_lines(lines: Column, span: Column) -> Column:
    return array_join(E.elements(lines, span), "\n")


def _chunk_hash(content: Column) -> Column:
    return xxhash64(content)
