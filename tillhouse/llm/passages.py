"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Extract the word n-grams of every text as seeds.
2. Join each seed to its first occurrence in the corpus only. A passage shared by n documents then
   produces n matches per seed instead of n^2.
3. Chain the matches between each document and source, applying gap penalties.
4. Fetch the source excerpt covered by each chain and align the words along the chain.
5. Merge overlapping or adjacent alignments into passages, regardless of source.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    octet_length,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm import arrays as A
from tillhouse.llm import expressions as E
from tillhouse.llm.buckets import (
    OUTCOMES,
    PACKED,
    BusyKeys,
    bucket_count,
    for_each_bucket,
    make_outcomes_batch,
    pack,
    pack_texts,
    make_records,
    unpack,
)
from tillhouse.llm.chaining import Alignment, Match, align, chains
from tillhouse.llm.documents import (
    KEY,
    left_join_results,
    keyed_texts,
    pin_and_clean_shuffles,
    with_shuffle_hint,
)
from tillhouse.llm.hashing import find_words, gram_hashes, word_hashes
from tillhouse.workers import prepare_workers

# A low estimate, used only to choose the number of buckets.
_BYTES_PER_WORD = 5
# Seeds are several times larger than their text. They are hash-partitioned into this many parts
# and joined sequentially, so only one part's shuffle data is on disk at a time.
_PARTS = 5

_SOURCE_KEY = ("source_id", "source_variant")
# `low` and `high` are the start and end byte offsets of the words within `reach` of a seed.
_POSITION_FIELDS = [("doc_id", "i8"), ("variant", "i8"), ("word", "i4")]
_SEED = np.dtype([("hash", "i8"), *_POSITION_FIELDS, ("low", "i4"), ("high", "i4")])
_SOURCE_POSITION_FIELDS = [
    ("source_id", "i8"),
    ("source_variant", "i8"),
    ("source_word", "i4"),
]
_MATCH = np.dtype(
    [*_POSITION_FIELDS, *_SOURCE_POSITION_FIELDS, ("low", "i4"), ("high", "i4")]
)
_REQUEST_DDL = (
    "doc_id bigint, variant bigint, source_id bigint, source_variant bigint, low int, high int,"
    " chains array<array<array<int>>>"
)
_PASSAGES_DDL = "array<struct<start int, end int, n_words int, edits int, source_ids array<bigint>>>"


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the seed-and-extend search for duplicate passages.

    A passage must have at least `min_words` words. Alignments extend up to `reach` words past each
    end of a chain.

    Every n-gram of `seed` words is a seed and is aligned with the first document containing it. An
    exact duplicate of `min_words` words is therefore found in full wherever its seeds first occur,
    and one intact seed is enough to make an edited passage a candidate for alignment.
    """

    min_words: int = 36
    seed: int = 8
    reach: int = 32


def remove_repeated_passages(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add `passages` from `find_passages` and remove them from `text`, keeping all rows."""
    deduped_text = E.remove_byte_spans(col("text"), col("passages")).cast("string")
    return find_passages(documents, search).withColumn(
        "text", when(F.size("passages") > 0, deduped_text).otherwise(col("text"))
    )


def find_passages(
    documents: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Annotate every row with the `passages` it shares with documents that have a lower `doc_id`.

    Each passage has UTF-8 byte offsets `start` and `end`, `n_words`, the number of alignment
    `edits`, and `source_ids`. Words are split on whitespace and compared exactly.

    Null, empty and short texts have no passages. Duplicates within a document or between rows with
    the same id are ignored. Rows with a null id have no ordering and are excluded from matching.
    Other columns pass through, and an existing `passages` column is overwritten. Duplicate rows get
    the same result. Texts are never truncated, and empty input produces an empty result.
    """
    prepare_workers(documents.sparkSession)
    texts_df = keyed_texts(documents).dropna(subset="doc_id")
    requests_df = pin_and_clean_shuffles(
        _chain_matches(_find_seed_matches(texts_df, search), search)
    )
    excerpt = substring(col("text").cast("binary"), col("low") + 1, expr("high - low"))
    excerpts_df = pin_and_clean_shuffles(
        with_shuffle_hint(requests_df)
        .join(texts_df.toDF(*_SOURCE_KEY, "text"), list(_SOURCE_KEY))
        .select(
            *KEY, struct("source_id", excerpt.alias("text"), "chains").alias("excerpt")
        )
        .groupBy(*KEY)
        .agg(collect_list("excerpt").alias("passages"))
    )
    return left_join_results(documents, excerpts_df).withColumn(
        "passages", _align_excerpts(col("passages"), search)
    )


def _find_seed_matches(texts_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Match seeds to their first occurrence in an earlier document and pack them by document."""
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_seeds = total_bytes / _BYTES_PER_WORD
    n_seed_buckets = bucket_count(texts_df.sparkSession, n_seeds / _PARTS, _SEED)
    n_match_buckets = bucket_count(texts_df.sparkSession, n_seeds, _SEED)
    hot_keys = BusyKeys.of(
        texts_df, lambda batch: _extract_seeds(batch, search)["hash"]
    )

    def match_seeds(seeds: np.ndarray) -> pa.RecordBatch:
        matches = _with_first_occurrence(seeds)
        return pack(matches, matches["doc_id"], n_match_buckets)

    def match_or_defer_seeds(seeds: np.ndarray) -> pa.RecordBatch:
        is_hot = A.isin_sorted(seeds["hash"], hot_keys.keys)
        return make_outcomes_batch(
            match_seeds(seeds[~is_hot]), pack(seeds[is_hot], seeds["hash"][is_hot], 1)
        )

    def match_part(part: int) -> DataFrame:
        def extract_salted_seeds(
            batch: pa.RecordBatch,
        ) -> tuple[np.ndarray, np.ndarray]:
            seeds = _extract_seeds(batch, search, part)
            return seeds, hot_keys.salted(seeds["hash"], seeds["doc_id"])

        seeds_df = pack_texts(texts_df, extract_salted_seeds, n_seed_buckets)
        return pin_and_clean_shuffles(
            for_each_bucket(seeds_df, _SEED, match_or_defer_seeds, OUTCOMES)
        )

    outcomes_df = reduce(
        lambda acc, df: acc.unionByName(df), map(match_part, range(_PARTS))
    )
    hot_seeds_df = outcomes_df.where("not decided")
    first_seeds_bc = texts_df.sparkSession.sparkContext.broadcast(
        _first_occurrences(hot_seeds_df)
    )

    def match_hot_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            match_seeds(np.concatenate([first_seeds_bc.value, unpack(batch, _SEED)]))
            for batch in batches
        )

    hot_matches_df = hot_seeds_df.mapInArrow(match_hot_seeds, PACKED)
    return outcomes_df.where("decided").drop("decided").unionByName(hot_matches_df)


def _extract_seeds(
    batch: pa.RecordBatch, search: SearchConfig, part: int | None = None
) -> np.ndarray:
    """Extract the seeds in a batch, optionally limited to one of the `_PARTS` hash partitions."""
    data, bounds = A.flatten_bytes(batch["text"])
    words = find_words(data, bounds)
    hashes = gram_hashes(word_hashes(data, words), search.seed)
    idx = (
        np.arange(len(hashes))
        if part is None
        else np.flatnonzero((hashes >> 32) % _PARTS == part)
    )
    rows = A.parent_indices(np.diff(words.bounds))[idx]
    words_after = words.bounds[rows + 1] - search.seed - idx
    # A run of one repeated word yields identical seeds, so keep only enough to cover the run.
    matches_neighbors = (hashes[idx - 1] == hashes[idx]) & (
        hashes.take(idx + 1, mode="clip") == hashes[idx]
    )
    is_redundant = (
        matches_neighbors
        & (words_after > 0)
        & ((idx - words.bounds[rows]) % search.seed > 0)
    )
    keep_mask = (words_after >= 0) & ~is_redundant
    rows, idx = rows[keep_mask], idx[keep_mask]
    first_word = np.maximum(idx - search.reach, words.bounds[rows])
    last_word = np.minimum(idx + search.seed + search.reach, words.bounds[rows + 1]) - 1
    return make_records(
        _SEED,
        hash=hashes[idx],
        **{name: batch[name].to_numpy()[rows] for name in KEY},
        word=idx - words.bounds[rows],
        low=words.starts[first_word] - bounds[rows],
        high=words.ends[last_word] - bounds[rows],
    )


def _with_first_occurrence(seeds: np.ndarray) -> np.ndarray:
    seeds = A.sort_records(seeds, "hash")
    counts = np.diff(A.run_bounds(seeds["hash"]))
    seeds = A.sort_records(seeds[np.repeat(counts > 1, counts)], "hash", *KEY, "word")
    bounds = A.run_bounds(seeds["hash"])
    sources = np.repeat(seeds[bounds[:-1]], np.diff(bounds))
    matches = make_records(
        _MATCH,
        **{name: seeds[name] for name in (*KEY, "word")},
        source_id=sources["doc_id"],
        source_variant=sources["variant"],
        source_word=sources["word"],
        low=sources["low"],
        high=sources["high"],
    )
    return matches[matches["doc_id"] > matches["source_id"]]


def _first_occurrences(hot_seeds_df: DataFrame) -> np.ndarray:
    """Collect the first occurrence of each hot seed. `BusyKeys` bounds the result size."""

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = A.sort_records(unpack(batch, _SEED), "hash", *KEY, "word")
            seeds = seeds[A.run_start_mask(seeds["hash"])]
            yield pa.record_batch(
                {name: seeds[name].astype(np.int64) for name in _SEED.names}
            )

    first_occurrences_df = (
        hot_seeds_df.mapInArrow(
            dedupe_batches, ", ".join(f"{name} bigint" for name in _SEED.names)
        )
        .groupBy("hash")
        .agg(F.min(struct(*_SEED.names)).alias("first"))
    )
    return np.array([tuple(row.first) for row in first_occurrences_df.collect()], _SEED)


def _chain_matches(matches_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the source ranges to fetch and their chains, with range-relative source offsets."""
    schema = _arrow_type(_REQUEST_DDL)

    def chain_bucket(matches: np.ndarray) -> pa.RecordBatch:
        run_starts, run_ends = _diagonal_runs(matches, search)
        lengths = run_ends["word"] + search.seed - run_starts["word"]
        columns = (
            run_starts["word"],
            run_starts["source_word"],
            lengths,
            run_starts["low"],
            run_ends["high"],
        )
        runs = np.column_stack(columns).tolist()
        pair_bounds = A.run_bounds(*(run_starts[name] for name in (*KEY, *_SOURCE_KEY)))
        keys = run_starts[[*KEY, *_SOURCE_KEY]][pair_bounds[:-1]].tolist()
        requests = [
            (*key, *request)
            for key, (start, end) in zip(keys, pairwise(pair_bounds.tolist()))
            for request in _build_fetch_requests(runs[start:end], search)
        ]
        return pa.RecordBatch.from_struct_array(pa.array(requests, schema))

    return for_each_bucket(matches_df, _MATCH, chain_bucket, _REQUEST_DDL)


def _diagonal_runs(
    matches: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last match of each run of seeds that is contiguous in both texts."""
    diagonal = matches["source_word"] - matches["word"]
    group_keys = [diagonal, *(matches[name] for name in (*_SOURCE_KEY, *KEY))]
    order = np.lexsort([matches["word"], *group_keys])
    positions = matches["word"][order]
    has_gap = positions > np.roll(positions, 1) + search.seed
    bounds = A.bounds_from_mask(
        A.run_start_mask(*(key[order] for key in group_keys)) | has_gap
    )
    return matches[order[bounds[:-1]]], matches[order[bounds[1:] - 1]]


def _build_fetch_requests(runs: list[list[int]], search: SearchConfig) -> list[list]:
    """Build [low, high, chains] requests for a document-source pair, merging overlapping ranges."""
    byte_ranges = {Match(*run[:3]): run[3:] for run in runs}
    requests = []
    for chain in sorted(chains(byte_ranges), key=lambda chain: chain[0].source_start):
        low = byte_ranges[chain[0]][0]
        high = byte_ranges[chain[-1]][1]
        if not requests or low > requests[-1][1]:
            offset = max(chain[0].source_start - search.reach, 0)
            requests.append([low, high, []])
        requests[-1][1] = max(requests[-1][1], high)
        requests[-1][2].append(
            [
                [start, source_start - offset, size]
                for start, source_start, size in chain
            ]
        )
    return requests


def _align_excerpts(excerpts: Column, search: SearchConfig) -> Column:
    return_type = _arrow_type(_PASSAGES_DDL)

    def align_batch(texts: pa.Array, batch_excerpts: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), batch_excerpts.to_pylist())
        return pa.array(
            [_extract_passages(*row, search) if row[1] else [] for row in rows],
            return_type,
        )

    text_to_align = when(excerpts.isNotNull(), col("text").cast("binary"))
    return arrow_udf(align_batch, _PASSAGES_DDL).asNondeterministic()(
        text_to_align, excerpts
    )


def _extract_passages(
    text: bytes, excerpts: list[dict], search: SearchConfig
) -> list[tuple]:
    words = text.split()
    candidates: list[tuple[Alignment, int]] = []
    for excerpt in excerpts:
        source_words = excerpt["text"].split()
        for chain in excerpt["chains"]:
            aligned = align(
                words, source_words, list(map(Match._make, chain)), search.reach
            )
            candidates += ((alignment, excerpt["source_id"]) for alignment in aligned)

    groups, end = [], -1
    for alignment, source_id in sorted(
        candidates, key=lambda x: (x[0].start, -x[0].end, x)
    ):
        if alignment.start > end:
            groups.append([])
        if alignment.end > end:
            groups[-1].append((alignment, source_id))
            end = alignment.end

    word_offsets = find_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    passages = []
    for alignments, source_ids in (zip(*group) for group in groups):
        start_word = alignments[0].start
        end_word = alignments[-1].end
        if end_word - start_word >= search.min_words:
            edits = sum(alignment.edits for alignment in alignments)
            byte_range = (
                word_offsets.starts[start_word],
                word_offsets.ends[end_word - 1],
            )
            passages.append(
                (*byte_range, end_word - start_word, edits, sorted(set(source_ids)))
            )
    return passages


def _arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))
