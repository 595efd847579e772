"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A document
that contains the window contains all of its shingles, so the prefix filter only needs the rarest
one. That shingle's position in the document determines the candidate start of the window. Length
and position filters prune candidates that don't fit in the document, and the rest are verified by
comparing the actual words.

The corpus is scanned once to count shingles and once to match them, and neither pass shuffles it.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm import expressions as E
from tillhouse.llm.documents import (
    KEY,
    left_join_results,
    keyed_texts,
    pin_and_clean_shuffles,
    anti_join_documents,
)
from tillhouse.operators.combine import union_by_name

# Matches any non-alphanumeric ASCII character.
_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Maximum rows per broadcast, at up to 16 bytes each.
_BROADCAST_ROWS = 5_000_000


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, *, min_percent: int = 5, **options
) -> DataFrame:
    """Add `n_words`, `hits` and `item_ids` (see `find_hits`), `n_hit` and `contaminated` columns.

    A document is contaminated if it has hits and they cover at least `min_percent` of its words.

    Each row is evaluated on its own text, so null ids, duplicate ids and duplicate rows all get a
    result. A null text has no words. Other columns pass through unless they share a name with an
    output column. Texts are never truncated, and empty input gives an empty result.
    """
    hits = find_hits(documents, benchmark, **options).drop("n_words")
    n_words = F.size(E.split_words(col("text"), _SEPARATOR)).cast("bigint")
    return (
        left_join_results(documents.withColumn("n_words", n_words), hits)
        .withColumns({name: E.or_empty_array(name) for name in ("hits", "item_ids")})
        .withColumn("n_hit", E.total_span_length(col("hits")))
        .withColumn("contaminated", _is_contaminated(min_percent))
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, *, min_percent: int = 5, **options
) -> DataFrame:
    """Drop the rows that `measure_contamination` would flag, and return the rest unchanged."""
    hits = find_hits(documents, benchmark, **options)
    return anti_join_documents(documents, hits.filter(_is_contaminated(min_percent)))


def find_hits(
    documents: DataFrame, benchmark: DataFrame, *, window: int = 13, shingle: int = 4
) -> DataFrame:
    """Return the key, `n_words`, `hits` (word spans) and `item_ids` of documents matching a window.

    Text is split into words on non-alphanumeric ASCII characters, and only A to Z are lowercased. A
    window is `window` consecutive words of a `benchmark` item (`item_id`, `text`), or the whole
    item if it is shorter. An item with no words matches nothing. An item with a null id produces
    hits but is omitted from `item_ids`.
    """
    windows = pin_and_clean_shuffles(_explode_windows(benchmark, window))
    window_shingles = pin_and_clean_shuffles(_explode_window_shingles(windows, shingle))
    sizes = window_shingles.agg(collect_set("size")).first()[0] or [shingle]
    shingles = _explode_text_shingles(keyed_texts(documents), sizes)

    counts = (
        _join_shingles(shingles, window_shingles.select("shingle"))
        .groupBy("shingle")
        .count()
    )
    start = col("position") - col("offset")
    n_words = F.size("words")
    span = E.span(start, start + col("length"))
    in_bounds = (col("length") <= n_words) & start.between(0, n_words - col("length"))
    # Spark may reorder predicates, so guard the slice with `when` instead of a preceding filter.
    passage = when(in_bounds, _join_words(col("words"), span))
    candidates = (
        _join_shingles(shingles, _select_rarest_shingles(window_shingles, counts))
        .withColumns({"n_words": n_words, "span": span, "window": passage})
        .dropna(subset="window")
    )
    return pin_and_clean_shuffles(
        candidates.join(windows, "window")
        .groupBy(*KEY, "n_words")
        .agg(
            E.merged(collect_set("span")).alias("hits"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _explode_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct `window` of each `item_id`, as space-separated words."""

    def to_windows(words: Column) -> Column:
        length = greatest(least(F.size(words), lit(window)), lit(1))
        starts = E.indexes(F.size(words) - length + 1)
        return transform(
            starts, lambda start: _join_words(words, E.span(start, start + length))
        )

    return benchmark.select(
        "item_id", explode(E.let(_words(), to_windows)).alias("window")
    ).distinct()


def _explode_window_shingles(windows: DataFrame, shingle_size: int) -> DataFrame:
    """Return each `shingle` of each window and its `offset`. A very short window is one shingle."""
    length = F.size("words")
    size = least(length, lit(shingle_size))
    return (
        windows.select("window", split("window", " ").alias("words"))
        .withColumns({"length": length, "size": size})
        .withColumn("offset", explode(E.indexes(length - size + 1)))
        .withColumn("shingle", _shingle_hash("offset", shingle_size))
        .drop("words")
    )


def _explode_text_shingles(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return every `shingle` of the given sizes in each text, with its `position` in `words`."""
    return (
        texts.select(*KEY, _words().alias("words"))
        .withColumn("size", explode(lit(sorted(sizes))))
        .withColumn("position", explode(E.indexes(F.size("words") - col("size") + 1)))
        .withColumn("shingle", _shingle_hash("position", max(sizes)))
    )


def _join_shingles(shingles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Broadcast join the distinct `lookup` rows to the corpus shingles, avoiding a corpus shuffle.

    A lookup too large for one broadcast is split into blocks, each with its own corpus scan.
    """
    lookup = pin_and_clean_shuffles(lookup.distinct())
    n_blocks = lookup.count() // _BROADCAST_ROWS + 1
    block_id = pmod("shingle", lit(n_blocks)) if n_blocks > 1 else lit(0)
    return union_by_name(
        shingles.join(broadcast(lookup.filter(block_id == i)), "shingle")
        for i in range(n_blocks)
    )


def _select_rarest_shingles(window_shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingle and offset, dropping those absent from the corpus."""
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    return (
        window_shingles.join(counts, "shingle", "left")
        .groupBy("window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.count > 0")
        .select("rarest.shingle", "rarest.offset", "length")
    )


def _shingle_hash(start: str, max_size: int) -> Column:
    """Hash the `size` words beginning at `start`. Null arguments don't affect the hash."""
    words = col("words")
    return xxhash64(
        *(when(col("size") > i, words[col(start) + i]) for i in range(max_size))
    )


def _words() -> Column:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    lowered = when(octet_length("text") == F.length("text"), lower("text")).otherwise(
        translate("text", ascii_uppercase, ascii_lowercase)
    )
    return E.split_words(lowered, _SEPARATOR)


def _join_words(words: Column, span: Column) -> Column:
    return array_join(E.elements(words, span), " ")


def _is_contaminated(min_percent: int) -> Column:
    n_hit = E.total_span_length(col("hits"))
    return (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words").cast("bigint"))
