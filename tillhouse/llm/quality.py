"""Quality filters with adaptive thresholds per language and source.

Metrics are computed once per text, and the signals are aggregated into quantile sketches with
logarithmic buckets (Masson et al., "DDSketch", 2019). Sketches merge by adding counts, so they are
built map-side, cover every document, and don't depend on row order. A document is rejected if any
of its signals falls far outside its group's interquartile range (IQR).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    map_from_entries,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm import expressions as E
from tillhouse.llm.documents import pin_and_clean_shuffles
from tillhouse.operators.combine import join_on
from tillhouse.operators.lookup import LookupSpec, lookup

GROUP = ("lang", "source")

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_WHITESPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"
# The ratio between consecutive bucket bounds, and the floor below which values count as zero.
_BUCKET_RATIO = 1.02
_MIN_SKETCH_VALUE = 1e-4


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two text metrics.

    `least_spread` is a lower bound on the IQR. Without it, a group in which most texts have no
    symbols would reject a text for containing just one.
    """

    name: str
    count: str
    per: str
    least_spread: float
    may_be_too_low: bool = False

    def value(self) -> Column:
        """Compute the signal from the columns produced by `measure_texts`."""
        return try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.75, may_be_too_low=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("punctuation", "n_punctuation", "word_chars", 0.05),
    Signal("capitals", "n_capitals", "word_chars", 0.06),
    Signal("doubled_words", "n_doubled_words", "n_words", 0.06),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.125),
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-group outlier detection.

    A signal is an outlier if it lies more than `spreads` IQRs outside the quartiles for the
    document's language and source. Groups with fewer than `min_group` documents fall back to the
    language's quartiles, or to the corpus's if the language is also too small. `earlier` holds
    `sketch_signals` output from other batches to include in the quartiles.
    """

    spreads: float = 4.0
    min_group: int = 50
    earlier: DataFrame | None = None


def evaluate_quality(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return `doc_id`, the `measure_texts` columns, rejection `reasons` and `kept` for each row.

    A null language or source forms its own group. Null and empty texts have no words and fail the
    base rules. Duplicate rows are each counted and get the same result. Ids may be null or
    duplicated. Other columns are ignored regardless of name. Texts are never truncated, and empty
    input produces an empty result.
    """
    return _apply_thresholds(measure_texts(documents, "doc_id"), limits)


def filter_quality(
    documents: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged.

    Rows are stored alongside their metrics to avoid a shuffle join with the results.
    """
    metrics_df = measure_texts(documents, struct("*").alias("document"))
    return _apply_thresholds(metrics_df, limits).filter("kept").select("document.*")


def measure_texts(documents: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return `passthrough_cols`, the group columns, text metrics and `base_failed` per document.

    A text fails the base rules if it is too short, or if too many of its words belong to n-grams
    that repeat within the text.
    """
    text = E.or_empty("text")

    def compute_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_punctuation": regexp_count(text, lit(r"\p{Punct}")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    tokenized = struct(
        E.split_words(text, f"[{_WHITESPACE}]").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")).alias(
            "lines"
        ),
    )
    group_cols = (col(name).cast("string") for name in GROUP)
    metrics_df = documents.select(
        *passthrough_cols,
        *group_cols,
        inline(transform(array(tokenized), compute_metrics)),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def sketch_signals(metrics_df: DataFrame) -> DataFrame:
    """Build sketches by counting documents that pass the base rules per group, signal and bucket.

    The union of two sketch tables is the sketch of the combined corpora.
    """

    def bucketize(signal: Signal) -> Column:
        value = greatest(signal.value(), lit(_MIN_SKETCH_VALUE))
        return (
            F.round(log(value) / math.log(_BUCKET_RATIO)).cast("int").alias(signal.name)
        )

    return (
        metrics_df.filter(~col("base_failed"))
        .select(*GROUP, *map(bucketize, SIGNALS))
        .unpivot(list(GROUP), None, "signal", "bucket")
        .groupBy(*GROUP, "signal", "bucket")
        .agg(F.count("*").alias("documents"))
    )


def group_quartiles(sketches_df: DataFrame, min_group: int) -> DataFrame:
    """Return a map per group from each signal to its effective `lower` and `upper` quartiles."""
    levels = {"of_group": GROUP, "of_language": GROUP[:1], "of_corpus": ()}
    quartiles_df, *fallback_dfs = (
        _compute_quartiles(sketches_df, group_cols, name)
        for name, group_cols in levels.items()
    )
    for fallback_df in fallback_dfs:
        quartiles_df = join_on(
            quartiles_df,
            fallback_df,
            fallback_df.columns[:-1],
            "inner",
            nulls_match=True,
        )
    eligible = (when(col(name)["documents"] >= min_group, col(name)) for name in levels)
    entry = struct("signal", coalesce(*eligible, col("of_corpus")))
    return quartiles_df.groupBy(*GROUP).agg(
        map_from_entries(collect_list(entry)).alias("quartiles")
    )


def _apply_thresholds(metrics_df: DataFrame, limits: QualityThresholds) -> DataFrame:
    metrics_df = pin_and_clean_shuffles(metrics_df)
    sketches_df = sketch_signals(metrics_df)
    if limits.earlier is not None:
        sketches_df = sketches_df.unionByName(limits.earlier)
    quartiles_df = pin_and_clean_shuffles(
        group_quartiles(pin_and_clean_shuffles(sketches_df), limits.min_group)
    )
    rejection_reasons = (
        _rejection_reason(signal, limits.spreads) for signal in SIGNALS
    )
    return (
        lookup(metrics_df, LookupSpec(quartiles_df, GROUP, nulls_match=True))
        .withColumn("reasons", array_compact(array(*rejection_reasons)))
        .withColumn("kept", ~col("base_failed") & (size("reasons") == 0))
        .drop("quartiles")
    )


def _compute_quartiles(
    sketches_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Merge sketches by `group_cols` and compute quartiles. Each sketch has under 2,000 buckets."""
    total = col("documents")

    def estimate_quantile(q: float) -> Column:
        def make_state(bucket: Column, running_count: Column) -> Column:
            return struct(
                bucket.alias("bucket"), running_count.cast("bigint").alias("passed")
            )

        def accumulate_bucket(acc: Column, entry: Column) -> Column:
            next_state = make_state(entry["bucket"], acc["passed"] + entry["documents"])
            return when(acc["passed"] < q * total, next_state).otherwise(acc)

        final_state = aggregate("sketch", make_state(lit(0), lit(0)), accumulate_bucket)
        return F.pow(lit(_BUCKET_RATIO), final_state["bucket"])

    summary = struct(
        estimate_quantile(0.25).alias("lower"),
        estimate_quantile(0.75).alias("upper"),
        total,
    )
    return (
        sketches_df.groupBy(*group_cols, "signal", "bucket")
        .agg(F.sum("documents").alias("documents"))
        .groupBy(*group_cols, "signal")
        .agg(
            sort_array(collect_list(struct("bucket", "documents"))).alias("sketch"),
            F.sum("documents").alias("documents"),
        )
        .select(*group_cols, "signal", summary.alias(output_col))
    )


def _rejection_reason(signal: Signal, iqr_multiplier: float) -> Column:
    """Return the signal's name if its value is an outlier, otherwise null."""
    quartiles = col("quartiles")[signal.name]
    margin = iqr_multiplier * greatest(
        quartiles["upper"] - quartiles["lower"], lit(signal.least_spread)
    )
    is_outlier = signal.value() > quartiles["upper"] + margin
    if signal.may_be_too_low:
        is_outlier |= signal.value() < quartiles["lower"] - margin
    return when(is_outlier, signal.name)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    The n-gram strings are only built and sorted if at least two n-grams have the same hash.
    """
    starts = E.indexes(size(words) - REPEAT_WINDOW + 1)
    hashes = transform(starts, lambda i: xxhash64(F.slice(words, i + 1, REPEAT_WINDOW)))

    def build_ngram(start: Column) -> Column:
        joined = array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return struct(
            joined.alias("words"), E.span(start, start + REPEAT_WINDOW).alias("span")
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return E.total_span_length(
            E.let(F.filter(sorted_ngrams, is_duplicate)["span"], E.merged)
        )

    all_distinct = size(array_distinct(hashes)) == size(starts)
    return when(all_distinct, 0).otherwise(
        E.let(sort_array(transform(starts, build_ngram)), count_covered_words)
    )
