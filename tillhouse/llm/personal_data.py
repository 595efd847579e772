"""Detect personal data (PII) using rules and bootstrapped context patterns.

Rule matches serve as seeds. Each identifier-like string in the corpus is an *instance*, linked to
the lexical *patterns* it occurs in. A pattern's confidence is the weighted share of its instances
that belong to one kind. Unlabelled instances of a reliable pattern are assigned that kind and count
as evidence for more patterns in the next iteration (Agichtein and Gravano, "Snowball", 2000).

Texts are scanned once. The instance-pattern graph represents each identifier by its hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    length,
    lit,
    lower,
    md5,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from tillhouse.llm import expressions as E
from tillhouse.llm import identifiers
from tillhouse.llm.documents import (
    KEY,
    left_join_results,
    keyed_texts,
    pin_and_clean_shuffles,
)
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.workers import prepare_workers

_MENTION_SCHEMA = pa.schema(
    {
        **dict.fromkeys(KEY, pa.int64()),
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "value": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)
_MENTION_DDL = (
    "doc_id bigint, variant bigint, kind string, start int, end int, value string,"
    " patterns array<string>"
)
# Use exact decimals for confidence scores so their sums don't depend on row order.
_CONFIDENCE = "decimal(5,4)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for pattern bootstrapping.

    A reliable pattern needs at least `min_support` distinct instances of its kind and a confidence
    of at least `min_confidence`. Unlabelled instances count as negative evidence with weight
    `unknown_weight`, and instances of other kinds with weight 1.
    """

    iterations: int = 3
    min_support: int = 5
    min_confidence: float = 0.8
    unknown_weight: float = 0.25


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Annotate every row with `personal_data` spans: `kind`, `start`, `end` and a `learned` flag.

    Offsets are in code points. Spans are sorted by start, then kind. Rule-based spans may overlap
    each other, but learned spans never overlap another span. Use `seeds` (`kind`, `value`) to
    supply additional known identifiers of any kind, such as employee IDs.

    Null and empty texts have no spans. Rows with null or duplicate ids each get the spans of their
    own text, and duplicate texts add no evidence. Other columns pass through, and an existing
    `personal_data` column is overwritten. Texts are never truncated, and empty input produces an
    empty result.
    """
    mentions_df = pin_and_clean_shuffles(_extract_mentions(documents))
    edges_df = pin_and_clean_shuffles(
        mentions_df.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    seed_instances_df = mentions_df.dropna(subset="kind").select("instance", "kind")
    if seeds is not None:
        seed_instances_df = seed_instances_df.unionByName(
            seeds.select(_instance_hash(), "kind").dropna()
        )
    labels_df = _bootstrap_instances(edges_df, seed_instances_df, bootstrap)

    rule_matches_df = mentions_df.dropna(subset="kind").withColumn(
        "learned", lit(False)
    )
    candidates_df = mentions_df.filter(col("kind").isNull()).drop("kind")
    learned_df = lookup(
        candidates_df, LookupSpec(labels_df.drop("confidence"), ["instance"], "inner")
    )
    kind_rank = array_position(lit(list(identifiers.KINDS)), col("kind"))
    sortable_span = struct(
        "start", kind_rank, struct("kind", "start", "end", "learned").alias("span")
    )
    spans_df = (
        rule_matches_df.unionByName(learned_df.withColumn("learned", lit(True)))
        .groupBy(*KEY)
        .agg(sort_array(collect_set(sortable_span))["span"].alias("personal_data"))
    )
    return left_join_results(documents, pin_and_clean_shuffles(spans_df)).withColumn(
        "personal_data", E.or_empty_array("personal_data")
    )


def redact_text(text: Column, personal_data: Column) -> Column:
    """Replace each span in `text` with its kind in angle brackets, merging overlapping spans."""

    def redact_spans(spans: Column) -> Column:
        def make_label(span: Column) -> Column:
            position = array_position(personal_data["start"], span["start"]).cast("int")
            return concat(
                lit("<"), element_at(personal_data, position)["kind"], lit(">")
            )

        def render_segment(gap: Column, span: Column) -> Column:
            return concat_ws(
                "", substring(text, gap["start"] + 1, E.width(gap)), make_label(span)
            )

        return array_join(
            zip_with(E.gaps(spans, length(text)), spans, render_segment), ""
        )

    return when(
        size(personal_data) > 0, E.let(E.merged(personal_data), redact_spans)
    ).otherwise(text)


def score_patterns(
    edges_df: DataFrame, labels_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet the thresholds, with their `kind`, `support` and `confidence`.

    Each window partition has only one row per kind. A pseudocount of one negative example lowers
    the confidence of rare patterns.
    """
    weight = (
        when(col("kind").isNull(), bootstrap.unknown_weight)
        .otherwise(1)
        .cast(_CONFIDENCE)
    )
    weighted_support = F.sum(weight * col("support")).over(
        Window.partitionBy("pattern")
    )
    return (
        lookup(edges_df, LookupSpec(labels_df, ["instance"]))
        .groupBy("pattern", "kind")
        .agg(count("*").alias("support"), F.sum("confidence").alias("trust"))
        .select(
            "pattern",
            "kind",
            "support",
            (col("trust") / (weighted_support + 1)).alias("confidence"),
        )
        .withColumn("confidence", col("confidence").cast(_CONFIDENCE))
        .filter(col("support") >= bootstrap.min_support)
        .filter(col("confidence") >= bootstrap.min_confidence)
    )


def _bootstrap_instances(
    edges_df: DataFrame, seed_instances_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the `kind` and `confidence` of each seed or learned `instance`."""
    seed_confidence = lit(1).cast(_CONFIDENCE).alias("confidence")
    labels_df = pin_and_clean_shuffles(
        seed_instances_df.groupBy("instance").agg(
            F.min("kind").alias("kind"), seed_confidence
        )
    )
    for _ in range(bootstrap.iterations):
        patterns_df = pin_and_clean_shuffles(
            _select_best_kind(score_patterns(edges_df, labels_df, bootstrap), "pattern")
        )
        scored_df = lookup(edges_df, LookupSpec(patterns_df, ["pattern"], "inner"))
        new_labels_df = pin_and_clean_shuffles(
            _select_best_kind(scored_df, "instance").join(
                labels_df, "instance", "left_anti"
            )
        )
        if new_labels_df.isEmpty():
            break
        labels_df = labels_df.unionByName(new_labels_df)
    return labels_df


def _select_best_kind(scored_df: DataFrame, key_col: str) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return scored_df.groupBy(key_col).agg(best).select(key_col, "best.*")


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per identifier or candidate. `kind` is null unless a rule matched."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mentions = [
                (
                    *key,
                    kind,
                    start,
                    end,
                    text[start:end],
                    identifiers.patterns(text, start, end),
                )
                for *key, text in zip(*batch.to_pydict().values())
                for kind, start, end in identifiers.find_mentions(text)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(mentions, pa.struct(_MENTION_SCHEMA))
            )

    prepare_workers(documents.sparkSession)
    mentions_df = keyed_texts(documents).mapInArrow(scan_batches, _MENTION_DDL)
    return mentions_df.select("*", _instance_hash()).drop("value")


def _instance_hash() -> Column:
    return unhex(md5(lower("value"))).alias("instance")
