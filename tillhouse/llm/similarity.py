"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and compute a MinHash signature for each distinct text.
2. Group texts that share an LSH band into tiles (see `tiles`).
3. Prune the candidates in each tile by Bayesian inference on their signatures.
4. Fetch the texts of the remaining candidate pairs and verify their exact similarity.

Pairs are stored as bitmaps within a tile. Only `similar_pairs` materializes them as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.llm import arrays as A
from tillhouse.llm import expressions as E
from tillhouse.llm.documents import (
    left_join_results,
    digest,
    keyed_texts,
    pin_and_clean_shuffles,
    with_shuffle_hint,
    temp_column_name,
)
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.llm.tiles import assign_lsh_buckets, filter_candidate_members, verify
from tillhouse.operators.combine import union_by_name
from tillhouse.operators.components import connected_components, find_local_components
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.workers import prepare_workers

# When only clusters are needed, bucket groups larger than _CROWD are first linked via ~_SCOUTS samples.
_CROWD = 1024
_SCOUTS = 32


def link_similar(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_links` (the number of other similar rows) and `class_id` (the cluster) to every row.

    A cluster is a connected component of the similarity graph, identified by its smallest `doc_id`.
    Texts are lowercased and split into words on whitespace. A text shorter than the shingle size
    counts as a single shingle.

    Null, empty and blank texts all match each other, as do duplicate rows. Rows with a null id are
    included, and a cluster containing only such rows has a null id. Other columns pass through,
    unless they are named `n_links` or `class_id`. Texts are never truncated, and empty input gives
    an empty result.
    """
    texts_df = _distinct_texts(documents, similarity)
    candidates_df = filter_candidate_members(
        assign_lsh_buckets(texts_df, similarity), lit(True), similarity
    )
    links_df = pin_and_clean_shuffles(
        _verify_links(
            candidates_df, _fetch_texts(documents, texts_df, candidates_df), similarity
        )
    )
    link_counts_df = links_df.groupBy("text_id").agg(F.sum("links").alias("links"))
    root_id_lookup = LookupSpec(
        texts_df.selectExpr("text_id as root", "first_id as root_id"), ["root"]
    )
    clusters_df = (
        texts_df.join(link_counts_df, "text_id", "left")
        .join(lookup(_find_components(links_df), root_id_lookup), "text_id", "left")
        .selectExpr(
            "digest",
            "coalesce(root_id, first_id) as class_id",
            "copies - 1 + coalesce(links, 0) as n_links",
        )
    )
    return left_join_results(documents, clusters_df, {"digest": digest()})


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id from each `link_similar` cluster, unchanged.

    Null ids sort last. Ties are broken by the text digest, then by the other columns.
    Links are not counted, so the cost of a very large cluster is linear in its size.
    """
    key_col = temp_column_name("row")
    rank_col = temp_column_name("place")
    texts_df = _distinct_texts(documents, similarity)
    representatives_df = texts_df.join(
        _find_component_roots(documents, texts_df, similarity), "text_id", "left_anti"
    )
    tiebreak_cols = (
        col(f"`{name.replace('`', '``')}`") for name in documents.drop("text").columns
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        struct(*tiebreak_cols).cast("string")
    )
    return (
        documents.withColumn(key_col, _row_key(digest(), col("doc_id")))
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(
            with_shuffle_hint(representatives_df.select(col("row").alias(key_col))),
            key_col,
            "left_semi",
        )
        .drop(key_col, rank_col)
    )


def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one (`doc_id`, `other_id`, `similarity`) row per pair of distinct, similar texts.

    Each text is identified by the smallest id among its exact duplicates, and `doc_id` sorts before
    `other_id`.
    """

    def build_pairs(
        tile: pa.Table, one: np.ndarray, other: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        text_ids = tile["text_id"].to_numpy()
        is_ordered = text_ids[one] < text_ids[other]
        id_columns = map(
            tile["first_id"].take, np.where(is_ordered, [one, other], [other, one])
        )
        return pa.table([*id_columns, scores], ["doc_id", "other_id", "similarity"])

    texts_df = _distinct_texts(documents, similarity)
    schema = "doc_id bigint, other_id bigint, similarity double"
    candidates_df = filter_candidate_members(
        assign_lsh_buckets(texts_df, similarity), lit(True), similarity
    )
    return verify(
        candidates_df,
        _fetch_texts(documents, texts_df, candidates_df),
        similarity,
        build_pairs,
        schema,
    )


def _distinct_texts(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, omitting the text. `text_id` increases with `first_id`."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[row_slice]
            for row_slice in A.iter_row_slices(A.flatten_bytes(texts)[1])
        )
        signatures = (
            signature.tobytes()
            for chunk in chunks
            for signature in similarity.signatures(chunk)
        )
        return pa.array(signatures, pa.binary())

    prepare_workers(documents.sparkSession)
    return pin_and_clean_shuffles(
        keyed_texts(documents)
        .withColumn("signature", arrow_udf(compute_signatures, "binary")(lower("text")))
        .groupBy(
            digest().alias("digest"), octet_length("text").alias("bytes"), "signature"
        )
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .orderBy(asc_nulls_last("first_id"), "digest")
        .withColumn("text_id", monotonically_increasing_id())
    ).withColumn("row", _row_key(col("digest"), col("first_id")))


def _fetch_texts(
    documents: DataFrame, texts_df: DataFrame, *id_dfs: DataFrame
) -> DataFrame:
    """Fetch the lowercased `text` for every `text_id` in `id_dfs`."""
    text_ids_df = union_by_name(df.select("text_id") for df in id_dfs).distinct()
    return (
        keyed_texts(documents)
        .withColumn("row", _row_key(digest(), col("doc_id")))
        .join(with_shuffle_hint(texts_df.join(text_ids_df, "text_id")), "row")
        .select("text_id", "first_id", "copies", lower("text").alias("text"))
        .dropDuplicates(["text_id"])
    )


def _find_component_roots(
    documents: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the full graph's components without comparing all pairs in oversized bucket groups.

    Members of such a group are first compared with a small sample of the group. The largest
    resulting component is already connected, so only pairs with a member outside it remain.
    """
    members_df = assign_lsh_buckets(texts_df, similarity)
    large_groups_df = pin_and_clean_shuffles(
        members_df.groupBy("home").count().filter(col("count") > _CROWD)
    )
    members_df = lookup(members_df, LookupSpec(large_groups_df, ["home"]))
    large_group_members_df = members_df.dropna(subset="count")
    is_sampled = pmod(xxhash64("text_id"), "count") < _SCOUTS
    initial_candidates_df = filter_candidate_members(
        members_df, col("count").isNull() | is_sampled, similarity
    )
    fetched_texts_df = pin_and_clean_shuffles(
        _fetch_texts(documents, texts_df, initial_candidates_df, large_group_members_df)
    )
    roots_df = _find_components(
        _verify_links(initial_candidates_df, fetched_texts_df, similarity)
    )
    if large_groups_df.isEmpty():
        return roots_df

    label = coalesce("root", "text_id").alias("label")
    labelled_df = pin_and_clean_shuffles(
        large_group_members_df.join(roots_df, "text_id", "left").select(
            *large_group_members_df.columns, label
        )
    )
    component_sizes_df = labelled_df.groupBy("home", "label").count()
    largest_components_df = pin_and_clean_shuffles(
        component_sizes_df.groupBy("home").agg(
            max_by("label", "count").alias("largest")
        )
    )
    with_largest_df = lookup(labelled_df, LookupSpec(largest_components_df, ["home"]))
    remaining_candidates_df = filter_candidate_members(
        with_largest_df, col("label") != col("largest"), similarity
    )
    return _find_components(
        roots_df, _verify_links(remaining_candidates_df, fetched_texts_df, similarity)
    )


def _verify_links(
    candidates_df: DataFrame, fetched_texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    schema = "text_id bigint, root bigint, links bigint"
    return verify(
        candidates_df, fetched_texts_df, similarity, _count_and_connect, schema
    )


def _find_components(*links: DataFrame) -> DataFrame:
    """Map each non-root `text_id` to its `root`, the smallest id in its connected component."""
    edges_df = union_by_name(df.select("text_id", "root") for df in links)
    return connected_components(edges_df).toDF("text_id", "root")


def _count_and_connect(
    tile: pa.Table, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return each linked text's count of linked rows and its component `root` within the tile."""
    text_ids = tile["text_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, one, copies[other])
    np.add.at(link_counts, other, copies[one])
    roots = text_ids[find_local_components(len(tile), one, other)]
    return pa.table({"text_id": text_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _row_key(text_digest: Column, doc_id: Column) -> Column:
    """Build a non-null join key from a text digest and a document id."""
    return concat(
        text_digest, E.or_empty(doc_id.cast("bigint").cast("string")).cast("binary")
    )
