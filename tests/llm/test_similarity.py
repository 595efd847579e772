import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    random_text,
)
from tillhouse.llm import similarity, tiles
from tillhouse.llm.minhash import SimilarityConfig
from tillhouse.llm.similarity import drop_near_duplicates, link_similar, similar_pairs


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}


def similar_rows(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        if 5 * intersection_size >= 4 * (
            union_size := len(left) + len(right) - intersection_size
        ):
            yield i, j, intersection_size / union_size


def brute_force(rows):
    link_counts = [0] * len(rows)
    clusters = [{n} for n in range(len(rows))]
    for i, j, _ in similar_rows(rows):
        link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
        for n in (merged := clusters[i] | clusters[j]):
            clusters[n] = merged
    for (doc_id, _), members, link_count in zip(rows, clusters, link_counts):
        yield doc_id, min(
            {rows[n][0] for n in members} - {None}, default=None
        ), link_count


@pytest.fixture(scope="module")
def rows():
    """Build near-threshold clusters, a transitive chain, a large cluster and exact duplicates."""
    rng = random.Random(1)
    originals = [random_text(rng, 120) for _ in range(25)]
    texts = [apply_random_edits(rng, text, n) for text in originals for n in range(5)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    frequent_text = random_text(rng, 100)
    texts += [apply_random_edits(rng, frequent_text, 1) for _ in range(90)] + [
        frequent_text
    ] * 40
    texts += [
        frequent_text.upper().replace(" ", "\n"),
        "two words",
        "two  words",
        "words two",
    ]
    texts += ["ha " * 9, "ha " * 30]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(rng)]


@pytest.mark.parametrize("block_bytes", [2 << 20, 30_000])
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, rows, block_bytes
):
    monkeypatch.setattr(tiles, "_BLOCK_BYTES", block_bytes)
    result_df = link_similar(documents(spark, rows))
    actual = result_df.select("doc_id", "class_id", "n_links").collect()
    assert sorted_rows(actual) == sorted_rows(brute_force(rows))
    assert preserves_extra_columns(result_df)


def test_similar_pairs_match_brute_force(spark, rows):
    regular_rows = [row for row in rows if row[0] in range(1000)]
    deduped_rows = sorted(
        {text: (doc_id, text) for doc_id, text in reversed(regular_rows)}.values()
    )
    expected = [
        (deduped_rows[i][0], deduped_rows[j][0], jaccard)
        for i, j, jaccard in similar_rows(deduped_rows)
    ]
    assert sorted_rows(
        similar_pairs(documents(spark, regular_rows)).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize(("crowd", "block_bytes"), [(1024, 2 << 20), (3, 30_000)])
def test_deduplication_keeps_one_row_per_cluster(
    spark, monkeypatch, rows, crowd, block_bytes
):
    monkeypatch.setattr(similarity, "_CROWD", crowd)
    monkeypatch.setattr(similarity, "_SCOUTS", 1)
    monkeypatch.setattr(tiles, "_BLOCK_BYTES", block_bytes)
    input_df = documents(spark, rows + [(-9, "twice", "fr"), (-9, "twice", "de")])
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    expected = {(class_id, None) for _, class_id, _ in brute_force(rows)} | {(-9, "de")}
    # Two unrelated texts share doc_id 9008.
    assert sorted_rows(deduped_df.select("doc_id", "lang").collect()) == sorted_rows(
        [*expected, (9008, None)]
    )


def test_large_cluster_is_deduplicated_without_all_pairs_comparison(spark, monkeypatch):
    template = random_text(random.Random(2), 100)
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.extend(
            int.from_bytes(row.partners).bit_count() for row in candidates_df.collect()
        )
        return tiles.verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "verify", verify_spy)
    cluster_df = documents(spark, [(n, f"{template} page {n}") for n in range(5000)])
    assert [row.doc_id for row in drop_near_duplicates(cluster_df).collect()] == [0]
    assert sum(candidate_counts) < 100 * 5000


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(14)]
    rows = [(size, " ".join(words[:size])) for size in (11, 12, 14)]
    actual = similar_pairs(documents(spark, rows)).collect()
    assert sorted_rows(actual) == [(11, 12, 7 / 8), (12, 14, 0.8)]


def test_pruning_keeps_similar_signatures_and_drops_dissimilar_ones():
    def count_candidates(shared_shingles):
        sizes = product(range(300), (100, shared_shingles))
        texts = [
            " ".join(f"{pair_id}-{n}" for n in range(size + 4))
            for pair_id, size in sizes
        ]
        signatures = SimilarityConfig().signatures(pa.array(texts))
        left, right = signatures[::2], signatures[1::2]
        assert (left == right).mean() == pytest.approx(shared_shingles / 100, abs=0.01)
        return sum(
            len(SimilarityConfig().plausible(left[n], right, np.array([n])))
            for n in range(300)
        )

    assert (count_candidates(80), count_candidates(40)) == (300, 0)


def test_handles_empty_input(spark):
    assert link_similar(documents(spark, [])).isEmpty()
