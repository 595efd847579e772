import random
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_extra_columns,
    make_edge_case_rows,
    make_overlapping_rows,
    random_text,
)
from tillhouse.llm.chaining import EDIT_COST, GAP_COST, Match, align, chains, extend
from tillhouse.llm.passages import find_passages, remove_repeated_passages


def gap_cost(prev, curr):
    gaps = (
        curr.start - prev.start - prev.length,
        curr.source_start - prev.source_start - prev.length,
    )
    return GAP_COST * sum(gaps) if min(gaps) >= 0 else float("inf")


def find_overlapping_documents(rows, ngram_size):
    """Return the IDs of documents that share a word n-gram with an earlier document."""
    first_doc_ids, overlapping_ids = {}, set()
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        ngrams = {
            tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
        }
        overlapping_ids |= {
            doc_id
            for ngram in ngrams
            if first_doc_ids.setdefault(ngram, doc_id) < doc_id
        }
    return overlapping_ids


@pytest.mark.parametrize("seed", range(30))
def test_first_chain_score_matches_exhaustive_search(seed):
    rng = random.Random(seed)
    matches = sorted(
        {
            Match(rng.randrange(200), rng.randrange(200), rng.randint(1, 25))
            for _ in range(40)
        }
    )
    best_scores = {}
    for match in matches:
        gains = [score - gap_cost(prev, match) for prev, score in best_scores.items()]
        best_scores[match] = match.length + max([0, *gains])
    actual = chains(matches)
    total_gap_cost = sum(gap_cost(*pair) for pair in pairwise(actual[0]))
    assert sum(match.length for match in actual[0]) - total_gap_cost == max(
        best_scores.values()
    )
    assert sorted(match for chain in actual for match in chain) == matches


@pytest.mark.parametrize("seed", range(30))
def test_extension_matches_full_edit_distance_matrix(seed):
    rng = random.Random(seed)
    text = " ".join(rng.choices("abcd", k=30))
    original = text.split()
    edited = apply_random_edits(rng, text, seed % 8).split()
    distance = {}
    for i in range(len(original) + 1):
        for j in range(len(edited) + 1):
            distance[i, j] = i + j
            if i and j:
                substitution = distance[i - 1, j - 1] + (
                    original[i - 1] != edited[j - 1]
                )
                distance[i, j] = min(
                    distance[i - 1, j] + 1, distance[i, j - 1] + 1, substitution
                )
    i, j, n_edits = extend(original, edited, drop=1000)
    assert n_edits == distance[i, j]
    scores = {ends: min(ends) - EDIT_COST * dist for ends, dist in distance.items()}
    assert scores[i, j] == max(scores.values())


def test_splits_chain_at_unalignable_gap():
    source = list(range(100))
    words = [*source[:40], *"unrelated words stand here", *source[60:]]
    aligned = align(words, source, [Match(5, 5, 30), Match(70, 64, 30)], reach=32)
    assert list(aligned) == [(0, 40, 0), (66, 106, 0)]


def test_finds_exact_boundaries_of_injected_passages(spark, either_routing):
    rng = random.Random(1)
    source = random_text(rng, 400).split()
    rows, expected = [(0, " ".join(source))], {0: []}
    for n in range(1, 150):
        size = rng.choice([12, 35, 36, 50, 120])
        start = rng.randrange(len(source) - size + 1)
        prefix = f"öwn{n} " * (n % 4)
        passage = "\n".join(source[start : start + size])
        rows.append((n, prefix + passage + f" end{n}" * (n % 3)))
        byte_span = len(prefix.encode()), len((prefix + passage).encode())
        expected[n] = [(*byte_span, size, 0, [0])] if size >= 36 else []
    actual = (
        find_passages(documents(spark, rows)).select("doc_id", "passages").collect()
    )
    assert {
        doc_id: list(map(tuple, passages)) for doc_id, passages in actual
    } == expected


def test_removes_edited_passages_and_preserves_clean_documents(spark):
    rng = random.Random(2)
    originals = [random_text(rng, 150) for _ in range(100)]
    texts = [*originals, *(apply_random_edits(rng, text, 10) for text in originals)]
    rows = [
        (n, f"own{n} " * 60 + text + f" end{n}" * 60) for n, text in enumerate(texts)
    ]
    result = (
        remove_repeated_passages(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.text) for row in result[:100]] == rows[:100]
    assert all(row.passages[0].source_ids == [row.doc_id - 100] for row in result[100:])
    residual_word_counts = [len(row.text.split()) - 120 for row in result[100:]]
    assert (
        min(residual_word_counts) >= 0 and sum(residual_word_counts) < 0.03 * 150 * 100
    )


@pytest.mark.parametrize(
    "replaced",
    [range(5, 60, 10), (6, 13, 20, 29, 35, 41, 47, 53)],
    ids=["runs of nine", "one run of eight"],
)
def test_detects_edited_passage_from_eight_word_seed(spark, replaced):
    rng = random.Random(7)
    originals = [random_text(rng, 60) for _ in range(60)]
    # Build synthetic near duplicates by substituting words.
    copies = [
        " ".join(
            "other" if n in replaced else word for n, word in enumerate(text.split())
        )
        for text in originals
    ]
    result = find_passages(documents(spark, enumerate(originals + copies))).orderBy(
        "doc_id"
    )
    actual = [[passage[2:] for passage in row.passages] for row in result.collect()]
    assert actual == [[]] * 60 + [[(60, len(replaced), [n])] for n in range(60)]


def test_detects_passage_split_across_source_documents(spark):
    words = random_text(random.Random(3), 70).split()
    rows = [(1, " ".join(words[:45])), (2, " ".join(words[25:])), (3, " ".join(words))]
    result = find_passages(documents(spark, rows)).orderBy("doc_id").collect()
    actual = [
        [(passage.n_words, passage.source_ids) for passage in row.passages]
        for row in result
    ]
    assert actual == [[], [], [(70, [1, 2])]]


def test_detects_fifty_word_duplicates_when_seeds_first_occur_elsewhere(spark):
    rng = random.Random(5)
    passages = [random_text(rng, 50).split() for _ in range(40)]
    seeds = [
        " ".join(words[start : start + 8]) for words in passages for start in range(43)
    ]
    texts = [
        *("y " * 7 + seed + " x" * 7 for seed in seeds),
        *map(" ".join, passages * 2),
    ]
    actual = (
        find_passages(documents(spark, enumerate(texts)))
        .filter("size(passages) > 0")
        .collect()
    )
    assert {row.doc_id for row in actual} >= set(range(len(texts) - 40, len(texts)))


def test_detects_all_fifty_word_duplicates_in_overlapping_texts(spark, either_routing):
    rows = make_overlapping_rows(random.Random(6), 800)
    actual = (
        find_passages(documents(spark, rows)).filter("size(passages) > 0").collect()
    )
    assert (
        set()
        < find_overlapping_documents(rows, 50)
        <= {row.doc_id for row in actual}
        <= find_overlapping_documents(rows, 8)
    )
    for row in actual:
        lengths = [
            len(row.text.encode()[passage.start : passage.end].split())
            for passage in row.passages
        ]
        assert lengths == [passage.n_words for passage in row.passages]


def test_handles_edge_case_rows_and_empty_table(spark):
    rng = random.Random(4)
    rows = make_edge_case_rows(rng) + [(1, "ha " * 300), (2, "ha " * 200)]
    rows.append((9500, apply_random_edits(rng, rows[5][1], 500)))
    result = remove_repeated_passages(documents(spark, rows))
    actual = result.collect()
    deduped_ids = sorted(row.doc_id for row in actual if row.passages)
    assert deduped_ids == [2, 9007, 9007, 9500, 2**62, 2**62]
    assert all(len(row.text.split()) < 5 for row in actual if row.passages)
    assert len(actual) == len(rows)
    assert all((row.doc_id, row.text) in rows for row in actual if not row.passages)
    assert preserves_extra_columns(result)
    assert find_passages(documents(spark, [])).collect() == []
