import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    make_overlapping_rows,
    random_text,
    runs,
)
from tillhouse.llm import arrays
from tillhouse.llm.exact_substrings import _Windows, remove_repeated_bytes
from tillhouse.llm.suffix_sort import sort_suffixes


def brute_force(rows, min_length=50):
    def iter_windows(data):
        return (
            (n, data[n : n + min_length]) for n in range(len(data) - min_length + 1)
        )

    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for _, window in iter_windows(data):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, data in rows:
        windows = [] if doc_id is None else iter_windows(data)
        duplicate_runs = runs(
            n for n, window in windows if first_doc_ids[window] < doc_id
        )
        removed = {
            n
            for start, end in duplicate_runs
            for n in range(start, end + min_length - 1)
        }
        yield doc_id, runs(removed), bytes(
            byte for n, byte in enumerate(data) if n not in removed
        )


def run_substring_dedup(spark, rows, *args):
    result = remove_repeated_bytes(documents(spark, rows), *args)
    assert not rows or preserves_extra_columns(result)
    return sorted_rows(result.select("doc_id", "removed_bytes", "kept").collect())


@pytest.mark.parametrize("depth", [3, 8, 16, 17, 50])
@pytest.mark.parametrize("alphabet", [[0], [0] * 30 + [255], [1, 2], list(range(256))])
def test_sorts_suffixes_within_groups(depth, alphabet):
    rng = np.random.default_rng(depth)
    text = rng.choice(np.array(alphabet, np.uint8), 2000)
    suffixes = rng.permutation(len(text) - depth + 1)
    bounds = [0, 1, 3, 700, len(text) - depth + 1]
    order, tie_bounds = sort_suffixes(text, suffixes, np.array(bounds), depth)
    keys = [
        (group, text[start : start + depth].tobytes())
        for group, (group_start, group_end) in enumerate(pairwise(bounds))
        for start in suffixes[group_start:group_end]
    ]
    assert sorted(order) == list(range(len(keys)))
    assert [keys[n] for n in order] == sorted(keys)
    tied_keys = [{keys[n] for n in run} for run in np.split(order, tie_bounds[1:-1])]
    assert tied_keys == [{key} for key in sorted(set(keys))]


def test_substring_dedup_matches_brute_force(spark, either_routing):
    rng = random.Random(1)
    rows = make_edge_case_rows(rng, long_words=120_000)
    shared_texts = [random_text(rng, size) for size in (6, 9, 30, 200)] + [
        "ha " * 70,
        "y" * 90,
        "😀é" * 20,
    ]
    for n in rng.sample(range(200), 200):
        parts = (
            apply_random_edits(rng, rng.choice(shared_texts), n % 3)[rng.randrange(9) :]
            for _ in range(n % 4)
        )
        rows.append((n, random_text(rng, n % 5).join(parts)))
    rows += [(300 + n, rows[-1][1]) for n in range(40)] + [
        (9500, rows[5][1][700_000:701_000])
    ]
    rows += make_overlapping_rows(rng, 500)
    assert run_substring_dedup(spark, rows) == sorted_rows(brute_force(rows))


@pytest.mark.parametrize("length", [8, 21])
def test_custom_min_length_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("aaab", k=rng.randrange(120)))) for n in range(100)]
    assert run_substring_dedup(spark, rows, length) == sorted_rows(
        brute_force(rows, length)
    )


def test_match_requires_fifty_bytes_within_one_document(spark):
    text = "".join(map(chr, range(40, 120)))
    rows = [
        (1, text[:49]),
        (2, text[49:]),
        (3, text[:49]),
        (4, text),
        (5, f"!{text[10:60]}!"),
    ]
    assert [spans for _, spans, _ in run_substring_dedup(spark, rows)] == [
        [],
        [],
        [],
        [],
        [(1, 51)],
    ]


def test_single_anchor_can_span_all_slices_of_long_text(spark):
    assert run_substring_dedup(spark, [(1, "ha " * 20), (2, "ha " * 400_000)])[1] == (
        2,
        [(0, 1_200_000)],
        b"",
    )


def test_sliced_hashing_preserves_window_counts_and_anchors(monkeypatch):
    rng = random.Random(2)
    data, bounds = arrays.flatten_bytes(
        pa.array(random_text(rng, size) for size in (9, 900, 2, 30, 300))
    )
    unsliced_runs = _Windows(50).runs(data, bounds)
    assert unsliced_runs.counts.sum() == (np.diff(bounds) - 49).clip(0).sum()
    monkeypatch.setattr(arrays, "SLICE_BYTES", 100)
    assert np.array_equal(_Windows(50).runs(data, bounds), unsliced_runs)


def test_handles_empty_table(spark):
    assert run_substring_dedup(spark, []) == []
