import random
import re
from collections import defaultdict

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
    table,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    decontaminate,
    find_hits,
    measure_contamination,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), runs(hit_positions), sorted(matched_ids), contaminated


@pytest.mark.parametrize("broadcast_limit", [100, 10**6])
def test_hits_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(1)
    rows = make_edge_case_rows(rng)
    items = [
        (n, random_text(rng, size))
        for n, size in enumerate([40, 40, 14, 13, 12, 5, 4, 3, 2])
    ]
    items += [
        (20, items[0][1]),
        items[1],
        (None, random_text(rng, 20)),
        (21, None),
        (22, " ,. "),
    ]
    items += [
        (23, "Zebra"),
        (24, "ha " * 30),
        (25, "Élan"),
        (26, "k"),
        (27, rows[10][1]),
    ]
    for n in range(120):
        quote = apply_random_edits(
            rng, rng.choice([text for _, text in items if text]), n % 3 // 2
        )
        quote = rng.choice(
            [quote, quote.title(), quote.replace(" ", ",\n"), quote.lower()]
        )
        prefix = random_text(rng, rng.choice([0, 9]))
        suffix = random_text(rng, rng.choice([0, 300]))
        rows.append((n, f"{prefix} {quote} {suffix}"))
    result = measure_contamination(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    actual = result.select(
        "doc_id", "n_words", "hits", "item_ids", "contaminated"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, items))
    assert preserves_extra_columns(result)


def test_hits_match_brute_force_without_rare_shingles(spark):
    rng = random.Random(4)
    rows = make_overlapping_rows(rng, 300)
    items = [
        (n, " ".join(rng.choices("aab", k=rng.randrange(7, 30)))) for n in range(40)
    ]
    result = measure_contamination(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    actual = result.select(
        "doc_id", "n_words", "hits", "item_ids", "contaminated"
    ).collect()
    assert sorted_rows(actual) == sorted_rows(brute_force(rows, items))


def test_five_percent_threshold_is_inclusive(spark):
    rng = random.Random(2)
    item = random_text(rng, 13)
    rows = [
        (1, f"{item} {random_text(rng, 247)}"),
        (2, f"{item} {random_text(rng, 248)}"),
        (3, None),
    ]
    input_df = documents(spark, rows + [(None, item)] * 2)
    clean_df = decontaminate(input_df, table(spark, [(0, item)], BENCHMARK_SCHEMA))
    assert clean_df.columns == input_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_out_of_bounds_window_does_not_match(either_way):
    words = random_text(random.Random(3), 13).split()
    padding = ["z"] * 20
    # Make the first shingle the most frequent, so the rarest is at a nonzero window offset.
    truncated = [
        words[1:] + padding,
        words[2:] + padding,
        padding + words[:-1],
        *[words[:4]] * 9,
    ]
    input_df = documents(either_way, enumerate(map(" ".join, truncated)))
    assert (
        find_hits(
            input_df, table(either_way, [(0, " ".join(words))], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_handles_empty_tables(spark):
    rows, no_rows = [(1, "a few words")], []
    assert measure_contamination(
        documents(spark, no_rows), table(spark, rows, BENCHMARK_SCHEMA)
    ).isEmpty()
    result = measure_contamination(
        documents(spark, rows), table(spark, no_rows, BENCHMARK_SCHEMA)
    )
    assert result.select("n_words", "n_hit", "contaminated").collect() == [
        (3, 0, False)
    ]
