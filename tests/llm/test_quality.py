import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    sorted_rows,
    make_edge_case_rows,
    random_multiline_text,
    random_text,
)
from tillhouse.llm.quality import (
    QualityThresholds,
    filter_quality,
    group_quartiles,
    evaluate_quality,
    measure_texts,
    sketch_signals,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def random_tabular_text(rng):
    return random_text(rng, 60).replace(" ", " | ")


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "#😀",
        *"   \n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "a a a a ",
        "b a b a b ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_rows(rng)
    rows.append((200, "ha " * 30_000))
    actual = (
        measure_texts(documents(spark, rows), "doc_id")
        .select("doc_id", *BASE_COLUMNS)
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(either_way):
    rng = random.Random(2)
    rows = [(n, random_text(rng, 60), "en", "news") for n in range(240)]
    rows += [(300 + n, random_tabular_text(rng), "en", "tables") for n in range(60)]
    rows += [(400 + n, random_tabular_text(rng), None, None) for n in range(10)]
    rows += [(500 + n, random_tabular_text(rng), None, f"site {n}") for n in range(45)]
    rows += [(600 + n, random_text(rng, 60), "de", None) for n in range(150)]
    outlier_groups = [("en", "news"), ("en", "small"), ("fr", "tables"), ("de", None)]
    rows += [
        (1000 + n, random_tabular_text(rng), *group)
        for n, group in enumerate(outlier_groups)
    ]
    rejected = (
        evaluate_quality(documents(either_way, rows)).filter("not kept").collect()
    )
    reasons = {row.doc_id: row.reasons for row in rejected}
    assert reasons == {n: ["symbols"] for n in range(1000, 1004)}


def test_sketches_are_mergeable_and_within_relative_error(spark):
    rng = random.Random(3)
    rows = [
        (n, random_text(rng, 50) + " " + "#" * rng.randint(1, 400), "en", "a")
        for n in range(200)
    ]
    first_sketch, second_sketch, full_sketch = (
        sketch_signals(measure_texts(documents(spark, subset)))
        for subset in (rows[:70], rows[70:], rows)
    )
    quartiles = (
        group_quartiles(first_sketch.unionByName(second_sketch), 1).first().quartiles
    )
    assert quartiles == group_quartiles(full_sketch, 1).first().quartiles
    symbol_ratios = [row[1].count("#") / 51 for row in rows]
    exact_quartiles = np.quantile(symbol_ratios, [0.25, 0.75], method="inverted_cdf")
    assert quartiles["symbols"][:2] == pytest.approx(exact_quartiles, rel=0.01)


def test_thresholds_include_previous_batches(spark):
    rng = random.Random(4)
    previous_sketch = sketch_signals(
        measure_texts(documents(spark, [(0, random_text(rng, 60), "en", "a")] * 60))
    )
    batch_df = documents(spark, [(1, random_tabular_text(rng), "en", "a")])
    assert evaluate_quality(batch_df).first().kept
    assert (
        not evaluate_quality(batch_df, QualityThresholds(earlier=previous_sketch))
        .first()
        .kept
    )


def test_quality_results_agree_with_labels(spark, sample_extract):
    results_df = evaluate_quality(
        spark.read.parquet(f"{sample_extract}/documents.parquet")
    )
    labelled_df = results_df.join(
        spark.read.parquet(f"{sample_extract}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        labelled_df.filter("not base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]


def test_filter_handles_edge_cases_and_empty_input(spark):
    rng = random.Random(5)
    rows = [
        *make_edge_case_rows(rng),
        (9008, "too short"),
        (1, random_multiline_text(rng, 5).upper()),
    ]
    input_df = documents(spark, rows)
    filtered_df = filter_quality(input_df)
    assert filtered_df.columns == input_df.columns
    expected = [row for row in rows[:-1] if not brute_force(row[1])[-1]]
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )
    assert filter_quality(documents(spark, [])).isEmpty()
