import random

import pytest
from pyspark.sql.functions import length, split

from tests.llm.corpus import (
    documents,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    random_multiline_text,
    random_text,
    runs,
)
from tillhouse.llm import line_chunks
from tillhouse.llm.documents import keyed_texts
from tillhouse.llm.line_chunks import chunk_spans, dedupe_lines, remove_duplicate_chunks


def collect_chunks(input_df):
    spans = chunk_spans(split("text", "\n"), spacing=2, window=2)
    return keyed_texts(input_df).withColumn("chunks", spans).distinct().collect()


def brute_force(input_df, rows):
    seen, results = set(), {}
    for row in sorted(
        collect_chunks(input_df), key=lambda row: (row.doc_id is None, *row[:2])
    ):
        lines, removed = row.text.split("\n"), set()
        for start, end in row.chunks:
            content = "\n".join(lines[start:end]).encode()
            if content in seen:
                removed.update(range(start, end))
            seen.add(content)
        for start, end in runs(removed):
            if len("\n".join(lines[start:end]).encode()) < 32:
                removed.difference_update(range(start, end))
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[row.doc_id, row.text] = deduped_text, runs(removed)
    return [(doc_id, *results.get((doc_id, text), (None, []))) for doc_id, text in rows]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_chunk_dedup_matches_sequential_scan(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(
            line_chunks, "_chunk_hash", lambda content: length(content) % 3
        )
    rng = random.Random(1)
    blocks = [random_multiline_text(rng, size) for size in (1, 2, 3, 6, 15)] + [
        "}\n}\n}",
        "\n \n",
    ]
    blocks.append(random_multiline_text(rng, 8).replace("\n", "\r\n\r\n"))
    rows = make_edge_case_rows(rng)
    for n in range(80):
        parts = [
            rng.choice([*blocks, random_multiline_text(rng, 3)])
            for _ in range(rng.randint(1, 5))
        ]
        rows.append((n, "\n".join(parts)))
    input_df = documents(spark, rows)
    result = remove_duplicate_chunks(input_df)
    actual = result.select("doc_id", "text", "removed_lines").collect()
    assert sorted_rows(actual) == sorted_rows(brute_force(input_df, rows))
    assert preserves_extra_columns(result)


def test_detects_duplicate_block_at_any_offset(spark):
    rng = random.Random(2)
    block = random_multiline_text(rng, 40)
    shared_line = random_text(rng, 30)
    rows = [
        (
            n,
            "\n".join(
                [shared_line, random_multiline_text(rng, n), block, random_text(rng, 9)]
            ),
        )
        for n in range(1, 12)
    ]
    first_row, *later_rows = (
        remove_duplicate_chunks(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert first_row.text == rows[0][1]
    for row in later_rows:
        ((start, end),) = row.removed_lines
        assert row.doc_id + 1 <= start and end <= row.doc_id + 41 and end - start >= 32


def test_collapses_consecutive_duplicate_lines(spark):
    rng = random.Random(4)
    lines = [random_text(rng, 9) for _ in range(20)]
    input_df = documents(spark, enumerate("\n".join([line] * 30) for line in lines))
    assert dict(dedupe_lines(input_df).select("doc_id", "text").collect()) == dict(
        enumerate(lines)
    )


def test_min_length_applies_to_entire_block_of_short_lines(spark):
    # The navigation menu is synthetic.
    menu = (
        "Home News Shop Cats Dogs Birds Fish Food Toys Care "
        "Sale Blog Help Jobs Press About Terms Login Cart Contact"
    ).replace(" ", "\n")
    input_df = documents(
        spark, enumerate([menu, menu, "\n".join(["ok"] * 30), "}\n}", "}\n}"])
    )
    actual = remove_duplicate_chunks(input_df).orderBy("doc_id").collect()
    assert [row.removed_lines for row in actual] == [[], [(0, 20)], [(1, 30)], [], []]
    deduped_texts = dict(dedupe_lines(input_df).select("doc_id", "text").collect())
    assert deduped_texts == {0: menu, 2: "ok", 3: "}\n}", 4: "}\n}"}


def test_drops_only_documents_emptied_by_dedup(spark):
    text = random_multiline_text(random.Random(3), 6)
    input_df = documents(
        spark, [(1, text), (2, text), (3, text + "\n"), (4, ""), (5, None)]
    )
    deduped_df = dedupe_lines(input_df)
    assert deduped_df.columns == input_df.columns
    assert sorted_rows(deduped_df.select("doc_id", "text").collect()) == [
        (1, text),
        (4, ""),
        (5, None),
    ]
    assert dedupe_lines(documents(spark, [])).isEmpty()
