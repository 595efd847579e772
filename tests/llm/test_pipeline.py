import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    random_multiline_text,
    random_text,
    table,
)
from tests.llm.test_decontamination import BENCHMARK_SCHEMA
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.tokenizing import get_tokenizer_path


def run(spark, base_dir, rows, benchmark_items):
    """Run the pipeline and return the output rows of each stage."""
    documents(spark, rows).write.parquet(f"{base_dir}/documents.parquet")
    table(spark, benchmark_items, BENCHMARK_SCHEMA).write.parquet(
        f"{base_dir}/benchmark.parquet"
    )
    corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{base_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(1)
    article = random_multiline_text(rng, 9)
    footer = random_multiline_text(rng, 30)
    single_line = random_text(rng, 300)
    benchmark_text = random_text(rng, 40)
    texts_by_id = {
        1: article,
        2: f"{random_multiline_text(rng, 5)}\n{footer}",
        3: f"{random_multiline_text(rng, 5)}\n{footer}",
        4: single_line,
        5: random_text(rng, 80).replace(" ", "$$$ "),
        6: article,
        7: apply_random_edits(rng, single_line, 3),
        8: f"{random_text(rng, 200)} {benchmark_text}",
    }
    outputs = run(
        spark,
        tmp_path,
        [*texts_by_id.items(), *make_edge_case_rows(rng)],
        [(0, benchmark_text)],
    )
    dropped_ids = [
        sorted(texts_by_id.keys() - {row.doc_id for row in rows}) for rows in outputs
    ]
    assert dropped_ids == [[5], [5, 6], [5, 6, 7], [5, 6, 7, 8], [5, 6, 7, 8]]

    (deduped_row,) = (row for row in outputs[3] if row.doc_id == 3)
    assert texts_by_id[3].startswith(deduped_row.text)
    assert len(deduped_row.text) == deduped_row.n_chars < len(texts_by_id[3]) / 3
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    expected = sorted(tokenizer.encode(row.text).ids for row in outputs[3])
    assert sorted(row.ids for row in outputs[4] if row.decodes_back) == expected


@pytest.mark.parametrize(
    ("stage", "count"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [10, 12, 9, 17, 17])),
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, count):
    table(spark, [(0, "not in any text")], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    input_df = documents(spark, make_edge_case_rows(random.Random(2)))
    assert len(stage(spark, input_df, str(tmp_path)).collect()) == count


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == [[]] * 5
