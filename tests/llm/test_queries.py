"""Compare reports on the smallest sample dataset with brute-force reference implementations."""

import struct
import zlib
from hashlib import sha256
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import (
    test_decontamination,
    test_exact_substrings,
    test_line_chunks,
    test_personal_data,
    test_quality,
    test_similarity,
)
from tests.llm.test_passages import find_overlapping_documents
from tillhouse.llm import queries
from tillhouse.llm.identifiers import KINDS
from tillhouse.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def rows(folder):
    return read_first_two_columns(f"{folder}/documents.parquet")


@pytest.fixture
def report(spark, folder):
    def run_query(query, *columns):
        result_df = query(spark, folder)
        assert "int" not in dict(result_df.dtypes).values()
        return sorted(map(tuple, result_df.select(*columns or "*").collect()))

    return run_query


def read_first_two_columns(path):
    return sorted(zip(*pq.read_table(path).select([0, 1]).to_pydict().values()))


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def reference_token_ids(tokenizer_name, rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


def pack_little_endian(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def total_span_length(spans):
    return sum(end - start for start, end in spans)


def test_benchmark_contamination(report, folder, rows):
    expected = test_decontamination.brute_force(
        rows, read_first_two_columns(f"{folder}/benchmark.parquet")
    )
    assert report(queries.benchmark_contamination) == [
        (
            doc_id,
            word_count,
            total_span_length(spans),
            len(item_ids),
            digest(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for doc_id, word_count, spans, item_ids, is_contaminated in expected
    ]


def test_bpe_round_trip(report, rows):
    assert report(queries.bpe_round_trip) == [
        (doc_id, len(ids), digest(pack_little_endian(ids)), digest(text or ""))
        for (doc_id, text), ids in zip(
            rows, reference_token_ids(queries.BYTE_TOKENIZER, rows)
        )
    ]


def test_quality_verdicts(report, rows):
    assert report(queries.quality_verdicts, "doc_id", *test_quality.BASE_COLUMNS) == [
        (doc_id, *test_quality.brute_force(text)) for doc_id, text in rows
    ]


def test_repeated_line_chunks(spark, report, folder, rows):
    expected = test_line_chunks.brute_force(queries.read_table(spark, folder), rows)
    assert report(queries.repeated_line_chunks) == [
        (doc_id, total_span_length(removed_spans), len(removed_spans), text)
        for doc_id, text, removed_spans in expected
    ]


def test_token_file_round_trip(report, rows):
    encoded = [[*ids, 2] for ids in reference_token_ids(queries.WORD_TOKENIZER, rows)]
    assert report(queries.token_file_round_trip) == [
        (doc_id, offset, len(ids), zlib.crc32(pack_little_endian(ids)))
        for (doc_id, _), ids, offset in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]


def test_personal_data_spans(report, rows):
    def get_expected_values(text):
        spans = test_personal_data.brute_force(text)
        pii_types = [span[0] for span in spans]
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        return (
            *map(pii_types.count, KINDS),
            digest(serialized_spans),
            serialized_spans,
            0,
        )

    assert report(queries.personal_data_spans) == [
        (doc_id, *get_expected_values(text)) for doc_id, text in rows
    ]


def test_repeated_bytes(report, rows):
    assert report(queries.repeated_bytes) == [
        (
            doc_id,
            total_span_length(removed_spans) + len(retained_bytes),
            total_span_length(removed_spans),
            len(removed_spans),
            digest(retained_bytes),
        )
        for doc_id, removed_spans, retained_bytes in test_exact_substrings.brute_force(
            rows
        )
    ]


def test_near_duplicate_classes(report, rows):
    assert report(queries.near_duplicate_classes) == list(
        test_similarity.brute_force(rows)
    )


def test_repeated_passages(report, rows):
    result = report(queries.repeated_passages, "doc_id", "text", "n_passages")
    flagged_ids = {doc_id for doc_id, _, passage_count in result if passage_count}
    assert (
        set()
        < find_overlapping_documents(rows, 50)
        <= flagged_ids
        <= find_overlapping_documents(rows, 15)
    )
    assert not find_overlapping_documents([row[:2] for row in result], 50)
