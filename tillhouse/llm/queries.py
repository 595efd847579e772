"""Queries that run each operator on a directory of tables and return results comparable across runs.

The directory contains `documents.parquet`, `benchmark.parquet` and `conversations.parquet`.
The tokenizers are read from `$TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm import expressions as E
from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.chat import format_conversations, extract_loss_text, parse_turns
from tillhouse.llm.decontamination import measure_contamination
from tillhouse.llm.exact_substrings import remove_repeated_bytes
from tillhouse.llm.identifiers import KINDS
from tillhouse.llm.line_chunks import remove_duplicate_chunks
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.personal_data import find_personal_data
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.similarity import link_similar
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import make_library_encoder, get_tokenizer_path
from tillhouse.storage.scratch import make_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(read_table(spark, sf_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Render each conversation and report sizes and digests of its parsed turns and loss text.

    SHA-256 digests of parts can't be combined, so each conversation is collected into one value.
    """
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_part = struct(
        "part",
        array_join(serialized_turns, "").alias("turns"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    loss_text = array_join("parts.loss", "")
    return (
        format_conversations(turns_df)
        .withColumn("turns", parse_turns(col("text")))
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("text")).alias("formatted_chars"),
            F.max("escape_level").alias("escape_level"),
            sort_array(collect_list(parsed_part)).alias("parts"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
            length(loss_text).cast("bigint").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
            "escape_level",
        )
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's base quality metrics, whether it is kept, and its failed checks."""
    return evaluate_quality(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("reasons", ",").alias("reasons"),
    )


def repeated_line_chunks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen line blocks and report each document's text and removal counts."""
    return remove_duplicate_chunks(read_table(spark, sf_dir)).select(
        "doc_id",
        E.total_span_length(col("removed_lines")).alias("n_removed_lines"),
        _array_size("removed_lines").alias("n_removed_blocks"),
        "text",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    return encode_documents(
        read_table(spark, sf_dir), tokenizer_path, packed=True, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    output_dir = make_scratch_path(spark, "tokens")
    encode = make_library_encoder(get_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    write_token_files(read_table(spark, sf_dir), output_dir, encode)
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 as n_tokens", "crc32(ids) as ids_crc32"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's rule-based PII counts and digest, plus all spans, learned included."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return _array_size(
            F.filter(rule_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    rule_spans = F.filter("personal_data", lambda span: ~span["learned"])
    return find_personal_data(read_table(spark, sf_dir)).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("personal_data")).alias("spans"),
        (_array_size("personal_data") - _array_size(rule_spans)).alias("n_learned"),
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte matches with earlier documents, and hash the rest."""
    return remove_repeated_bytes(read_table(spark, sf_dir)).select(
        "doc_id",
        octet_length(E.or_empty("text")).cast("bigint").alias("n_bytes"),
        E.total_span_length(col("removed_bytes")).alias("n_removed"),
        _array_size("removed_bytes").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    return link_similar(read_table(spark, sf_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report their size and sources."""
    passages = col("passages")
    n_removed_words = aggregate(
        passages, lit(0), lambda acc, passage: acc + passage["n_words"]
    )
    return remove_repeated_passages(read_table(spark, sf_dir)).select(
        "doc_id",
        _array_size(passages).alias("n_passages"),
        n_removed_words.cast("bigint").alias("n_removed_words"),
        E.total_span_length(passages).alias("n_removed_bytes"),
        sort_array(array_distinct(flatten(passages["source_ids"]))).alias(
            "source_doc_ids"
        ),
        "text",
    )


def _array_size(array_col: Column | str) -> Column:
    return size(array_col).cast("bigint")
