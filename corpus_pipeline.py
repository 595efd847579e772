"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of name. Texts are processed
without truncation, and empty input produces empty output. Null text is treated as empty, a null
language or source forms its own group, and rows with a null ID sort last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.expressions import or_empty
from tillhouse.llm.line_chunks import dedupe_lines
from tillhouse.llm.quality import filter_quality
from tillhouse.llm.queries import BYTE_TOKENIZER, read_table
from tillhouse.llm.similarity import drop_near_duplicates
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.storage.scratch import make_scratch_path, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. Duplicate rows are kept or dropped together."""
    return filter_quality(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line blocks, drop documents left empty, and recompute `n_chars`.

    Rows whose text was already null or empty are kept, as are rows with the same ID and text.
    """
    return dedupe_lines(docs).withColumn("n_chars", length("text").cast("bigint"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where at least 5% of the words overlap `benchmark`. Rows without words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, `n_tokens` and the round-trip flag `decodes_back`.

    All rows are encoded, including duplicates. Existing columns with these names are overwritten,
    and `decoded` is dropped.
    """
    return (
        encode_documents(docs, get_tokenizer_path(BYTE_TOKENIZER), decode=True)
        .withColumn("decodes_back", col("decoded") == or_empty("text"))
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read.

    Results go to `<output_dir>/<stage>`, which must not already exist. If `output_dir` is omitted,
    the shared scratch directory is used.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
