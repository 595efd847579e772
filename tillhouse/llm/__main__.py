"""Command-line interface: `python -m tillhouse.llm COMMAND INPUT OUTPUT`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse import llm
from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.chat import format_conversations
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.exact_substrings import remove_repeated_bytes
from tillhouse.llm.line_chunks import dedupe_lines
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.personal_data import find_personal_data, redact_text
from tillhouse.llm.quality import filter_quality
from tillhouse.llm.similarity import drop_near_duplicates
from tillhouse.llm.token_files import write_token_files
from tillhouse.llm.tokenizing import make_library_encoder
from tillhouse.session import build_session
from tillhouse.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    options = parse_args(argv)
    with build_session(master=options["master"]) as spark:
        run(spark, options)


def parse_args(argv: Sequence[str] | None) -> dict[str, Any]:
    """Parse the command and its arguments into a dict. Exit with a usage message if invalid."""
    parser = ArgumentParser(
        prog=llm.__name__, description=inspect.getdoc(llm).splitlines()[0]
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (help_text, operator, *parameters) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(operator=operator)
        for parameter in ("input", "output", *parameters):
            subparser.add_argument(parameter, **_PARAMETERS[parameter])
    return vars(parser.parse_args(argv))


def run(spark: SparkSession, options: Mapping[str, Any]) -> None:
    """Run a parsed command in the given session."""
    operator = options["operator"]
    df = spark.read.parquet(options["input"])
    parameters = inspect.signature(operator).parameters
    kwargs = {name: value for name, value in options.items() if name in parameters}
    with scratch_scope(spark):
        result = operator(df, **kwargs)
        if "output" not in kwargs:
            result.write.parquet(options["output"])


def _decontaminate(documents: DataFrame, benchmark: str) -> DataFrame:
    return decontaminate(documents, documents.sparkSession.read.parquet(benchmark))


def _redact(documents: DataFrame) -> DataFrame:
    redacted = redact_text(col("text"), col("personal_data"))
    return (
        find_personal_data(documents).withColumn("text", redacted).drop("personal_data")
    )


def _write_shards(
    documents: DataFrame, output: str, tokenizer: str, end_id: int | None
) -> None:
    write_token_files(documents, output, make_library_encoder(tokenizer, end_id))


_PARAMETERS = {
    "input": {"help": "a Parquet table of documents, or of turns for format-chats"},
    "output": {"help": "a new folder"},
    "benchmark": {"help": "a Parquet table of item_id and text"},
    "tokenizer": {"help": "a JSON file of the tokenizers library"},
    "--end-id": {"type": int, "help": "an id to put after each document"},
}

_COMMANDS = {
    "filter-quality": (
        "Drop texts that are unlike their language and source.",
        filter_quality,
    ),
    "dedupe-lines": ("Cut blocks of lines that came earlier.", dedupe_lines),
    "dedupe-similar": (
        "Keep one of each group of near duplicates.",
        drop_near_duplicates,
    ),
    "dedupe-bytes": ("Cut every fifty bytes that came earlier.", remove_repeated_bytes),
    "dedupe-passages": (
        "Cut passages that came earlier, edited or not.",
        remove_repeated_passages,
    ),
    "decontaminate": (
        "Drop texts that quote a benchmark.",
        _decontaminate,
        "benchmark",
    ),
    "redact": ("Replace personal data by its kind.", _redact),
    "format-chats": (
        "Render conversations with their loss masks.",
        format_conversations,
    ),
    "encode": ("Add the ids of a byte-level BPE.", encode_documents, "tokenizer"),
    "write-shards": (
        "Write token ids as binary shards.",
        _write_shards,
        "tokenizer",
        "--end-id",
    ),
}

if __name__ == "__main__":
    main()
