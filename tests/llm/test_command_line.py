import random

import pytest

from tests.llm.corpus import documents, random_text
from tillhouse.llm.__main__ import parse_args, run
from tillhouse.llm.queries import BYTE_TOKENIZER
from tillhouse.llm.token_files import read_token_files
from tillhouse.llm.tokenizing import get_tokenizer_path


def test_commands_chain_from_documents_to_shards(spark, tmp_path):
    def run_command(name, source, target, *extra_args):
        run(
            spark,
            parse_args(
                [name, str(tmp_path / source), str(tmp_path / target), *extra_args]
            ),
        )

    benchmark_text = random_text(random.Random(1), 20)
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    # The email address is synthetic.
    documents(spark, [(1, "Ask a@example.org"), (2, benchmark_text)]).write.parquet(
        str(tmp_path / "raw")
    )
    spark.sql("SELECT 1 item_id, ? text", [benchmark_text]).write.parquet(
        str(tmp_path / "items")
    )
    run_command("decontaminate", "raw", "clean", str(tmp_path / "items"))
    run_command("redact", "clean", "masked")
    run_command("encode", "masked", "encoded", tokenizer_path)
    run_command("write-shards", "masked", "shards", tokenizer_path, "--end-id", "50256")

    (row,) = spark.read.parquet(str(tmp_path / "encoded")).collect()
    assert row.text == "Ask <email>"
    shards_df = read_token_files(spark, str(tmp_path / "shards"))
    assert shards_df.collect() == [(1, 0, [*row.ids, 50256])]


def test_missing_argument_exits_with_usage_message(capsys):
    with pytest.raises(SystemExit):
        parse_args(["encode", "in", "out"])
    assert "usage: tillhouse.llm encode" in capsys.readouterr().err
