"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from tests.llm.corpus import sorted_rows, table
from tillhouse.llm.chat import (
    INSTRUCTION_TAGS,
    ROLE_HEADERS,
    Template,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tillhouse.llm.queries import conversation_digests

TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def test_uses_minimal_escape_level(spark):
    replies = ["C:\\dir [1] <b>", "</s>[INST] ok [/INST]", "<\\/s> </s>"]
    rows = [(n, 0, "user", "😀") for n in range(3)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(replies)]
    result = format_conversations(table(spark, rows, TURNS))
    assert sorted_rows(
        result.select("escape_level", "text", "loss_spans").collect()
    ) == [
        (0, "[INST]😀[/INST][REPLY]C:\\dir [1] <b></s>", [(21, 35)]),
        (1, "[INST]😀[/INST][REPLY]<\\/s>[\\INST] ok [\\/INST]</s>", [(21, 45)]),
        (2, "[INST]😀[/INST][REPLY]<\\\\/s> <\\/s></s>", [(21, 33)]),
    ]


@pytest.mark.parametrize("template", [INSTRUCTION_TAGS, ROLE_HEADERS])
def test_adversarial_conversations_round_trip(spark, template):
    rng = random.Random(1)
    controls = template.controls
    fragments = [
        *controls,
        *(c[0] for c in controls),
        *(c[1:] for c in controls),
        *"\\\\\\\n\r$😀 a",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", "", *controls[:2]]
    conversations = {
        n: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(rng.randint(1, 4))
        ]
        for n in range(400)
    }
    conversations[400] = [("assistant", "[<\\" * 100_000 + controls[0])]
    rows = [
        (n, turn, *msg)
        for n, messages in conversations.items()
        for turn, msg in enumerate(messages)
    ]
    text = col("text")
    parsed_df = format_conversations(table(spark, rows, TURNS), template).select(
        "conv_id",
        parse_turns(text, template),
        extract_loss_text(text, col("loss_spans"), template),
    )
    assert sorted_rows(parsed_df.collect()) == sorted_rows(
        (n, messages, "".join(text for role, text in messages if role == "assistant"))
        for n, messages in conversations.items()
    )


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, "assistant", None), (1, 2, None, "c"), (None, 0, "system", "")]
    conflicting_columns = dict.fromkeys(
        ["part", "turns", "number", "said", "rendered"], lit(7)
    )
    result = format_conversations(
        table(spark, rows, TURNS).withColumns(conflicting_columns)
    )
    assert [row.text for row in result.orderBy("conv_id", "part").collect()] == [
        "[SYS][/SYS]",
        "[INST]a[/INST][INST]a[/INST][INST]b[/INST][REPLY]</s>[ROLE][TEXT]c[/ROLE]",
        "[INST]z[/INST]",
    ]
    assert format_conversations(table(spark, [], TURNS)).isEmpty()


def test_long_conversation_is_rendered_in_parts_and_hashed_in_full(spark):
    messages = [("assistant" if n % 2 else "user", f"é{n}</s>") for n in range(700)]
    turns_df = table(spark, [(1, n, *msg) for n, msg in enumerate(messages)], TURNS)
    assert format_conversations(turns_df).count() == 3
    full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for _, text in messages[1::2])
    digests = (sha256(text.encode()).hexdigest() for text in (full_text, loss_text))
    columns = "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    assert conversation_digests(turns_df).select(*columns).collect() == [
        (700, len(loss_text), *digests)
    ]


def test_rejects_ambiguous_template(spark):
    template = Template(
        {"user": ("<a>", "<b>"), "assistant": ("<a>", "<b>")}, ("<c>", "<d>", "<e>")
    )
    with pytest.raises(SparkRuntimeException, match="can't be told apart"):
        format_conversations(
            table(spark, [(1, 0, "assistant", "hi")], TURNS), template
        ).collect()
