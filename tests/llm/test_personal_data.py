"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import random
import re
import time

import pyarrow as pa
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    random_text,
    table,
)
from tillhouse.llm.identifiers import KINDS, find_mentions
from tillhouse.llm.personal_data import BootstrapConfig, find_personal_data, redact_text

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"0019..  --++@@_()a😀٣\n",
    *(
        "255",
        "256",
        "0007",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 (555) 010-",
        "0000",
    ),
]


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn = sum(
        2 * digit - 9 * (digit > 4) if n % 2 else digit
        for n, digit in enumerate(digits)
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    matches = (
        (kind, match)
        for kind in RULES
        for match in re.finditer(RULES[kind], text or "")
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def learned(df):
    rows = df.select("text", "personal_data").collect()
    return {
        (s.kind, text[s.start : s.end])
        for text, spans in rows
        for s in spans
        if s.learned
    }


def test_rules_match_reference_regexes():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
        assert [
            mention for mention in find_mentions(text) if mention[0]
        ] == brute_force(text)


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ["a", "1", "1.", "1 ", "+1 ", "a.", "a@", "(", "-"]:
        find_mentions(fragment * 100_000 + " @")
    assert time.process_time() - start_time < 10


def test_spans_match_brute_force_for_each_row(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(200)]
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (None, texts[1]),
        (3, texts[3]),
        (3, texts[4]),
    ]
    rows += make_edge_case_rows(rng)
    result = find_personal_data(documents(spark, rows))
    actual = result.select("doc_id", "personal_data").collect()
    rule_spans = (
        (n, [span[:3] for span in spans if not span.learned]) for n, spans in actual
    )
    assert sorted_rows(rule_spans) == sorted_rows(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )
    assert preserves_extra_columns(result)
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_bootstrapping_iteratively_finds_pii_missed_by_rules(spark):
    rng = random.Random(3)
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    sentences = [f"call me at +1 555 020 00{n:02}" for n in range(40)]
    sentences += [f"call me at {number}" for number in local_numbers]
    sentences += [f"hotline {number}" for number in [*local_numbers, "(555) 0300-777"]]
    sentences += [f"write to user{n}@example.org" for n in range(12)]
    sentences += [
        "write to jo [at] example [dot] org",
        "badge ZX-90017",
        "then 555-0100 again",
    ]
    sentences += [f"badge ZX-1000{n}" for n in range(8)]
    sentences += [f"order number 77-0000{n:02}" for n in range(40)] + [
        "order number 10.0.0.1"
    ] * 30
    texts = (
        f"{random_text(rng, 9)} {sentence} {random_text(rng, 9)}"
        for sentence in sentences
    )
    input_df = documents(spark, enumerate(texts))
    badges = [("staff", f"ZX-1000{n}") for n in range(8)]
    seeds_df = table(
        spark, badges, pa.schema({"kind": pa.string(), "value": pa.string()})
    )

    first_pass = {
        ("email", "jo [at] example [dot] org"),
        ("staff", "ZX-90017"),
        *badges,
    }
    first_pass |= {("phone", number) for number in local_numbers}
    assert (
        learned(find_personal_data(input_df, seeds_df, BootstrapConfig(iterations=1)))
        == first_pass
    )
    assert learned(find_personal_data(input_df, seeds_df)) == first_pass | {
        ("phone", "(555) 0300-777")
    }


def test_redaction(spark):
    rows = [
        (1, "😀 a@example.org, +4111 1111 1111 116!"),
        (2, "10.0.0.1"),
        (3, "none"),
        (4, None),
    ]
    redacted = redact_text(col("text"), col("personal_data"))
    result = find_personal_data(documents(spark, rows)).select("doc_id", redacted)
    assert dict(result.collect()) == {
        1: "😀 <email>, <phone>!",
        2: "<ip>",
        3: "none",
        4: None,
    }
