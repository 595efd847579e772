import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpus import (
    documents,
    sorted_rows,
    preserves_extra_columns,
    make_edge_case_rows,
    table,
)
from tillhouse.llm import tokenizing
from tillhouse.llm.bpe import MergeTable, decode_token_ids, encode_documents
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenizing import (
    WordEncoder,
    make_library_encoder,
    get_tokenizer_path,
)

TEXT_FRAGMENTS = [
    *"  \n\n\t\r,,..''!-09aAsStéÉΣİßя東😀\x00\x1c\x85\u00a0\u0301\u2003\u3000\ufeff\U0001e4d0",
    *(
        "the",
        "'ll",
        "'re",
        "ing",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "|>",
        "2024",
    ),
]


def make_tokenizer_edge_cases(seed):
    rng = random.Random(seed)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))))
        for n in range(1500)
    ]
    random_chars = map(
        chr, rng.choices([*range(0xD800), *range(0xE000, 0x20000)], k=9000)
    )
    rows.append(
        (2000, "".join(char + rng.choice(["", " ", ","]) for char in random_chars))
    )
    letters = list(filter(str.isalpha, map(chr, range(0x800))))
    rows.append(
        (
            2001,
            " ".join(letter + "".join(rng.choices(letters, k=2)) for letter in letters),
        )
    )
    return rows + make_edge_case_rows(rng)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def naive_bpe_merge(text, ranks):
    parts = list(text)
    while candidates := [
        (ranks[pair], n) for n, pair in enumerate(pairwise(parts)) if pair in ranks
    ]:
        _, n = min(candidates)
        parts[n : n + 2] = [parts[n] + parts[n + 1]]
    return parts


def test_encode_and_decode_match_reference_tokenizer(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    rows = make_tokenizer_edge_cases(1)
    tokenizer = Tokenizer.from_file(path)
    encoded_df = encode_documents(documents(spark, rows), path)
    actual = encoded_df.select("doc_id", "ids", decode_token_ids("ids", path)).collect()
    assert sorted_rows(actual) == sorted_rows(
        (n, reference_token_ids(tokenizer, text), text or "") for n, text in rows
    )
    assert preserves_extra_columns(encoded_df)
    assert encode_documents(documents(spark, []), path).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_merge_table_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 30:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    merge_table = MergeTable({token: n for n, token in enumerate(tokens)}, merges)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    for _ in range(200):
        text = "".join(rng.choices(tokens, k=rng.randrange(8)))
        assert [tokens[n] for n in merge_table.encode(text)] == naive_bpe_merge(
            text, ranks
        )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(path)
    id_pool = [*range(256), *range(256, 50_000, 997), 50_256, 60_000]
    rows = [rng.choices(id_pool, k=n % 12) for n in range(600)]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in rows] + [
        "",
        "a",
    ]
    schema = pa.schema({"n": pa.int64(), "ids": pa.list_(pa.int32())})
    input_df = table(spark, enumerate([*rows, None, [None, -1, 64]]), schema)
    assert dict(input_df.select("n", decode_token_ids("ids", path)).collect()) == dict(
        enumerate(expected)
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="no plain byte-level BPE"):
        encode_documents(documents(spark, []), get_tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "not word by word"])
def test_library_encoder_matches_full_text_encoding(spark, tmp_path, name):
    path = get_tokenizer_path(name)
    rows = make_tokenizer_edge_cases(3)
    if name != WORD_TOKENIZER:
        path = str(tmp_path / "tokenizer.json")
        modified_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
        modified_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
        modified_tokenizer.save(path)
    tokenizer = Tokenizer.from_file(path)
    actual = make_library_encoder(path, end_id=2)(
        pa.array(text for _, text in rows)
    ).to_pylist()
    assert actual == [[*reference_token_ids(tokenizer, text), 2] for _, text in rows]


def test_word_cache_eviction_does_not_change_output(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    encoder = WordEncoder(lambda word: list(word.encode()), wordwise=True)
    for text in ["ab cd ef gh ij kl", "ij mn ab, op", "kl ab cd"] * 2:
        assert bytes(encoder.encode(pa.array([text]))[0].tolist()) == text.encode()
