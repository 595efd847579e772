"""Byte-level byte-pair encoding (BPE): a dynamic programming encoder and a decoder.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of
its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Every prefix of a
text therefore has a unique last token: the suffix token that is compatible with the last token of
the preceding text. An Aho-Corasick automaton finds the suffix tokens, so no merge is ever applied.
"""

import json
import math
import re
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm import arrays as A
from tillhouse.llm.documents import temp_column_name
from tillhouse.llm.tokenizing import (
    WordEncoder,
    supports_word_splitting,
    make_pretokenize_fast_path,
    with_broadcast_tokenizer,
)

# A byte-level vocabulary maps these bytes to themselves, and all others to U+0100 and above.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


def encode_documents(
    documents: DataFrame, tokenizer: str, *, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Add `ids` and `n_tokens` columns by encoding `text` with the BPE in the `tokenizer` file.

    Added tokens found in the text map to their ids, and no extra tokens are inserted. With `packed`,
    the ids are one binary value of little-endian 32-bit integers. With `decode`, a `decoded` column
    holds what `decode_token_ids` would return, which avoids a second Python worker per task.

    Each row is encoded independently, regardless of its id. Null and empty texts produce no ids.
    Other columns are preserved unless they share a name with an output column. Texts are never
    truncated, and an empty input gives an empty result.
    """
    field_types = {"ids": "binary" if packed else "array<int>", "n_tokens": "bigint"}
    if decode:
        field_types["decoded"] = "string"

    def encode(definition: str, texts: pa.Array) -> pa.Array:
        ids, bounds = _build_encoder(definition).encode(texts)
        fields = [(A.packed if packed else A.lists)(ids, bounds), np.diff(bounds)]
        if decode:
            fields.append(_decode(definition, A.lists(ids, bounds)))
        return pa.StructArray.from_arrays(fields, list(field_types))

    ddl = ", ".join(map(" ".join, field_types.items()))
    result_col = temp_column_name("encoded")
    encode_udf = arrow_udf(
        with_broadcast_tokenizer(_load_definition(tokenizer), encode), ddl
    )
    # Mark the UDF as nondeterministic so that Spark evaluates it only once for all struct fields.
    encoded = documents.withColumn(result_col, encode_udf.asNondeterministic()("text"))
    return encoded.withColumns(
        {name: col(result_col)[name] for name in field_types}
    ).drop(result_col)


def decode_token_ids(ids: Column | str, tokenizer: str) -> Column:
    """Decode an array of token ids to text.

    Unknown and null ids are skipped, and invalid UTF-8 is replaced with U+FFFD. A null or empty
    array decodes to an empty string.
    """
    return arrow_udf(
        with_broadcast_tokenizer(_load_definition(tokenizer), _decode), "string"
    )(ids)


class MergeTable:
    """Index of the tokens that a list of merges can produce, and which of them can be adjacent."""

    def __init__(self, vocabulary: Mapping[str, int], merges: list[tuple[str, str]]):
        self._size = max(vocabulary.values()) + 1
        self._merge_ranks: dict[int, int] = {}
        # Per token: its length, the rank of the merge that produces it, and that merge's two inputs.
        self._lengths = [1] * self._size
        self._ranks = [-1] * self._size
        self._lefts, self._rights = [0] * self._size, [0] * self._size
        self._endings = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text in filter(lambda text: len(text) == 1, vocabulary):
            self._endings.add_word(text, vocabulary[text])
        merge_inputs = set()
        for rank, (left_text, right_text) in enumerate(merges):
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            token = vocabulary[left_text + right_text]
            both_reachable = left_text in self._endings and right_text in self._endings
            if both_reachable and self._are_compatible(left, right):
                if token in merge_inputs:
                    raise ValueError(
                        f"{left_text + right_text!r} is merged further before it is made"
                    )
                self._lengths[token], self._ranks[token] = (
                    len(left_text + right_text),
                    rank,
                )
                self._lefts[token], self._rights[token] = left, right
                self._endings.add_word(left_text + right_text, token)
            self._merge_ranks[left * self._size + right] = rank
            merge_inputs.update((left, right))
        self._endings.make_automaton()
        self._known_compatible = lru_cache(maxsize=1 << 16)(self._are_compatible)

    def encode(self, piece: str) -> list[int]:
        """Return the token ids of a string written in the vocabulary's alphabet."""
        lengths = self._lengths
        are_compatible = self._known_compatible
        last_tokens = [None] * len(piece)
        for end, token in self._endings.iter(piece):
            if last_tokens[end] is None:
                prev_end = end - lengths[token]
                if prev_end < 0 or are_compatible(last_tokens[prev_end], token):
                    last_tokens[end] = token
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end -= lengths[last_tokens[end]]
        return ids[::-1]

    def _are_compatible(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, checking that none across it ranks earlier."""
        rank_limit = math.inf
        while self._merge_ranks.get(left * self._size + right, math.inf) >= rank_limit:
            if self._ranks[left] > self._ranks[right]:
                rank_limit = self._ranks[left]
                left = self._rights[left]
            elif self._ranks[right] >= 0:
                # Merges of equal rank are applied from left to right.
                rank_limit = self._ranks[right] + 1
                right = self._lefts[right]
            else:
                return True
        return False


def _load_definition(tokenizer: str) -> str:
    definition = Path(tokenizer).read_text("utf-8")
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        != ("BPE", "ByteLevel", None)
        or any(map(model.get, unsupported_options))
        or not supports_word_splitting(spec)
    ):
        raise ValueError(f"{tokenizer} is no plain byte-level BPE tokenizer")
    return definition


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> WordEncoder:
    spec = json.loads(definition)
    model = spec["model"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merge_table = MergeTable(model["vocab"], merges)
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    added_token_pattern = (
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or "(?!)"
    )
    split_on_added_tokens = re.compile(f"({added_token_pattern})").split
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    try_fast_path = make_pretokenize_fast_path(pretokenize)

    def encode(word: str) -> list[int]:
        if piece := try_fast_path(word):
            return merge_table.encode(piece)
        ids = []
        for part in split_on_added_tokens(word):
            if part in added_tokens:
                ids.append(added_tokens[part])
            else:
                for piece, _ in pretokenize(part):
                    ids += merge_table.encode(piece)
        return ids

    return WordEncoder(encode, wordwise=True)


def _decode(definition: str, encoded: pa.Array) -> pa.Array:
    token_bytes = _get_token_bytes(definition)
    ids, bounds = A.flatten_lists(encoded)
    ids = ids.fill_null(-1).to_numpy()
    is_known = (ids >= 0) & (ids < len(token_bytes))
    data, token_bounds = A.flatten_bytes(
        token_bytes.take(pa.array(ids, mask=~is_known))
    )
    texts = A.to_binary_array(data, token_bounds[bounds]).to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


@lru_cache(maxsize=1)
def _get_token_bytes(definition: str) -> pa.Array:
    """Return the bytes of each token, indexed by token id."""
    spec = json.loads(definition)
    id_to_token = {token_id: text for text, token_id in spec["model"]["vocab"].items()}
    id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}

    def to_bytes(text: str) -> bytes:
        return (
            bytes(map(_CHAR_TO_BYTE.get, text))
            if _CHAR_TO_BYTE.keys() >= set(text)
            else text.encode()
        )

    ordered_tokens = (
        id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
    )
    return pa.array(map(to_bytes, ordered_tokens), pa.large_binary())
