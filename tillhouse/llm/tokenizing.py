"""Word-level tokenization with a cache, so that each worker encodes a frequent word only once."""

import json
import os
import re
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm import arrays as A
from tillhouse.workers import prepare_workers

BatchFunction = Callable[[pa.Array], pa.Array]

_IDS = pa.list_(pa.int32())
_REMEMBERED_BYTES = 24 << 20
_LONGEST_REMEMBERED = 64
_BLANKS, _STOPS = b" \n", b",."
_TWO_BYTE_END = 0x800

# Tokenizer steps that are known to process each side of a word boundary independently.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Pre-tokenizers that have the same property and also split at every word boundary.
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_library_encoder(tokenizer: str, end_id: int | None = None) -> BatchFunction:
    """Build a batch encoder from a `tokenizers` file, appending `end_id` to each text if given.

    No special tokens, truncation or padding are applied. Nulls are treated as empty strings.
    """

    def encode(definition: str, texts: pa.Array) -> pa.Array:
        ids, offsets = _build_word_encoder(definition).encode(texts)
        if end_id is None:
            return A.lists(ids, offsets)
        return A.lists(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return with_broadcast_tokenizer(Path(tokenizer).read_text("utf-8"), encode)


def with_broadcast_tokenizer(
    definition: str, func: Callable[[str, pa.Array], pa.Array]
) -> BatchFunction:
    """Bind `func` to a broadcast tokenizer definition, so that executors don't need the file."""
    spark = SparkSession.active()
    prepare_workers(spark)
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def apply(batch: pa.Array) -> pa.Array:
        result = func(broadcast_definition.value, batch)
        # Workers are reused and would otherwise retain the freed memory while other stages run.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return result

    return apply


class WordEncoder:
    """Splits texts at guaranteed pre-token boundaries and calls `encode_word` on cache misses.

    If `wordwise` is false, each text is encoded without splitting.
    """

    def __init__(self, encode_word: Callable[[str], list[int]], wordwise: bool):
        self._encode_word = encode_word
        self._wordwise = wordwise
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _IDS)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        data, text_offsets = A.flatten_bytes(texts)
        split_offsets = (
            _find_split_offsets(data, text_offsets)
            if self._wordwise
            else np.unique(text_offsets)
        )
        words = A.to_binary_array(data, split_offsets).dictionary_encode()
        ids, token_offsets = A.flatten_lists(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.to_numpy(),
            token_offsets[np.searchsorted(split_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        misses = np.delete(np.arange(len(words)), positions[hits])
        new_words = (
            words.take(misses)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        new_ids = pa.array(map(self._encode_word, new_words), _IDS, size=len(misses))
        order = np.empty(len(words), np.int64)
        order[np.concatenate([positions[hits], misses])] = np.arange(len(words))
        encoded = pa.concat_arrays([self._ids.take(hits), new_ids]).take(order)
        self._uses[hits] += 1
        self._remember(words.take(misses), new_ids)
        return encoded

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            most_used = np.argsort(self._uses, kind="stable")[
                len(self._uses) // 3 + 1 :
            ]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        is_cacheable = pc.less_equal(pc.binary_length(words), _LONGEST_REMEMBERED)
        self._words = pa.concat_arrays([self._words, words.filter(is_cacheable)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(is_cacheable)])
        self._uses = np.pad(self._uses, (0, len(self._words) - len(self._uses)))


def make_pretokenize_fast_path(
    pretokenize: Callable[[str], list[tuple]],
) -> Callable[[str], str | None]:
    """Build a fast path from a simple alphabetic word to its single pre-token.

    The tokenizer must support word splitting. `pretokenize` is called once per letter to build a
    translation table. The returned function gives None for words the table doesn't cover.
    """
    translation_table = {ord(" "): pretokenize(" a")[0][0][:-1]}
    for letter in filter(str.isalpha, map(chr, range(_TWO_BYTE_END))):
        (pretoken, _), *rest = pretokenize(f"a{letter}a")
        if not rest:
            translation_table[ord(letter)] = pretoken[1:-1]
    is_supported = re.compile(
        f" ?[{''.join(map(chr, translation_table)).strip()}]+"
    ).fullmatch
    return lambda word: (
        word.translate(translation_table) if is_supported(word) else None
    )


def supports_word_splitting(spec: Mapping) -> bool:
    """Check whether `WordEncoder` can split texts without changing this tokenizer's output."""

    def get_steps(stage: str, sequence_key: str) -> list[Mapping]:
        return spec[stage].get(sequence_key, [spec[stage]]) if spec.get(stage) else []

    def matches_any(step: Mapping, patterns: Iterable[Mapping]) -> bool:
        return any(
            all(step.get(name) == value for name, value in pattern.items())
            for pattern in patterns
        )

    normalizers = get_steps("normalizer", "normalizers")
    pretokenizers = get_steps("pre_tokenizer", "pretokenizers")
    added_token_checks = (
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and not token["content"].isalpha()
        and set(token["content"].encode()).isdisjoint(_BLANKS + _STOPS)
        for token in spec["added_tokens"]
    )
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in pretokenizers[:1])
        and all(
            matches_any(step, _WORDWISE_STEPS)
            for step in normalizers + pretokenizers[1:]
        )
        and all(added_token_checks)
        and not spec["model"].get("dropout")
    )


@lru_cache(maxsize=1)
def _build_word_encoder(definition: str) -> WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not supports_word_splitting(json.loads(definition)):
        return WordEncoder(encode_text, wordwise=False)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    get_pretoken = make_pretokenize_fast_path(
        lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
    )
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> list[int]:
        pretoken = get_pretoken(word)
        return (
            [token.id for token in tokenize(pretoken)]
            if pretoken
            else encode_text(word)
        )

    return WordEncoder(encode_word, wordwise=True)


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split `data` into words.

    Splits occur between texts, between a letter and whitespace (space or newline) or punctuation
    (comma or period), and between punctuation and whitespace.
    """
    is_whitespace = (data == _BLANKS[0]) | (data == _BLANKS[1])
    is_punctuation = (data == _STOPS[0]) | (data == _STOPS[1])
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_punctuation[:-1] & is_whitespace[1:]
    suffix_starts = np.flatnonzero((is_whitespace | is_punctuation)[2:])
    is_split[
        suffix_starts[
            _build_letter_suffix_table()[data[suffix_starts], data[suffix_starts + 1]]
        ]
        + 2
    ] = True
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


@lru_cache(maxsize=1)
def _build_letter_suffix_table() -> np.ndarray:
    """Build a table mapping a text's last two bytes to whether it ends in a 1- or 2-byte letter.

    The dotted capital I is excluded because its lowercase form ends in a combining mark.
    """
    ends_in_letter = np.zeros((256, 256), bool)
    for character in map(chr, range(_TWO_BYTE_END)):
        ends_in_letter[(..., *character.encode())] = character.lower().isalpha()
    return ends_in_letter
