"""Synthetic test documents, including the edge cases that every operator must handle."""

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *"variant digest hash count words spans span start end position row place bytes".split(),
    *"kind bucket signature shingle window length size first marks low high".split(),
    *("a.b", "odd `name`"),
)

_SYLLABLES = ["ka", "lo", "mi", "nu", "ser", "té", "ox", "bra", "ü", "din", "pe", "ar"]
_VOCABULARY = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

Row = tuple[int | None, str | None]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(_VOCABULARY, k=n_words))


def random_multiline_text(
    rng: random.Random, n_lines: int, words_per_line: int = 12
) -> str:
    return "\n".join(random_text(rng, words_per_line) for _ in range(n_lines))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to `text`."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) or 1)
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_removed] = rng.choices(_VOCABULARY, k=n_added)
    return " ".join(words)


def make_overlapping_rows(rng: random.Random, n_rows: int) -> list[Row]:
    """Generate small-vocabulary texts that share substrings, with shuffled IDs."""
    texts = [""]

    def random_fragment() -> str:
        if rng.random() < 0.3:
            alphabet = rng.choice(["a", "ab", "aé😀b", "abcdefghijk"])
            return " ".join(rng.choices(alphabet, k=rng.randrange(200))) + "\n"
        source = rng.choice(texts)
        return source[rng.randint(0, len(source)) :][: rng.choice([30, 60, 300, 900])]

    while len(texts) < n_rows:
        texts.append("".join(random_fragment() for _ in range(rng.randint(1, 4))))
    return list(zip(rng.sample(range(-n_rows, n_rows), n_rows), texts))


def make_edge_case_rows(rng: random.Random, long_words: int = 60_000) -> list[Row]:
    """Generate null, empty and very long texts, null IDs, duplicates, and an ID with two texts."""
    duplicate_text = random_multiline_text(rng, 8)
    shared_text = random_multiline_text(rng, 8)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\n "),
        (9003, "x"),
        (9004, "İstanbul ΟΔΟΣ Straße 東京\u00a0😀 e\u0301 \u212a \x00 \x1c\x85\u2028."),
        (9005, random_multiline_text(rng, long_words // 12)),
        (9006, "y" * 5_000),
        *[(9007, duplicate_text)] * 2,
        (9008, random_multiline_text(rng, 8)),
        (9008, shared_text),
        (None, shared_text),
        (None, random_multiline_text(rng, 8)),
        (None, None),
        *[(2**62, shared_text)] * 2,
        (-5, duplicate_text + "\n" + random_text(rng, 5)),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, ...) rows and add `CONFLICTING_COLUMNS`."""
    return table(spark, rows, DOCUMENTS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs"))
    )


def preserves_extra_columns(df: DataFrame) -> bool:
    quoted_names = (f"`{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    return {value for row in df.select(*quoted_names).collect() for value in row} == {
        "theirs"
    }


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open (start, end) spans."""
    covered = set(positions)
    starts = sorted(n for n in covered if n - 1 not in covered)
    return list(zip(starts, sorted(n + 1 for n in covered if n + 1 not in covered)))


def sorted_rows(rows: Iterable) -> list:
    """Convert rows to plain tuples and lists, and sort them in a null-safe order."""

    def normalize(value):
        if isinstance(value, tuple | list):
            return (tuple if isinstance(value, tuple) else list)(map(normalize, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return sorted(map(normalize, rows), key=repr)
