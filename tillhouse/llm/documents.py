"""Document keys, and helpers for joining per-document results back to the input rows."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, unhex, xxhash64

from tillhouse.llm.expressions import or_empty
from tillhouse.operators.combine import join_on
from tillhouse.storage.scratch import freeing_shuffles, pin

KEY = ("doc_id", "variant")


def document_key_columns() -> dict[str, Column]:
    """Return the `KEY` expressions. `variant` distinguishes different texts that share an id."""
    return {
        "doc_id": F.col("doc_id").cast("bigint"),
        "variant": xxhash64(or_empty("text")),
    }


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `KEY` columns and `text`, replacing null text with the empty string."""
    key_cols = (expr.alias(name) for name, expr in document_key_columns().items())
    return documents.select(*key_cols, or_empty("text").alias("text"))


def digest() -> Column:
    """Return the SHA-256 of the text, used as the grouping key for exact duplicates."""
    return unhex(sha2(or_empty("text"), 256))


def left_join_results(
    documents: DataFrame, results: DataFrame, key: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left join the non-key columns of `results` onto `documents`, with nulls for unmatched rows.

    `key` maps each key column of `results` to an expression over `documents`, and defaults to
    `document_key_columns()`. Columns with the same name are overwritten; all others are unchanged.
    """
    key = key or document_key_columns()
    aliases = {
        name: temp_column_name(name) for name in results.columns if name not in key
    }
    joined = _join_on_key(documents, results.withColumnsRenamed(aliases), key, "left")
    return joined.withColumns({col: F.col(aliases[col]) for col in aliases}).drop(
        *aliases.values()
    )


def anti_join_documents(
    documents: DataFrame, excluded: DataFrame, key: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the `documents` whose key is not in `excluded`. See `left_join_results` for `key`."""
    key = key or document_key_columns()
    return _join_on_key(documents, excluded.select(*key), key, "left_anti")


def with_shuffle_hint(results: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that `results`, which grows with the corpus, is never broadcast.

    Both sides are then plain shuffles, which lets Spark split partitions skewed by a hot key.
    """
    return results.hint("merge")


def temp_column_name(prefix: str) -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex[:12]}"


def pin_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` with `pin`, and delete the shuffle files written to compute it.

    These can be as large as the corpus and would otherwise stay until the next garbage collection.
    """
    with freeing_shuffles(df.sparkSession):
        return pin(df)


def _join_on_key(
    documents: DataFrame, other: DataFrame, key: Mapping[str, Column], how: str
) -> DataFrame:
    """Join null-safely on `key`, computed up front so that `text` is only shuffled if needed."""
    aliases = {name: temp_column_name(name) for name in key}
    keyed = documents.withColumns({aliases[name]: expr for name, expr in key.items()})
    join_keys = list(aliases.values())
    renamed = with_shuffle_hint(other.withColumnsRenamed(aliases))
    return join_on(keyed, renamed, join_keys, how, nulls_match=True).drop(*join_keys)
