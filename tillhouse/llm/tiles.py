"""Compare candidate text pairs within tasks, without materializing the pairs as rows.

Texts whose signatures match in a band share an LSH bucket. Buckets with the same smallest member
form a *bucket group* (the `home` column), so similar texts are co-located a few times rather than
once per band. Each pair is compared only in the group of its first matching band.

A group is split into blocks, and a pair of blocks forms a *tile* of bounded size. Members are
active (`open`) or inactive (`closed`), and no tile is created for pairs of inactive members.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import arrays as A
from tillhouse.llm import expressions as E
from tillhouse.llm.documents import pin_and_clean_shuffles
from tillhouse.llm.minhash import SIGNATURE_DTYPE, SimilarityConfig
from tillhouse.operators.lookup import LookupSpec, lookup

# Takes a tile, the left and right row indices of its similar pairs, and their similarity scores.
TileSummarizer = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]

_TILE = ("home", "low", "high")
# Target bytes of text per block, and the minimum size counted for each text.
_BLOCK_BYTES = 2 << 20
_LEAST_TEXT_BYTES = 2 << 10


def assign_lsh_buckets(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each (`text_id`, `bytes`, `signature`) to its bucket groups, with a `bands` bitmask."""
    band_bytes = similarity.rows * SIGNATURE_DTYPE.itemsize
    band_values = substring("signature", col("band") * band_bytes + 1, band_bytes)
    banded_df = texts_df.withColumn(
        "band", explode(lit(list(range(similarity.bands))))
    ).select("text_id", "band", xxhash64("band", band_values).alias("bucket"))
    bucket_groups_df = pin_and_clean_shuffles(
        banded_df.groupBy("bucket")
        .agg(F.min("text_id").alias("home"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    return pin_and_clean_shuffles(
        lookup(banded_df, LookupSpec(bucket_groups_df, ["bucket"], "inner"))
        .groupBy("home", "text_id")
        .agg(expr("bit_or(shiftleft(1L, band)) as bands"))
        .join(texts_df.select("text_id", "bytes", "signature"), "text_id")
    )


def filter_candidate_members(
    members_df: DataFrame, is_active: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that still have a candidate match in a tile after signature pruning."""

    def count_blocks(condition: Column) -> Column:
        weight = when(condition, greatest("bytes", lit(_LEAST_TEXT_BYTES))).otherwise(0)
        return least(ceil(F.sum(weight) / _BLOCK_BYTES), count_if(condition)).cast(
            "int"
        )

    def prune(tile: pa.Table) -> pa.Table:
        return _prune_tile(tile, similarity)

    block_counts_df = pin_and_clean_shuffles(
        members_df.groupBy("home")
        .agg(
            count_blocks(is_active).alias("open"),
            count_blocks(~is_active).alias("closed"),
        )
        .filter("open <> 1 or closed > 0")
    )
    n_active = coalesce("open", lit(1))
    n_inactive = zeroifnull("closed")
    id_hash = F.hash("text_id")
    block_id = when(is_active, pmod(id_hash, n_active)).otherwise(
        n_active + pmod(id_hash, n_inactive)
    )
    paired_blocks = E.indexes(
        when(is_active, n_active + n_inactive).otherwise(n_active)
    )
    schema = "home bigint, low int, high int, text_id bigint, slot int, partners binary"
    return pin_and_clean_shuffles(
        lookup(members_df, LookupSpec(block_counts_df, ["home"]))
        .withColumn("block", block_id)
        .withColumn("facing", explode(paired_blocks))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .select(*_TILE, "block", "text_id", "bands", "signature")
        .groupBy(*_TILE)
        .applyInArrow(prune, schema)
    )


def verify(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    similarity: SimilarityConfig,
    summarizer: TileSummarizer,
    schema: str,
) -> DataFrame:
    """Verify each tile's candidate pairs on their `text` and apply `summarizer` to the matches."""

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("slot")
        return summarizer(
            tile, *map(np.concatenate, zip(*_iter_similar_pairs(tile, similarity)))
        )

    return (
        candidates_df.join(texts_df, "text_id")
        .groupBy(*_TILE)
        .applyInArrow(summarize_tile, schema)
    )


def _prune_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return candidate texts with their index (`slot`) and a bitmap of later matches (`partners`)."""
    tile = tile.sort_by("block")
    block_ids = tile["block"].to_numpy()
    band_masks = tile["bands"].to_numpy()
    signatures = (
        A.flatten_bytes(tile["signature"])[0]
        .view(SIGNATURE_DTYPE)
        .reshape(len(tile), -1)
    )
    band_hashes = similarity.band_hashes(signatures)
    high_block_start = np.searchsorted(block_ids, tile["high"][0].as_py())
    adjacency = np.zeros((len(tile), len(tile)), bool)
    for row in np.flatnonzero(block_ids[:-1] == tile["low"][0].as_py()):
        other_rows = np.arange(max(row + 1, high_block_start), len(tile))
        first_common_band = (band_hashes[other_rows] == band_hashes[row]).argmax(axis=1)
        belongs_to_group = (
            band_masks[other_rows] & band_masks[row]
        ) >> first_common_band & 1
        candidate_rows = similarity.plausible(
            signatures[row], signatures, other_rows[belongs_to_group > 0]
        )
        adjacency[row, candidate_rows] = True
    matched_rows = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    candidate_bitmaps = np.packbits(
        adjacency[np.ix_(matched_rows, matched_rows)], axis=1
    )
    return (
        tile.select([*_TILE, "text_id"])
        .take(matched_rows)
        .append_column("slot", pa.array(np.arange(len(matched_rows), dtype=np.int32)))
        .append_column(
            "partners",
            pa.array(map(np.ndarray.tobytes, candidate_bitmaps), pa.binary()),
        )
    )


def _iter_similar_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    set_sizes, shingle_bitmaps = similarity.shingle_sets(tile["text"])
    candidate_bitmaps = A.flatten_bytes(tile["partners"])[0].reshape(len(tile), -1)
    for row, bitmap in enumerate(candidate_bitmaps):
        candidate_rows = np.flatnonzero(np.unpackbits(bitmap))
        intersection_sizes = np.bitwise_count(
            shingle_bitmaps[candidate_rows] & shingle_bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        scores = intersection_sizes / (
            set_sizes[candidate_rows] + set_sizes[row] - intersection_sizes
        )
        is_similar = scores >= similarity.threshold
        yield np.full(is_similar.sum(), row), candidate_rows[is_similar], scores[
            is_similar
        ]
