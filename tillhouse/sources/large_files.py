"""Split CSV files that are too large for one task into chunks on record boundaries.

Quoted fields may contain line breaks, so a task can't tell from its block alone whether a newline
ends a record. It does if an even number of quotes precedes it in the file. Each block is therefore
summarized for both quote parities, and only the summaries are combined. File content is never
shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
)

from tillhouse.sources.folders import Folder

# An unmatched quote can extend a record to the end of its file. A split is forced after this many
# bytes, which leaves the file malformed.
LONGEST_RECORD = 64 << 20

_SUMMARY = "quotes bigint, ends array<bigint>, first_ends array<bigint>, first_character bigint"


def split_into_chunks(
    folder: Folder, files_df: DataFrame, block_bytes: int
) -> DataFrame:
    """Return one row per chunk: the file's columns plus `offset`, `length` and `records_before`.

    `records_before` excludes the header. Window partitions hold one row per block of a file.
    """
    blocks_df = files_df.withColumn(
        "offset", explode(sequence(lit(0), col("size") - 1, lit(block_bytes)))
    ).withColumn("length", least(lit(block_bytes), expr("size - offset")))
    summary = arrow_udf(_summarize_blocks, f"struct<{_SUMMARY}>")("content")
    preceding_frame = "rows between unbounded preceding and 1 preceding"
    preceding_window = (
        f"over (partition by file_name order by offset {preceding_frame})"
    )
    max_blocks_per_record = -(-LONGEST_RECORD // block_bytes) + 1
    return (
        folder.read(blocks_df)
        .select(*files_df.columns, "offset", inline(array(summary)))
        .withColumn(
            "parity", expr(f"int(coalesce(sum(quotes) {preceding_window}, 0) % 2)")
        )
        .selectExpr(
            *files_df.columns,
            f"coalesce(sum(ends[parity]) {preceding_window}, 0) as records_before",
            f"""offset + case
                when offset = 0 then 0
                when ends[parity] > 0 then first_ends[parity] + 1
                when (offset - max(if(ends[parity] > 0, offset, 0)) {preceding_window})
                     % {max_blocks_per_record * block_bytes}L = 0 then first_character
            end as cut""",
        )
        .filter("cut is not null")
        .selectExpr(
            *files_df.columns,
            "cut as offset",
            "coalesce(lead(cut) over (partition by file_name order by cut), size) - cut as length",
            "records_before",
        )
    )


def _summarize_blocks(blocks: pa.Array) -> pa.Array:
    """Return each block's quote count, newline counts by quote parity, and split candidates."""

    def summarize_block(block: pa.BinaryScalar) -> dict:
        data = np.frombuffer(block.as_buffer(), np.uint8)
        quotes = np.flatnonzero(data == ord('"'))
        newlines = np.flatnonzero(data == ord("\n"))
        is_odd = np.searchsorted(quotes, newlines) % 2 == 1
        newlines_by_parity = newlines[~is_odd], newlines[is_odd]
        return {
            "quotes": len(quotes),
            "ends": [len(offsets) for offsets in newlines_by_parity],
            "first_ends": [
                offsets.min(initial=len(data)) for offsets in newlines_by_parity
            ],
            "first_character": np.argmax(data[:4] & 0xC0 != 0x80),
        }

    return pa.array(map(summarize_block, blocks))
