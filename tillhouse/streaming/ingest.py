"""Streaming ingestion of sales."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.concurrency import run_concurrently
from tillhouse.plans import increments, staging
from tillhouse.schemas.flat import STAGE_TEXT, STAGE_TYPED
from tillhouse.schemas.table import Table
from tillhouse.sources.deliveries import Deliveries, DeliveryFolder
from tillhouse.sources.tables import FILES_PER_BATCH
from tillhouse.storage.scratch import pin, scratch_scope
from tillhouse.storage.tables import Transaction, TableStore, Snapshot
from tillhouse.streaming.runner import start_stream

SALES = "sales"
DISTINCT_ROWS = "distinct_rows"
MISSED_FILES = "unannounced_files"


def ingest_files(
    deliveries: Deliveries,
    store: TableStore,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append valid sales from incoming CSV files to `sales`, processing each file exactly once.

    Malformed files go to `rejected_files`, and unparseable records to `rejected_sales`.
    """

    def load_sales(staged_df: DataFrame, txn: Transaction) -> None:
        validated_df = staging.validate_sales(staged_df, "file_name")
        run_concurrently(
            store.spark,
            lambda: txn.append(SALES, staging.get_accepted_sales(validated_df)),
            lambda: txn.append(
                staging.REJECTED_SALES, staging.rejected_sales(validated_df)
            ),
        )

    return _stream_files(
        deliveries, STAGE_TEXT, load_sales, store, SALES, every, files_per_batch
    )


def start_star_ingest(
    deliveries: Deliveries,
    store: TableStore,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Merge each incoming CSV file into a star schema exactly once, using typed staging rules.

    All seven tables and `rejected_files` are updated in one commit per batch, so facts are never
    visible before their dimension rows. Store and supplier IDs are stable once assigned.
    """

    def merge(staged_df: DataFrame, txn: Transaction) -> None:
        increments.merge_stream_batch(pin(staged_df), f"version {txn.number}", txn)

    return _stream_files(
        deliveries, STAGE_TYPED, merge, store, "star", every, files_per_batch
    )


def drop_repeats(
    df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream on all columns and append first occurrences to `distinct_rows`.

    The state store holds a SHA-256 digest of each row instead of the row itself, so a batch costs
    one lookup per row regardless of history size.
    """
    deduped_df = (
        df.withColumn("_digest", _null_if_recent_duplicate(_digest(df.columns)))
        .filter("_digest is not null")
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )

    def append(batch_df: DataFrame, txn: Transaction) -> None:
        txn.append(DISTINCT_ROWS, batch_df)

    return start_stream(
        deduped_df, store, DISTINCT_ROWS, append, mode="append", every=every
    )


def _stream_files(
    deliveries: Deliveries,
    table: Table,
    process_batch: Callable[[DataFrame, Transaction], None],
    store: TableStore,
    stream_name: str,
    every: str | None,
    files_per_batch: int,
) -> StreamingQuery:
    """Call `process_batch` on the staged rows of each file batch, and quarantine malformed files.

    Files that Spark's file source misses are picked up at startup and with each batch. Their names
    are recorded in the same commit that loads them.
    """

    def find_missed_files(snapshot: Snapshot) -> DataFrame | None:
        if not isinstance(deliveries, DeliveryFolder):
            return None
        missed_df = deliveries.unannounced()
        if MISSED_FILES in snapshot.tables:
            missed_df = missed_df.join(
                snapshot.read(MISSED_FILES), "file_name", "left_anti"
            )
        return None if missed_df.isEmpty() else missed_df

    def load_files(files_df: DataFrame, txn: Transaction) -> None:
        quarantine = partial(txn.append, staging.REJECTED_FILES)
        process_batch(
            staging.load_staging_rows(deliveries, files_df, table, quarantine), txn
        )

    def load_batch(files_df: DataFrame, txn: Transaction) -> None:
        if (missed_df := find_missed_files(txn)) is not None:
            files_df = files_df.unionByName(txn.append(MISSED_FILES, missed_df))
        load_files(files_df, txn)

    file_stream = deliveries.stream(files_per_batch)
    with scratch_scope(store.spark):
        if (backlog_df := find_missed_files(store.current())) is not None:
            with store.update() as txn:
                load_files(txn.append(MISSED_FILES, backlog_df), txn)
    return start_stream(
        file_stream, store, stream_name, load_batch, mode="append", every=every
    )


def _digest(columns: list[str]) -> Column:
    """Hash `columns` with SHA-256, prefixing value lengths so distinct rows encode differently."""
    values = [f"string(`{column}`)" for column in columns]
    lengths = [f"string(coalesce(octet_length({value}), -1))" for value in values]
    return expr(f"unhex(sha2(concat_ws(',', {', '.join(lengths + values)}), 256))")


def _null_if_recent_duplicate(digest: Column) -> Column:
    """Return the digest, or null if already seen in the same Arrow batch (a few thousand rows).

    Streaming `dropDuplicates` has no map-side deduplication, so a POS terminal that keeps resending
    one sale would shuffle every copy to a single task. Only the digests are passed to Python.
    """

    def mask_duplicates(digests: pa.Array) -> pa.Array:
        is_first = pc.equal(pc.index_in(digests, digests), np.arange(len(digests)))
        return pc.if_else(is_first, digests, None)

    return arrow_udf(mask_duplicates, "binary").asNondeterministic()(digest)
