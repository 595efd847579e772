"""Write streams to a table store with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.tables import Transaction, TableStore

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics would add an extra lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    df: DataFrame,
    store: TableStore,
    stream_name: str,
    process_batch: Callable[[DataFrame, Transaction], object],
    *,
    mode: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch, committing its writes and the batch ID atomically.

    Spark replays the last batch if it stopped before checkpointing its completion. The stored batch
    ID shows whether that batch was already committed. If `every` sets a trigger interval, such as
    "1 minute", the query keeps running; otherwise it stops after processing the available data.
    """
    progress_key = f"stream {stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.current().marks.get(progress_key) == batch_id:
            # A replayed batch must still be evaluated so that Spark commits the streaming state.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        with scratch_scope(store.spark), store.update() as txn:
            txn.marks[progress_key] = batch_id
            process_batch(batch_df, txn)

    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{store.location}/_checkpoints/{stream_name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(commit_batch)
    )
    with _temporary_conf_defaults(df.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return writer.start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to unset keys while a starting query copies the session conf."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
