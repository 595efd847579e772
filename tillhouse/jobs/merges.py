"""Jobs that incrementally update a stored star schema, one delivery at a time."""

from pyspark.sql import SparkSession

from tillhouse.plans import increments
from tillhouse.schemas.flat import STAGE_TYPED
from tillhouse.sources.tables import Source, read_table
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.tables import TableStore, Snapshot


def merge_delivery(
    spark: SparkSession, source: Source, target: str, delivery_id: str
) -> Snapshot:
    """Merge `stage_typed` into the stored star schema, unless `delivery_id` is already merged."""
    store = TableStore(spark, target)
    with scratch_scope(spark), store.update() as transaction:
        increments.merge_into_star(
            read_table(spark, source, STAGE_TYPED), delivery_id, transaction
        )
    return store.current()


def keep_marts(spark: SparkSession, store: str) -> Snapshot:
    """Materialize the six marts alongside a star schema. Every later merge updates them."""
    table_store = TableStore(spark, store)
    with scratch_scope(spark), table_store.update() as transaction:
        increments.init_marts(transaction)
    return table_store.current()
