"""Jobs that compute the six marts once and write them to any number of sinks."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.plans import publishing
from tillhouse.plans.marts import compute_marts
from tillhouse.sinks import SINKS_BY_DATA_MODEL
from tillhouse.sinks.servers import MartSink
from tillhouse.sources.tables import Source, Star
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.tables import TableStore


def publish_reports(
    spark: SparkSession,
    source: Source,
    target: str,
    shapes: Iterable[str] = tuple(SINKS_BY_DATA_MODEL),
) -> TableStore:
    """Publish a star schema's marts as files, with one store per data model: `<target>/<shape>`."""
    report_store = TableStore(spark, target)
    with scratch_scope(spark):
        publishing.publish(
            compute_marts(Star.open(spark, source)), report_store, shapes
        )
    return report_store


def send_reports(spark: SparkSession, source: Source, *sinks: MartSink) -> None:
    """Write a star schema's marts to live data stores directly from the executors."""
    with scratch_scope(spark):
        marts = compute_marts(Star.open(spark, source))
        run_concurrently(
            spark,
            *(
                partial(sink.send, mart, df)
                for sink in sinks
                for mart, df in marts.items()
            ),
        )
