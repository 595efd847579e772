"""End-to-end refreshes, from delivered files to queryable tables.

Rerunning with the same `run_id` skips the loads that have already completed.
"""

from pyspark.sql import SparkSession

from tillhouse.jobs import loads
from tillhouse.jobs.reports import publish_reports
from tillhouse.storage.tables import TableStore, Snapshot


def refresh_snowflake(
    spark: SparkSession, deliveries: str, target: str, run_id: str | None = None
) -> Snapshot:
    """Load CSV files into `<target>/staging`, then build `<target>/snowflake`."""
    staging = loads.load_text_staging(spark, deliveries, f"{target}/staging", run_id)
    return loads.load_snowflake(spark, staging.location, f"{target}/snowflake", run_id)


def refresh_reports(
    spark: SparkSession, deliveries: str, target: str, run_id: str | None = None
) -> TableStore:
    """Load CSV files into `<target>/staging`, then build `<target>/star` and `<target>/reports`."""
    staging = loads.load_typed_staging(spark, deliveries, f"{target}/staging", run_id)
    star = loads.load_star(spark, staging.location, f"{target}/star", run_id)
    return publish_reports(spark, star.location, f"{target}/reports")
