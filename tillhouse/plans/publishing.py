"""Publish the computed marts to multiple sinks and validate consistency across them."""

from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, size, struct

from tillhouse.concurrency import map_concurrently
from tillhouse.quality.constraints import ConstraintError
from tillhouse.quality.control_totals import control_totals
from tillhouse.schemas.marts import MARTS, Mart
from tillhouse.sinks import SINKS_BY_DATA_MODEL
from tillhouse.storage.tables import TableStore


def publish(
    marts: Mapping[Mart, DataFrame],
    target: TableStore,
    data_models: Iterable[str] = tuple(SINKS_BY_DATA_MODEL),
) -> None:
    """Write the marts to the store at `<target>/<data_model>` for each data model.

    No store commits a new version until all writes have finished.
    """
    data_models = list(data_models)
    unknown_models = set(data_models) - set(SINKS_BY_DATA_MODEL)
    if unknown_models:
        raise ValueError(
            f"unknown shapes {sorted(unknown_models)}; choose from {list(SINKS_BY_DATA_MODEL)}"
        )
    with ExitStack() as stack:
        transactions = {
            data_model: stack.enter_context(target.child(data_model).update())
            for data_model in data_models
        }

        def write_mart(task: tuple[str, Mart]) -> None:
            data_model, mart = task
            SINKS_BY_DATA_MODEL[data_model].write(
                transactions[data_model], mart, marts[mart]
            )

        map_concurrently(target.spark, write_mart, product(data_models, marts))


def read_report(target: TableStore, data_model: str, mart: Mart) -> DataFrame:
    """Read a published report, sorted by rank and then id, or chronologically if unranked."""
    report = SINKS_BY_DATA_MODEL[data_model].read(
        target.child(data_model).current(), mart
    )
    return report.orderBy(*filter(None, [mart.rank, *mart.table.key]))


def read_published_totals(
    target: TableStore, data_models: Iterable[str] = tuple(SINKS_BY_DATA_MODEL)
) -> DataFrame:
    """Return (`sink`, `report`, `row_count`, `revenue`) for the six marts in each sink."""
    snapshots = {
        data_model: target.child(data_model).current() for data_model in data_models
    }
    published_marts = {
        f"{data_model}/{mart.subject}": (data_model, mart)
        for data_model, mart in product(snapshots, MARTS)
    }

    def read_mart(name: str) -> DataFrame:
        data_model, mart = published_marts[name]
        return SINKS_BY_DATA_MODEL[data_model].read(snapshots[data_model], mart)

    revenue_columns = {
        name: mart.revenue for name, (_, mart) in published_marts.items()
    }
    return control_totals(
        map_concurrently(target.spark, read_mart, published_marts), revenue_columns
    ).selectExpr(
        "split_part(table_name, '/', 1) as sink",
        "split_part(table_name, '/', 2) as report",
        "row_count",
        "revenue",
    )


def validate_sink_consistency(totals: DataFrame) -> None:
    """Raise `ConstraintError` if a report's row count or revenue differs between sinks.

    Totals should match for stores that started empty. On later runs, upsert sinks may retain
    stale rows.
    """
    distinct_count = size(collect_set(struct("row_count", "revenue"))).alias("figures")
    mismatches = (
        totals.groupBy("report").agg(distinct_count).filter("figures > 1").collect()
    )
    if mismatches:
        raise ConstraintError(
            f"copies differ for {sorted(row.report for row in mismatches)}"
        )
