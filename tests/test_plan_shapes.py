"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import rank

from tests.support import get_executed_plan, settings, written_plans
from tillhouse.operators import ranking
from tillhouse.queries.catalog import QUERIES
from tillhouse.storage.scratch import pin

UNSCALABLE_OPERATORS = "SinglePartition|CartesianProduct|NestedLoop|Python"


def collect_query_plans(spark, name: str, extract_dir: str) -> str:
    """Run a query and return the plans of its intermediate writes and its final result."""
    with settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), written_plans() as plans:
        QUERIES[name](spark, extract_dir).write.save(format="noop", mode="overwrite")
    return "\n".join(plans)


def scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("mart_time", {"date_id", "total_price"}),
        ("most_reviewed_products", {"product_id"}),
        ("product_price_history", {"sale_product_id", "sale_date", "product_price"}),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning(
    spark, sample_extract, name, columns
):
    assert (
        scanned_columns(get_executed_plan(QUERIES[name](spark, sample_extract))).count(
            columns
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "mart_time",
        "top_customers",
        "top_stores",
        "category_revenue",
        "check_foreign_keys",
    ],
)
def test_sales_are_partially_aggregated_before_first_shuffle(
    spread_out, sample_extract, name
):
    lines = get_executed_plan(QUERIES[name](spread_out, sample_extract)).splitlines()
    (scan_index,) = [
        n
        for n, line in enumerate(lines)
        if "FileScan" in line and "total_price#" in line
    ]
    first_stage = "\n".join(lines[:scan_index]).rsplit("Exchange", 1)[1]
    assert "partial_try_sum" in first_stage


@pytest.mark.parametrize(
    "name",
    [
        "mart_products",
        "mart_customers",
        "seller_performance",
        "snowflake_dim_customer",
        "product_abc_classes",
        "profile_staging",
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(
    spread_out, sample_extract, name
):
    assert not re.search(
        UNSCALABLE_OPERATORS, collect_query_plans(spread_out, name, sample_extract)
    )


def test_plan_check_detects_global_window_in_materialized_step(
    spread_out, sample_extract, monkeypatch
):
    def rank_with_global_window(df, order, rank_cols):
        global_window = Window.orderBy(*order.values())
        return pin(df.withColumns(dict.fromkeys(rank_cols, rank().over(global_window))))

    monkeypatch.setattr(ranking, "_with_ranks", rank_with_global_window)
    assert re.search(
        UNSCALABLE_OPERATORS,
        collect_query_plans(spread_out, "seller_performance", sample_extract),
    )


@pytest.mark.parametrize(
    ("name", "parses"),
    [("csv_load_text", 1), ("stream_file_ingest", 1), ("csv_load_typed", 2)],
)
def test_files_are_validated_once_and_parsed_once(spark, sample_extract, name, parses):
    """The typed load needs a second parse for the few records that may be invalid."""
    plans = collect_query_plans(spark, name, sample_extract)
    assert len(re.findall(r"Scan.*\[.*content#", plans)) == 2
    assert plans.count("RLIKE(content#") == 1
    assert len(re.findall(r".*from_csv\(.*", plans)) == parses


def test_snowflake_load_shares_staging_scans(either_way, sample_extract):
    plans = collect_query_plans(either_way, "snowflake_load", sample_extract)
    assert len(re.findall(r"FileScan.*stage_text\.parquet", plans)) == 7
    assert plans.count("try_cast(sale_total_price#") == 1
