"""Incrementally load a delivery into a stored star schema without a full rebuild.

Each step writes only what the delivery changes. Dimension merges are idempotent; additive and
append steps record the delivery id and skip deliveries they have already processed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, expr, lit, some, when
from pyspark.sql.types import StructType

from tillhouse.concurrency import map_concurrently, run_concurrently
from tillhouse.functions.conversion import convert
from tillhouse.functions.missing import all_not_null
from tillhouse.functions.money import money_sum
from tillhouse.operators.combine import join_on, union_by_name
from tillhouse.operators.lookup import ensure_size_estimate, prefilter_by_keys
from tillhouse.operators.ranking import POSITION, with_row_number
from tillhouse.operators.survivors import (
    deduplicate_by_completeness,
    get_latest_per_key,
)
from tillhouse.plans import star, totals
from tillhouse.plans.marts import compute_marts
from tillhouse.schemas.marts import MARTS, Mart
from tillhouse.schemas.star import DIM_DATE, DIM_STORE, DIM_SUPPLIER, FACT_SALES, TABLES
from tillhouse.schemas.table import Table
from tillhouse.sources.tables import Star
from tillhouse.storage.scratch import pin
from tillhouse.storage.tables import Transaction, Snapshot

APPENDED_DAYS = "appended_days"
MONTHLY_TOTALS = "monthly_totals"

# Ordering columns that determine the latest sale.
_RECENCY_COLUMNS = ("sale_date", "id")


def merge_into_star(delivery: DataFrame, delivery_id: str, draft: Transaction) -> None:
    """Merge a delivery into all seven tables, plus the monthly totals and marts if they exist.

    A previously merged delivery is skipped entirely, because its attributes may now be stale.
    """
    if draft.claim(FACT_SALES.name, delivery_id):
        _merge_delivery(delivery, delivery_id, draft, merge_members)


def merge_stream_batch(
    delivery: DataFrame, delivery_id: str, draft: Transaction
) -> None:
    """Merge a streaming micro-batch like `merge_into_star`, creating any missing tables first.

    Each dimension member takes its attributes from its latest sale across all batches.
    """
    for table in TABLES:
        if table.name not in draft.tables:
            draft.declare(table.name, StructType.fromDDL(table.ddl))
    _merge_delivery(delivery, delivery_id, draft, merge_latest)


def merge_members(delivery: DataFrame, table: Table, draft: Transaction) -> DataFrame:
    """Upsert customers, sellers or products by id, using the attributes from the latest sale.

    Returns the rows that were written, with a `status` of 'inserted' or 'updated'.
    """
    (key,) = table.key
    latest = get_latest_per_key(
        _select_dated_attributes(delivery, table), [key], _RECENCY_COLUMNS
    ).drop(*_RECENCY_COLUMNS)
    row_struct = expr(f"struct({', '.join(table.columns)})")
    existing = _read_referenced_members(delivery, table, draft).select(
        key, row_struct.alias("stored")
    )
    changes = pin(
        latest.join(existing, key, "left")
        .filter(~row_struct.eqNullSafe(col("stored")))
        .withColumn("status", expr("if(stored is null, 'inserted', 'updated')"))
        .drop("stored")
    )
    draft.upsert(table.name, changes.drop("status"), [key])
    return changes


def merge_latest(delivery: DataFrame, table: Table, draft: Transaction) -> None:
    """Upsert dimension members, overwriting attributes only with those from a later sale.

    `<table>_as_of` tracks the date and id of the sale that supplied each member's attributes.
    """
    key = list(table.key)
    as_of_table = f"{table.name}_as_of"
    candidates = _select_dated_attributes(delivery, table)
    if as_of_table in draft.tables:
        prefiltered = prefilter_by_keys(draft.read(as_of_table), candidates.select(key))
        existing = prefiltered.join(candidates.select(key).distinct(), key, "left_semi")
        candidates = candidates.unionByName(
            existing.join(_read_referenced_members(delivery, table, draft), key)
        )
    latest = pin(get_latest_per_key(candidates, key, _RECENCY_COLUMNS))
    draft.upsert(as_of_table, latest.select(*key, *_RECENCY_COLUMNS), key)
    draft.upsert(table.name, latest.drop(*_RECENCY_COLUMNS), key)


def append_new_members(delivery: DataFrame, table: Table, draft: Transaction) -> int:
    """Append new stores or suppliers, assigning surrogate keys after the current maximum id.

    Existing members keep their ids and values. Returns the maximum id before the append.
    """
    (key,) = table.key
    max_id = draft.read(table.name).agg(F.max(key)).first()[0] or 0
    members = deduplicate_by_completeness(
        star.select_dimension_attributes(delivery, table), table.natural_key
    )
    existing_keys = _read_referenced_members(delivery, table, draft).select(
        *table.natural_key
    )
    new_members = join_on(
        members, existing_keys, table.natural_key, "left_anti", nulls_match=True
    )
    numbered = with_row_number(new_members, table.natural_key).withColumn(
        key, col(POSITION) + max_id
    )
    draft.append(table.name, table.conform(numbered))
    return max_id


def extend_calendar(delivery: DataFrame, draft: Transaction) -> None:
    """Append the delivery's sale dates that are missing from the date dimension."""
    dates = star.build_dimension(delivery, DIM_DATE).filter(all_not_null("date_id"))
    draft.append(
        DIM_DATE.name, dates.join(draft.read(DIM_DATE.name), "date_id", "left_anti")
    )


def get_surrogate_key_map(members: DataFrame, table: Table) -> DataFrame:
    """Map each natural key to its surrogate key, using the smallest id if there are duplicates."""
    (key,) = table.key
    return members.groupBy(*table.natural_key).agg(F.min(key).alias(key))


def append_sales(delivery: DataFrame, delivery_id: str, draft: Transaction) -> None:
    """Append the delivery's sales to the fact table, inserting any new stores and suppliers."""
    if draft.claim(FACT_SALES.name, delivery_id):
        _append_facts(delivery, delivery_id, draft)


def daily_control_totals(snapshot: Snapshot, delivery_id: str) -> DataFrame:
    """Return fact row counts and revenue per `date_id`, with the counts one delivery appended."""
    fact_totals = (
        snapshot.read(FACT_SALES.name)
        .groupBy("date_id")
        .agg(
            count("*").alias("total_rows"),
            money_sum("total_price").alias("total_revenue"),
        )
    )
    delivery_counts = snapshot.read(APPENDED_DAYS).filter(
        col("delivery_id") == delivery_id
    )
    count_columns = ("appended_rows", "known_store_rows", "known_supplier_rows")
    return join_on(
        fact_totals, delivery_counts, ["date_id"], "left", nulls_match=True
    ).selectExpr(
        "date_id",
        "total_rows",
        *(f"coalesce({column}, 0) as {column}" for column in count_columns),
        "total_revenue",
    )


def init_monthly_totals(warehouse: Star, draft: Transaction) -> None:
    """Store the monthly mart with exact sums and counts so it can be updated incrementally."""
    null_delivery_id = lit(None).cast("string")
    audit_columns = {"created_by": null_delivery_id, "changed_by": null_delivery_id}
    draft.replace(
        MONTHLY_TOTALS, totals.aggregate_by_month(warehouse).withColumns(audit_columns)
    )


def add_to_monthly_totals(
    delivery: DataFrame, delivery_id: str, draft: Transaction
) -> None:
    """Add sales, including late arrivals, to the monthly totals without reading the fact table."""
    if not draft.claim(MONTHLY_TOTALS, delivery_id):
        return
    delivery_id_lit = lit(delivery_id)
    incoming = star.aggregate_staging_by_month(delivery).withColumn(
        "is_added", lit(True)
    )
    existing = draft.read(MONTHLY_TOTALS).withColumn("is_added", lit(False))
    created_by = when(every("is_added"), delivery_id_lit).otherwise(F.max("created_by"))
    changes = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("year", "month")
        .agg(
            *totals.rollup_aggregates(),
            created_by.alias("created_by"),
            when(some("is_added"), delivery_id_lit).alias("changed_by"),
        )
        .filter("changed_by is not null")
    )
    columns = draft.schema(MONTHLY_TOTALS).names
    draft.upsert(
        MONTHLY_TOTALS,
        totals.with_avg_order_value(changes).select(columns),
        ["year", "month"],
    )


def get_monthly_changes(snapshot: Snapshot, delivery_id: str) -> DataFrame:
    """Return the stored monthly mart with each month's change `status` for the latest delivery."""
    status = (
        when(col("created_by") == delivery_id, "inserted")
        .when(col("changed_by") == delivery_id, "updated")
        .otherwise("unchanged")
    )
    months = snapshot.read(MONTHLY_TOTALS).withColumn("status", status)
    return months.drop("priced_orders", "created_by", "changed_by")


def init_marts(draft: Transaction) -> None:
    """Store the six marts alongside the star, with the aggregates used for incremental updates."""
    sales = draft.read(FACT_SALES.name)
    _write_marts(draft, lambda grain: totals.aggregate_orders_and_units(sales, *grain))


def compare_mart_ranks(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each row of the six marts with its main metrics, current rank and rank in `before`."""

    def compare_ranks(mart: Mart) -> DataFrame:
        rank_expr = f"int({mart.rank or 'null'})"
        previous_ranks = before.read(mart.table.name).selectExpr(
            *mart.table.key, f"{rank_expr} as previous_rank", "false as is_new"
        )
        return (
            after.read(mart.table.name)
            .join(previous_ranks, list(mart.table.key), "left")
            .selectExpr(
                f"'{mart.subject}' as report",
                f"{mart.row_id} as member_key",
                f"{mart.revenue} as revenue",
                f"double({mart.detail}) as detail",
                f"{rank_expr} as rank_value",
                "previous_rank",
                "coalesce(is_new, true) as is_new",
            )
        )

    return union_by_name(map(compare_ranks, MARTS))


def _merge_delivery(
    delivery: DataFrame, delivery_id: str, draft: Transaction, merge_dimension: Callable
) -> None:
    steps = [
        partial(_append_facts, delivery, delivery_id, draft),
        partial(extend_calendar, delivery, draft),
        *(
            partial(merge_dimension, delivery, table, draft)
            for table in star.SOURCE_KEY_DIMENSIONS
        ),
    ]
    if MONTHLY_TOTALS in draft.tables:
        steps.append(partial(add_to_monthly_totals, delivery, delivery_id, draft))
    new_facts, *_ = run_concurrently(draft.spark, *steps)
    if _totals_table_name(totals.BY_DAY) in draft.tables:
        _update_marts(new_facts, draft)


def _append_facts(
    delivery: DataFrame, delivery_id: str, draft: Transaction
) -> DataFrame:
    """Append and return the new fact rows, recording daily counts for `daily_control_totals`."""

    def extend_dimension(table: Table) -> tuple[int, DataFrame]:
        max_id = append_new_members(delivery, table, draft)
        return max_id, ensure_size_estimate(
            get_surrogate_key_map(
                _read_referenced_members(delivery, table, draft), table
            )
        )

    dimension_results = map_concurrently(
        draft.spark, extend_dimension, star.SURROGATE_KEY_DIMENSIONS
    )
    max_store_id, store_keys = dimension_results[DIM_STORE]
    max_supplier_id, supplier_keys = dimension_results[DIM_SUPPLIER]
    new_facts = draft.append(
        FACT_SALES.name, star.fact_sales(delivery, store_keys, supplier_keys)
    )
    daily_counts = new_facts.groupBy(
        lit(delivery_id).alias("delivery_id"), "date_id"
    ).agg(
        count("*").alias("appended_rows"),
        count_if(col("store_id") <= max_store_id).alias("known_store_rows"),
        count_if(col("supplier_id") <= max_supplier_id).alias("known_supplier_rows"),
    )
    draft.upsert(APPENDED_DAYS, daily_counts, ["delivery_id", "date_id"])
    return new_facts


def _update_marts(new_facts: DataFrame, draft: Transaction) -> None:
    """Refresh the marts from the stored aggregates and new facts, without reading earlier facts.

    Aggregates are keyed by id, even if the id has no dimension row. Updated or late-arriving
    members therefore take effect the next time the aggregates are joined to the dimensions.
    """

    def merge_totals(grain: tuple[str, ...]) -> DataFrame:
        combined = draft.read(_totals_table_name(grain)).unionByName(
            totals.aggregate_orders_and_units(new_facts, *grain)
        )
        total_quantity = F.sum("quantity").alias("quantity")
        return combined.groupBy(*grain).agg(*totals.rollup_aggregates(), total_quantity)

    _write_marts(draft, merge_totals)


def _write_marts(
    draft: Transaction, compute_totals: Callable[[tuple[str, ...]], DataFrame]
) -> None:
    spark = draft.spark
    totals_by_grain = map_concurrently(
        spark,
        lambda grain: draft.replace(_totals_table_name(grain), compute_totals(grain)),
        totals.GRAINS,
    )
    marts = compute_marts(
        Star(spark, lambda table: draft.read(table.name)), summed=totals_by_grain
    )
    tables = {mart.table.name: mart.table.conform(df) for mart, df in marts.items()}
    map_concurrently(spark, lambda name: draft.replace(name, tables[name]), tables)


def _totals_table_name(grain: tuple[str, ...]) -> str:
    return "_".join(["totals_by", *grain])


def _select_dated_attributes(delivery: DataFrame, table: Table) -> DataFrame:
    attributes = star.select_dimension_attributes(
        delivery, table, *_RECENCY_COLUMNS
    ).filter(all_not_null(*table.key))
    return attributes.withColumn("sale_date", convert("sale_date", "date"))


def _read_referenced_members(
    delivery: DataFrame, table: Table, snapshot: Snapshot
) -> DataFrame:
    """Read the dimension rows referenced by the delivery. The result may include extra rows."""
    keys = star.select_dimension_attributes(delivery, table).select(
        *(table.natural_key or table.key)
    )
    return prefilter_by_keys(snapshot.read(table.name), keys)
