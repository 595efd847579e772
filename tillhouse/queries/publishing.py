"""Queries that publish the marts to each sink and read the results back from storage."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.money import decimals_to_doubles
from tillhouse.jobs.refreshes import refresh_reports
from tillhouse.jobs.reports import publish_reports
from tillhouse.operators.combine import union_by_name
from tillhouse.plans import publishing, totals
from tillhouse.plans.marts import compute_marts
from tillhouse.plans.star import aggregate_staging_by_month, build_star_view
from tillhouse.schemas.flat import STAGE_TYPED
from tillhouse.schemas.marts import CUSTOMERS, MARTS, PRODUCTS, STORES, TIME, Mart
from tillhouse.sinks import (
    SINKS_BY_DATA_MODEL,
    columnar,
    documents,
    graph,
    key_value,
    wide_column,
)
from tillhouse.sources.tables import Star, read_table
from tillhouse.storage.scratch import pin, make_scratch_path
from tillhouse.storage.tables import TableStore, Snapshot


def reports_to_columnar(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six marts as sorted columnar tables."""
    snapshot = _publish_all(spark, folder, "columnar")
    return union_by_name(
        columnar.read(snapshot, mart).selectExpr(
            f"'{mart.table.name}' as report",
            _row_id_expr(mart),
            _revenue_expr(mart),
            _rank_expr(mart),
        )
        for mart in MARTS
    )


def reports_to_wide_column(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the six marts into wide-column tables with declared schemas and keys."""
    snapshot = _publish_all(spark, folder, "wide_column")
    return union_by_name(
        wide_column.read(snapshot, mart).selectExpr(
            f"'{mart.table.name}' as report",
            f"bigint({mart.table.key[0]}) as partition_key",
            f"int({'month' if mart is TIME else 'null'}) as clustering_key",
            _revenue_expr(mart),
            f"{mart.volume} as volume",
            _rank_expr(mart),
        )
        for mart in MARTS
    )


def reports_to_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the rows of the six marts as labelled graph nodes."""
    snapshot = _publish_all(spark, folder, "graph")
    return union_by_name(
        graph.read_nodes(snapshot, mart)
        .selectExpr("label", "node_key", "properties.*")
        .selectExpr("label", "node_key", _revenue_expr(mart), _rank_expr(mart))
        for mart in MARTS
    )


def reports_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six marts as collections of JSON documents."""
    snapshot = _publish_all(spark, folder, "document")
    return union_by_name(
        documents.read_documents(snapshot, mart).selectExpr(
            f"'{mart.table.name}' as collection",
            _row_id_expr(mart),
            _revenue_expr(mart),
            _rank_expr(mart),
            "document",
        )
        for mart in MARTS
    )


def reports_to_key_value(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six marts as string-valued hashes, with an ordered key list per mart."""
    snapshot = _publish_all(spark, folder, "key_value")
    return union_by_name(
        key_value.read_hashes(snapshot, mart).selectExpr(
            "hash_key",
            f"fields.{mart.revenue} as revenue",
            f"fields.{mart.rank} as rank_value" if mart.rank else "'' as rank_value",
            "list_position",
        )
        for mart in MARTS
    )


def reports_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the marts once, publish to all five sinks, and validate consistency across sinks."""
    report_store = publish_reports(spark, folder, make_scratch_path(spark, "reports"))
    published_totals = pin(publishing.read_published_totals(report_store))
    publishing.validate_sink_consistency(published_totals)
    return decimals_to_doubles(published_totals)


def files_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load source files into the star schema, publish all marts, and return the stores mart."""
    report_store = refresh_reports(spark, folder, make_scratch_path(spark, "refresh"))
    stores = columnar.read(report_store.child("columnar").current(), STORES)
    return stores.select(
        "store_id",
        "store_name",
        "store_city",
        "total_orders",
        "total_revenue",
        "store_rank",
    )


def report_table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the monthly report from a rebuilt star schema, replacing all existing rows."""
    report_store = TableStore(spark, make_scratch_path(spark, "reports"))
    original = totals.aggregate_by_month(Star.open(spark, folder))
    rebuilt = aggregate_staging_by_month(read_table(spark, folder, STAGE_TYPED))
    for monthly_totals in (original, rebuilt):
        publishing.publish({TIME: monthly_totals}, report_store, ["wide_column"])
    return wide_column.read(report_store.child("wide_column").current(), TIME)


def graph_nodes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert customer report nodes from a rebuilt star schema and flag stale nodes."""
    before, after = _publish_twice(spark, folder, CUSTOMERS, "graph")
    return graph.diff_nodes(before, after, CUSTOMERS).select(
        "customer_id", "total_spent", "order_count", "customer_rank", "status"
    )


def key_value_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a rebuilt product report; stale hashes are kept but removed from the key list."""
    _, after = _publish_twice(spark, folder, PRODUCTS, "key_value")
    return key_value.read_hashes(after, PRODUCTS).select(
        "hash_key",
        "fields.total_quantity_sold",
        "fields.total_revenue",
        "fields.sales_rank",
        "list_position",
    )


def key_value_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product report and return the hash fields of the first ten listed keys."""
    top_hashes = key_value.read_range(
        _publish_product_hashes(spark, folder), PRODUCTS, 0, 9
    )
    return top_hashes.selectExpr(
        "list_position", "hash_key", "explode(fields) as (field, field_value)"
    )


def key_value_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product report, then look up its first ten keys and the hash for product 1."""
    snapshot = _publish_product_hashes(spark, folder)
    keys = key_value.read_keys(snapshot, PRODUCTS, 0, 9)
    fields = key_value.read_hash(snapshot, f"{PRODUCTS.table.name}:1")
    return keys.selectExpr("'range' as request", "*").unionByName(
        fields.selectExpr("'hash' as request", "*"), allowMissingColumns=True
    )


def published_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the product report to all five sinks and read the first ten rows from each."""
    report_store = TableStore(spark, make_scratch_path(spark, "reports"))
    publishing.publish(
        compute_marts(Star.open(spark, folder), [PRODUCTS]), report_store
    )
    output_columns = (
        "product_id",
        "total_quantity_sold",
        "total_revenue",
        "sales_rank",
    )
    return union_by_name(
        publishing.read_report(report_store, shape, PRODUCTS)
        .limit(10)
        .selectExpr(f"'{shape}' as sink", *output_columns)
        for shape in SINKS_BY_DATA_MODEL
    )


def _publish_all(spark: SparkSession, folder: str, shape: str) -> Snapshot:
    report_store = publish_reports(
        spark, folder, make_scratch_path(spark, "reports"), [shape]
    )
    return report_store.child(shape).current()


def _publish_product_hashes(spark: SparkSession, folder: str) -> Snapshot:
    report_store = TableStore(spark, make_scratch_path(spark, "reports"))
    publishing.publish(
        compute_marts(Star.open(spark, folder), [PRODUCTS]), report_store, ["key_value"]
    )
    return report_store.child("key_value").current()


def _publish_twice(
    spark: SparkSession, folder: str, mart: Mart, shape: str
) -> list[Snapshot]:
    """Publish the mart from the warehouse, then from typed staging, and return both snapshots."""
    original = Star.open(spark, folder)
    rebuilt = build_star_view(read_table(spark, folder, STAGE_TYPED))
    mart_versions = run_concurrently(
        spark,
        lambda: compute_marts(original, [mart]),
        lambda: compute_marts(rebuilt, [mart]),
    )
    report_store = TableStore(spark, make_scratch_path(spark, "reports"))
    snapshots = []
    for mart_version in mart_versions:
        publishing.publish(mart_version, report_store, [shape])
        snapshots.append(report_store.child(shape).current())
    return snapshots


def _row_id_expr(mart: Mart) -> str:
    return f"{'year * 100L + month' if mart is TIME else mart.table.key[0]} as row_id"


def _revenue_expr(mart: Mart) -> str:
    return f"{mart.revenue} as revenue"


def _rank_expr(mart: Mart) -> str:
    return f"int({mart.rank or 'null'}) as rank_value"
