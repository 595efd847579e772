"""Data loss reports: rejected files, dropped sales and conflicting dimension attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, expr, length, sha2, struct, when

from tillhouse.functions.conversion import convert
from tillhouse.functions.missing import all_not_null
from tillhouse.functions.money import money_sum_or_zero
from tillhouse.operators.combine import union_by_name
from tillhouse.operators.lookup import build_aggregate_lookup, lookup
from tillhouse.plans.star import select_dimension_attributes
from tillhouse.schemas.flat import STAGE_TEXT
from tillhouse.schemas.star import DIM_DATE, DIM_STORE, DIM_SUPPLIER, DIMENSIONS
from tillhouse.schemas.table import Table
from tillhouse.sources.csv_records import detect_format_error, split_records
from tillhouse.sources.deliveries import Deliveries
from tillhouse.storage.scratch import pin

INTAKE_REPORT = "intake_report"


def audit_files(deliveries: Deliveries) -> DataFrame:
    """Report each file's `status`, its record count, and any earlier file it duplicates.

    The status is 'ok', 'empty', 'malformed' or 'bad_encoding'. Files are compared by the SHA-256
    of their splits' bytes, so no content is shuffled. Identical files produce identical splits.
    """
    splits_df = deliveries.read(deliveries.pieces(deliveries.files()))
    digests_expr = "sort_array(collect_list(struct(offset, digest)) filter (where record_number = 0))"
    audit_df = pin(
        split_records(splits_df.withColumn("digest", sha2("content", 256)))
        .groupBy("file_name", "delivered_at")
        .agg(
            count("bad_offset").alias("garbled"),
            count(detect_format_error()).alias("faults"),
            expr("count_if(record_number > 0) as records"),
            expr(f"sha2(array_join({digests_expr}.digest, ''), 256) as digest"),
        )
        .withColumn("status", _file_status("garbled > 0", "faults > 0", "records = 0"))
    )
    earliest_file = F.min(struct("delivered_at", "file_name"))
    return lookup(
        audit_df, build_aggregate_lookup(audit_df, ["digest"], first=earliest_file)
    ).selectExpr(
        "file_name",
        "status",
        "if(status in ('ok', 'empty'), records, null) as record_count",
        "if(status = 'ok', nullif(first.file_name, file_name), null) as copy_of",
    )


def intake_report(
    files_df: DataFrame, rejected_df: DataFrame, staging_df: DataFrame
) -> DataFrame:
    """Report each listed file's size, `status`, and loaded row and character counts."""
    char_count = length(concat_ws("", *STAGE_TEXT.columns))
    load_counts_df = staging_df.groupBy("file_name").agg(
        count("*").alias("loaded_rows"), F.sum(char_count).alias("loaded_characters")
    )
    status = _file_status(
        "bad_offset is not null", "reason is not null", "loaded_rows is null"
    )
    return (
        files_df.join(rejected_df, "file_name", "left")
        .join(load_counts_df, "file_name", "left")
        .withColumn("status", status)
        .selectExpr(
            "file_name",
            "size as byte_count",
            "status",
            "bad_offset",
            *(
                f"coalesce({column}, 0) as {column}"
                for column in load_counts_df.columns[1:]
            ),
        )
    )


def reconcile_staging(staging_df: DataFrame) -> DataFrame:
    """Count typed staging rows and sum their revenue by star and snowflake load outcome."""
    star_outcome = (
        when(~all_not_null(*DIM_STORE.natural_key), "no_store")
        .when(~all_not_null(*DIM_SUPPLIER.natural_key), "no_supplier")
        .otherwise("loaded")
    )
    snowflake_outcome = (
        when(
            ~all_not_null("sale_customer_id", "sale_seller_id", "sale_product_id"),
            "no_id",
        )
        .when(convert("sale_date", "date").isNull(), "no_date")
        .when(~all_not_null("sale_quantity", "sale_total_price"), "no_measure")
        .otherwise("loaded")
    )
    return staging_df.groupBy(
        star_outcome.alias("star_outcome"), snowflake_outcome.alias("snowflake_outcome")
    ).agg(
        count("*").alias("row_count"),
        money_sum_or_zero("sale_total_price").alias("revenue"),
    )


def find_attribute_conflicts(staging_df: DataFrame) -> DataFrame:
    """Find star schema dimension members with conflicting attributes in typed staging."""
    return union_by_name(
        _find_dimension_conflicts(staging_df, table)
        for table in DIMENSIONS
        if table is not DIM_DATE
    )


def _file_status(has_bad_encoding: str, is_malformed: str, is_empty: str) -> Column:
    return expr(f"""
        case when {has_bad_encoding} then 'bad_encoding' when {is_malformed} then 'malformed'
             when {is_empty} then 'empty' else 'ok' end
    """)


def _find_dimension_conflicts(staging_df: DataFrame, table: Table) -> DataFrame:
    key = table.natural_key or table.key
    attributes_df = select_dimension_attributes(staging_df, table).filter(
        all_not_null(*key)
    )
    return (
        attributes_df.groupBy(*attributes_df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key)
        .agg(F.sum("copies").alias("source_rows"), count("*").alias("versions"))
        .filter("versions > 1")
        .selectExpr(
            f"'{table.name.removeprefix('dim_')}' as dimension",
            f"string({key[0]}) as key_1",
            f"string({key[1] if len(key) > 1 else 'null'}) as key_2",
            "source_rows",
            "versions",
        )
    )
