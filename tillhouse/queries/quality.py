"""Data quality checks for the source files, staging tables and warehouse extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import constraints, losses, staged_text
from tillhouse.quality.constraints import TableColumns
from tillhouse.quality.dependencies import profile_functional_dependencies
from tillhouse.schemas import star
from tillhouse.schemas.flat import STAGE_CAST, STAGE_TEXT, STAGE_TYPED
from tillhouse.sources.deliveries import open_deliveries
from tillhouse.sources.tables import EXTRACT_NAMES, read_table, make_table_reader

# Columns other than star schema keys that look like keys or are keys in the snowflake schema.
_ASSUMED_UNIQUE = (
    (STAGE_TYPED, "id"),
    (star.FACT_SALES, "sale_id"),
    (star.DIM_STORE, "store_name"),
    (star.DIM_SUPPLIER, "supplier_name"),
    (star.DIM_DATE, "full_date"),
)

# Natural keys that either schema uses for sales, customers, sellers, products, stores or suppliers.
CANDIDATE_KEYS = (
    ("id",),
    ("sale_customer_id",),
    ("sale_seller_id",),
    ("sale_product_id",),
    ("store_name",),
    ("supplier_name",),
    star.DIM_STORE.natural_key,
    star.DIM_SUPPLIER.natural_key,
)


def audit_sale_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each source file's load status and record count, and flag duplicate files."""
    return losses.audit_files(open_deliveries(spark, folder))


def profile_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each text staging column: null and distinct counts, lengths and most common value."""
    return staged_text.profile(read_table(spark, folder, STAGE_TEXT))


def check_castability(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged strings per column that fail the snowflake schema's numeric and date casts."""
    return staged_text.castability(read_table(spark, folder, STAGE_TEXT), STAGE_CAST)


def check_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged strings per column that exceed the snowflake schema's length limits."""
    return staged_text.text_lengths(read_table(spark, folder, STAGE_TEXT), STAGE_CAST)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates in the ID and name columns that either schema treats as unique."""
    read = make_table_reader(spark, folder)
    keys = [*((table, table.key[0]) for table in star.DIMENSIONS), *_ASSUMED_UNIQUE]
    return constraints.count_duplicate_keys(
        [
            TableColumns(EXTRACT_NAMES.get(table, table.name), read(table), [key])
            for table, key in keys
        ]
    )


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in the warehouse's key and required columns."""
    read = make_table_reader(spark, folder)
    return constraints.count_required_nulls(
        [
            TableColumns(
                EXTRACT_NAMES[table], read(table), (*table.key, *table.required)
            )
            for table in star.TABLES
        ]
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count sales with orphaned foreign keys and sum the revenue this excludes from reports."""
    read = make_table_reader(spark, folder)
    dimensions = {
        column: read(parent) for column, parent in star.FACT_SALES.parents.items()
    }
    return constraints.foreign_keys(
        read(star.FACT_SALES), dimensions, amount="total_price"
    )


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staging row counts and revenue by star and snowflake load outcome."""
    return losses.reconcile_staging(read_table(spark, folder, STAGE_TYPED))


def attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find dimension members with conflicting attribute values in staging."""
    return losses.find_attribute_conflicts(read_table(spark, folder, STAGE_TYPED))


def staging_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the functional dependency of other typed staging columns on each candidate key."""
    return profile_functional_dependencies(
        read_table(spark, folder, STAGE_TYPED), CANDIDATE_KEYS
    )
