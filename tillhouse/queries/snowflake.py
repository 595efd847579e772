"""Snowflake schema tables and loads. Results identify parent dimensions by name instead of key."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.jobs.loads import (
    flatten_snowflake,
    load_snowflake,
    load_snowflake_database,
)
from tillhouse.jobs.refreshes import refresh_snowflake
from tillhouse.operators.combine import create_literal_df, union_by_name
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.operators.survivors import with_surrogate_key
from tillhouse.plans import snowflake, snowflake_reports
from tillhouse.plans.marts import compute_mart
from tillhouse.plans.staging import REJECTED_SALES, validate_sales, rejected_sales
from tillhouse.quality.control_totals import control_totals
from tillhouse.schemas import snowflake as model
from tillhouse.schemas.flat import STAGE_TEXT
from tillhouse.schemas.marts import SUPPLIERS
from tillhouse.sources.database import Database
from tillhouse.sources.tables import Star, read_table
from tillhouse.storage.scratch import make_scratch_path
from tillhouse.storage.tables import TableStore


def snowflake_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """Build the country dimension from customer, seller, store and supplier countries."""
    countries = snowflake.names(_read_staging(spark, folder), model.DIM_COUNTRY)
    return with_surrogate_key(countries, "country_id")


def snowflake_dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension of store and supplier cities, each with one state and its country."""
    return with_surrogate_key(snowflake.cities(_read_staging(spark, folder)), "city_id")


def snowflake_name_dims(spark: SparkSession, folder: str) -> DataFrame:
    """Build and union the pet category, product category and brand dimensions."""
    staging = _read_staging(spark, folder)
    return union_by_name(
        with_surrogate_key(
            snowflake.names(staging, table).toDF("name"), "member_id"
        ).selectExpr(f"'{table.name}' as table_name", "*")
        for table in (
            model.DIM_PET_CATEGORY,
            model.DIM_PRODUCT_CATEGORY,
            model.DIM_BRAND,
        )
    )


def snowflake_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Build the supplier dimension: one row per name, with its city."""
    return with_surrogate_key(
        snowflake.suppliers(_read_staging(spark, folder)), "supplier_id"
    )


def snowflake_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Build the store dimension: one row per name, with its city."""
    return with_surrogate_key(
        snowflake.stores(_read_staging(spark, folder)), "store_id"
    )


def snowflake_dim_pet(spark: SparkSession, folder: str) -> DataFrame:
    """Build the pet dimension: one row per distinct pet, with its category."""
    return with_surrogate_key(snowflake.pets(_read_staging(spark, folder)), "pet_id")


def snowflake_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from staged sale dates, with date parts and day of the week."""
    return snowflake.dates(_read_staging(spark, folder))


def snowflake_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension: one row per ID, with a typed age, country and pet."""
    return snowflake.customers(_read_staging(spark, folder))


def snowflake_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller dimension: one row per ID, with its country."""
    return snowflake.sellers(_read_staging(spark, folder))


def snowflake_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build one row per product ID, with typed measures and dates, category, brand and supplier."""
    return snowflake.products(_read_staging(spark, folder))


def snowflake_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact and quarantine tables, and return facts with date and store keys resolved."""
    staging = _read_staging(spark, folder)
    with TableStore(spark, make_scratch_path(spark, "snowflake")).update() as txn:
        dates, stores, validated_sales = run_concurrently(
            spark,
            lambda: txn.replace(model.DIM_DATE.name, snowflake.dates(staging)),
            lambda: txn.replace(
                model.DIM_STORE.name, snowflake_dim_store(spark, folder)
            ),
            lambda: validate_sales(staging, "store_name"),
        )
        txn.replace(REJECTED_SALES, rejected_sales(validated_sales))
        facts = txn.replace(
            model.FACT_SALES.name, snowflake.fact_sales(validated_sales, dates, stores)
        )
    return lookup(
        facts,
        LookupSpec(dates.select("date_id", "full_date"), ["date_id"]),
        LookupSpec(stores.selectExpr("store_id", "name as store_name"), ["store_id"]),
    ).selectExpr(
        "sale_id",
        "full_date",
        "customer_id",
        "seller_id",
        "product_id",
        "store_name",
        "quantity",
        "total_price",
    )


def snowflake_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load and validate the snowflake schema, and return row counts for its thirteen tables."""
    snapshot = load_snowflake(spark, folder, make_scratch_path(spark, "snowflake"))
    table_totals = control_totals(
        {table.name: snapshot.read(table.name) for table in model.TABLES}
    )
    return table_totals.drop("revenue")


def snowflake_database_load(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Load the snowflake schema into a database and return row counts and declared keys per table.

    If `database` is omitted, use the session's `spark.tillhouse.jdbc.*` settings, falling back to
    an embedded database intended for single-machine testing.
    """
    database = database or Database.from_session(spark) or Database.embedded(spark)
    load_snowflake_database(
        spark, folder, make_scratch_path(spark, "snowflake"), database
    )
    table_metadata = (
        {
            "table_name": table.name,
            "row_count": database.count(spark, table),
            "key_column": ",".join(primary_key),
            "foreign_keys": len(foreign_keys),
        }
        for table in model.TABLES
        for primary_key, foreign_keys in [database.declared_keys(spark, table)]
    )
    ddl = "table_name string, row_count bigint, key_column string, foreign_keys int"
    return create_literal_df(spark, table_metadata, ddl)


def files_to_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Load source files into the snowflake schema and compute monthly sales per store."""
    snapshot = refresh_snowflake(spark, folder, make_scratch_path(spark, "refresh"))
    return snowflake_reports.compute_monthly_store_sales(snapshot)


def snowflake_sales_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate quarterly sales by the city and country of each product's supplier."""
    return snowflake_reports.compute_sales_by_origin(_read_staging(spark, folder))


def snowflake_weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snowflake schema and aggregate sales by product category and day of the week."""
    snapshot = load_snowflake(spark, folder, make_scratch_path(spark, "snowflake"))
    return snowflake_reports.compute_weekday_sales(snapshot)


def snowflake_mart_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snowflake schema, denormalize it to a star schema, and compute the supplier mart."""
    snapshot = load_snowflake(spark, folder, make_scratch_path(spark, "snowflake"))
    star_snapshot = flatten_snowflake(
        spark, snapshot.location, make_scratch_path(spark, "star")
    )
    return compute_mart(Star.open(spark, star_snapshot.location), SUPPLIERS).drop(
        "supplier_id"
    )


def _read_staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STAGE_TEXT)
