"""Build the snowflake schema from text staging.

Each dimension is first deduplicated to its members, which reference their parents by natural key
(e.g. a city's country name). The load then resolves those to the stored parents' keys, so the joins
run on dimension members rather than staging rows. String matching is exact, and an empty string is
treated as a missing name.

Validation is strict: a sale needs a valid date, three ids and both measures.
"""

import logging
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, grouping_id, inline

from tillhouse.concurrency import once, map_concurrently, run_concurrently
from tillhouse.functions.conversion import convert
from tillhouse.functions.dates import calendar_parts
from tillhouse.functions.missing import all_not_null, all_non_empty
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.operators.survivors import (
    deduplicate_by_completeness,
    with_surrogate_key,
)
from tillhouse.plans.staging import (
    REJECTED_SALES,
    get_accepted_sales,
    cast_staging_columns,
    validate_sales,
    rejected_sales,
)
from tillhouse.quality.constraints import enforce_constraints
from tillhouse.quality.control_totals import require_accounted_for
from tillhouse.quality.staged_text import overlong_values
from tillhouse.schemas import snowflake as model
from tillhouse.schemas.flat import STAGE_CAST
from tillhouse.schemas.table import Table
from tillhouse.storage.scratch import pin
from tillhouse.storage.tables import Transaction

OVERLONG_TEXT = "overlong_text"

# Name-only dimensions, mapped to their source columns in staging.
NAME_SOURCE_COLUMNS = {
    model.DIM_COUNTRY: (
        "customer_country",
        "seller_country",
        "store_country",
        "supplier_country",
    ),
    model.DIM_PET_CATEGORY: ("pet_category",),
    model.DIM_PRODUCT_CATEGORY: ("product_category",),
    model.DIM_BRAND: ("product_brand",),
}

# Lookup dimensions built from distinct values, and their source column groups.
_LOOKUP_TABLES = (*NAME_SOURCE_COLUMNS, model.DIM_CITY, model.DIM_PET, model.DIM_DATE)
_LOOKUP_COLUMN_GROUPS = (
    ("customer_country",),
    ("seller_country",),
    ("store_city", "store_state", "store_country"),
    ("supplier_city", "supplier_country"),
    ("customer_pet_name", "customer_pet_type", "customer_pet_breed", "pet_category"),
    ("product_category",),
    ("product_brand",),
    ("sale_date",),
)

_COUNTRY_JOIN_KEYS = {model.DIM_COUNTRY: ["country_name"]}
_CITY_JOIN_KEYS = {**_COUNTRY_JOIN_KEYS, model.DIM_CITY: ["city_name", "country_id"]}

# Join keys from each dimension to its parents. Order matters: the key resolved by one lookup can
# be part of the join key for the next.
_PARENT_JOIN_KEYS = {
    model.DIM_CITY: _COUNTRY_JOIN_KEYS,
    model.DIM_SELLER: _COUNTRY_JOIN_KEYS,
    model.DIM_STORE: _CITY_JOIN_KEYS,
    model.DIM_SUPPLIER: _CITY_JOIN_KEYS,
    model.DIM_PET: {model.DIM_PET_CATEGORY: ["category_name"]},
    model.DIM_CUSTOMER: {
        **_COUNTRY_JOIN_KEYS,
        model.DIM_PET_CATEGORY: ["pet_category"],
        model.DIM_PET: ["pet_name", "pet_type", "pet_breed", "pet_category_id"],
    },
    model.DIM_PRODUCT: {
        model.DIM_PRODUCT_CATEGORY: ["category_name"],
        model.DIM_BRAND: ["brand_name"],
        model.DIM_SUPPLIER: ["supplier_name"],
    },
}

_log = logging.getLogger(__name__)


def members(staging: DataFrame, table: Table) -> DataFrame:
    """Return the members of one of the twelve dimensions, before parent keys are resolved."""
    if table in NAME_SOURCE_COLUMNS:
        return names(staging, table)
    builders = {
        model.DIM_CITY: cities,
        model.DIM_PET: pets,
        model.DIM_DATE: dates,
        model.DIM_SUPPLIER: suppliers,
        model.DIM_STORE: stores,
        model.DIM_SELLER: sellers,
        model.DIM_CUSTOMER: customers,
        model.DIM_PRODUCT: products,
    }
    return builders[table](staging)


def names(staging: DataFrame, table: Table) -> DataFrame:
    """Return the distinct non-empty values of a name-only dimension."""
    (name_column,) = table.natural_key
    values = staging.select(
        explode(array(*NAME_SOURCE_COLUMNS[table])).alias(name_column)
    )
    return values.filter(all_non_empty(name_column)).distinct()


def cities(staging: DataFrame) -> DataFrame:
    """Return distinct store and supplier cities. Only stores have a state; the minimum is kept."""
    addresses = staging.selectExpr("""
        stack(2, store_city, store_country, nullif(store_state, ''),
                 supplier_city, supplier_country, null) as (city_name, country_name, state)
    """)
    return (
        addresses.filter(all_non_empty("city_name", "country_name"))
        .groupBy("city_name", "country_name")
        .agg(F.min("state").alias("state"))
        .select("city_name", "state", "country_name")
    )


def pets(staging: DataFrame) -> DataFrame:
    """Return the distinct pets that have a name and a category."""
    return (
        staging.filter(all_non_empty("customer_pet_name", "pet_category"))
        .selectExpr(
            *_strip_prefix_exprs("customer", "pet_name", "pet_type", "pet_breed"),
            "pet_category as category_name",
        )
        .distinct()
    )


def dates(staging: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct valid sale dates."""
    date_strings = staging.select("sale_date").distinct()
    days = (
        date_strings.select(convert("sale_date", "date").alias("full_date"))
        .distinct()
        .dropna()
    )
    return model.DIM_DATE.conform(days.withColumns(calendar_parts("full_date")))


def suppliers(staging: DataFrame) -> DataFrame:
    """Deduplicate suppliers by name."""
    return _deduplicate_businesses(
        staging, "supplier", "contact", "email", "phone", "address"
    )


def stores(staging: DataFrame) -> DataFrame:
    """Deduplicate stores by name, even if the name occurs in several cities."""
    return _deduplicate_businesses(staging, "store", "location", "phone", "email")


def sellers(staging: DataFrame) -> DataFrame:
    """Return one seller per valid id."""
    attributes = _filter_valid_ids(staging, "seller").selectExpr(
        "sale_seller_id as seller_id",
        *_strip_prefix_exprs("seller", "first_name", "last_name", "email"),
        *_postal_address_exprs("seller"),
    )
    return deduplicate_by_completeness(attributes, ["seller_id"])


def customers(staging: DataFrame) -> DataFrame:
    """Return one customer per valid id. A pet with a null type or breed can't be referenced."""
    has_pet = all_non_empty("customer_pet_name", "pet_category") & all_not_null(
        "customer_pet_type", "customer_pet_breed"
    )
    attributes = (
        _filter_valid_ids(staging, "customer", "customer_age")
        .withColumn("has_pet", has_pet)
        .selectExpr(
            "sale_customer_id as customer_id",
            *_strip_prefix_exprs("customer", "first_name", "last_name", "age", "email"),
            *_postal_address_exprs("customer"),
            "if(has_pet, customer_pet_name, null) as pet_name",
            "if(has_pet, customer_pet_type, null) as pet_type",
            "if(has_pet, customer_pet_breed, null) as pet_breed",
            "if(has_pet, pet_category, null) as pet_category",
        )
    )
    return deduplicate_by_completeness(attributes, ["customer_id"])


def products(staging: DataFrame) -> DataFrame:
    """Return one product per valid id, preferring rows whose supplier name sorts first."""
    cast_fields = (
        "price",
        "quantity",
        "weight",
        "rating",
        "reviews",
        "release_date",
        "expiry_date",
    )
    typed = _filter_valid_ids(
        staging, "product", *(f"product_{field}" for field in cast_fields)
    )
    attributes = typed.selectExpr(
        "sale_product_id as product_id",
        *_strip_prefix_exprs("product", "name", "price"),
        "product_quantity as stock_quantity",
        *_strip_prefix_exprs(
            "product", "weight", "color", "size", "material", "description"
        ),
        *_strip_prefix_exprs(
            "product", "rating", "reviews", "release_date", "expiry_date"
        ),
        "nullif(product_category, '') as category_name",
        "nullif(product_brand, '') as brand_name",
        "nullif(supplier_name, '') as supplier_name",
    )
    return deduplicate_by_completeness(
        attributes, ["product_id"], prefer=["supplier_name"]
    )


def fact_sales(
    validated_sales: DataFrame, dim_date: DataFrame, dim_store: DataFrame
) -> DataFrame:
    """Join accepted sales to the stored dimension keys. Sales without a store are kept."""
    resolved = lookup(
        get_accepted_sales(validated_sales),
        LookupSpec(
            dim_date.selectExpr("full_date as sale_date", "date_id"), ["sale_date"]
        ),
        LookupSpec(
            dim_store.selectExpr("name as store_name", "store_id"), ["store_name"]
        ),
    )
    return model.FACT_SALES.conform(with_surrogate_key(resolved, "sale_id"))


def write_snowflake(staging: DataFrame, txn: Transaction) -> None:
    """Overwrite the thirteen tables, the quarantined sales and the length violation report.

    One pass over staging extracts the values for the seven lookup tables, and another casts the
    sales and checks string lengths. The other five dimensions each read only their own columns.

    The stored tables must satisfy their declared constraints, and every staging row must be loaded
    as a fact or rejected. A failure raises before the transaction commits, so the previous model
    stays in use.
    """
    get_lookup_values = once(lambda: pin(_extract_lookup_values(staging)))
    get_validated = once(
        lambda: validate_sales(staging, "store_name", overlong_values(STAGE_CAST))
    )

    @once
    def materialize(table: Table) -> DataFrame:
        if table is model.FACT_SALES:
            df = fact_sales(
                get_validated(),
                materialize(model.DIM_DATE),
                materialize(model.DIM_STORE),
            )
        else:
            df = _build_keyed_dimension(
                get_lookup_values() if table in _LOOKUP_TABLES else staging,
                table,
                materialize,
            )
        return txn.replace(table.name, df)

    def write_tables() -> None:
        enforce_constraints(map_concurrently(txn.spark, materialize, model.TABLES))

    def write_rejects() -> None:
        rejected = txn.replace(REJECTED_SALES, rejected_sales(get_validated()))
        _report_length_violations(get_validated(), txn)
        require_accounted_for(
            staging, {"facts": materialize(model.FACT_SALES), "rejected": rejected}
        )

    run_concurrently(txn.spark, write_tables, write_rejects)


def _extract_lookup_values(staging: DataFrame) -> DataFrame:
    """Return the distinct values of each column group, with nulls in the other columns.

    The result yields the same lookup tables as the full `staging` data.
    """
    groups = [list(group) for group in _LOOKUP_COLUMN_GROUPS]
    return staging.groupingSets(groups, *chain(*groups)).agg(
        grouping_id().alias("group")
    )


def _build_keyed_dimension(
    staging: DataFrame, table: Table, materialize: Callable[[Table], DataFrame]
) -> DataFrame:
    """Build a dimension with its primary and foreign keys. `materialize` returns a stored parent."""
    df = members(staging, table)
    for parent, join_keys in _PARENT_JOIN_KEYS.get(table, {}).items():
        parent_keys = (
            materialize(parent)
            .select(*parent.natural_key, *parent.key)
            .toDF(*join_keys, *parent.key)
        )
        df = lookup(df, LookupSpec(parent_keys, join_keys), costly=True)
    (key,) = table.key
    return table.conform(df if key in df.columns else with_surrogate_key(df, key))


def _report_length_violations(validated_sales: DataFrame, txn: Transaction) -> None:
    report = (
        validated_sales.select(inline("overlong"))
        .groupBy("column_name", "max_allowed")
        .agg(F.max("length").alias("longest"), count("*").alias("violations"))
    )
    for row in txn.replace(OVERLONG_TEXT, report).collect():
        _log.warning(
            "%s has %d values of more than %d characters",
            row.column_name,
            row.violations,
            row.max_allowed,
        )


def _filter_valid_ids(staging: DataFrame, entity: str, *cast_columns: str) -> DataFrame:
    """Cast the `entity` id and `cast_columns`, and keep the rows with a valid id."""
    key = f"sale_{entity}_id"
    return cast_staging_columns(staging, key, *cast_columns).filter(all_not_null(key))


def _deduplicate_businesses(
    staging: DataFrame, entity: str, *extra_columns: str
) -> DataFrame:
    """Deduplicate stores or suppliers by name, preferring rows whose (country, city) sorts first."""
    attributes = (
        staging.filter(all_non_empty(f"{entity}_name"))
        .withColumn("has_place", all_non_empty(f"{entity}_city", f"{entity}_country"))
        .selectExpr(
            *_strip_prefix_exprs(entity, "name", *extra_columns),
            f"if(has_place, {entity}_city, null) as city_name",
            f"if(has_place, {entity}_country, null) as country_name",
        )
    )
    return deduplicate_by_completeness(
        attributes, ["name"], prefer=["country_name", "city_name"]
    )


def _strip_prefix_exprs(prefix: str, *columns: str) -> list[str]:
    return [f"{prefix}_{column} as {column}" for column in columns]


def _postal_address_exprs(entity: str) -> list[str]:
    return [
        f"nullif({entity}_postal_code, '') as postal_code",
        f"nullif({entity}_country, '') as country_name",
    ]
