"""Tests for the output of full loads and their recovery after an interrupted run."""

import duckdb
import pytest

from tests.support import rows_of, stopped_before_commit
from tests.unruly_data import csv_text
from tillhouse.jobs import refreshes
from tillhouse.plans import snowflake, staging
from tillhouse.plans.publishing import read_report
from tillhouse.schemas.marts import STORES
from tillhouse.sinks import SINKS_BY_DATA_MODEL
from tillhouse.sources.tables import read_table

# Synthetic sale record.
SALE = {
    "sale_date": "1/5/2024",
    "sale_customer_id": "1",
    "sale_seller_id": "2",
    "sale_product_id": "3",
    "sale_quantity": "4",
    "sale_total_price": "9.995",
    "store_name": "Paws",
    "store_city": "Oslo",
    "supplier_name": "Feed Co",
    "supplier_email": "feed@example.com",
}


@pytest.fixture
def deliveries(tmp_path) -> str:
    """Write a CSV with two valid sales and one invalid date, plus a deliberately truncated CSV."""
    input_dir = tmp_path / "deliveries"
    input_dir.mkdir()
    (input_dir / "monday.csv").write_text(
        csv_text([SALE, SALE, {**SALE, "sale_date": "soon"}])
    )
    (input_dir / "tuesday.csv").write_text(csv_text([SALE]) + '7,"Ann')
    return str(input_dir)


LOCATION_JOINS = (
    "left join {dim_city} using (city_id) left join {dim_country} using (country_id)"
)
NATURAL_KEY_JOINS = {
    snowflake.cities: "{dim_city} join {dim_country} using (country_id)",
    snowflake.pets: "{dim_pet} join {dim_pet_category} using (pet_category_id)",
    snowflake.stores: "{dim_store} " + LOCATION_JOINS,
    snowflake.suppliers: "{dim_supplier} " + LOCATION_JOINS,
    snowflake.sellers: "{dim_seller} left join {dim_country} using (country_id)",
    snowflake.customers: """
        {dim_customer} left join {dim_country} using (country_id) left join {dim_pet} using (pet_id)
        left join {dim_pet_category} c(pet_category_id, pet_category) using (pet_category_id)""",
    snowflake.products: """
        {dim_product} left join {dim_brand} using (brand_id)
        left join {dim_product_category} using (category_id)
        left join (select supplier_id, name as supplier_name from {dim_supplier})
        using (supplier_id)""",
}


# For selected star tables, map columns denormalized from parent tables to their snowflake sources.
DENORMALIZED_COLUMNS = {
    "dim_customer": (
        snowflake.customers,
        {"country": "country_name", "pet_breed": "pet_breed"},
    ),
    "dim_seller": (
        snowflake.sellers,
        {"seller_id": "seller_id", "country": "country_name"},
    ),
    "dim_product": (
        snowflake.products,
        {"category": "category_name", "brand": "brand_name"},
    ),
    "dim_store": (
        snowflake.stores,
        {"store_name": "name", "store_country": "country_name"},
    ),
}


def test_interrupted_snowflake_refresh_resumes_after_staging(spark, deliveries, store):
    with stopped_before_commit(store.child("snowflake").location):
        refreshes.refresh_snowflake(spark, deliveries, store.location, "night 1")
    snapshot = refreshes.refresh_snowflake(spark, deliveries, store.location, "night 1")
    assert store.child("staging").current().number == 1
    assert snapshot.read("fact_sales").count() == 2
    assert rows_of(
        snapshot.read(staging.REJECTED_SALES).select("file_name", "reason")
    ) == [("monday.csv", "missing or unreadable: sale_date")]


def test_report_refresh_interrupted_between_sinks_completes_on_retry(
    spark, deliveries, store
):
    with stopped_before_commit(store.child("reports/wide_column").location):
        refreshes.refresh_reports(spark, deliveries, store.location, "night 1")
    reports = refreshes.refresh_reports(spark, deliveries, store.location, "night 1")
    assert store.child("star").current().number == 1
    for data_model in SINKS_BY_DATA_MODEL:
        assert rows_of(read_report(reports, data_model, STORES)) == [
            (1, "Paws", "Oslo", None, 30.0, 3, 10.0, 1)
        ]
