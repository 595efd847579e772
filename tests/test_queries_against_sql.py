"""Check each query's schema, and compare its rows with DuckDB where reference SQL exists."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from tests.support import FORCE_SHUFFLE_CONF, assert_matches_sql
from tillhouse.queries import publishing_sql, snowflake_sql
from tillhouse.queries.catalog import QUERIES

# Queries with one implementation-defined column, and the reference SQL for their other columns.
PARTIAL_SQL_REFERENCES = {
    "snowflake_dim_country": ("country_id", snowflake_sql.COUNTRIES_WITHOUT_KEYS),
    "snowflake_dim_city": ("city_id", snowflake_sql.CITIES_WITHOUT_KEYS),
    "snowflake_name_dims": ("member_id", snowflake_sql.NAMES_WITHOUT_KEYS),
    "snowflake_dim_supplier": ("supplier_id", snowflake_sql.SUPPLIERS_WITHOUT_KEYS),
    "snowflake_dim_store": ("store_id", snowflake_sql.STORES_WITHOUT_KEYS),
    "snowflake_dim_pet": ("pet_id", snowflake_sql.PETS_WITHOUT_KEYS),
    "snowflake_fact_sales": ("sale_id", snowflake_sql.SALES_WITHOUT_KEYS),
    "reports_to_documents": ("document", publishing_sql.DOCUMENTS_WITHOUT_TEXT),
}

# Only schemas are checked here. Other tests check the rows against error bounds or brute force.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_customers",
    "approx_order_value_quantiles",
    "approx_frequent_keys",
    "customer_clusters",
    "sales_volume_model",
    "product_recommendations",
}

# Spark config overrides for each extract fixture.
EXTRACTS = {
    "sample_extract": {},
    "unruly_extract": FORCE_SHUFFLE_CONF,
    "empty_extract": {"spark.sql.ansi.enabled": "false"},
}


def listed_columns(name: str) -> str:
    schemas_text = (
        Path(__file__)
        .with_name("result_columns.txt")
        .read_text()
        .replace("\n    ", " ")
    )
    return dict(line.split(": ") for line in schemas_text.splitlines()[1:])[name]


def compare(spark, name, folder):
    query = QUERIES[name]
    result_df = query(spark, folder)
    assert ", ".join(map(" ".join, result_df.dtypes)) == listed_columns(name)
    if name in QUERIES_WITHOUT_SQL:
        return
    if name not in PARTIAL_SQL_REFERENCES:
        reference_sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
        assert_matches_sql(result_df, folder, reference_sql)
        return
    excluded_col, reference_sql = PARTIAL_SQL_REFERENCES[name]
    assert_matches_sql(result_df.drop(excluded_col), folder, reference_sql)
    values = [
        (row.asDict().get("table_name"), row[excluded_col])
        for row in result_df.collect()
    ]
    assert len(set(values)) == len(values)
    assert all(value is not None for _, value in values)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since a small query uses only one core."""
    pool = ThreadPoolExecutor(5)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            extract = test.callspec.params["extract"]
            name = test.callspec.params["name"]
            session = spark.newSession()
            for setting in EXTRACTS[extract].items():
                session.conf.set(*setting)
            folder = request.getfixturevalue(extract)
            futures[extract, name] = pool.submit(compare, session, name, folder)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("extract", "name"),
    [
        (extract, name)
        for extract in EXTRACTS
        for name in QUERIES
        if name not in QUERIES_WITHOUT_SQL or extract == "sample_extract"
    ],
)
def test_query_matches_reference_sql(comparisons, extract, name):
    comparisons[extract, name].result()
