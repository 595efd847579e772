"""Test reports against hand-calculated results for a minimal star schema."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, write_extract
from tillhouse.queries.catalog import QUERIES
from tillhouse.schemas import star
from tillhouse.schemas.flat import STAGE_TYPED

NOVEMBER = date(2022, 11, 1)
DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)
UNKNOWN_ID = 99

# Customer, seller, product, store and date IDs, then quantity and amount. December has no sales.
SALES = [
    (1, 1, 1, 1, 1, 11, 2, 10),
    (1, 1, 1, 1, 1, 11, 2, 10),
    (2, 2, 2, 2, 1, 11, 4, 20),
    (1, 3, 3, 3, 2, 1, 1, 15),
    (3, 3, 3, 3, 2, 1, -2, -5),
    (4, 4, 4, 2, 2, 1, None, None),
    (UNKNOWN_ID, None, UNKNOWN_ID, UNKNOWN_ID, 1, UNKNOWN_ID, 50, 500),
]
PRICES = [
    ("1/1/2024", 5),
    ("01/02/2024", 5),
    ("1/3/2024", 5),
    ("1/3/2024", 7),
    ("1/9/2024", 5),
]


def members(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), (n, *row))) for n, row in enumerate(rows, 1)]


TABLES = {
    star.FACT_SALES: [
        (7, *sale[:-1], sale[-1] and Decimal(sale[-1])) for sale in SALES
    ],
    star.DIM_CUSTOMER: members(
        "customer_id country", ("No",), ("No",), ("",), (None,), ("Se",)
    ),
    star.DIM_SELLER: members("seller_id country", (None,), (None,), (None,), ("No",)),
    star.DIM_PRODUCT: members(
        "product_id category price rating",
        ("toys", Decimal(1), Decimal(5)),
        ("toys", Decimal(4), Decimal(5)),
        (None, None, Decimal(2)),
        ("", None, None),
        ("unsold", Decimal(9), Decimal(1)),
    ),
    star.DIM_STORE: members(
        "store_id store_country store_city",
        ("No", "Oslo"),
        ("No", None),
        (None, "Oslo"),
    ),
    star.DIM_SUPPLIER: members("supplier_id", (), ()),
    star.DIM_DATE: [
        (11, date(2022, 11, 30), 30, 11, 2022, 4),
        (1, JANUARY, 1, 1, 2023, 1),
    ],
    STAGE_TYPED: [
        {"sale_product_id": 1, "sale_date": sale_date, "product_price": Decimal(price)}
        for sale_date, price in [*PRICES, ("2/30/2024", 8)]
    ],
}

EXPECTED = {
    "top_products": [
        (1, None, "toys", 4, 20.0, 1),
        (2, None, "toys", 4, 20.0, 1),
        (3, None, None, -1, 10.0, 3),
        (4, None, "", None, None, 4),
    ],
    "top_customers": [
        (1, None, None, "No", 35.0, 3, 1),
        (2, None, None, "No", 20.0, 1, 2),
        (3, None, None, "", -5.0, 1, 3),
        (4, None, None, None, None, 1, 4),
    ],
    "category_revenue": [
        ("toys", 2, 8, 40.0),
        (None, 1, -1, 10.0),
        ("", 1, None, None),
    ],
    "customers_by_country": [("No", 2, 0.5), ("", 1, 0.25), (None, 1, 0.25)],
    "sales_by_city_country": [
        ("city", "No", "Oslo", 20.0, 2, 0.4),
        ("city", "No", None, 20.0, 2, 0.4),
        ("city", None, "Oslo", 10.0, 2, 0.2),
        ("country", "No", None, 40.0, 4, 0.8),
        ("country", None, None, 10.0, 2, 0.2),
        ("total", None, None, 50.0, 6, 1.0),
    ],
    "sales_trend": [
        ("month", 2022, 11, 40.0, 3, 13.333333),
        ("month", 2023, 1, 10.0, 3, 5.0),
        ("year", 2022, None, 40.0, 3, 13.333333),
        ("year", 2023, None, 10.0, 3, 5.0),
    ],
    "period_comparison": [
        ("month", NOVEMBER, 40.0, None, None, None, None),
        ("month", DECEMBER, 0.0, 40.0, -1.0, None, None),
        ("month", JANUARY, 10.0, 0.0, None, None, None),
        ("quarter", date(2022, 10, 1), 40.0, None, None, None, None),
        ("quarter", JANUARY, 10.0, 40.0, -0.75, None, None),
        ("year", date(2022, 1, 1), 40.0, None, None, None, None),
        ("year", JANUARY, 10.0, 40.0, -0.75, 40.0, -0.75),
    ],
    "rating_extremes": [
        ("highest", 1, None, "toys", 5.0, None),
        ("highest", 2, None, "toys", 5.0, None),
        ("lowest", 3, None, None, 2.0, None),
    ],
    "seller_performance": [
        (1, None, None, None, 20.0, 2, 1, 1),
        (2, None, None, None, 20.0, 1, 1, 1),
        (3, None, None, None, 10.0, 2, 2, 3),
        (4, None, None, "No", None, 1, 1, 1),
    ],
    "customer_cohorts": [
        (NOVEMBER, 0, 2, 2, 1.0, 40.0),
        (NOVEMBER, 2, 1, 2, 0.5, 15.0),
        (JANUARY, 0, 2, 2, 1.0, -5.0),
    ],
    "supplier_product_prices": [
        (1, None, 2, 2.5, Decimal(1), Decimal(4)),
        (2, None, 2, None, None, None),
    ],
    "mart_suppliers": [
        (1, None, None, 40.0, 2.0, 3, 1),
        (2, None, None, 10.0, None, 3, 2),
    ],
    "product_price_history": [
        (1, 1, Decimal(5), date(2024, 1, 1), date(2024, 1, 3)),
        (1, 2, Decimal(7), date(2024, 1, 3), date(2024, 1, 9)),
        (1, 3, Decimal(5), date(2024, 1, 9), None),
    ],
}


@pytest.fixture(scope="module")
def tiny_extract(spark, tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tiny_extract, name):
    assert_same_rows(QUERIES[name](spark, tiny_extract), EXPECTED[name])
