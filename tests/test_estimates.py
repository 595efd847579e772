"""Sketch-based estimates stay within their error bounds of the exact results."""

import math
from decimal import Decimal
from random import Random

import pytest

from tests.support import run_sql, settings, write_extract
from tests.unruly_data import make_dirty_tables
from tillhouse.queries import models, models_sql
from tillhouse.schemas import star


@pytest.fixture(scope="module")
def crowded_extract(spark, tmp_path_factory):
    """Write an extract with cardinality far above sketch capacity and borderline frequent keys."""
    rng, tables = Random(1), make_dirty_tables(seed=1)
    hot_keys = [1] * 33_000 + [2] * 1_000 + [3] * 499
    customer_ids = rng.sample([*hot_keys, *range(10, 100_010 - len(hot_keys))], 100_000)
    sales = [
        {
            "customer_id": customer_id,
            "store_id": rng.choice(tables[star.DIM_STORE][:3])["store_id"],
            "supplier_id": rng.randrange(20_000),
            "date_id": rng.choice(tables[star.DIM_DATE][-3:])["date_id"],
            "total_price": Decimal(int(rng.lognormvariate(8, 2))) / 100,
        }
        for customer_id in customer_ids
    ]
    return write_extract(
        tmp_path_factory.mktemp("crowded"), {**tables, star.FACT_SALES: sales}
    )


@pytest.fixture(
    params=["sample_extract", "unruly_extract", "empty_extract", "crowded_extract"]
)
def extract(request, spark):
    """Yield each extract with small input partitions, so that many sketches must be merged."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        yield request.getfixturevalue(request.param)


def test_distinct_customers_are_within_five_percent(spark, extract):
    _, exact_rows = run_sql(extract, models_sql.EXACT_DISTINCT_CUSTOMERS)
    rows = models.approx_distinct_customers(spark, extract).collect()
    estimates = {row[:3]: row.approx_customers for row in rows}
    assert len(rows) == len(exact_rows)
    for country, month, orders, customers in exact_rows:
        assert estimates[country, month, orders] == pytest.approx(
            customers, rel=0.05, abs=2
        )


def test_quantiles_are_observed_prices_within_half_percent_rank_error(spark, extract):
    prices = dict(run_sql(extract, models_sql.EXACT_SORTED_PRICES)[1])
    rows = models.approx_order_value_quantiles(spark, extract).collect()
    assert sorted(row.store_id for row in rows) == sorted(prices)
    for store_id, count, *estimates in rows:
        assert count == len(prices[store_id])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count)
            assert estimate in prices[store_id][max(low - 1, 0) : high]


def test_frequent_keys_include_all_heavy_hitters_and_no_rare_keys(spark, extract):
    [(num_sales,)] = run_sql(extract, "SELECT count(*) FROM wh_sales")[1]
    exact_counts = {
        row[:2]: row[2] for row in run_sql(extract, models_sql.EXACT_KEY_COUNTS)[1]
    }
    rows = models.approx_frequent_keys(spark, extract).collect()
    estimates = {row[:2]: row.approx_rows for row in rows}
    assert len(estimates) == len(rows)
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * num_sales
    }
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * num_sales
        assert estimate == pytest.approx(exact_counts[key], abs=0.002 * num_sales)
