"""Check ML models against reference fits, and recommendations against held-out purchases."""

from collections import Counter
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_sql,
    make_star,
)
from tillhouse.learning import offers
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.segments import segment_customers
from tillhouse.learning.volume import expected_volumes
from tillhouse.plans.trends import MonthlyCategoryRevenue
from tillhouse.queries import models, models_sql, reports_sql
from tillhouse.schemas.star import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from tillhouse.sources.tables import Star


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_extract):
    result_df = models.customer_clusters(spark, sample_extract)
    data = np.array(result_df.drop("customer_id").collect(), dtype=float)
    log_features = np.log1p(data[:, :3].clip(0))
    segments = data[:, 3].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.45 * (points**2).sum()


def test_every_buyer_is_assigned_a_segment(spark, any_extract):
    result_df = models.customer_clusters(spark, any_extract)
    assert_matches_sql(result_df.drop("segment"), any_extract, reports_sql.RFM_METRICS)
    assert {row.segment for row in result_df.collect()} <= set(range(5))


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_outliers_get_separate_segments_when_most_customers_are_identical(spark, kinds):
    rows = [(0, 1, -5)] * 500 + [
        (0, 1 + 10**exponent, -5) for exponent in range(1, kinds)
    ]
    rfm_df = make_df(
        spark, rows, "recency_days int, order_count bigint, total_spent int"
    )
    assert segment_customers(rfm_df).select("segment").distinct().count() == kinds


@pytest.mark.parametrize("length", [23, 24, 31])
def test_forecast_matches_least_squares_fit(spark, length):
    rng = Random(length)
    span = range(24256, 24256 + length)
    revenue = {
        month: Decimal(rng.randrange(9999)) for month in rng.sample(span, length - 4)
    }
    rows = [(None, month, amount) for month, amount in revenue.items()]
    history_df = make_df(
        spark, rows, "category string, month_number int, revenue decimal(20,2)"
    )

    def build_design_matrix(months):
        return np.array(
            [[*np.eye(12)[month % 12], month - span.start] for month in months]
        )

    weights = np.linalg.lstsq(
        build_design_matrix(span), [float(revenue.get(month, 0)) for month in span]
    )[0]
    expected = (
        build_design_matrix(range(span.stop, span.stop + 12)) @ weights
        if length >= 24
        else []
    )
    forecast = (
        forecast_revenue(MonthlyCategoryRevenue(history_df, span))
        .orderBy("month_start")
        .collect()
    )
    assert [row.forecast_revenue for row in forecast] == pytest.approx(list(expected))


def reference_volumes(products):
    if not products:
        return []
    units, rating, price, reviews = np.array(
        [row[1:] for row in products], dtype=float
    ).T
    features = np.column_stack(
        [np.ones(len(units)), rating, np.log(price), np.log1p(reviews)]
    )
    predictions = np.exp(
        features @ np.linalg.lstsq(features, np.log(units))[0]
    ).tolist()
    return [
        (row[0], row[1], pred, row[1] / pred)
        for row, pred in zip(products, predictions)
    ]


def test_expected_volumes_match_least_squares_fit(spark, any_extract):
    _, products = run_sql(any_extract, models_sql.PRODUCT_FEATURES)
    assert_same_rows(
        models.sales_volume_model(spark, any_extract), reference_volumes(products)
    )


@pytest.mark.parametrize("count", [1, 2, 9])
def test_volume_model_handles_constant_and_collinear_features(spark, count):
    products = [
        (n, n * n % 7 + 1, Decimal("4.1"), Decimal(n + 1), n) for n in range(count)
    ]
    columns = ("product_id", "quantity", "rating", "price", "reviews")
    rows = [dict(zip(columns, product)) for product in products]
    predictions_df = expected_volumes(
        make_star(spark, {FACT_SALES: rows, DIM_PRODUCT: rows})
    )
    assert_same_rows(predictions_df, reference_volumes(products))


def brute_force_recommendations(pet_types, categories, purchases):
    buyer_counts = Counter(product for _, product in purchases if product in categories)
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )
    interactions = [
        (c, categories[p]) for c, p in purchases if c in pet_types and p in categories
    ]
    for customer, pet_type in pet_types.items():
        interest = Counter(
            category for buyer, category in interactions if buyer == customer
        )
        cohort_counts = Counter(
            category for buyer, category in interactions if pet_types[buyer] == pet_type
        )
        if cohort_counts:
            top_category = min(
                cohort_counts,
                key=lambda category: (-cohort_counts[category], category or ""),
            )
            interest[top_category] += offers.PET_PRIOR_WEIGHT
        scores = {
            product: interest[category]
            * (buyer_counts[product] / max(category_counts[category], 1))
            + offers.INTEREST_SMOOTHING * (buyer_counts[product] / buyer_counts.total())
            for product, category in categories.items()
            if (customer, product) not in purchases
        }
        for rank, product in enumerate(
            sorted(scores, key=lambda p: (-scores[p], p))[:5], 1
        ):
            yield customer, rank, product, scores[product]


def test_recommendations_match_brute_force_scoring(either_way):
    rng = Random(1)
    pet_types = {n: rng.choice([None, "cat", "dog"]) for n in range(40)} | {40: "newt"}
    categories = {n: rng.choice([None, "Cats", "Dogs", "Dogs"]) for n in range(70)} | {
        70: "Fish"
    }
    purchase_counts = {0: 73, 1: 69, 2: 55, 3: 0, 40: 0, 99: 20}
    purchases = {
        (customer, product)
        for customer in (*pet_types, 99)
        for product in rng.sample(
            range(73), purchase_counts.get(customer, rng.randrange(12))
        )
    }
    tables = {
        DIM_CUSTOMER: [
            {"customer_id": n, "pet_type": pet_types.get(n)} for n in (*pet_types, None)
        ],
        DIM_PRODUCT: [
            {"product_id": n, "pet_category": categories.get(n)}
            for n in (*categories, None)
        ],
        FACT_SALES: [
            {"customer_id": customer, "product_id": product}
            for customer, product in [*purchases, *purchases, (None, 1), (3, None)]
        ],
    }
    assert_same_rows(
        offers.recommend_products(make_star(either_way, tables)),
        brute_force_recommendations(pet_types, categories, purchases),
    )


def test_recommendations_beat_bestseller_baseline_on_holdout(spark, data_dir):
    full_star = Star.open(spark, str(data_dir / "sf0.1"))
    sales_df = full_star.sales.dropna(subset=["customer_id", "product_id"])
    train_df = sales_df.filter("date_id < 20230101")
    test_df = sales_df.filter("date_id >= 20230101")
    train_star = Star(
        spark, lambda table: train_df if table is FACT_SALES else full_star.read(table)
    )

    def collect_pairs(df):
        return set(map(tuple, df.select("customer_id", "product_id").collect()))

    recommended = collect_pairs(offers.recommend_products(train_star))
    purchased = collect_pairs(train_df)
    held_out = collect_pairs(test_df)
    bestsellers = [
        product for product, _ in Counter(p for _, p in purchased).most_common(100)
    ]
    baseline = {
        pair
        for customer in dict(recommended)
        for pair in [
            (customer, p) for p in bestsellers if (customer, p) not in purchased
        ][:5]
    }
    assert not recommended & purchased
    assert len(recommended & held_out) > 1.2 * len(baseline & held_out)
