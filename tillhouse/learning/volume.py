"""Expected sales volume per product, estimated from its rating, price and review count."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit

from tillhouse.sources.tables import Star
from tillhouse.storage.scratch import pin

_FEATURES = ("double(rating)", "ln(price)", "ln(1 + double(reviews))")
_TARGET = "ln(total_quantity_sold)"
# Relative singular value cutoff. Feature combinations with less variance are rounding noise.
_TOLERANCE = 1e-11


def expected_volumes(star: Star) -> DataFrame:
    """Return each product's actual units sold and those predicted by a log-linear least-squares fit.

    A `sales_ratio` above 1 means that the product sells better than its features predict.
    """
    units_sold = star.sales.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold")
    )
    features = star.products.select("product_id", "rating", "price", "reviews")
    products = pin(
        units_sold.join(features, "product_id").filter(
            "total_quantity_sold > 0 and price > 0 and reviews >= 0 and rating is not null"
        )
    )
    return products.withColumn(
        "expected_quantity", exp(_fit_least_squares(products))
    ).selectExpr(
        "product_id",
        "total_quantity_sold",
        "expected_quantity",
        "total_quantity_sold / expected_quantity as sales_ratio",
    )


def _fit_least_squares(products: DataFrame) -> Column:
    """Return the least-squares prediction column, computing means and covariances in one pass.

    With constant or collinear features the coefficients are not unique, but the prediction is, so
    any solution of the three normal equations is valid.
    """
    terms = (*_FEATURES, _TARGET)
    covariances = ", ".join(f"covar_pop({x}, {y})" for x in _FEATURES for y in terms)
    moments = products.selectExpr(
        f"array({', '.join(f'avg({term})' for term in terms)}) as means",
        f"array({covariances}) as covariances",
        f"array({', '.join(f'min({x}) < max({x})' for x in _FEATURES)}) as varies",
    ).first()
    *feature_means, target_mean = moments.means
    prediction = lit(target_mean).cast("double")
    active_indices = np.flatnonzero(
        [bool(has_variance) for has_variance in moments.varies]
    )
    if active_indices.size:
        equations = np.reshape(moments.covariances, (len(_FEATURES), len(terms)))[
            active_indices
        ]
        weights = np.linalg.lstsq(
            equations[:, active_indices], equations[:, -1], rcond=_TOLERANCE
        )[0]
        for i, weight in zip(active_indices, weights):
            prediction += float(weight) * (expr(_FEATURES[i]) - feature_means[i])
    return prediction
