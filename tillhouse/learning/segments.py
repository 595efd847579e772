"""Customer segmentation using k-means on recency, frequency and monetary (RFM) metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, stddev_pop, struct

_RFM_COLUMNS = ("recency_days", "order_count", "total_spent")
# Centroid initialization steps per attempt. Larger values are tried only if a cluster is empty,
# which happens when nearly all customers share a few distinct RFM profiles.
_INIT_STEPS = (2, 10, 30)
# The fit converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def segment_customers(rfm_metrics: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based `segment` column to the output of `compute_rfm_metrics`.

    The metrics are log-transformed and standardized so that neither their units nor a few very
    large accounts dominate the clustering.
    """
    if rfm_metrics.isEmpty():
        return rfm_metrics.withColumn("segment", lit(0))
    features = _with_features(rfm_metrics)
    for init_steps in _INIT_STEPS:
        model = KMeans(
            predictionCol="segment",
            k=num_segments,
            initSteps=init_steps,
            maxIter=50,
            tol=_TOLERANCE,
            seed=init_steps,
        ).fit(features)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_segments
            or num_nonempty == features.select("features").distinct().count()
        ):
            break
    return model.transform(features).drop("features")


def _with_features(rfm_metrics: DataFrame) -> DataFrame:
    log_cols = [
        expr(f"ln(1 + greatest(double({metric}), 0))") for metric in _RFM_COLUMNS
    ]
    stats = rfm_metrics.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    scaled = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
    return rfm_metrics.withColumn("features", array_to_vector(array(*scaled)))
