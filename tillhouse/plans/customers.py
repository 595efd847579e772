"""Customer RFM and cohort analysis. Only sales with a date and a known customer are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, unix_date

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.money import MONEY, money_sum, money_sum_or_zero, ratio
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ranking import with_running_total
from tillhouse.plans import totals
from tillhouse.sources.tables import Star
from tillhouse.storage.scratch import pin

_NUM_SCORE_BUCKETS = 5
# The metric behind each score. Recency is negated so that higher is always better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "monetary_score": "total_spent",
}


def compute_rfm_metrics(star: Star) -> DataFrame:
    """Compute recency, frequency and monetary value per customer, materialized for reuse.

    Recency is relative to the latest purchase across all customers, not to the run date.
    """
    metrics = pin(
        lookup(star.sales, totals.sale_date_lookup(star))
        .groupBy("customer_id")
        .agg(
            F.max("full_date").alias("last_day"),
            count("*").alias("order_count"),
            money_sum_or_zero("total_price").alias("total_spent"),
        )
        .join(star.customers.select("customer_id"), "customer_id")
    )
    (latest_epoch_day,) = metrics.agg(unix_date(F.max("last_day"))).first()
    recency = lit(latest_epoch_day).cast("int") - unix_date("last_day")
    return metrics.select(
        "customer_id", recency.alias("recency_days"), "order_count", "total_spent"
    )


def compute_rfm_scores(star: Star) -> DataFrame:
    """Assign RFM quintile scores (1 to 5) by the share of customers with a strictly worse value.

    Each metric has only four thresholds. They are computed exactly from its value counts, which
    avoids sorting or shuffling the customer rows.
    """
    metrics = compute_rfm_metrics(star)
    scores = {score: lit(1) for score in _RFM_METRICS}
    for threshold in _compute_score_thresholds(metrics).collect():
        above_threshold = (
            expr(_RFM_METRICS[threshold.score]) > lit(threshold.merit)
        ).cast("int")
        scores[threshold.score] += above_threshold * threshold.grades
    return metrics.withColumns(scores)


def compute_cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    active_months = (
        lookup(star.sales, totals.sale_date_lookup(star))
        .groupBy("customer_id", month_number("full_date").alias("month"))
        .agg(money_sum("total_price").alias("revenue"))
        .join(star.customers.select("customer_id"), "customer_id")
    )
    # Partitions of both windows have one row per month, regardless of sales volume.
    return (
        active_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", expr("month - cohort as months_since"))
        .agg(
            count("*").alias("active_customers"),
            money_sum("revenue").alias("total_revenue"),
        )
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
        .select(
            month_start("cohort").alias("cohort_month"),
            "months_since",
            "active_customers",
            "cohort_size",
            ratio("active_customers", "cohort_size").alias("retention"),
            "total_revenue",
        )
    )


def _compute_score_thresholds(metrics: DataFrame) -> DataFrame:
    """Return up to five thresholds per `score`. Exceeding `merit` adds `grades` to the score."""
    stack_args = ", ".join(
        f"'{score}', cast({metric} as {MONEY})"
        for score, metric in _RFM_METRICS.items()
    )
    value_counts = (
        metrics.selectExpr(
            f"stack({len(_RFM_METRICS)}, {stack_args}) as (score, merit)"
        )
        .groupBy("score", "merit")
        .agg(count("*").alias("tied"))
    )
    # Every score covers all customers, so the three can share one running total: each score
    # starts exactly on a quintile boundary.
    total_buckets = _NUM_SCORE_BUCKETS * len(_RFM_METRICS)
    increment_expr = f"""int({total_buckets} * running_total div grand_total
                     - {total_buckets} * (running_total - tied) div grand_total) as grades"""
    return (
        with_running_total(value_counts, ["score", "merit"], "tied")
        .selectExpr("score", "merit", increment_expr)
        .filter("grades > 0")
    )
