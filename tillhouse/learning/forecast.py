"""Revenue forecasts per product category, based on trend and seasonality."""

from statistics import fmean, pvariance

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tillhouse.functions.dates import month_start
from tillhouse.plans.trends import MonthlyCategoryRevenue, revenue_by_month_of_year

# Separating trend from seasonality requires two observations of each calendar month.
_MIN_MONTHS = 24


def forecast_revenue(
    history: MonthlyCategoryRevenue, months_ahead: int = 12
) -> DataFrame:
    """Forecast monthly revenue per category after `history.span`. Empty if the span is too short.

    The model is a least-squares fit with one intercept per calendar month and a shared slope.
    Months without sales count as 0. Centering time within each calendar month makes the slope
    independent of the intercepts, so a single aggregation fits all categories.
    """
    if len(history.span) < _MIN_MONTHS:
        return history.revenue.limit(0).selectExpr(
            "category", "date(null) as month_start", "double(null) as forecast_revenue"
        )
    seasons = [history.same_month_each_year(month) for month in range(12)]
    year_counts = lit([len(season) for season in seasons])
    season_midpoints = lit([fmean(season) for season in seasons])
    sum_of_squares = float(sum(len(season) * pvariance(season) for season in seasons))

    month_of_year = col("month_number") % 12
    centered_time = col("month_number") - season_midpoints[month_of_year]
    fits = history.revenue.groupBy("category").agg(
        revenue_by_month_of_year().alias("by_month"),
        (F.sum(centered_time * col("revenue")) / sum_of_squares).alias("slope"),
    )
    forecast_months = sequence(
        lit(history.span.stop), lit(history.span.stop + months_ahead - 1)
    )
    intercept = (
        col("by_month")[month_of_year].cast("double") / year_counts[month_of_year]
    )
    return fits.withColumn("month_number", explode(forecast_months)).select(
        "category",
        month_start("month_number").alias("month_start"),
        (intercept + col("slope") * centered_time).alias("forecast_revenue"),
    )
