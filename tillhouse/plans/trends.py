"""Sales trends based on the date dimension's `full_date`. Sales without one are excluded.

Window functions here run over monthly totals, so the date range bounds their partition size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lag, lead, lit, posexplode, year

from tillhouse.functions.dates import month_number, month_start
from tillhouse.functions.money import money_sum, money_sum_or_zero, ratio
from tillhouse.operators.lookup import LookupSpec, lookup
from tillhouse.plans import totals
from tillhouse.sources.tables import Star
from tillhouse.storage.scratch import pin


def sales_trend(star: Star) -> DataFrame:
    """Compute revenue, order count and average order value at both month and year `grain`."""
    period_totals = (
        totals.aggregate_by_day(star)
        .withColumns({"year": year("full_date"), "month": F.month("full_date")})
        .groupingSets([["year", "month"], ["year"]], "year", "month")
        .agg(*totals.rollup_aggregates())
    )
    return totals.with_avg_order_value(period_totals).selectExpr(
        "if(month is null, 'year', 'month') as grain",
        "year",
        "month",
        "total_revenue",
        "total_orders",
        "avg_order_value",
    )


def period_comparison(star: Star) -> DataFrame:
    """Compute period-over-period and year-over-year revenue change by month, quarter and year.

    Periods with no sales between the first and last sale are filled with 0.
    """
    period_window = Window.partitionBy("grain").orderBy("period")
    period_revenue = (
        totals.aggregate_by_day(star)
        .withColumn("month", month_number("full_date"))
        .selectExpr(
            "*", "stack(3, 'month', 1, 'quarter', 3, 'year', 12) as (grain, length)"
        )
        .groupBy("grain", "length", expr("month - month % length as period"))
        .agg(money_sum_or_zero("total_revenue").alias("revenue"))
    )
    # Fill gaps by generating the missing periods between each period with sales and the next.
    gap_filled = (
        period_revenue.withColumn("until", lead("period").over(period_window) - 1)
        .selectExpr(
            "*", "explode(sequence(period, coalesce(until, period), length)) as filled"
        )
        .selectExpr(
            "grain", "filled as period", "if(filled = period, revenue, 0) as revenue"
        )
    )
    with_prior_revenue = gap_filled.withColumns(
        {
            "previous_revenue": lag("revenue").over(period_window),
            "year_ago_revenue": F.max("revenue").over(
                period_window.rangeBetween(-12, -12)
            ),
        }
    )
    return with_prior_revenue.select(
        "grain",
        month_start("period").alias("period_start"),
        "revenue",
        "previous_revenue",
        ratio("revenue - previous_revenue", "previous_revenue").alias(
            "previous_change"
        ),
        "year_ago_revenue",
        ratio("revenue - year_ago_revenue", "year_ago_revenue").alias(
            "year_ago_change"
        ),
    )


@dataclass(frozen=True)
class MonthlyCategoryRevenue:
    """Revenue per `category` and `month_number` with sales, and the range of months covered."""

    revenue: DataFrame
    span: range

    def same_month_each_year(self, month_index: int) -> range:
        """Return the months in `span` that have the same month of year as `month_index`."""
        return self.span[(month_index - self.span.start) % 12 :: 12]


def compute_monthly_category_revenue(star: Star) -> MonthlyCategoryRevenue:
    """Compute monthly revenue per category, over the sales of known products."""
    category_lookup = LookupSpec(
        star.products.select("product_id", "category"), ["product_id"], "inner"
    )
    revenue = pin(
        lookup(star.sales, totals.sale_date_lookup(star), category_lookup)
        .groupBy("category", month_number("full_date").alias("month_number"))
        .agg(money_sum_or_zero("total_price").alias("revenue"))
    )
    first, last = revenue.agg(F.min("month_number"), F.max("month_number")).first()
    return MonthlyCategoryRevenue(
        revenue, range(0) if first is None else range(first, last + 1)
    )


def revenue_by_month_of_year() -> Column:
    """Aggregate `MonthlyCategoryRevenue.revenue` into an array of 12 sums, January to December."""
    return array(
        *(money_sum(f"if(month_number % 12 = {n}, revenue, 0)") for n in range(12))
    )


def compute_category_seasonality(star: Star) -> DataFrame:
    """Compute each category's average revenue and seasonal index by month of year.

    The index is the ratio to the category's overall monthly average. Months in the span with no
    sales for the category count as 0.
    """
    history = compute_monthly_category_revenue(star)
    occurrences = lit([len(history.same_month_each_year(month)) for month in range(12)])
    return (
        history.revenue.groupBy("category")
        .agg(
            revenue_by_month_of_year().alias("by_month"),
            money_sum("revenue").alias("in_all"),
        )
        .select("*", posexplode(occurrences).alias("slot", "years"))
        .filter("years > 0")
        .withColumn("avg_revenue", ratio("by_month[slot]", "years"))
        .withColumn("avg_month", ratio("in_all", str(len(history.span))))
        .select(
            "category",
            expr("slot + 1 as month"),
            "avg_revenue",
            ratio("avg_revenue", "avg_month").alias("seasonal_index"),
        )
    )
