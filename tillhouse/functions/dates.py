"""Column expressions for date keys and date dimension attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, dayofweek, expr, month, quarter, year


def date_key(date_col: str) -> Column:
    """Return the date as a yyyyMMdd integer, so facts can derive their date key without a join."""
    return expr(
        f"year(`{date_col}`) * 10000L + month(`{date_col}`) * 100 + day(`{date_col}`)"
    )


def calendar_parts(date_col: str) -> dict[str, Column]:
    """Return the date dimension columns, keyed by name. `day_of_week` is 0 on Sundays."""
    return {
        "date_id": date_key(date_col),
        "day": dayofmonth(date_col),
        "month": month(date_col),
        "year": year(date_col),
        "quarter": quarter(date_col),
        "day_of_week": dayofweek(date_col) - 1,
    }


def month_number(date_col: str) -> Column:
    """Return a sequential month index for the date, where consecutive months differ by one."""
    return expr(f"year(`{date_col}`) * 12 + month(`{date_col}`) - 1")


def month_start(month_number_col: str) -> Column:
    """Return the first day of the month with the given `month_number` index."""
    return expr(
        f"make_date(int(`{month_number_col}` div 12), `{month_number_col}` % 12 + 1, 1)"
    )
