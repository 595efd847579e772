"""DuckDB reference SQL for the forecast, and exact baselines for validating the estimates."""

from tillhouse.queries.reports_sql import MONTHLY_CATEGORY_REVENUE, DATED_SALES

REVENUE_FORECAST = f"""
WITH months AS (SELECT category, sale_month, month(sale_month) AS season, revenue::DOUBLE AS y,
                       year(sale_month) * 12 + month(sale_month) AS t
                FROM ({MONTHLY_CATEGORY_REVENUE})),
centred AS (SELECT *, t - avg(t) OVER (PARTITION BY category, season) AS dt FROM months),
slopes AS (SELECT category, sum(dt * y) / nullif(sum(dt * dt), 0) AS slope FROM centred
           GROUP BY category HAVING count(*) >= 24)
SELECT c.category, (max(sale_month) + INTERVAL 1 YEAR)::DATE AS month_start,
       avg(y) + slope * (max(dt) + 12) AS forecast_revenue
FROM centred c JOIN slopes s ON s.category IS NOT DISTINCT FROM c.category
GROUP BY c.category, season, slope
"""

EXACT_DISTINCT_CUSTOMERS = f"""
SELECT store_country, sale_month AS month_start, count(*) AS total_orders,
       count(DISTINCT customer_id) AS customers
FROM {DATED_SALES} JOIN wh_store USING (store_id) WHERE customer_id IS NOT NULL
GROUP BY GROUPING SETS ((store_country, sale_month), (store_country))
"""

EXACT_SORTED_PRICES = """
SELECT store_id, list(total_price ORDER BY total_price) AS prices
FROM wh_sales WHERE total_price IS NOT NULL GROUP BY store_id
"""

EXACT_KEY_COUNTS = """
SELECT column_name, key_value, count(*) AS key_rows
FROM (UNPIVOT wh_sales ON customer_id, seller_id, product_id, store_id, supplier_id
      INTO NAME column_name VALUE key_value)
GROUP BY ALL
"""

PRODUCT_FEATURES = """
SELECT product_id, sum(quantity)::BIGINT AS total_quantity_sold, rating, price, reviews
FROM wh_sales JOIN wh_product USING (product_id)
WHERE rating IS NOT NULL AND price > 0 AND reviews >= 0
GROUP BY ALL HAVING sum(quantity) > 0
"""
