"""DuckDB reference SQL for the reporting queries."""

from tillhouse.queries.marts_sql import (
    MART_CUSTOMERS,
    MART_PRODUCTS,
    MART_STORES,
    MART_SUPPLIERS,
    mean,
)

TOP_PRODUCTS = f"""
SELECT product_id, product_name, category, total_quantity_sold, total_revenue, sales_rank
FROM ({MART_PRODUCTS}) ORDER BY sales_rank, product_id LIMIT 10
"""

TOP_CUSTOMERS = f"""
SELECT * EXCLUDE (avg_order_value, customers_in_country)
FROM ({MART_CUSTOMERS}) ORDER BY customer_rank, customer_id LIMIT 10
"""

TOP_STORES = f"""
SELECT * EXCLUDE (avg_order_value) FROM ({MART_STORES}) ORDER BY store_rank, store_id LIMIT 5
"""

TOP_SUPPLIERS = f"""
SELECT * EXCLUDE (avg_product_price)
FROM ({MART_SUPPLIERS}) ORDER BY supplier_rank, supplier_id LIMIT 5
"""

SELLER_PERFORMANCE = """
SELECT seller_id, first_name, last_name, country, sum(total_price)::DOUBLE AS total_revenue,
       count(*) AS total_orders, count(DISTINCT customer_id) AS customer_count,
       rank() OVER (PARTITION BY country ORDER BY sum(total_price) DESC NULLS LAST)::INT
           AS country_rank
FROM wh_sales JOIN wh_seller USING (seller_id)
GROUP BY seller_id, first_name, last_name, country
"""

CATEGORY_REVENUE = """
SELECT category, count(DISTINCT product_id) AS product_count,
       sum(quantity)::BIGINT AS total_quantity_sold, sum(total_price)::DOUBLE AS total_revenue
FROM wh_sales JOIN wh_product USING (product_id) GROUP BY category
"""

CUSTOMERS_BY_COUNTRY = """
SELECT country, count(*) AS customer_count, count(*) / sum(count(*)) OVER () AS customer_share
FROM wh_customer SEMI JOIN wh_sales USING (customer_id) GROUP BY country
"""

SALES_BY_CITY_COUNTRY = """
WITH sales AS (SELECT * FROM wh_sales JOIN wh_store USING (store_id))
SELECT CASE grouping(store_country, store_city) WHEN 0 THEN 'city' WHEN 1 THEN 'country'
            ELSE 'total' END AS grain,
       store_country, store_city, sum(total_price)::DOUBLE AS total_revenue,
       count(*) AS total_orders,
       sum(total_price)::DOUBLE / (SELECT nullif(sum(total_price), 0)::DOUBLE FROM sales)
           AS revenue_share
FROM sales GROUP BY ROLLUP (store_country, store_city) HAVING count(*) > 0
"""

SALES_BY_SUPPLIER_COUNTRY = """
SELECT supplier_country, count(DISTINCT supplier_id) AS supplier_count,
       sum(total_price)::DOUBLE AS total_revenue, count(*) AS total_orders,
       sum(total_price)::DOUBLE / nullif(sum(sum(total_price)) OVER (), 0)::DOUBLE AS revenue_share
FROM wh_sales JOIN wh_supplier USING (supplier_id) JOIN wh_product USING (product_id)
GROUP BY supplier_country
"""

DATED_SALES = """(
SELECT wh_sales.*, full_date, date_trunc('month', full_date)::DATE AS sale_month
FROM wh_sales JOIN wh_date USING (date_id) WHERE full_date IS NOT NULL
)"""

SALES_TREND = f"""
SELECT if(grouping(month) = 1, 'year', 'month') AS grain, year, month,
       sum(total_price)::DOUBLE AS total_revenue, count(*) AS total_orders,
       {mean("total_price")} AS avg_order_value
FROM (SELECT *, year(full_date)::INT AS year, month(full_date)::INT AS month FROM {DATED_SALES})
GROUP BY GROUPING SETS ((year, month), (year))
"""

_MONTH_SPINE = """
SELECT unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE
       AS sale_month
FROM sales
"""

PERIOD_COMPARISON = f"""
WITH sales AS {DATED_SALES},
months AS (SELECT sale_month, total_price, unnest(['month', 'quarter', 'year']) AS grain
           FROM ({_MONTH_SPINE}) LEFT JOIN sales USING (sale_month)),
periods AS (SELECT grain, date_trunc(grain, sale_month)::DATE AS period_start,
                   coalesce(sum(total_price), 0) AS amount
            FROM months GROUP BY ALL),
compared AS (
    SELECT p.*, lag(p.amount) OVER (PARTITION BY p.grain ORDER BY p.period_start) AS previous,
           y.amount AS year_ago
    FROM periods p
    LEFT JOIN periods y ON y.grain = p.grain AND y.period_start + INTERVAL 1 YEAR = p.period_start)
SELECT grain, period_start, amount::DOUBLE AS revenue, previous::DOUBLE AS previous_revenue,
       (amount - previous)::DOUBLE / nullif(previous, 0)::DOUBLE AS previous_change,
       year_ago::DOUBLE AS year_ago_revenue,
       (amount - year_ago)::DOUBLE / nullif(year_ago, 0)::DOUBLE AS year_ago_change
FROM compared
"""

MONTHLY_CATEGORY_REVENUE = f"""
WITH sales AS (SELECT * FROM {DATED_SALES} JOIN wh_product USING (product_id))
SELECT category, sale_month, coalesce(sum(total_price), 0) AS revenue
FROM (SELECT category, sale_month, total_price FROM sales
      UNION ALL
      SELECT category, unnest((SELECT list(sale_month) FROM ({_MONTH_SPINE}))), NULL
      FROM (SELECT DISTINCT category FROM sales))
GROUP BY ALL
"""

CATEGORY_SEASONALITY = f"""
SELECT category, month(sale_month)::INT AS month, avg(revenue)::DOUBLE AS avg_revenue,
       avg(revenue)::DOUBLE / nullif(any_value(usual), 0) AS seasonal_index
FROM (SELECT *, (avg(revenue) OVER (PARTITION BY category))::DOUBLE AS usual
      FROM ({MONTHLY_CATEGORY_REVENUE}))
GROUP BY ALL
"""

_SOLD_PRODUCTS = """(
SELECT product_id, name AS product_name, category, rating::DOUBLE AS rating,
       reviews::BIGINT AS review_count
FROM wh_product SEMI JOIN wh_sales USING (product_id)
)"""

RATING_EXTREMES = f"""
WITH sold AS {_SOLD_PRODUCTS}
SELECT 'highest' AS extreme, * FROM sold WHERE rating = (SELECT max(rating) FROM sold)
UNION ALL
SELECT 'lowest', * FROM sold WHERE rating = (SELECT min(rating) FROM sold)
"""

MOST_REVIEWED_PRODUCTS = f"""
SELECT *, rank() OVER (ORDER BY review_count DESC)::INT AS review_rank
FROM {_SOLD_PRODUCTS} WHERE review_count IS NOT NULL
ORDER BY review_count DESC, product_id LIMIT 10
"""

RATING_VOLUME_CORRELATION = """
SELECT if(grouping(category) = 1, 'all', 'category') AS scope, category, count(*) AS product_count,
       CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT volume) > 1
            THEN corr(rating, volume) END AS correlation
FROM (SELECT category, rating, sum(quantity) AS volume
      FROM wh_sales JOIN wh_product USING (product_id) GROUP BY product_id, category, rating)
WHERE rating IS NOT NULL AND volume IS NOT NULL
GROUP BY ROLLUP (category)
"""

RFM_METRICS = f"""
SELECT customer_id, (max(max(full_date)) OVER () - max(full_date))::INT AS recency_days,
       count(*) AS order_count, coalesce(sum(total_price), 0)::DECIMAL(20,2) AS total_spent
FROM {DATED_SALES} JOIN wh_customer USING (customer_id) GROUP BY customer_id
"""

CUSTOMER_VALUE_SCORES = f"""
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // n)::INT AS monetary_score
FROM (SELECT *, count(*) OVER () AS n FROM ({RFM_METRICS}))
"""

CUSTOMER_COHORTS = f"""
WITH sales AS (SELECT *, min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
               FROM {DATED_SALES} JOIN wh_customer USING (customer_id)),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total_price)::DOUBLE AS total_revenue
FROM sales JOIN sizes USING (cohort_month) GROUP BY cohort_month, sale_month, cohort_size
"""

STORE_DISCOUNTS_AND_REFUNDS = """
SELECT store_id, store_name, store_city, count(*) AS total_orders,
       coalesce(sum(price::DECIMAL(20,2) * quantity) FILTER (comparable), 0)::DECIMAL(20,2)
           AS list_value,
       coalesce(sum(total_price) FILTER (comparable), 0)::DECIMAL(20,2) AS paid_value,
       count(*) FILTER (total_price < 0) AS refund_count,
       coalesce(-sum(total_price) FILTER (total_price < 0), 0)::DECIMAL(20,2) AS refunded,
       (list_value - paid_value)::DOUBLE / nullif(list_value, 0)::DOUBLE AS discount_rate
FROM (SELECT *, total_price >= 0 AND quantity > 0 AND price IS NOT NULL AS comparable
      FROM wh_sales JOIN wh_store USING (store_id) LEFT JOIN wh_product USING (product_id))
GROUP BY store_id, store_name, store_city
"""

PRODUCT_ABC_CLASSES = """
SELECT product_id, product_name, category, total_revenue,
       upto::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN upto - total_revenue < 0.80 * everything THEN 'A'
            WHEN upto - total_revenue < 0.95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT product_id, name AS product_name, category,
             sum(total_price)::DECIMAL(20,2) AS total_revenue,
             sum(total_revenue) OVER (ORDER BY total_revenue DESC, product_id) AS upto,
             sum(total_revenue) OVER () AS everything
      FROM wh_sales JOIN wh_product USING (product_id)
      GROUP BY product_id, name, category HAVING sum(total_price) > 0)
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
    SELECT DISTINCT [customer_id, store_id, date_id] AS basket, product_id FROM wh_sales
    WHERE customer_id IS NOT NULL AND date_id IS NOT NULL AND product_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2
"""

SUPPLIER_PRODUCT_PRICES = f"""
SELECT supplier_id, supplier_name, count(*) AS product_count, {mean("price")} AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT supplier_id, product_id FROM wh_sales)
JOIN wh_supplier USING (supplier_id) JOIN wh_product USING (product_id)
GROUP BY supplier_id, supplier_name
"""

SUPPLIER_IDENTITY_GROUPS = """
WITH RECURSIVE held AS (
    SELECT supplier_id, unnest([1, 2, 3]) AS kind,
           unnest([supplier_name, supplier_email, supplier_phone]) AS value
    FROM wh_supplier),
links AS (SELECT DISTINCT a.supplier_id AS one, b.supplier_id AS other
          FROM held a JOIN held b USING (kind, value) WHERE value <> ''),
reach(supplier_id, reached) AS (
    SELECT supplier_id, supplier_id FROM wh_supplier
    UNION
    SELECT supplier_id, other FROM reach JOIN links ON one = reached),
revenue AS (SELECT supplier_id AS reached, sum(total_price) AS amount FROM wh_sales GROUP BY ALL)
SELECT supplier_id, min(reached) AS group_id, count(*) AS group_size,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS group_revenue
FROM reach LEFT JOIN revenue USING (reached) GROUP BY supplier_id
"""
