"""DuckDB reference SQL for the six marts. The `EXACT_` queries keep amounts as decimals."""


def mean(amount: str) -> str:
    """Build SQL for the mean of a two-decimal amount, rounded half away from zero to six decimals."""
    cents = f"(sum({amount}) * 100)::HUGEINT"
    count = f"count({amount})"
    return f"(sign({cents}) * ((abs({cents}) * 20000 + {count}) // (2 * {count})))::DOUBLE / 1e6"


def cast_to_double(rows: str, *columns: str) -> str:
    """Wrap the `rows` query to cast the given columns to DOUBLE."""
    return f"SELECT * REPLACE ({', '.join(f'{c}::DOUBLE AS {c}' for c in columns)}) FROM ({rows})"


EXACT_PRODUCTS = """
SELECT product_id, name AS product_name, category, sum(quantity)::BIGINT AS total_quantity_sold,
       sum(total_price) AS total_revenue, rating AS avg_rating, reviews::BIGINT AS total_reviews,
       sum(sum(total_price)) OVER (PARTITION BY category) AS category_total_revenue,
       rank() OVER (ORDER BY sum(quantity) DESC NULLS LAST)::INT AS sales_rank
FROM wh_sales JOIN wh_product USING (product_id)
GROUP BY product_id, name, category, rating, reviews
"""

EXACT_CUSTOMERS = f"""
SELECT customer_id, first_name, last_name, country, sum(total_price) AS total_spent,
       count(*) AS order_count, {mean("total_price")} AS avg_order_value,
       count(*) OVER (PARTITION BY country) AS customers_in_country,
       rank() OVER (ORDER BY sum(total_price) DESC NULLS LAST)::INT AS customer_rank
FROM wh_sales JOIN wh_customer USING (customer_id)
GROUP BY customer_id, first_name, last_name, country
"""

EXACT_TIME = f"""
SELECT year, month, sum(total_price) AS total_revenue, count(*) AS total_orders,
       {mean("total_price")} AS avg_order_value
FROM wh_sales JOIN wh_date USING (date_id)
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month
"""

EXACT_STORES = f"""
SELECT store_id, store_name, store_city, store_country, sum(total_price) AS total_revenue,
       count(*) AS total_orders, {mean("total_price")} AS avg_order_value,
       rank() OVER (ORDER BY sum(total_price) DESC NULLS LAST)::INT AS store_rank
FROM wh_sales JOIN wh_store USING (store_id)
GROUP BY store_id, store_name, store_city, store_country
"""

EXACT_SUPPLIERS = f"""
SELECT supplier_id, supplier_name, supplier_country, sum(total_price) AS total_revenue,
       {mean("price")} AS avg_product_price, count(*) AS total_orders,
       rank() OVER (ORDER BY sum(total_price) DESC NULLS LAST)::INT AS supplier_rank
FROM wh_sales JOIN wh_supplier USING (supplier_id) JOIN wh_product USING (product_id)
GROUP BY supplier_id, supplier_name, supplier_country
"""

EXACT_QUALITY = f"""
SELECT product_id, product_name, category, avg_rating AS rating, total_reviews AS review_count,
       total_quantity_sold, total_revenue,
       rank() OVER (ORDER BY avg_rating DESC NULLS LAST)::INT AS quality_rank
FROM ({EXACT_PRODUCTS})
"""

MART_PRODUCTS = cast_to_double(
    EXACT_PRODUCTS, "total_revenue", "avg_rating", "category_total_revenue"
)
MART_CUSTOMERS = cast_to_double(EXACT_CUSTOMERS, "total_spent")
MART_TIME = cast_to_double(EXACT_TIME, "total_revenue")
MART_STORES = cast_to_double(EXACT_STORES, "total_revenue")
MART_SUPPLIERS = cast_to_double(EXACT_SUPPLIERS, "total_revenue")
MART_QUALITY = cast_to_double(EXACT_QUALITY, "rating", "total_revenue")
