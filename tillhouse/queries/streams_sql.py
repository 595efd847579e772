"""DuckDB SQL queries for each stream's expected output once all input has been processed."""

from tillhouse.queries.increments_sql import latest_members_sql
from tillhouse.queries.marts_sql import EXACT_CUSTOMERS, EXACT_PRODUCTS, MART_TIME
from tillhouse.queries.staging_sql import CSV_LOAD_TEXT, CSV_LOAD_TYPED, try_cast_sql
from tillhouse.queries.star_sql import SALES_WITH_NATURAL_KEYS, SALE_DAY
from tillhouse.schemas.star import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER

STREAM_FILE_INGEST = f"""
SELECT * FROM (
    SELECT file_name, {SALE_DAY} AS sale_date,
           {try_cast_sql("sale_customer_id", "bigint")} AS customer_id,
           {try_cast_sql("sale_seller_id", "bigint")} AS seller_id,
           {try_cast_sql("sale_product_id", "bigint")} AS product_id,
           {try_cast_sql("sale_quantity", "int")} AS quantity,
           {try_cast_sql("sale_total_price", "decimal(10,2)")} AS total_price
    FROM ({CSV_LOAD_TEXT}))
WHERE COLUMNS(*) IS NOT NULL
"""

STREAM_DEDUPLICATE = "SELECT DISTINCT * FROM stage_typed"

STREAM_DAILY_STORE_SALES = f"""
SELECT store_name, store_city, {SALE_DAY} AS sale_day, count(*) AS total_orders,
       sum(sale_quantity)::BIGINT AS total_quantity,
       sum(sale_total_price)::DECIMAL(20,2) AS total_revenue
FROM stage_typed
WHERE store_name IS NOT NULL AND store_city IS NOT NULL AND sale_day IS NOT NULL
GROUP BY ALL
"""

STREAM_MART_TIME = MART_TIME

STREAM_CUSTOMER_TOTALS = f"""
SELECT 'report_customers_sales:' || customer_id AS hash_key, coalesce(country, '') AS country,
       order_count::VARCHAR AS order_count, coalesce(total_spent::VARCHAR, '') AS total_spent
FROM ({EXACT_CUSTOMERS})
"""

STREAM_TOP_PRODUCTS = f"""
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY sales_rank, product_id)::INT AS place,
       product_id, product_name, total_quantity_sold
FROM ({EXACT_PRODUCTS}) WHERE total_quantity_sold IS NOT NULL QUALIFY place <= 10
"""

STREAMED_STAR_WITHOUT_KEYS = f"""
WITH stage_typed AS MATERIALIZED ({CSV_LOAD_TYPED})
SELECT id AS sale_id, customer_id, seller_id, product_id,
       strftime(sale_day, '%Y%m%d')::BIGINT AS date_id, sale_quantity AS quantity,
       sale_total_price AS total_price, sale_day AS full_date, c.email AS customer_email,
       s.email AS seller_email, p.price AS product_price, store_name, store_city, supplier_name,
       supplier_email
FROM ({SALES_WITH_NATURAL_KEYS})
LEFT JOIN ({latest_members_sql(DIM_CUSTOMER)}) c ON customer_id = sale_customer_id
LEFT JOIN ({latest_members_sql(DIM_SELLER)}) s ON seller_id = sale_seller_id
LEFT JOIN ({latest_members_sql(DIM_PRODUCT)}) p ON product_id = sale_product_id
"""
