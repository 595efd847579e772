"""DuckDB reference SQL for the expected results of the publishing queries."""

from tillhouse.queries import marts_sql
from tillhouse.queries.marts_sql import EXACT_CUSTOMERS, EXACT_PRODUCTS, mean
from tillhouse.queries.staging_sql import CSV_LOAD_TYPED
from tillhouse.queries.star_sql import SALES_WITH_NATURAL_KEYS, STAR_DIM_STORE

_SINKS = "['columnar', 'wide_column', 'graph', 'document', 'key_value']"

_REPORT_ROWS = f"""(
SELECT 'products' AS subject, 'report_products_sales' AS report, 'ReportProductsSales' AS label,
       product_id AS id, NULL::INT AS month, total_revenue AS amount,
       total_quantity_sold AS volume, sales_rank AS rank_value
FROM ({EXACT_PRODUCTS})
UNION ALL
SELECT 'customers', 'report_customers_sales', 'ReportCustomersSales',
       customer_id, NULL, total_spent, order_count, customer_rank
FROM ({EXACT_CUSTOMERS})
UNION ALL
SELECT 'time', 'report_time_sales', 'ReportTimeSales',
       year, month, total_revenue, total_orders, NULL
FROM ({marts_sql.EXACT_TIME})
UNION ALL
SELECT 'stores', 'report_stores_sales', 'ReportStoresSales',
       store_id, NULL, total_revenue, total_orders, store_rank
FROM ({marts_sql.EXACT_STORES})
UNION ALL
SELECT 'suppliers', 'report_suppliers_sales', 'ReportSuppliersSales',
       supplier_id, NULL, total_revenue, total_orders, supplier_rank
FROM ({marts_sql.EXACT_SUPPLIERS})
UNION ALL
SELECT 'quality', 'report_product_quality', 'ReportProductQuality',
       product_id, NULL, total_revenue, total_quantity_sold, quality_rank
FROM ({marts_sql.EXACT_QUALITY})
)"""

REPORTS_TO_COLUMNAR = f"""
SELECT report, if(month IS NULL, id, id * 100 + month) AS row_id, amount::DOUBLE AS revenue,
       rank_value
FROM {_REPORT_ROWS}
"""

DOCUMENTS_WITHOUT_TEXT = (
    f"SELECT * RENAME (report AS collection) FROM ({REPORTS_TO_COLUMNAR})"
)

REPORTS_TO_WIDE_COLUMN = f"""
SELECT report, id AS partition_key, month AS clustering_key, amount::DOUBLE AS revenue, volume,
       rank_value
FROM {_REPORT_ROWS}
"""

REPORTS_TO_GRAPH_NODES = f"""
SELECT label, concat_ws(',', id, month) AS node_key, amount::DOUBLE AS revenue, rank_value
FROM {_REPORT_ROWS}
"""

REPORTS_TO_KEY_VALUE = f"""
SELECT report || ':' || concat_ws('_', id, month) AS hash_key,
       coalesce(amount::VARCHAR, '') AS revenue, coalesce(r.rank_value::VARCHAR, '') AS rank_value,
       row_number() OVER (PARTITION BY report ORDER BY r.rank_value, id, month) - 1 AS list_position
FROM {_REPORT_ROWS} r
"""

REPORTS_FAN_OUT = f"""
SELECT unnest({_SINKS}) AS sink,
       subject AS report, count(id) AS row_count, sum(amount)::DOUBLE AS revenue
FROM (SELECT unnest(['products', 'customers', 'time', 'stores', 'suppliers', 'quality']) AS subject)
LEFT JOIN {_REPORT_ROWS} USING (subject) GROUP BY subject
"""

FILES_TO_REPORTS = f"""
WITH stage_typed AS ({CSV_LOAD_TYPED})
SELECT store_id, store_name, store_city, count(*) AS total_orders,
       sum(sale_total_price)::DOUBLE AS total_revenue,
       rank() OVER (ORDER BY sum(sale_total_price) DESC NULLS LAST)::INT AS store_rank
FROM ({SALES_WITH_NATURAL_KEYS}) JOIN ({STAR_DIM_STORE}) USING (store_name, store_city)
GROUP BY store_id, store_name, store_city
"""

REPORT_TABLE_REPLACE = f"""
SELECT year(sale_day)::INT AS year, month(sale_day)::INT AS month,
       sum(sale_total_price)::DOUBLE AS total_revenue, count(*) AS total_orders,
       {mean("sale_total_price")} AS avg_order_value
FROM ({SALES_WITH_NATURAL_KEYS}) WHERE sale_day IS NOT NULL GROUP BY 1, 2
"""

GRAPH_NODES_UPSERT = f"""
WITH old AS (SELECT customer_id, total_spent, order_count, customer_rank FROM ({EXACT_CUSTOMERS})),
new AS (SELECT sale_customer_id AS customer_id, sum(sale_total_price) AS total_spent,
               count(*) AS order_count,
               rank() OVER (ORDER BY sum(sale_total_price) DESC NULLS LAST)::INT AS customer_rank
        FROM ({SALES_WITH_NATURAL_KEYS}) WHERE sale_customer_id IS NOT NULL GROUP BY sale_customer_id)
SELECT * REPLACE (total_spent::DOUBLE AS total_spent)
FROM (SELECT *, if(customer_id IN (SELECT customer_id FROM old), 'updated', 'inserted') AS status
      FROM new
      UNION ALL
      SELECT *, 'stale' FROM old ANTI JOIN new USING (customer_id))
"""

KEY_VALUE_REFRESH = f"""
WITH new AS (
    SELECT sale_product_id AS product_id, sum(sale_quantity) AS units,
           sum(sale_total_price) AS amount, rank() OVER (ORDER BY units DESC NULLS LAST) AS place,
           row_number() OVER (ORDER BY units DESC NULLS LAST, product_id) - 1 AS list_position
    FROM ({SALES_WITH_NATURAL_KEYS}) WHERE sale_product_id IS NOT NULL GROUP BY sale_product_id)
SELECT 'report_products_sales:' || product_id AS hash_key,
       coalesce(units::VARCHAR, '') AS total_quantity_sold,
       coalesce(amount::VARCHAR, '') AS total_revenue, place::VARCHAR AS sales_rank, list_position
FROM (SELECT * FROM new
      UNION ALL
      SELECT product_id, total_quantity_sold, total_revenue, sales_rank, NULL
      FROM ({EXACT_PRODUCTS}) ANTI JOIN new USING (product_id))
"""

KEY_VALUE_TOP_PRODUCTS = f"""
WITH head AS (
    SELECT row_number() OVER (ORDER BY mart.sales_rank, mart.product_id) - 1 AS list_position,
           'report_products_sales:' || mart.product_id AS hash_key,
           coalesce(COLUMNS(mart.*)::VARCHAR, '')
    FROM ({EXACT_PRODUCTS}) mart QUALIFY list_position < 10)
SELECT * FROM (UNPIVOT head ON COLUMNS(* EXCLUDE (list_position, hash_key))
               INTO NAME field VALUE field_value)
"""

PUBLISHED_TOP_PRODUCTS = f"""
SELECT unnest({_SINKS}) AS sink, product_id, total_quantity_sold, total_revenue, sales_rank
FROM (SELECT * FROM ({marts_sql.MART_PRODUCTS}) ORDER BY sales_rank, product_id LIMIT 10)
"""

KEY_VALUE_LOOKUP = f"""
WITH asked AS (
    SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ({EXACT_PRODUCTS}) mart WHERE mart.product_id = 1)
SELECT DISTINCT 'range' AS request, list_position, hash_key, NULL AS field, NULL AS field_value
FROM ({KEY_VALUE_TOP_PRODUCTS})
UNION ALL SELECT 'hash', NULL, 'report_products_sales:1', * FROM (UNPIVOT asked ON COLUMNS(*))
"""
