"""DuckDB reference SQL for the incremental load queries."""

from tillhouse.queries import marts_sql
from tillhouse.queries.marts_sql import mean
from tillhouse.queries.star_sql import (
    SALES_WITH_NATURAL_KEYS,
    SALE_DAY,
    STAR_DIM_DATE,
    STAR_DIM_STORE,
    STAR_DIM_SUPPLIER,
)
from tillhouse.schemas.flat import STAGE_TYPED
from tillhouse.schemas.star import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.schemas.table import Table


def latest_members_sql(table: Table) -> str:
    """Build SQL for each customer's, seller's or product's attributes from its latest staged sale."""
    dimension, (key, *attributes) = table.name.removeprefix("dim_"), table.columns
    staging_columns = [
        f"{dimension}_{c}" if f"{dimension}_{c}" in STAGE_TYPED.columns else c
        for c in attributes
    ]
    return f"""
        SELECT sale_{key} AS {key}, {", ".join(map("{} AS {}".format, staging_columns, attributes))}
        FROM stage_typed WHERE sale_{key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY sale_{key}
            ORDER BY {", ".join(f"{expr} DESC NULLS LAST" for expr in [SALE_DAY, "id", *staging_columns])}
        ) = 1
    """


MERGE_DIM_CUSTOMER = f"""
WITH latest AS ({latest_members_sql(DIM_CUSTOMER)}),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM wh_customer)
SELECT *, 'inserted' AS status FROM changed ANTI JOIN wh_customer USING (customer_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN wh_customer USING (customer_id)
UNION ALL SELECT *, 'unchanged' FROM wh_customer ANTI JOIN changed USING (customer_id)
          WHERE customer_id IS NOT NULL
"""

MERGE_STORE_SUPPLIER_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {key_1} AS key_1, {key_2} AS key_2,
           min({dimension}_id) AS member_id, false AS is_new
    FROM wh_{dimension} GROUP BY {key_1}, {key_2}
    UNION ALL
    SELECT '{dimension}', {key_1}, {key_2},
           (SELECT coalesce(max({dimension}_id), 0) FROM wh_{dimension})
           + row_number() OVER (ORDER BY {key_1} NULLS FIRST, {key_2} NULLS FIRST), true
    FROM (SELECT {key_1}, {key_2} FROM stage_typed
          EXCEPT SELECT {key_1}, {key_2} FROM wh_{dimension})
    """
    for dimension, key_1, key_2 in (
        ("store", "store_name", "store_city"),
        ("supplier", "supplier_name", "supplier_email"),
    )
)

APPEND_FACT_SALES = f"""
SELECT date_id, count(*) AS total_rows, count(*) FILTER (appended) AS appended_rows,
       count(*) FILTER (known_store) AS known_store_rows,
       count(*) FILTER (known_supplier) AS known_supplier_rows,
       sum(total_price)::DECIMAL(20,2) AS total_revenue
FROM (SELECT strftime(sale_day, '%Y%m%d')::BIGINT AS date_id, sale_total_price AS total_price,
             true AS appended,
             EXISTS (SELECT 1 FROM wh_store w
                     WHERE w.store_name = s.store_name AND w.store_city = s.store_city)
                 AS known_store,
             EXISTS (SELECT 1 FROM wh_supplier w
                     WHERE w.supplier_name = s.supplier_name
                       AND w.supplier_email = s.supplier_email) AS known_supplier
      FROM ({SALES_WITH_NATURAL_KEYS}) s
      UNION ALL
      SELECT date_id, total_price, false, false, false FROM wh_sales)
GROUP BY date_id
"""

_MERGED_MEMBERS = {
    **{
        dimension: f"""SELECT {dimension}_id FROM wh_{dimension} UNION
                     SELECT sale_{dimension}_id AS id_sold FROM stage_typed WHERE id_sold NOT NULL"""
        for dimension in ("customer", "seller", "product")
    },
    **{
        dimension: f"""SELECT {dimension}_id FROM wh_{dimension} UNION ALL
                     SELECT member_id FROM ({MERGE_STORE_SUPPLIER_KEYS})
                     WHERE is_new AND dimension = '{dimension}'"""
        for dimension in ("store", "supplier")
    },
    "date": f"""SELECT date_id FROM wh_date UNION
                SELECT strftime({SALE_DAY}, '%Y%m%d')::BIGINT AS day_sold FROM stage_typed
                WHERE day_sold IS NOT NULL""",
}

STAR_MERGE_DELIVERY = f"""
SELECT 'fact_sales' AS table_name, coalesce(sum(total_rows), 0)::BIGINT AS row_count,
       sum(total_revenue)::DECIMAL(20,2) AS revenue
FROM ({APPEND_FACT_SALES})
""" + "".join(
    f"UNION ALL SELECT 'dim_{dimension}', count(*), NULL FROM ({members_sql}) "
    for dimension, members_sql in _MERGED_MEMBERS.items()
)


def _with_new_members(dimension: str, staged_sql: str, key_1: str, key_2: str) -> str:
    return f"""
        FROM wh_{dimension} UNION ALL
        SELECT staged.* REPLACE (member_id AS {dimension}_id) FROM ({staged_sql}) staged JOIN numbered
        ON is_new AND dimension = '{dimension}' AND key_1 = {key_1} AND key_2 = {key_2}
    """


_RANK_CHANGES = " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, concat_ws('_', {key}) AS member_key, later.{revenue} AS revenue,
           later.{detail}::DOUBLE AS detail, later.place AS rank_value,
           earlier.place AS previous_rank, earlier.known IS NULL AS is_new
    FROM (SELECT *, {rank} AS place FROM ({mart_query.replace("wh_", "merged_")})) later
    LEFT JOIN (SELECT *, {rank} AS place, true AS known FROM ({mart_query})) earlier USING ({key})
    """
    for report, key, revenue, detail, rank in (
        (
            "products",
            "product_id",
            "total_revenue",
            "category_total_revenue",
            "sales_rank",
        ),
        (
            "customers",
            "customer_id",
            "total_spent",
            "customers_in_country",
            "customer_rank",
        ),
        ("time", "year, month", "total_revenue", "avg_order_value", "NULL::INT"),
        ("stores", "store_id", "total_revenue", "avg_order_value", "store_rank"),
        (
            "suppliers",
            "supplier_id",
            "total_revenue",
            "avg_product_price",
            "supplier_rank",
        ),
        ("quality", "product_id", "total_revenue", "rating", "quality_rank"),
    )
    for mart_query in [getattr(marts_sql, f"MART_{report.upper()}")]
)

MARTS_MERGE_DELIVERY = f"""
WITH numbered AS ({MERGE_STORE_SUPPLIER_KEYS}),
delivered AS ({latest_members_sql(DIM_PRODUCT)}),
merged_product AS (FROM delivered UNION ALL FROM wh_product ANTI JOIN delivered USING (product_id)),
merged_customer AS ({MERGE_DIM_CUSTOMER}),
merged_date AS (FROM wh_date UNION ALL FROM ({STAR_DIM_DATE}) ANTI JOIN wh_date USING (date_id)),
merged_store AS ({_with_new_members("store", STAR_DIM_STORE, "store_name", "store_city")}),
merged_supplier AS (
    {_with_new_members("supplier", STAR_DIM_SUPPLIER, "supplier_name", "supplier_email")}),
merged_sales AS (
    FROM wh_sales UNION ALL
    SELECT id, sale_customer_id, sale_seller_id, sale_product_id, a.member_id, b.member_id,
           strftime(sale_day, '%Y%m%d')::BIGINT, sale_quantity, sale_total_price
    FROM ({SALES_WITH_NATURAL_KEYS})
    JOIN numbered a ON a.dimension = 'store' AND a.key_1 = store_name AND a.key_2 = store_city
    JOIN numbered b ON b.dimension = 'supplier' AND b.key_1 = supplier_name
                   AND b.key_2 = supplier_email)
{_RANK_CHANGES}
"""

MART_TIME_INCREMENT = f"""
SELECT year, month, sum(total_price)::DOUBLE AS total_revenue, count(*) AS total_orders,
       {mean("total_price")} AS avg_order_value,
       CASE WHEN bool_and(delivered) THEN 'inserted' WHEN bool_or(delivered) THEN 'updated'
            ELSE 'unchanged' END AS status
FROM (SELECT year, month, total_price, false AS delivered FROM wh_sales JOIN wh_date USING (date_id)
      UNION ALL
      SELECT year(sale_day)::INT, month(sale_day)::INT, sale_total_price, true FROM ({SALES_WITH_NATURAL_KEYS}))
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""

PRODUCT_PRICE_HISTORY = f"""
WITH days AS (
    SELECT sale_product_id AS product_id, {SALE_DAY} AS sale_day, max(product_price) AS price
    FROM stage_typed GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sale_day)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY sale_day) AS run
    FROM days WHERE COLUMNS(*) IS NOT NULL)
SELECT product_id, row_number() OVER in_time::INT AS version, price, min(sale_day) AS valid_from,
       lead(min(sale_day)) OVER in_time AS valid_to
FROM runs GROUP BY product_id, price, run
WINDOW in_time AS (PARTITION BY product_id ORDER BY min(sale_day))
"""
