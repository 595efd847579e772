"""DuckDB SQL queries for the star schema."""

from tillhouse.queries.staging_sql import try_cast_sql

SALE_DAY = try_cast_sql("sale_date", "date")
SALES_WITH_NATURAL_KEYS = f"""
SELECT *, {SALE_DAY} AS sale_day FROM stage_typed
WHERE store_name IS NOT NULL AND store_city IS NOT NULL
  AND supplier_name IS NOT NULL AND supplier_email IS NOT NULL
"""


def deduplicate_sql(
    source_sql: str, key_columns: str, attribute_columns: str, prefer: str = ""
) -> str:
    """Build SQL that keeps one row per key.

    Rows are ranked by the `prefer` columns, then by fewest null or empty attributes, then by
    attribute values in ascending order.
    """
    columns = attribute_columns.split(", ")
    order_by = [
        *(f"{column} NULLS LAST" for column in prefer.split(", ") if column),
        " + ".join(
            f"(coalesce({column}::VARCHAR, '') = '')::INT" for column in columns
        ),
        *(f"{column} NULLS FIRST" for column in columns),
    ]
    return f"""
        SELECT * FROM ({source_sql}) described({key_columns}, {attribute_columns})
        QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY {", ".join(order_by)}) = 1
    """


STAR_DIM_CUSTOMER = deduplicate_sql(
    "SELECT sale_customer_id, COLUMNS('^customer_') FROM stage_typed",
    "customer_id",
    "first_name, last_name, age, email, country, postal_code, pet_type, pet_name, pet_breed",
)

STAR_DIM_SELLER = deduplicate_sql(
    "SELECT sale_seller_id, COLUMNS('^seller_') FROM stage_typed",
    "seller_id",
    "first_name, last_name, email, country, postal_code",
)

STAR_DIM_PRODUCT = deduplicate_sql(
    """
    SELECT sale_product_id, product_name, product_category, product_price, pet_category,
           product_weight, product_color, product_size, product_brand, product_material,
           product_description, product_rating, product_reviews, product_release_date,
           product_expiry_date
    FROM stage_typed
    """,
    "product_id",
    "name, category, price, pet_category, weight, color, size, brand, material, description, "
    "rating, reviews, release_date, expiry_date",
)

_STORES = deduplicate_sql(
    """
    SELECT store_name, store_city, store_location, store_state, store_country, store_phone,
           store_email
    FROM stage_typed
    """,
    "store_name, store_city",
    "store_location, store_state, store_country, store_phone, store_email",
)

STAR_DIM_STORE = f"""
SELECT row_number() OVER (ORDER BY store_name NULLS FIRST, store_city NULLS FIRST) AS store_id,
       store_name, store_location, store_city, store_state, store_country, store_phone, store_email
FROM ({_STORES})
"""

_SUPPLIERS = deduplicate_sql(
    """
    SELECT supplier_name, supplier_email, supplier_contact, supplier_phone, supplier_address,
           supplier_city, supplier_country
    FROM stage_typed
    """,
    "supplier_name, supplier_email",
    "supplier_contact, supplier_phone, supplier_address, supplier_city, supplier_country",
)

STAR_DIM_SUPPLIER = f"""
SELECT row_number() OVER (ORDER BY supplier_name NULLS FIRST, supplier_email NULLS FIRST)
           AS supplier_id,
       supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
       supplier_city, supplier_country
FROM ({_SUPPLIERS})
"""

STAR_DIM_DATE = f"""
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_id, d AS full_date, day(d)::INT AS day,
       month(d)::INT AS month, year(d)::INT AS year, quarter(d)::INT AS quarter
FROM (SELECT DISTINCT {SALE_DAY} AS d FROM stage_typed)
"""

STAR_FACT_SALES = f"""
SELECT id AS sale_id, sale_customer_id AS customer_id, sale_seller_id AS seller_id,
       sale_product_id AS product_id, store_id, supplier_id,
       strftime(sale_day, '%Y%m%d')::BIGINT AS date_id, sale_quantity AS quantity,
       sale_total_price AS total_price
FROM ({SALES_WITH_NATURAL_KEYS})
JOIN ({STAR_DIM_STORE}) USING (store_name, store_city)
JOIN ({STAR_DIM_SUPPLIER}) USING (supplier_name, supplier_email)
"""

STAR_LOAD = f"""
SELECT 'fact_sales' AS table_name, count(*) AS row_count,
       sum(sale_total_price)::DECIMAL(20,2) AS revenue
FROM ({SALES_WITH_NATURAL_KEYS})
UNION ALL SELECT 'dim_customer', count(*), NULL FROM ({STAR_DIM_CUSTOMER})
UNION ALL SELECT 'dim_seller', count(*), NULL FROM ({STAR_DIM_SELLER})
UNION ALL SELECT 'dim_product', count(*), NULL FROM ({STAR_DIM_PRODUCT})
UNION ALL SELECT 'dim_store', count(*), NULL FROM ({STAR_DIM_STORE})
UNION ALL SELECT 'dim_supplier', count(*), NULL FROM ({STAR_DIM_SUPPLIER})
UNION ALL SELECT 'dim_date', count(*), NULL FROM ({STAR_DIM_DATE})
"""

STAR_DATABASE_COPY = """
SELECT s.*, p.name AS product_name, p.description, d.full_date
FROM wh_sales s
LEFT JOIN wh_product p ON p.product_id = s.product_id
LEFT JOIN wh_date d ON d.date_id = s.date_id
"""
