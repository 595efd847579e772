"""DuckDB SQL queries for the snowflake schema.

Surrogate keys are non-deterministic, so queries whose names end in `_WITHOUT_KEYS` omit them.
"""

from tillhouse.queries.marts_sql import mean
from tillhouse.queries.staging_sql import CAST_COLUMNS, CSV_LOAD_TEXT, try_cast_sql
from tillhouse.queries.star_sql import deduplicate_sql
from tillhouse.schemas.flat import STAGE_CAST

_CAST_EXPRS = ", ".join(
    f"{try_cast_sql(name, dtype)} AS {name}" for name, dtype in CAST_COLUMNS.items()
)
_CAST_STAGING = f"(SELECT * REPLACE ({_CAST_EXPRS}) FROM stage_text)"

COUNTRIES_WITHOUT_KEYS = """
SELECT DISTINCT country_name
FROM (SELECT unnest([customer_country, seller_country, store_country, supplier_country])
             AS country_name FROM stage_text)
WHERE country_name <> ''
"""

CITIES_WITHOUT_KEYS = """
SELECT place[1] AS city_name, min(place[3]) FILTER (place[3] <> '') AS state,
       place[2] AS country_name
FROM (SELECT unnest([[store_city, store_country, store_state], [supplier_city, supplier_country]])
             AS place FROM stage_text)
WHERE place[1] <> '' AND place[2] <> ''
GROUP BY ALL
"""

NAMES_WITHOUT_KEYS = """
SELECT DISTINCT *
FROM (SELECT unnest(['dim_pet_category', 'dim_product_category', 'dim_brand']) AS table_name,
             unnest([pet_category, product_category, product_brand]) AS name
      FROM stage_text)
WHERE name <> ''
"""

PETS_WITHOUT_KEYS = """
SELECT DISTINCT customer_pet_name AS pet_name, customer_pet_type AS pet_type,
       customer_pet_breed AS pet_breed, pet_category AS category_name
FROM stage_text WHERE customer_pet_name <> '' AND pet_category <> ''
"""

SUPPLIERS_WITHOUT_KEYS = deduplicate_sql(
    """
    SELECT supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
           if(supplier_country <> '', nullif(supplier_city, ''), NULL),
           if(supplier_city <> '', nullif(supplier_country, ''), NULL)
    FROM stage_text WHERE supplier_name <> ''
    """,
    "name",
    "contact, email, phone, address, city_name, country_name",
    prefer="country_name, city_name",
)

STORES_WITHOUT_KEYS = deduplicate_sql(
    """
    SELECT store_name, store_location, store_phone, store_email,
           if(store_country <> '', nullif(store_city, ''), NULL),
           if(store_city <> '', nullif(store_country, ''), NULL)
    FROM stage_text WHERE store_name <> ''
    """,
    "name",
    "location, phone, email, city_name, country_name",
    prefer="country_name, city_name",
)

SALES_WITHOUT_KEYS = f"""
SELECT sale_date AS full_date, sale_customer_id AS customer_id, sale_seller_id AS seller_id,
       sale_product_id AS product_id, nullif(store_name, '') AS store_name,
       sale_quantity AS quantity, sale_total_price AS total_price
FROM {_CAST_STAGING} WHERE COLUMNS('^sale_') IS NOT NULL
"""

SNOWFLAKE_DIM_DATE = f"""
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_id, d AS full_date, day(d)::SMALLINT AS day,
       month(d)::SMALLINT AS month, year(d)::SMALLINT AS year, quarter(d)::SMALLINT AS quarter,
       dayofweek(d)::SMALLINT AS day_of_week
FROM (SELECT DISTINCT sale_date AS d FROM {_CAST_STAGING}) WHERE d IS NOT NULL
"""

SNOWFLAKE_DIM_CUSTOMER = deduplicate_sql(
    f"""
    SELECT sale_customer_id, customer_first_name, customer_last_name, customer_age, customer_email,
           nullif(customer_postal_code, ''), nullif(customer_country, ''),
           pet[1], pet[2], pet[3], pet[4]
    FROM (SELECT *, CASE WHEN customer_pet_name <> '' AND pet_category <> ''
                          AND customer_pet_type || customer_pet_breed IS NOT NULL
                    THEN [customer_pet_name, customer_pet_type, customer_pet_breed, pet_category]
                    END AS pet
          FROM {_CAST_STAGING})
    WHERE sale_customer_id IS NOT NULL
    """,
    "customer_id",
    "first_name, last_name, age, email, postal_code, country_name, "
    "pet_name, pet_type, pet_breed, pet_category",
)

SNOWFLAKE_DIM_SELLER = deduplicate_sql(
    f"""
    SELECT sale_seller_id, seller_first_name, seller_last_name, seller_email,
           nullif(seller_postal_code, ''), nullif(seller_country, '')
    FROM {_CAST_STAGING} WHERE sale_seller_id IS NOT NULL
    """,
    "seller_id",
    "first_name, last_name, email, postal_code, country_name",
)

SNOWFLAKE_DIM_PRODUCT = deduplicate_sql(
    f"""
    SELECT sale_product_id, product_name, product_price, product_quantity, product_weight,
           product_color, product_size, product_material, product_description, product_rating,
           product_reviews, product_release_date, product_expiry_date,
           nullif(product_category, ''), nullif(product_brand, ''), nullif(supplier_name, '')
    FROM {_CAST_STAGING} WHERE sale_product_id IS NOT NULL
    """,
    "product_id",
    "name, price, stock_quantity, weight, color, size, material, description, rating, reviews, "
    "release_date, expiry_date, category_name, brand_name, supplier_name",
    prefer="supplier_name",
)

_TABLE_QUERIES = {
    "dim_country": COUNTRIES_WITHOUT_KEYS,
    "dim_city": CITIES_WITHOUT_KEYS,
    **{
        name: f"SELECT * FROM ({NAMES_WITHOUT_KEYS}) WHERE table_name = '{name}'"
        for name in ("dim_pet_category", "dim_product_category", "dim_brand")
    },
    "dim_supplier": SUPPLIERS_WITHOUT_KEYS,
    "dim_store": STORES_WITHOUT_KEYS,
    "dim_pet": PETS_WITHOUT_KEYS,
    "dim_date": SNOWFLAKE_DIM_DATE,
    "dim_customer": SNOWFLAKE_DIM_CUSTOMER,
    "dim_seller": SNOWFLAKE_DIM_SELLER,
    "dim_product": SNOWFLAKE_DIM_PRODUCT,
    "fact_sales": SALES_WITHOUT_KEYS,
}

SNOWFLAKE_LOAD = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _TABLE_QUERIES.items()
)

_WITHIN_LENGTH_LIMITS = " AND ".join(
    f"coalesce(length({c}), 0) <= {n}" for c, n in STAGE_CAST.limits.items()
)

SNOWFLAKE_DATABASE_LOAD = f"""
WITH fitting AS MATERIALIZED (FROM stage_text WHERE {_WITHIN_LENGTH_LIMITS})
SELECT *,
       regexp_replace(table_name, '^(dim_product_|dim_|fact_)|s$', '', 'g') || '_id' AS key_column,
       CASE WHEN table_name = 'fact_sales' THEN 5 WHEN table_name = 'dim_product' THEN 3
            WHEN table_name = 'dim_customer' THEN 2
            ELSE regexp_matches(table_name, '_(city|pet|supplier|seller|store)$')::INT
       END AS foreign_keys
FROM ({SNOWFLAKE_LOAD.replace("stage_text", "fitting")})
"""

FILES_TO_SNOWFLAKE = f"""
WITH stage_text AS ({CSV_LOAD_TEXT})
SELECT year(full_date)::INT AS year, month(full_date)::INT AS month, store_name,
       count(*) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
       sum(total_price)::DECIMAL(20,2) AS total_revenue
FROM ({SALES_WITHOUT_KEYS}) GROUP BY ALL
"""

SNOWFLAKE_SALES_BY_ORIGIN = f"""
SELECT country_name, city_name, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
       count(*) AS total_orders, sum(total_price)::DECIMAL(20,2) AS total_revenue
FROM ({SALES_WITHOUT_KEYS})
JOIN ({SNOWFLAKE_DIM_PRODUCT}) products USING (product_id)
LEFT JOIN ({SUPPLIERS_WITHOUT_KEYS}) suppliers ON suppliers.name = products.supplier_name
GROUP BY ALL
"""

SNOWFLAKE_WEEKDAY_SALES = f"""
SELECT category_name, dayofweek(full_date)::SMALLINT AS day_of_week, count(*) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(total_price)::DECIMAL(20,2) AS total_revenue
FROM ({SALES_WITHOUT_KEYS}) JOIN ({SNOWFLAKE_DIM_PRODUCT}) USING (product_id)
GROUP BY ALL
"""

SNOWFLAKE_MART_SUPPLIERS = f"""
SELECT supplier_name, country_name AS supplier_country, sum(total_price)::DOUBLE AS total_revenue,
       {mean("price")} AS avg_product_price, count(*) AS total_orders,
       rank() OVER (ORDER BY sum(total_price) DESC)::INT AS supplier_rank
FROM ({SALES_WITHOUT_KEYS})
JOIN ({SNOWFLAKE_DIM_PRODUCT}) products USING (product_id)
JOIN ({SUPPLIERS_WITHOUT_KEYS}) suppliers ON suppliers.name = products.supplier_name
GROUP BY supplier_name, country_name
"""
