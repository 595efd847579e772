"""DuckDB reference SQL for the data quality checks."""

from tillhouse.queries.quality import CANDIDATE_KEYS
from tillhouse.queries.staging_sql import (
    CAST_COLUMNS,
    CHECKED_FILES,
    try_cast_sql,
    matches_format_sql,
)
from tillhouse.queries.star_sql import SALE_DAY
from tillhouse.schemas.flat import STAGE_TEXT

AUDIT_SALE_FILES = f"""
SELECT file_name,
       CASE WHEN NOT sound THEN 'malformed' WHEN records = [] THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN sound THEN len(records) END AS record_count,
       CASE WHEN status = 'ok' AND original <> file_name THEN original END AS copy_of
FROM (SELECT *, first(file_name) OVER (PARTITION BY content ORDER BY delivered_at, file_name)
                AS original
      FROM ({CHECKED_FILES}))
"""

PROFILE_STAGING = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count,
           coalesce(sum(n) FILTER (v = ''), 0)::BIGINT AS empty_count,
           count(nullif(v, '')) AS distinct_count,
           min(length(nullif(v, '')))::INT AS min_length,
           max(length(nullif(v, '')))::INT AS max_length,
           first(v ORDER BY n DESC, v) FILTER (v <> '') AS top_value,
           max(n) FILTER (v <> '') AS top_count
    FROM (SELECT {column} AS v, count(*) AS n FROM stage_text GROUP BY ALL)
    """ for column in STAGE_TEXT.columns)

CHECK_CASTABILITY = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name,
           count(*) FILTER (outcome = 'missing') AS missing_rows,
           count(*) FILTER (outcome = 'malformed') AS malformed_rows,
           count(*) FILTER (outcome = 'overflow') AS overflow_rows,
           count(*) FILTER (outcome = 'ok') AS ok_rows
    FROM (SELECT CASE WHEN coalesce({column}, '') = '' THEN 'missing'
                      WHEN NOT ({matches_format_sql(column, data_type)}) THEN 'malformed'
                      WHEN {try_cast_sql(column, data_type)} IS NULL THEN 'overflow'
                      ELSE 'ok' END AS outcome
          FROM stage_text)
    """ for column, data_type in CAST_COLUMNS.items())

CHECK_TEXT_LENGTHS = """
WITH lengths AS (SELECT length(COLUMNS(*)) FROM stage_text UNION ALL BY NAME SELECT NULL AS id),
limited AS (
    SELECT *, CASE
        WHEN column_name SIMILAR TO '.*_postal_code' THEN 20
        WHEN column_name SIMILAR TO '.*_(pet_type|color|size|phone)' THEN 50
        WHEN column_name SIMILAR TO '(product|store|supplier)_(name|location|contact|address)'
            THEN 200
        WHEN column_name SIMILAR TO '.*_email' THEN 255
        WHEN column_name SIMILAR TO '.*_(name|country|city|state|breed|category|brand|material)'
            THEN 100 END AS max_allowed
    FROM lengths UNPIVOT INCLUDE NULLS (size FOR column_name IN (COLUMNS(*))))
SELECT column_name, max_allowed, max(size)::INT AS longest,
       count(*) FILTER (size > max_allowed) AS violations
FROM limited WHERE max_allowed IS NOT NULL GROUP BY ALL
"""

_UNIQUE_KEYS = {
    "stage_typed": "id",
    "wh_sales": "sale_id",
    "wh_customer": "customer_id",
    "wh_seller": "seller_id",
    "wh_product": "product_id",
    "wh_store": "store_id store_name",
    "wh_supplier": "supplier_id supplier_name",
    "wh_date": "date_id full_date",
}

CHECK_UNIQUE_KEYS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(DISTINCT {column}) FILTER (copies > 1) AS repeated_values,
           count({column}) - count(DISTINCT {column}) AS surplus_rows
    FROM (SELECT {column}, count(*) OVER (PARTITION BY {column}) AS copies FROM {table})
    """ for table, columns in _UNIQUE_KEYS.items() for column in columns.split())

_REQUIRED_COLUMNS = {
    "wh_sales": "sale_id date_id customer_id seller_id product_id quantity total_price",
    "wh_customer": "customer_id",
    "wh_seller": "seller_id",
    "wh_product": "product_id",
    "wh_store": "store_id store_name",
    "wh_supplier": "supplier_id supplier_name",
    "wh_date": "date_id full_date day month year quarter",
}

CHECK_REQUIRED_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_rows
    FROM {table}
    """ for table, columns in _REQUIRED_COLUMNS.items() for column in columns.split())

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT '{dimension}_id' AS column_name, count(*) - count({dimension}_id) AS null_rows,
           count({dimension}_id) AS orphan_rows, count(DISTINCT {dimension}_id) AS orphan_values,
           coalesce(sum(total_price) FILTER ({dimension}_id IS NOT NULL), 0)::DECIMAL(20,2)
               AS orphan_revenue
    FROM wh_sales ANTI JOIN wh_{dimension} USING ({dimension}_id)
    """ for dimension in ("customer", "seller", "product", "store", "supplier", "date"))

RECONCILE_ROW_COUNTS = f"""
SELECT CASE WHEN store_name IS NULL OR store_city IS NULL THEN 'no_store'
            WHEN supplier_name IS NULL OR supplier_email IS NULL THEN 'no_supplier'
            ELSE 'loaded' END AS star_outcome,
       CASE WHEN sale_customer_id IS NULL OR sale_seller_id IS NULL OR sale_product_id IS NULL
                THEN 'no_id'
            WHEN {SALE_DAY} IS NULL THEN 'no_date'
            WHEN sale_quantity IS NULL OR sale_total_price IS NULL THEN 'no_measure'
            ELSE 'loaded' END AS snowflake_outcome,
       count(*) AS row_count, coalesce(sum(sale_total_price), 0)::DECIMAL(20,2) AS revenue
FROM stage_typed GROUP BY ALL
"""

# Maps each dimension to its key columns and a regex matching its attribute column names.
_DIMENSION_COLUMNS = {
    "customer": (["sale_customer_id"], "^customer_"),
    "seller": (["sale_seller_id"], "^seller_"),
    "product": (["sale_product_id"], "^product_[^q]|^pet_category"),
    "store": (["store_name", "store_city"], "^store_"),
    "supplier": (["supplier_name", "supplier_email"], "^supplier_"),
}

ATTRIBUTE_CONFLICTS = " UNION ALL ".join(f"""
    SELECT '{dimension}' AS dimension, key[1]::VARCHAR AS key_1, key[2]::VARCHAR AS key_2,
           count(*) AS source_rows, count(DISTINCT attributes) AS versions
    FROM (SELECT [{", ".join(key)}] AS key, row(*COLUMNS('{attribute_pattern}')) AS attributes
          FROM stage_typed)
    WHERE list_count(key) = len(key) GROUP BY key HAVING versions > 1
    """ for dimension, (key, attribute_pattern) in _DIMENSION_COLUMNS.items())

STAGING_DEPENDENCIES = " UNION ALL ".join(f"""
    SELECT '{",".join(key)}' AS key_name, '{column}' AS column_name,
           coalesce(sum(total), 0)::BIGINT AS row_count, count(*) AS key_values,
           count(*) FILTER (versions > 1) AS conflicting_keys,
           coalesce(sum(total - commonest), 0)::BIGINT AS minority_rows
    FROM (SELECT sum(n) AS total, max(n) AS commonest, count(*) AS versions
          FROM (SELECT {", ".join(key)}, {column}, count(*) AS n FROM stage_typed GROUP BY ALL)
          WHERE {" AND ".join(f"{key_column} IS NOT NULL" for key_column in key)} GROUP BY {", ".join(key)})
    """ for key in CANDIDATE_KEYS for column in STAGE_TEXT.columns if column not in key)
