"""Flat schemas for point-of-sale (POS) exports: one record per sale of a single product."""

from tillhouse.schemas.table import Table

# The 50 fields of a POS export, in file order, with their types in typed staging.
STAGE_TYPED = Table(
    "stage_typed",
    {
        "id": "bigint",
        "customer_first_name": "varchar(100)",
        "customer_last_name": "varchar(100)",
        "customer_age": "int",
        "customer_email": "varchar(200)",
        "customer_country": "varchar(100)",
        "customer_postal_code": "varchar(20)",
        "customer_pet_type": "varchar(50)",
        "customer_pet_name": "varchar(100)",
        "customer_pet_breed": "varchar(100)",
        "seller_first_name": "varchar(100)",
        "seller_last_name": "varchar(100)",
        "seller_email": "varchar(200)",
        "seller_country": "varchar(100)",
        "seller_postal_code": "varchar(20)",
        "product_name": "varchar(200)",
        "product_category": "varchar(100)",
        "product_price": "decimal(10,2)",
        "product_quantity": "int",
        "sale_date": "varchar(20)",
        "sale_customer_id": "bigint",
        "sale_seller_id": "bigint",
        "sale_product_id": "bigint",
        "sale_quantity": "int",
        "sale_total_price": "decimal(10,2)",
        "store_name": "varchar(200)",
        "store_location": "varchar(200)",
        "store_city": "varchar(100)",
        "store_state": "varchar(100)",
        "store_country": "varchar(100)",
        "store_phone": "varchar(50)",
        "store_email": "varchar(200)",
        "pet_category": "varchar(100)",
        "product_weight": "decimal(10,3)",
        "product_color": "varchar(50)",
        "product_size": "varchar(50)",
        "product_brand": "varchar(100)",
        "product_material": "varchar(100)",
        "product_description": "string",
        "product_rating": "decimal(3,1)",
        "product_reviews": "int",
        "product_release_date": "varchar(20)",
        "product_expiry_date": "varchar(20)",
        "supplier_name": "varchar(200)",
        "supplier_contact": "varchar(200)",
        "supplier_email": "varchar(200)",
        "supplier_phone": "varchar(50)",
        "supplier_address": "varchar(300)",
        "supplier_city": "varchar(100)",
        "supplier_country": "varchar(100)",
    },
)

STAGE_TEXT = Table("stage_text", dict.fromkeys(STAGE_TYPED.columns, "string"))

SALE_FILES = Table(
    "sale_files",
    {"file_name": "string", "delivered_at": "timestamp", "content": "string"},
    key=("file_name",),
)

# The same fields, typed to match their target columns in the snowflake schema.
STAGE_CAST = Table(
    "stage_cast",
    {
        **STAGE_TYPED.columns,
        "customer_age": "smallint",
        "customer_email": "varchar(255)",
        "seller_email": "varchar(255)",
        "sale_date": "date",
        "store_email": "varchar(255)",
        "product_weight": "decimal(10,2)",
        "product_release_date": "date",
        "product_expiry_date": "date",
        "supplier_email": "varchar(255)",
        "supplier_address": "varchar(200)",
    },
)
