"""Star schema definitions: six denormalized dimensions and a fact table."""

from tillhouse.schemas.table import Table

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "age": "int",
        "email": "string",
        "country": "string",
        "postal_code": "string",
        "pet_type": "string",
        "pet_name": "string",
        "pet_breed": "string",
    },
    key=("customer_id",),
)

DIM_SELLER = Table(
    "dim_seller",
    {
        "seller_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "country": "string",
        "postal_code": "string",
    },
    key=("seller_id",),
)

DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "price": "decimal(10,2)",
        "pet_category": "string",
        "weight": "decimal(10,3)",
        "color": "string",
        "size": "string",
        "brand": "string",
        "material": "string",
        "description": "string",
        "rating": "decimal(3,1)",
        "reviews": "int",
        "release_date": "string",
        "expiry_date": "string",
    },
    key=("product_id",),
)

DIM_STORE = Table(
    "dim_store",
    {
        "store_id": "bigint",
        "store_name": "string",
        "store_location": "string",
        "store_city": "string",
        "store_state": "string",
        "store_country": "string",
        "store_phone": "string",
        "store_email": "string",
    },
    key=("store_id",),
    natural_key=("store_name", "store_city"),
    required=("store_name",),
)

DIM_SUPPLIER = Table(
    "dim_supplier",
    {
        "supplier_id": "bigint",
        "supplier_name": "string",
        "supplier_contact": "string",
        "supplier_email": "string",
        "supplier_phone": "string",
        "supplier_address": "string",
        "supplier_city": "string",
        "supplier_country": "string",
    },
    key=("supplier_id",),
    natural_key=("supplier_name", "supplier_email"),
    required=("supplier_name",),
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "year": "int",
        "quarter": "int",
    },
    key=("date_id",),
    required=("full_date", "day", "month", "year", "quarter"),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER, DIM_DATE)

# sale_id is assigned by the POS terminal. Numbering restarts at 1, so it is not a unique key.
FACT_SALES = Table(
    "fact_sales",
    {
        "sale_id": "bigint",
        "customer_id": "bigint",
        "seller_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
        "supplier_id": "bigint",
        "date_id": "bigint",
        "quantity": "int",
        "total_price": "decimal(10,2)",
    },
    required=(
        "sale_id",
        "date_id",
        "customer_id",
        "seller_id",
        "product_id",
        "quantity",
        "total_price",
    ),
    parents={dimension.key[0]: dimension for dimension in DIMENSIONS},
)

TABLES = (*DIMENSIONS, FACT_SALES)
