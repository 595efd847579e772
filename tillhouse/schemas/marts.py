"""Published table names and schemas for the six reporting marts."""

from dataclasses import dataclass

from tillhouse.schemas.table import Table


@dataclass(frozen=True, eq=False)
class Mart:
    """A report table and the names of its revenue, volume, rank and main detail metric columns."""

    subject: str
    table: Table
    revenue: str
    volume: str
    rank: str | None
    detail: str

    @property
    def label(self) -> str:
        """The label of the mart's graph nodes, such as `ReportTimeSales`."""
        return self.table.name.title().replace("_", "")

    @property
    def row_id(self) -> str:
        """SQL that concatenates the key columns into a string ID, such as `2021_3` for a month."""
        return f"concat_ws('_', {', '.join(self.table.key)})"


PRODUCTS = Mart(
    "products",
    Table(
        "report_products_sales",
        {
            "product_id": "bigint",
            "product_name": "string",
            "category": "string",
            "total_quantity_sold": "bigint",
            "total_revenue": "double",
            "avg_rating": "double",
            "total_reviews": "bigint",
            "category_total_revenue": "double",
            "sales_rank": "int",
        },
        key=("product_id",),
    ),
    revenue="total_revenue",
    volume="total_quantity_sold",
    rank="sales_rank",
    detail="category_total_revenue",
)

CUSTOMERS = Mart(
    "customers",
    Table(
        "report_customers_sales",
        {
            "customer_id": "bigint",
            "first_name": "string",
            "last_name": "string",
            "country": "string",
            "total_spent": "double",
            "order_count": "bigint",
            "avg_order_value": "double",
            "customers_in_country": "bigint",
            "customer_rank": "int",
        },
        key=("customer_id",),
    ),
    revenue="total_spent",
    volume="order_count",
    rank="customer_rank",
    detail="customers_in_country",
)

TIME = Mart(
    "time",
    Table(
        "report_time_sales",
        {
            "year": "int",
            "month": "int",
            "total_revenue": "double",
            "total_orders": "bigint",
            "avg_order_value": "double",
        },
        key=("year", "month"),
    ),
    revenue="total_revenue",
    volume="total_orders",
    rank=None,
    detail="avg_order_value",
)

STORES = Mart(
    "stores",
    Table(
        "report_stores_sales",
        {
            "store_id": "bigint",
            "store_name": "string",
            "store_city": "string",
            "store_country": "string",
            "total_revenue": "double",
            "total_orders": "bigint",
            "avg_order_value": "double",
            "store_rank": "int",
        },
        key=("store_id",),
    ),
    revenue="total_revenue",
    volume="total_orders",
    rank="store_rank",
    detail="avg_order_value",
)

SUPPLIERS = Mart(
    "suppliers",
    Table(
        "report_suppliers_sales",
        {
            "supplier_id": "bigint",
            "supplier_name": "string",
            "supplier_country": "string",
            "total_revenue": "double",
            "avg_product_price": "double",
            "total_orders": "bigint",
            "supplier_rank": "int",
        },
        key=("supplier_id",),
    ),
    revenue="total_revenue",
    volume="total_orders",
    rank="supplier_rank",
    detail="avg_product_price",
)

QUALITY = Mart(
    "quality",
    Table(
        "report_product_quality",
        {
            "product_id": "bigint",
            "product_name": "string",
            "category": "string",
            "rating": "double",
            "review_count": "bigint",
            "total_quantity_sold": "bigint",
            "total_revenue": "double",
            "quality_rank": "int",
        },
        key=("product_id",),
    ),
    revenue="total_revenue",
    volume="total_quantity_sold",
    rank="quality_rank",
    detail="rating",
)

MARTS = (PRODUCTS, CUSTOMERS, TIME, STORES, SUPPLIERS, QUALITY)
