"""Declared schemas, column orders and status values of the order data."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Status values that carry meaning; matching is exact and case-sensitive.
CREATED = "Created"
CANCELLED = "Cancelled"
RETURNED = "Returned"
STATUSES = (CREATED, CANCELLED, RETURNED)

# The eight fields of an order line, in the order the order-line tables store them.
ORDER_LINE_FIELDS = (
    "customer_id",
    "location",
    "seller_id",
    "order_date",
    "order_id",
    "price",
    "product_id",
    "status",
)

ORDER_LINES = StructType(
    [
        StructField(name, DoubleType() if name == "price" else StringType(), True)
        for name in ORDER_LINE_FIELDS
    ]
)

# Order lines as JSON inference lays them out: fields sorted by name.  The CSV
# exports of enriched lines keep this order, followed by the catalogue attributes.
ORDER_LINES_JSON = StructType(sorted(ORDER_LINES.fields, key=lambda f: f.name))

CATALOGUE_ATTRIBUTES = ("brandname", "categoryname", "productname")

PRODUCTS = StructType(
    [StructField("productid", StringType(), True)]
    + [StructField(name, StringType(), True) for name in CATALOGUE_ATTRIBUTES]
)

# Products as JSON inference lays them out: fields sorted by name.
PRODUCTS_JSON = StructType(sorted(PRODUCTS.fields, key=lambda f: f.name))

ENRICHED_COLUMNS = tuple(f.name for f in ORDER_LINES_JSON.fields) + CATALOGUE_ATTRIBUTES

ORDER_FEED = StructType(
    [
        StructField("record_id", LongType(), True),
        StructField("source_file", StringType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("payload", StringType(), True),
    ]
)

PRODUCT_UPDATES = StructType(
    [
        StructField("change_id", LongType(), True),
        StructField("productid", StringType(), True),
        StructField("brandname", StringType(), True),
        StructField("categoryname", StringType(), True),
        StructField("productname", StringType(), True),
        StructField("op", StringType(), True),
        StructField("changed_at", TimestampType(), True),
    ]
)

SUMMARY_COLUMNS = (
    "product_id",
    "net_sales_amount",
    "net_sales_price",
    "gross_sales_amount",
    "gross_sales_price",
    "average_sales_amount_of_last_5_selling_days",
    "top_selling_location",
)

PRICE_CHANGE_COLUMNS = ("product_id", "price", "order_date", "change")


def average_column(days: int) -> str:
    """Name of the recent-average column; the number follows the day window."""
    return f"average_sales_amount_of_last_{days}_selling_days"
