"""Declared schemas of the six raw ERP extracts."""

from pyspark.sql.types import (DateType, DecimalType, LongType, ShortType, StringType,
                               StructField, StructType, TimestampNTZType, IntegerType)

MONEY = DecimalType(12, 2)

SALES_REPS = StructType([
    StructField("rep_id", ShortType()),
    StructField("name", StringType()),
    StructField("zone", StringType()),
    StructField("hired_on", DateType()),
])

SHOPS = StructType([
    StructField("shop_id", LongType()),
    StructField("legal_name", StringType()),
    StructField("channel", StringType()),
    StructField("zone", StringType()),
    StructField("town", StringType()),
    StructField("signup_date", DateType()),
    StructField("credit_limit", MONEY),
])

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("name", StringType()),
    StructField("category", StringType()),
    StructField("subcategory", StringType()),
    StructField("brand", StringType()),
    StructField("pack_units", ShortType()),
    StructField("unit_cost", MONEY),
    StructField("list_price", MONEY),
])

HOLIDAYS = StructType([
    StructField("holiday_date", DateType()),
    StructField("name", StringType()),
])

ORDER_HEADERS = StructType([
    StructField("order_id", LongType()),
    StructField("order_date", DateType()),
    StructField("shop_id", LongType()),
    StructField("rep_id", ShortType()),
    StructField("order_channel", StringType()),
    StructField("status", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

ORDER_LINES = StructType([
    StructField("order_id", LongType()),
    StructField("line", ShortType()),
    StructField("product_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", MONEY),
    StructField("discount_pct", DecimalType(4, 3)),
    StructField("unit_cost", MONEY),
])

RAW_TABLES = {
    "sales_reps": SALES_REPS,
    "shops": SHOPS,
    "products": PRODUCTS,
    "holidays": HOLIDAYS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
}

# Allowed values of the coded columns.
SHOP_CHANNELS = ["kiosk", "grocery", "self_service", "minimarket", "supermarket", "distributor"]
ORDER_CHANNELS = ["presale", "whatsapp", "counter", "web"]
ORDER_STATUSES = ["delivered", "cancelled", "pending"]
DELIVERED = "delivered"
