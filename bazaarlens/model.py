"""Schemas of the shop tables and the business rules the reports share."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PERCENT = T.DecimalType(5, 2)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("preferred_channel", T.StringType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("cost_price", MONEY),
    ]
)

ORDER_HEADERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount_pct", PERCENT),
        T.StructField("sale_price", MONEY),
        T.StructField("line_total", MONEY),
        T.StructField("cost_price", MONEY),
        T.StructField("profit", MONEY),
    ]
)

ORDER_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CITY_TIERS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("tier", T.StringType()),
    ]
)

# Table name -> (declared schema, key column).  Rows that share the key
# are exact copies (a re-sent row), so deduplicating on the key alone is
# the same as deduplicating whole rows, and it keeps column pruning intact.
TABLES = {
    "customers": (CUSTOMERS_SCHEMA, "customer_id"),
    "products": (PRODUCTS_SCHEMA, "product_id"),
    "order_headers": (ORDER_HEADERS_SCHEMA, "order_id"),
    "order_items": (ORDER_ITEMS_SCHEMA, "item_id"),
    "order_updates": (ORDER_UPDATES_SCHEMA, "update_id"),
    "city_tiers": (CITY_TIERS_SCHEMA, "city"),
}

# Order status labels used by the reports; matched exactly as stored.
DELIVERED = "Delivered"
RETURNED = "Returned"
CANCELLED = "Cancelled"

# RFM rules.  Recency scores 5, 4, 3, 2 when recency_days <= each cut;
# frequency and monetary score 5, 4, 3, 2 when the value >= each cut;
# anything else (including null) scores 1.
RFM_AS_OF = "2024-01-01"
RECENCY_CUTS = (30, 60, 120, 180)
FREQUENCY_CUTS = (8, 5, 3, 2)
MONETARY_CUTS = (50000, 20000, 10000, 5000)

# Segment names by minimum total RFM score, first match wins.
SEGMENT_RULES = (
    (13, "Champions"),
    (10, "Loyal Customers"),
    (7, "Potential Loyalists"),
    (5, "At Risk"),
)
SEGMENT_DEFAULT = "Lost"

# Discount bands on discount_pct: (label, low, high) inclusive, first match
# wins; anything else (fractions between bands, negatives, above 20, null)
# falls into the default band.
DISCOUNT_BANDS = (
    ("0% (No Discount)", 0, 0),
    ("1-10%", 1, 10),
    ("11-20%", 11, 20),
)
DISCOUNT_DEFAULT = "20%+"

# Customer age bands (inclusive years); other ages and null are "Unknown".
AGE_BANDS = (
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-100", 55, 100),
)
UNKNOWN = "Unknown"

# Order value bands by inclusive lower bound, highest first.
ORDER_VALUE_BANDS = (
    (20000, "20000+"),
    (5000, "5000-19999"),
    (2000, "2000-4999"),
    (500, "500-1999"),
)
ORDER_VALUE_DEFAULT = "under 500"
