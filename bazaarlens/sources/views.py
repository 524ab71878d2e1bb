"""Named session views over the deduplicated shop tables, for ad-hoc SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.sources.tables import ShopTables

VIEW_TABLES = ("customers", "products", "order_headers", "order_items")
VIEW_NAMES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "order_headers": "shop_orders",
    "order_items": "shop_order_items",
}


def register_shop_views(t: ShopTables, prefix: str = "") -> DataFrame:
    """Register ``<prefix>shop_customers``, ``shop_products``, ``shop_orders``
    and ``shop_order_items`` as temporary views over the deduplicated
    tables, and return one row per view with the rows it holds."""
    counts = []
    for table in VIEW_TABLES:
        df = getattr(t, table).distinct()
        view = f"{prefix}{VIEW_NAMES[table]}"
        df.createOrReplaceTempView(view)
        spark = df.sparkSession
        counts.append(
            spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(view).alias("view_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)
