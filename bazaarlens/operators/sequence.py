"""Per-customer order history: first orders, numbering and cohorts.

A few accounts place a large share of all orders, so nothing here sends
one customer's orders to one task unless the output itself needs the
full per-customer sequence.  The first order of each customer comes from
``min`` over a (date, order id) struct: an associative aggregate that
Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.operators.running import number_within_groups


def first_orders(orders: DataFrame) -> DataFrame:
    """The first order of each customer, by order_date then order_id.

    ``orders`` holds distinct rows with customer_id, order_id and
    order_date.  Null dates sort first, as in an ascending ``ORDER BY``,
    and null customer ids form one customer.  Returns customer_id,
    order_id and order_date of that first order.
    """
    first = F.min(F.struct("order_date", "order_id")).alias("first")
    return orders.groupBy("customer_id").agg(first).select(
        "customer_id", "first.order_id", "first.order_date"
    )


def number_orders(orders: DataFrame) -> DataFrame:
    """Add order_number (1, 2, ... per customer by date then id, null dates
    first) and days_since_previous (null for the first order or a null date).

    A customer's orders may span several range partitions (see
    :func:`~bazaarlens.operators.running.number_within_groups`), so a bulk
    buyer's history is numbered by many tasks, not one.
    """
    order = [F.col("order_date").asc_nulls_first(), F.col("order_id").asc()]
    numbered = number_within_groups(orders, "customer_id", order, previous_of="order_date")
    return numbered.withColumn("order_number", F.col("position")).withColumn(
        "days_since_previous", F.datediff(F.col("order_date"), F.col("previous"))
    ).drop("position", "previous")
