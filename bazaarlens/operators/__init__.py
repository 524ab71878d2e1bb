"""Relational building blocks the reports are made of."""

from bazaarlens.operators.lines import (
    delivered_headers,
    delivered_lines,
    delivered_order_grain,
    distinct_by_key,
    distinct_lines,
    headers,
    line_key_totals,
    order_grain,
    shop_order_grain,
)
from bazaarlens.operators.ranking import top_k, top_k_per_group
from bazaarlens.operators.sequence import first_orders, number_orders
from bazaarlens.operators.shares import total_over, with_share

__all__ = [
    "delivered_headers",
    "delivered_lines",
    "delivered_order_grain",
    "distinct_by_key",
    "distinct_lines",
    "first_orders",
    "headers",
    "line_key_totals",
    "number_orders",
    "order_grain",
    "shop_order_grain",
    "top_k",
    "top_k_per_group",
    "total_over",
    "with_share",
]
