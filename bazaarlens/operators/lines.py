"""Building blocks over order headers and order lines.

Shape of the plans built here, at any scale:

* Re-sent rows are dropped with ``distinct`` over the columns a report
  reads, which always include the table key.  Rows sharing a key are exact
  copies, so this leaves one row per key while the scan reads only those
  columns; grouping on every projected column (rather than keeping the
  first value of each) lets Spark use a hash aggregate even for text.  The
  aggregate runs a partial (map-side) step first, so even a huge group of
  copies shrinks to one row per map task before it is shuffled.
* Filters are applied before deduplication: copies are identical, so a
  filter keeps or drops all of them, and the filter reaches the Parquet
  scan (``PushedFilters``).
* Lines are summed to one row per order (and per line key when a report
  groups by a line attribute) **before** they meet the headers.  The join
  is then one-to-one on ``order_id``: an order with millions of lines
  cannot skew it, and counting orders is a plain ``count(*)`` instead of
  an exact distinct count with its extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens import model

# Additive per-order measures of the lines.  Later steps add them up
# again, so every report derives its totals and means from these.
LINE_MEASURES = {
    "lines": lambda: F.count(F.lit(1)),
    "line_total": lambda: F.sum("line_total"),
    "line_total_n": lambda: F.count("line_total"),
    "profit": lambda: F.sum("profit"),
    "quantity": lambda: F.sum("quantity"),
    "discount_sum": lambda: F.sum("discount_pct"),
    "discount_n": lambda: F.count("discount_pct"),
}

_MEASURE_INPUTS = {
    "lines": (),
    "line_total": ("line_total",),
    "line_total_n": ("line_total",),
    "profit": ("profit",),
    "quantity": ("quantity",),
    "discount_sum": ("discount_pct",),
    "discount_n": ("discount_pct",),
}


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop re-sent copies: one row per value of ``key``.

    ``df`` is a projection of a table that keeps its key; since rows that
    share the key are copies, distinct rows are distinct keys.
    """
    if key not in df.columns:
        raise ValueError(f"the projection must keep the key column {key}")
    return df.distinct()


def headers(
    order_headers: DataFrame, columns: Sequence[str] = (), status: str | None = None
) -> DataFrame:
    """Distinct order headers, optionally only those with ``status``.

    ``status`` is compared exactly as stored, so ' Delivered' or
    'delivered' are other statuses.
    """
    df = order_headers
    if status is not None:
        df = df.where(F.col("status") == F.lit(status))
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    return distinct_by_key(df.select(*cols), "order_id")


def delivered_headers(order_headers: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct headers whose status is exactly 'Delivered'."""
    return headers(order_headers, columns, status=model.DELIVERED)


def distinct_lines(order_items: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Distinct order lines with ``order_id`` and the given columns."""
    cols = ["item_id", "order_id", *[c for c in columns if c not in ("item_id", "order_id")]]
    return distinct_by_key(order_items.select(*cols), "item_id")


def line_measures(names: Sequence[str]) -> list[Column]:
    return [LINE_MEASURES[n]().alias(n) for n in names]


def order_grain(
    order_items: DataFrame,
    keys: Sequence[str | Column] = (),
    measures: Sequence[str] = tuple(LINE_MEASURES),
    extra_columns: Sequence[str] = (),
    line_filter: Column | None = None,
) -> DataFrame:
    """One row per order (and per value of each line key) with summed measures.

    ``keys`` are line-level grouping keys, as column names or named
    expressions; ``extra_columns`` are raw line columns the key
    expressions or ``line_filter`` read.  ``line_filter`` keeps only the
    lines it accepts, before anything is summed.
    """
    needed = set(extra_columns)
    for m in measures:
        needed.update(_MEASURE_INPUTS[m])
    for k in keys:
        if isinstance(k, str):
            needed.add(k)
    lines = distinct_lines(order_items, sorted(needed))
    if line_filter is not None:
        lines = lines.where(line_filter)
    return lines.groupBy("order_id", *keys).agg(*line_measures(measures))


def delivered_order_grain(
    order_headers: DataFrame,
    order_items: DataFrame,
    header_columns: Sequence[str] = (),
    line_keys: Sequence[str | Column] = (),
    measures: Sequence[str] = tuple(LINE_MEASURES),
    extra_columns: Sequence[str] = (),
    status: str | None = model.DELIVERED,
    line_filter: Column | None = None,
) -> DataFrame:
    """Orders with ``status`` that have lines, at order (x line key) grain.

    The result carries the header columns and the summed line measures.
    Orders without lines do not appear (an inner join); lines whose order
    has no such header do not appear either.
    """
    per_order = order_grain(order_items, line_keys, measures, extra_columns, line_filter)
    heads = headers(order_headers, header_columns, status=status)
    return per_order.join(heads, "order_id")


def delivered_lines(
    order_headers: DataFrame,
    order_items: DataFrame,
    header_columns: Sequence[str] = (),
    line_columns: Sequence[str] = (),
    repeated: bool = True,
) -> DataFrame:
    """Each distinct line of a delivered order, with its header's columns.

    Use this when a report needs single lines; reports that only total
    lines should use :func:`delivered_order_grain`.  Without ``repeated``
    rows, as in loaded tables, nothing is shuffled to find copies.
    """
    if not repeated:
        heads = order_headers.where(F.col("status") == F.lit(model.DELIVERED)).select("order_id", *header_columns)
        return order_items.select("item_id", "order_id", *line_columns).join(heads, "order_id")
    lines = distinct_lines(order_items, line_columns)
    heads = delivered_headers(order_headers, header_columns)
    return lines.join(heads, "order_id")


def shop_order_grain(
    t,
    header_columns: Sequence[str] = (),
    line_keys: Sequence[str | Column] = (),
    measures: Sequence[str] = tuple(LINE_MEASURES),
    extra_columns: Sequence[str] = (),
    status: str | None = model.DELIVERED,
    line_filter: Column | None = None,
) -> DataFrame:
    """:func:`delivered_order_grain` over a ShopTables bundle.

    When the bundle carries a shared order-grain table (one row per
    delivered order with lines) that has the requested columns, it is read
    instead of joining the raw headers and lines again; a job running many
    reports builds that table once.
    """
    base = getattr(t, "order_grain_base", None)
    wanted = ["order_id", *header_columns, *measures]
    if (
        base is not None
        and not line_keys
        and not extra_columns
        and line_filter is None
        and status == model.DELIVERED
        and set(wanted) <= set(base.columns)
    ):
        return base.select(*dict.fromkeys(wanted))
    facts = getattr(t, "fact_lines", None)
    read = {*header_columns, *extra_columns, *(k for k in line_keys if isinstance(k, str))}
    read |= {column for m in measures for column in _MEASURE_INPUTS[m]}
    if facts is not None and status == model.DELIVERED and read <= set(facts.columns):
        lines = facts if line_filter is None else facts.where(line_filter)
        return lines.groupBy("order_id", *header_columns, *line_keys).agg(*line_measures(measures))
    return delivered_order_grain(
        t.order_headers,
        t.order_items,
        header_columns,
        line_keys,
        measures,
        extra_columns,
        status,
        line_filter,
    )


def line_key_totals(
    t, key: Column, name: str, measures: Sequence[str], columns: Sequence[str] = (), count_orders: bool = True
) -> DataFrame:
    """Per value of a line key, called ``name``: delivered orders and summed line measures.

    Over stored lines the measures are summed at once, and only the pairs of
    order and key are shuffled to count orders.
    """
    facts = getattr(t, "fact_lines", None)
    if facts is None:
        rows = shop_order_grain(t, line_keys=[key.alias(name)], measures=measures, extra_columns=columns)
        return rows.groupBy(name).agg(F.count(F.lit(1)).alias("orders"), *[F.sum(m).alias(m) for m in measures])
    sums = facts.groupBy(key.alias(name)).agg(*line_measures(measures))
    if not count_orders:
        return sums
    pairs = facts.select(key.alias("counted"), "order_id").distinct()
    orders = pairs.groupBy("counted").agg(F.count(F.lit(1)).alias("orders"))
    return sums.join(orders, F.col(name).eqNullSafe(F.col("counted"))).drop("counted")
