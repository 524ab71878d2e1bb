"""Order-level tables: the delivered line fact, status merging and timing audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.functions import as_double, days_between, month_of, percent_of, utc_date
from bazaarlens.operators import delivered_lines, distinct_by_key, headers, order_grain
from bazaarlens.operators.running import number_within_groups
from bazaarlens.sources import ShopTables
from bazaarlens.sources.tables import FACT_COLUMNS

def delivered_order_lines(t: ShopTables, repeated: bool = True) -> DataFrame:
    """Each distinct line of a delivered order with its order's attributes.

    This is the fact table most sales reports total; writing it once lets
    them read one table instead of joining headers and lines each time.
    ``repeated`` is False for loaded tables, which hold no copies.
    """
    facts = delivered_lines(
        t.order_headers,
        t.order_items,
        header_columns=["customer_id", "order_date", "channel", "city", "payment_method"],
        line_columns=["product_id", "category", "quantity", "discount_pct", "line_total", "profit"],
        repeated=repeated,
    )
    return facts.select(*FACT_COLUMNS)


def write_delivered_order_lines(t: ShopTables, target: str, repeated: bool = True) -> None:
    """Write the delivered line fact table to ``target``, partitioned by
    order_date (replacing earlier output there).

    Rows are range-partitioned on order_date first, so each task writes a
    few contiguous days (not one file per task and day) and a busy day is
    split over several tasks.  Reports over a date range then read only
    that range's folders.
    """
    facts = delivered_order_lines(t, repeated)
    facts = facts.repartitionByRange(F.col("order_date"), F.col("item_id"))
    facts.write.mode("overwrite").partitionBy("order_date").parquet(target)


def latest_status_updates(order_updates: DataFrame) -> DataFrame:
    """The latest change with a non-null status per order: the greatest
    updated_at, ties to the greater update_id.  Arrival order plays no part.

    ``max`` over a struct is associative, so changes are combined map-side
    and a busy order cannot skew the shuffle.
    """
    changes = distinct_by_key(
        order_updates.select("update_id", "order_id", "status", "updated_at"), "update_id"
    ).where(F.col("status").isNotNull())
    latest = F.max(F.struct("updated_at", "update_id", "status")).alias("latest")
    return changes.groupBy("order_id").agg(latest).select(
        "order_id",
        F.col("latest.status").alias("new_status"),
        F.col("latest.updated_at").alias("status_updated_at"),
    )


def order_status_history(t: ShopTables) -> DataFrame:
    """Every status an order has held, with the time from and up to which it was valid.

    The header's status comes first and has no start; then follow the changes
    with a status by updated_at (of several at one instant, the one with the
    greatest update_id).  A change to the status already held opens no row.
    The last row of an order is its current status and has no end.  Changes
    of unknown orders are left out.

    Changes are numbered in pieces, so an order with very many of them is
    spread over many tasks.
    """
    orders = headers(t.order_headers, ["status"])
    changes = distinct_by_key(
        t.order_updates.select("update_id", "order_id", "status", "updated_at"), "update_id"
    ).where(F.col("status").isNotNull())
    last = F.max(F.struct("update_id", "status")).alias("last")
    moments = changes.groupBy("order_id", "updated_at").agg(last).join(orders.select("order_id"), "order_id", "left_semi")
    held = orders.select("order_id", F.lit(None).cast("timestamp").alias("valid_from"), "status").unionAll(
        moments.select("order_id", F.col("updated_at").alias("valid_from"), "last.status")
    )
    in_time = [F.col("valid_from").asc_nulls_first()]
    opened = number_within_groups(held, "order_id", in_time, "status").where(
        (F.col("position") == 1) | ~F.col("status").eqNullSafe(F.col("previous"))
    )
    opened = number_within_groups(opened.drop("position", "previous"), "order_id", in_time, "status")
    opened = opened.select("order_id", F.col("position").cast("int").alias("status_no"), "status", "valid_from")
    ends = opened.select("order_id", (F.col("status_no") - 1).alias("status_no"), F.col("valid_from").alias("valid_to"))
    return opened.join(ends, ["order_id", "status_no"], "left").select(
        "order_id", "status_no", "status", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def revenue_restatement(t: ShopTables, grace_days: int = 2) -> DataFrame:
    """How each month's delivered revenue has changed since its books closed.

    A month closes with its last day plus ``grace_days`` in UTC.  An order's
    status at that time is the latest change that had arrived by then, else
    the header's.  Per order month: reported_revenue (arrived and delivered at
    the close), late_revenue (arrived later, delivered now), added_revenue and
    reversed_revenue (arrived in time, delivered only now or only then) and
    current_revenue.  reported + late + added - reversed = current.

    Changes are reduced to one row per order and arrival day before they meet
    their order, so an order with very many changes is no single task's work.
    """
    closes = F.date_add(F.last_day("order_date"), grace_days)
    orders = headers(t.order_headers, ["order_date", "status", "ingested_at"]).where(F.col("order_date").isNotNull())
    orders = orders.select(
        "order_id", "order_date", "status", closes.alias("closes"), (utc_date("ingested_at") <= closes).alias("in_time")
    )
    changes = distinct_by_key(t.order_updates, "update_id").where(F.col("status").isNotNull())
    latest = F.max(F.struct("updated_at", "update_id", "status"))
    by_day = changes.groupBy("order_id", utc_date("ingested_at").alias("day")).agg(latest.alias("latest"))
    changed = by_day.join(orders.select("order_id", "closes"), "order_id").groupBy("order_id").agg(
        F.max("latest").alias("now"), F.max(F.when(F.col("day") <= F.col("closes"), F.col("latest"))).alias("then")
    )
    delivered = lambda change: F.coalesce(F.coalesce(F.col(f"{change}.status"), F.col("status")) == model.DELIVERED, F.lit(False))
    judged = orders.join(changed, "order_id", "left").select(
        "order_id", "order_date", "in_time", delivered("now").alias("now"), (F.col("in_time") & delivered("then")).alias("then")
    )
    revenue = order_grain(t.order_items, measures=["line_total"])
    total = lambda which: as_double(F.coalesce(F.sum(F.when(which, F.col("line_total"))), F.lit(0)))
    in_time, now, then = F.col("in_time"), F.col("now"), F.col("then")
    return (
        revenue.join(judged.where(now | then), "order_id")
        .groupBy(month_of("order_date").alias("month"))
        .agg(
            total(then).alias("reported_revenue"),
            total(now & ~in_time).alias("late_revenue"),
            total(now & in_time & ~then).alias("added_revenue"),
            total(then & ~now).alias("reversed_revenue"),
            total(now).alias("current_revenue"),
        )
        .orderBy("month")
    )


def merge_order_status(
    order_headers: DataFrame, order_updates: DataFrame, repeated: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Apply the status change feed to the orders.

    Returns ``(orders, quarantine)``: one row per distinct order with all
    header columns, its latest status and ``status_updated_at`` (null when
    no change applies), and the changes that name no known order.  The
    merge is a pure function of the two inputs, so re-running it with the
    same or a replayed feed gives the same table.  ``repeated`` is False for
    loaded orders, which hold no copies.
    """
    orders = order_headers.select(*model.ORDER_HEADERS_SCHEMA.names)
    orders = distinct_by_key(orders, "order_id") if repeated else orders
    latest = latest_status_updates(order_updates)
    merged = orders.join(latest, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce("new_status", "status").alias("status"),
        "payment_method",
        "channel",
        "city",
        "ingested_at",
        "status_updated_at",
    )
    known = order_headers.select("order_id")
    quarantine = distinct_by_key(order_updates, "update_id").join(known, "order_id", "left_anti")
    return merged, quarantine


def order_status_merge(t: ShopTables) -> DataFrame:
    """Orders carrying their latest known status (see :func:`merge_order_status`)."""
    merged, _ = merge_order_status(t.order_headers, t.order_updates)
    return merged


def order_fulfilment_lead_time(t: ShopTables) -> DataFrame:
    """Days from order date to the first 'Delivered' change in the status feed."""
    changes = distinct_by_key(
        t.order_updates.select("update_id", "order_id", "status", "updated_at"), "update_id"
    )
    delivered_at = (
        changes.where(F.col("status") == F.lit(model.DELIVERED))
        .groupBy("order_id")
        .agg(F.min("updated_at").alias("delivered_at"))
    )
    orders = headers(t.order_headers, ["order_date", "city", "channel"]).where(
        F.col("order_date").isNotNull()
    )
    return orders.join(delivered_at, "order_id").select(
        "order_id",
        "order_date",
        "city",
        "channel",
        "delivered_at",
        days_between(utc_date("delivered_at"), "order_date").cast("int").alias("lead_days"),
    )


def late_arrival_audit(t: ShopTables, grace_days: int = 2) -> DataFrame:
    """Per order month: headers that reached the warehouse after the month's
    last day plus ``grace_days``, and the longest delay."""
    orders = headers(t.order_headers, ["order_date", "ingested_at"]).where(
        F.col("order_date").isNotNull()
    )
    arrived = utc_date("ingested_at")
    late = arrived > F.date_add(F.last_day("order_date"), grace_days)
    per_month = orders.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(late, 1)).alias("late_orders"),
        F.max(days_between(arrived, "order_date")).alias("max_delay_days"),
    )
    return per_month.select(
        "month",
        "orders",
        "late_orders",
        percent_of("late_orders", "orders").alias("late_pct"),
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
    ).orderBy("month")
