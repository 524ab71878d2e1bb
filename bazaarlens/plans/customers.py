"""Customer reports: RFM scoring, first and repeat orders, cohorts, profiles.

Per-customer totals are ``groupBy(customer_id)`` aggregates over orders
already summed to one row each, so a bulk-buying account is combined
map-side like any other.  Dimension columns (city, age, gender) are
joined after that aggregation, one row per customer on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.functions import (
    age_band,
    as_double,
    date_literal,
    days_between,
    exact_ratio,
    ladder_score,
    month_of,
    percent_of,
    round_half_up,
    segment_name,
)
from bazaarlens.operators import (
    delivered_headers,
    shop_order_grain,
    distinct_by_key,
    first_orders,
    headers,
    number_orders,
    order_grain,
)
from bazaarlens.operators.running import running_total
from bazaarlens.sources import ShopTables


def _customers(t: ShopTables, columns: list[str]) -> DataFrame:
    return distinct_by_key(t.customers.select("customer_id", *columns), "customer_id")


def buyer_scores(
    t: ShopTables,
    as_of: str | dt.date = model.RFM_AS_OF,
    before: str | dt.date | None = None,
) -> DataFrame:
    """RFM profile and scores of every buyer with delivered lines.

    One row per customer_id (null ids form one buyer): last_order_date,
    frequency (orders), monetary (revenue rounded half up to whole
    rupees, as decimal), recency_days to ``as_of``, r/f/m scores,
    rfm_score and segment.  With ``before`` only orders dated strictly
    earlier count.
    """
    orders = shop_order_grain(
        t, ["customer_id", "order_date"], measures=["line_total"]
    )
    if before is not None:
        orders = orders.where(F.col("order_date") < date_literal(before))
    per_buyer = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.round(F.sum("line_total"), 0).alias("monetary"),
    )
    recency = days_between(date_literal(as_of), "last_order_date")
    scored = per_buyer.select(
        "customer_id",
        "last_order_date",
        "frequency",
        "monetary",
        recency.alias("recency_days"),
        ladder_score(recency, model.RECENCY_CUTS, lower_is_better=True).alias("r_score"),
        ladder_score("frequency", model.FREQUENCY_CUTS, lower_is_better=False).alias("f_score"),
        ladder_score("monetary", model.MONETARY_CUTS, lower_is_better=False).alias("m_score"),
    )
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scored.withColumn("rfm_score", total).withColumn("segment", segment_name(total))


def rfm_customers(t: ShopTables, as_of: str | dt.date = model.RFM_AS_OF) -> DataFrame:
    """RFM scores and segment of every known customer with delivered lines.

    Buyers missing from the customer table (and null ids) drop out.
    Ordered by rfm_score descending, then customer_id.
    """
    scored = buyer_scores(t, as_of).join(_customers(t, ["city", "age", "gender"]), "customer_id")
    return scored.select(
        "customer_id",
        "city",
        "age",
        "gender",
        "last_order_date",
        "frequency",
        as_double("monetary").alias("monetary"),
        "recency_days",
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
        F.col("segment").alias("customer_segment"),
    ).orderBy(F.desc("rfm_score"), F.asc("customer_id"))


def _segment_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("frequency").alias("f_sum"),
        F.sum("recency_days").alias("r_sum"),
        F.count("recency_days").alias("r_n"),
        F.sum("monetary").alias("m_sum"),
        F.count("monetary").alias("m_n"),
    )


def rfm_segments(t: ShopTables, as_of: str | dt.date = model.RFM_AS_OF) -> DataFrame:
    """Size, habits and value of each RFM segment and its revenue share.

    Buyers are scored per customer_id alone, so unknown ids stay and
    null ids form one buyer.  Means skip nulls.
    """
    seg = _segment_summary(buyer_scores(t, as_of))
    return seg.select(
        "segment",
        "customers",
        exact_ratio("f_sum", "customers", places=1).alias("avg_orders"),
        exact_ratio("r_sum", "r_n").alias("avg_recency_days"),
        exact_ratio("m_sum", "m_n").alias("avg_spend"),
        round_half_up("m_sum").alias("total_spend"),
        percent_of(F.col("m_sum"), F.sum("m_sum").over(Window.partitionBy())).alias(
            "pct_of_revenue"
        ),
    ).orderBy(F.desc("avg_spend"), F.asc("segment"))


def segment_concentration(
    t: ShopTables, as_of: str | dt.date = model.RFM_AS_OF, loss_pct: int = 10
) -> DataFrame:
    """Per RFM segment: share of registered customers, share of revenue,
    and the revenue lost if ``loss_pct`` percent of its spend churns."""
    seg = _segment_summary(buyer_scores(t, as_of))
    registered = t.customers.select("customer_id").distinct().agg(F.count(F.lit(1))).scalar()
    return seg.select(
        "segment",
        "customers",
        percent_of(F.col("customers"), registered).alias("pct_of_customers"),
        percent_of(F.col("m_sum"), F.sum("m_sum").over(Window.partitionBy())).alias(
            "pct_of_revenue"
        ),
        exact_ratio(F.col("m_sum") * F.lit(loss_pct), F.lit(100)).alias("revenue_at_risk"),
    ).orderBy(F.desc("pct_of_revenue"), F.asc("segment"))


def new_vs_returning(t: ShopTables) -> DataFrame:
    """Monthly delivered revenue and buyers from first orders against later ones.

    Orders are numbered per customer before lines are joined, so a first
    order without lines still takes number 1.  One buyer can be new and
    returning in the same month.  Revenue is exact, not rounded.
    """
    firsts = first_orders(delivered_headers(t.order_headers, ["customer_id", "order_date"]))
    first_ids = firsts.select("order_id", F.lit(True).alias("is_first"))
    orders = shop_order_grain(
        t, ["customer_id", "order_date"], measures=["line_total"]
    ).join(first_ids, "order_id", "left")
    is_first = F.coalesce(F.col("is_first"), F.lit(False))
    # Per buyer and month first: whether the buyer had a first or a later
    # order that month, so buyers are then counted as plain rows rather than
    # with two conditional distinct counts.
    per_buyer_month = orders.groupBy(month_of("order_date").alias("month"), "customer_id").agg(
        F.sum(F.when(is_first, F.col("line_total"))).alias("new_rev"),
        F.sum(F.when(~is_first, F.col("line_total"))).alias("ret_rev"),
        F.max(is_first).alias("had_first"),
        F.max(~is_first).alias("had_later"),
    )
    known = F.col("customer_id").isNotNull()
    per_month = per_buyer_month.groupBy("month").agg(
        F.sum("new_rev").alias("new_rev"),
        F.sum("ret_rev").alias("ret_rev"),
        F.count(F.when(known & F.col("had_first"), 1)).alias("new_customers"),
        F.count(F.when(known & F.col("had_later"), 1)).alias("returning_customers"),
    )
    return per_month.select(
        "month",
        F.coalesce(as_double("new_rev"), F.lit(0.0)).alias("new_customer_revenue"),
        F.coalesce(as_double("ret_rev"), F.lit(0.0)).alias("returning_customer_revenue"),
        "new_customers",
        "returning_customers",
    ).orderBy("month")


def _buyer_months(t: ShopTables) -> DataFrame:
    """Distinct (customer_id, month) pairs of delivered orders, known buyers only.

    Collapsing to months first bounds every customer to one row per
    month, so the cohort join below cannot be skewed by a bulk buyer.
    """
    orders = delivered_headers(t.order_headers, ["customer_id", "order_date"]).where(
        F.col("customer_id").isNotNull()
    )
    return orders.select("customer_id", month_of("order_date").alias("month")).distinct()


def _cohorts(buyer_months: DataFrame) -> DataFrame:
    return (
        buyer_months.where(F.col("month").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("month").alias("cohort_month"))
    )


def cohort_retention(t: ShopTables) -> DataFrame:
    """Share of each first-purchase month cohort active in each month.

    Idle months have no row; the cohort's own month is always 100.0.
    """
    months = _buyer_months(t)
    cohorts = _cohorts(months)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    activity = (
        months.join(cohorts, "customer_id")
        .groupBy("cohort_month", F.col("month").alias("activity_month"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "cohort_customers",
        "activity_month",
        "active_customers",
        percent_of("active_customers", "cohort_customers").alias("retention_rate_pct"),
    ).orderBy("cohort_month", "activity_month")


def cohort_revenue_retention(t: ShopTables) -> DataFrame:
    """Revenue of each first-purchase cohort per month, relative to its first month."""
    cohorts = _cohorts(_buyer_months(t))
    orders = shop_order_grain(
        t, ["customer_id", "order_date"], measures=["line_total"]
    ).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_buyer_month = orders.groupBy("customer_id", month_of("order_date").alias("activity_month")).agg(
        F.sum("line_total").alias("rev")
    )
    cells = (
        per_buyer_month.join(cohorts, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.sum("rev").alias("rev"))
    )
    first = F.sum(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("rev"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.select(
        "cohort_month",
        "activity_month",
        as_double("rev").alias("revenue"),
        percent_of(F.col("rev"), first).alias("revenue_pct_of_first"),
    ).orderBy("cohort_month", "activity_month")


def customer_order_sequence(t: ShopTables) -> DataFrame:
    """Each known buyer's delivered orders numbered in time, with the gap
    in days since the previous one."""
    orders = delivered_headers(t.order_headers, ["customer_id", "order_date"]).where(
        F.col("customer_id").isNotNull()
    )
    return number_orders(orders).select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("order_number").cast("int").alias("order_number"),
        F.col("days_since_previous").cast("int").alias("days_since_previous"),
    )


def customer_360(t: ShopTables) -> DataFrame:
    """One profile row per registered customer: demographics, order counts
    by status, first and last delivered order, cohort, lifetime revenue
    and favourite line category."""
    status = F.col("status")
    counts = (
        headers(t.order_headers, ["customer_id", "status", "order_date"])
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.when(status == model.DELIVERED, 1)).alias("delivered_orders"),
            F.count(F.when(status == model.RETURNED, 1)).alias("returned_orders"),
            F.count(F.when(status == model.CANCELLED, 1)).alias("cancelled_orders"),
            F.min(F.when(status == model.DELIVERED, F.col("order_date"))).alias("first_order_date"),
            F.max(F.when(status == model.DELIVERED, F.col("order_date"))).alias("last_order_date"),
        )
    )
    per_cat = (
        shop_order_grain(
            t,
            ["customer_id"],
            line_keys=["category"],
            measures=["line_total"],
        )
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "category")
        .agg(F.sum("line_total").alias("rev"))
    )
    favourite = (
        per_cat.where(F.col("category").isNotNull() & F.col("rev").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.struct((-F.col("rev")).alias("neg"), F.col("category"))).alias("best"))
        .select("customer_id", F.col("best.category").alias("top_category"))
    )
    revenue = per_cat.groupBy("customer_id").agg(F.sum("rev").alias("lifetime"))
    zero = F.lit(0).cast("bigint")
    profile = (
        _customers(t, ["city", "age", "gender"])
        .join(counts, "customer_id", "left")
        .join(revenue, "customer_id", "left")
        .join(favourite, "customer_id", "left")
    )
    return profile.select(
        "customer_id",
        "city",
        "age",
        "gender",
        F.coalesce("delivered_orders", zero).alias("delivered_orders"),
        F.coalesce("returned_orders", zero).alias("returned_orders"),
        F.coalesce("cancelled_orders", zero).alias("cancelled_orders"),
        "first_order_date",
        "last_order_date",
        month_of("first_order_date").alias("cohort_month"),
        F.coalesce(as_double("lifetime"), F.lit(0.0)).alias("lifetime_revenue"),
        "top_category",
    )


def _dated_buyer_orders(t: ShopTables) -> DataFrame:
    return delivered_headers(t.order_headers, ["customer_id", "order_date"]).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )


def repeat_purchase_interval(t: ShopTables) -> DataFrame:
    """Mean days between consecutive delivered orders of each repeat buyer.

    The mean of consecutive gaps telescopes to (last - first) / (orders - 1),
    so no per-customer ordering is needed.
    """
    per_buyer = _dated_buyer_orders(t).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("dated_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    repeat = per_buyer.where(F.col("dated_orders") >= 2)
    gap = days_between("last_order_date", "first_order_date").cast("double") / (
        F.col("dated_orders") - 1
    ).cast("double")
    return repeat.select(
        "customer_id", "dated_orders", "first_order_date", "last_order_date", gap.alias("mean_gap_days")
    )


def rfm_segment_migration(
    t: ShopTables,
    from_date: str | dt.date = "2023-07-01",
    to_date: str | dt.date = "2024-01-01",
) -> DataFrame:
    """Buyers moving from their RFM segment at ``from_date`` to the one at
    ``to_date``; each date scores only orders dated before it."""
    end = buyer_scores(t, as_of=to_date, before=to_date).where(F.col("customer_id").isNotNull())
    start = buyer_scores(t, as_of=from_date, before=from_date).where(
        F.col("customer_id").isNotNull()
    )
    moved = end.select("customer_id", F.col("segment").alias("to_segment")).join(
        start.select("customer_id", F.col("segment").alias("from_segment")), "customer_id", "left"
    )
    return (
        moved.groupBy(F.coalesce("from_segment", F.lit("None")).alias("from_segment"), "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("from_segment", "to_segment")
    )


def demographic_revenue(t: ShopTables) -> DataFrame:
    """Delivered buyers, orders and revenue by customer age band and gender."""
    per_buyer = (
        shop_order_grain(t, ["customer_id"], measures=["line_total"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("line_total").alias("rev"))
    )
    people = per_buyer.join(_customers(t, ["age", "gender"]), "customer_id")
    cells = people.groupBy(
        age_band("age").alias("age_band"),
        F.coalesce("gender", F.lit(model.UNKNOWN)).alias("gender"),
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("rev").alias("rev"),
    )
    return cells.select(
        "age_band",
        "gender",
        "customers",
        "orders",
        round_half_up("rev").alias("revenue"),
        exact_ratio("rev", "customers").alias("revenue_per_customer"),
    ).orderBy("age_band", "gender")


def _first_delivered_dates(t: ShopTables) -> DataFrame:
    return _dated_buyer_orders(t).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )


def new_customers_by_city_month(t: ShopTables) -> DataFrame:
    """Registered customers by home city and the month of their first delivered order."""
    firsts = _customers(t, ["city"]).join(_first_delivered_dates(t), "customer_id")
    return (
        firsts.groupBy("city", month_of("first_order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .orderBy("city", "month")
    )


def churn_risk_flags(
    t: ShopTables, as_of: str | dt.date = model.RFM_AS_OF, churn_days: int = 90
) -> DataFrame:
    """Repeat buyers with no delivered order in the last ``churn_days`` days."""
    orders = _dated_buyer_orders(t)
    per_buyer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order_date")
    )
    inactive = days_between(date_literal(as_of), "last_order_date")
    flagged = per_buyer.where((F.col("orders") >= 2) & (inactive > churn_days)).withColumn(
        "days_inactive", inactive.cast("int")
    )
    revenue = (
        order_grain(t.order_items, measures=["line_total"])
        .join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("line_total").alias("rev"))
    )
    return flagged.join(revenue, "customer_id", "left").select(
        "customer_id",
        "orders",
        "last_order_date",
        "days_inactive",
        F.coalesce(as_double("rev"), F.lit(0.0)).alias("lifetime_revenue"),
    )


def registration_to_first_order(t: ShopTables) -> DataFrame:
    """Days from registration to the first delivered order (negative when
    the order came first)."""
    registered = _customers(t, ["registration_date"]).where(
        F.col("registration_date").isNotNull()
    )
    joined = registered.join(_first_delivered_dates(t), "customer_id")
    return joined.select(
        "customer_id",
        "registration_date",
        "first_order_date",
        days_between("first_order_date", "registration_date").cast("int").alias(
            "days_to_first_order"
        ),
    )


def dormant_registrations(t: ShopTables) -> DataFrame:
    """Registered customers with no delivered order, and how many orders of
    any other status (null and variant spellings included) they placed."""
    all_orders = headers(t.order_headers, ["customer_id", "status"]).where(
        F.col("customer_id").isNotNull()
    )
    delivered = F.coalesce(F.col("status") == F.lit(model.DELIVERED), F.lit(False))
    per_buyer = all_orders.groupBy("customer_id").agg(
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.count(F.when(~delivered, 1)).alias("other_orders"),
    )
    joined = _customers(t, ["city", "registration_date"]).join(per_buyer, "customer_id", "left")
    return joined.where(F.coalesce("delivered", F.lit(0)) == 0).select(
        "customer_id",
        "city",
        "registration_date",
        F.coalesce("other_orders", F.lit(0).cast("bigint")).alias("other_orders"),
    )


def cross_city_orders(t: ShopTables) -> DataFrame:
    """Delivered orders and revenue placed outside the buyer's home city."""
    revenue = order_grain(t.order_items, measures=["line_total"])
    orders = delivered_headers(t.order_headers, ["customer_id", "city"]).where(
        F.col("customer_id").isNotNull() & F.col("city").isNotNull()
    )
    per_buyer_city = (
        orders.join(revenue, "order_id", "left")
        .groupBy("customer_id", F.col("city").alias("order_city"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("line_total").alias("rev"))
    )
    homes = _customers(t, ["city"]).select("customer_id", F.col("city").alias("home_city"))
    cross = per_buyer_city.join(homes, "customer_id").where(
        F.col("home_city").isNotNull() & (F.col("home_city") != F.col("order_city"))
    )
    return (
        cross.groupBy("home_city", "order_city")
        .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("rev").alias("rev"))
        .select(
            "home_city",
            "order_city",
            "orders",
            F.coalesce(as_double("rev"), F.lit(0.0)).alias("revenue"),
        )
        .orderBy("home_city", "order_city")
    )


def pareto_customer_revenue(t: ShopTables) -> DataFrame:
    """Buyers ranked by delivered revenue with their cumulative revenue share."""
    per_buyer = (
        shop_order_grain(
            t,
            ["customer_id"],
            measures=["line_total"],
            line_filter=F.col("line_total").isNotNull(),
        )
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("line_total").alias("rev"))
    )
    ranked = running_total(per_buyer, [F.desc("rev"), F.asc("customer_id")], "rev")
    share = F.when(
        F.col("grand_total") != 0, as_double("running") / as_double("grand_total")
    )
    return ranked.select(
        "customer_id",
        as_double("rev").alias("revenue"),
        F.col("position").cast("bigint").alias("revenue_rank"),
        share.alias("cumulative_share"),
    )


def weekly_cohort_retention(t: ShopTables) -> DataFrame:
    """Share of each first-purchase week's cohort active in each later week.

    Weeks start on Monday.  As in cohort_retention, orders collapse to one
    row per buyer and week before the cohort join, idle weeks have no row,
    and the cohort's own week is always 100.0.
    """
    orders = delivered_headers(t.order_headers, ["customer_id", "order_date"]).where(
        F.col("customer_id").isNotNull()
    )
    weeks = orders.select(
        "customer_id", F.to_date(F.date_trunc("week", F.col("order_date"))).alias("week")
    ).distinct()
    cohorts = (
        weeks.where(F.col("week").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("week").alias("cohort_week"))
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_customers"))
    activity = (
        weeks.join(cohorts, "customer_id")
        .groupBy("cohort_week", F.col("week").alias("activity_week"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return activity.join(sizes, "cohort_week").select(
        "cohort_week",
        "cohort_customers",
        "activity_week",
        "active_customers",
        percent_of("active_customers", "cohort_customers").alias("retention_rate_pct"),
    ).orderBy("cohort_week", "activity_week")


def channel_mix_by_segment(t: ShopTables, as_of: str | dt.date = model.RFM_AS_OF) -> DataFrame:
    """Each RFM segment's delivered orders and revenue by sales channel, with
    the channel's share of the segment's revenue.

    Buyers are scored as in rfm_segments (null ids form one buyer); orders
    are summed per buyer and channel before the segment join, so the join
    sees a handful of rows per buyer.
    """
    segments = buyer_scores(t, as_of).select(F.col("customer_id").alias("buyer"), "segment")
    per_buyer = (
        shop_order_grain(t, ["customer_id", "channel"], measures=["line_total"])
        .groupBy("customer_id", "channel")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("line_total").alias("rev"))
    )
    joined = per_buyer.join(segments, per_buyer["customer_id"].eqNullSafe(segments["buyer"]))
    cells = joined.groupBy("segment", "channel").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("rev").alias("rev")
    )
    return cells.select(
        "segment",
        "channel",
        "orders",
        round_half_up("rev").alias("revenue"),
        percent_of(F.col("rev"), F.sum("rev").over(Window.partitionBy("segment"))).alias(
            "pct_of_segment_revenue"
        ),
    ).orderBy("segment", F.desc("revenue"), "channel")


def customer_month_snapshots(t: ShopTables, first: str = "2023-01", last: str = "2023-12") -> DataFrame:
    """Each buyer at every month end from ``first`` to ``last``, by their delivered orders up to then.

    Columns ending in to_date cover all orders up to and including
    snapshot_date, those in 90d the 90 days that end with it.  The next_ ones cover
    the 90 days after it, for models to learn from; they are null if those go
    beyond the last month.  Orders without lines count, with no revenue.

    Orders are summed per buyer and day, and a buyer's days are brought
    together before each is dealt to the month ends that it counts for, so a task
    holds the snapshots of its own buyers only.
    """
    starts = F.sequence(date_literal(f"{first}-01"), date_literal(f"{last}-01"), F.expr("INTERVAL 1 MONTH"))
    placed = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    orders = delivered_headers(t.order_headers.where(placed), ["customer_id", "order_date"])
    bought = order_grain(t.order_items, ["category"], ["line_total"]).join(orders, "order_id")
    nothing = F.lit(0).cast("long")
    counted = orders.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.lit(0).cast("decimal(38,2)").alias("revenue"), nothing.alias("categories")
    )
    spent = bought.groupBy("customer_id", "order_date").agg(nothing, F.sum("line_total").cast("decimal(38,2)"), nothing)
    new_category = bought.where("category IS NOT NULL").groupBy("customer_id", "category").agg(F.min("order_date").alias("order_date"))
    new_category = new_category.select("customer_id", "order_date", nothing, F.lit(None), F.lit(1).cast("long"))
    days = counted.unionAll(spent).unionAll(new_category).groupBy("customer_id", "order_date").agg(
        *[F.sum(c).alias(c) for c in ("orders", "revenue", "categories")]
    )
    ends = F.filter(F.transform(starts, F.last_day), lambda end: days_between("order_date", end) <= 90)
    dealt = days.repartition("customer_id").withColumn("snapshot_date", F.explode(ends)).withColumn("age", days_between("snapshot_date", "order_date"))
    age = F.col("age")
    total = lambda column, when: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))
    complete = F.date_add("snapshot_date", 90) <= F.last_day(date_literal(f"{last}-01"))
    return (
        dealt.groupBy("customer_id", "snapshot_date")
        .agg(
            total("orders", age >= 0).alias("orders_to_date"),
            as_double(total("revenue", age >= 0)).alias("revenue_to_date"),
            total("categories", age >= 0).alias("categories_to_date"),
            F.min(F.when(age >= 0, age)).alias("recency_days"),
            total("orders", age.between(0, 89)).alias("orders_90d"),
            as_double(total("revenue", age.between(0, 89))).alias("revenue_90d"),
            F.when(complete, total("orders", age < 0)).alias("next_orders_90d"),
            F.when(complete, as_double(total("revenue", age < 0))).alias("next_revenue_90d"),
        )
        .where("orders_to_date > 0")
    )
