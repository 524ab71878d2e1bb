"""Sales reports over delivered orders and their lines.

Every report takes a :class:`~bazaarlens.sources.ShopTables` bundle and
returns a lazy DataFrame.  Conventions shared by all of them:

* Re-sent rows count once (see :mod:`bazaarlens.operators.lines`).
* "Delivered" means the header status is exactly ``Delivered``; other
  spellings are other statuses.
* Money is summed exactly as decimal and output as double.  "r0"/"r1"
  round half away from zero to 0/1 places; a ratio with a zero or null
  divisor is null.
* Distinct order counts are row counts at order grain, which avoids the
  extra shuffle of an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.functions import (
    as_double,
    date_literal,
    discount_band,
    exact_ratio,
    month_of,
    order_value_band,
    percent_of,
    round_half_up,
)
from bazaarlens.operators import (
    delivered_headers,
    distinct_lines,
    shop_order_grain,
    headers,
    line_key_totals,
    order_grain,
    top_k,
    top_k_per_group,
    with_share,
)
from bazaarlens.operators.running import running_total
from bazaarlens.sources import ShopTables


def _money_totals(prefix: str = "") -> list:
    return [
        F.sum("line_total").alias(f"{prefix}rev"),
        F.sum("profit").alias(f"{prefix}prof"),
    ]


def business_kpis(t: ShopTables) -> DataFrame:
    """One row of headline figures over delivered lines.

    total_orders, total_customers (distinct non-null buyers),
    total_revenue and total_profit (r0), profit_margin_pct (r1) and
    avg_order_value = r0(revenue / orders).  With no delivered lines the
    row is 0, 0 and four nulls.
    """
    orders = shop_order_grain(
        t, ["customer_id"], measures=["line_total", "profit"]
    )
    totals = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        *_money_totals(),
    )
    return totals.select(
        "total_orders",
        "total_customers",
        round_half_up("rev").alias("total_revenue"),
        round_half_up("prof").alias("total_profit"),
        percent_of("prof", "rev").alias("profit_margin_pct"),
        exact_ratio("rev", "total_orders").alias("avg_order_value"),
    )


def monthly_trend(t: ShopTables) -> DataFrame:
    """Orders, active buyers, revenue, profit and mean line value per order month.

    avg_order_value is the mean of non-null line totals over lines, not
    per order.  A null order_date forms one row with a null month.
    """
    orders = shop_order_grain(
        t,
        ["customer_id", "order_date"],
        measures=["line_total", "line_total_n", "profit"],
    )
    per_month = orders.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        *_money_totals(),
        F.sum("line_total_n").alias("n"),
    )
    return per_month.select(
        "month",
        "orders",
        "active_customers",
        round_half_up("rev").alias("revenue"),
        round_half_up("prof").alias("profit"),
        exact_ratio("rev", "n").alias("avg_order_value"),
    ).orderBy("month")


def status_mix(t: ShopTables) -> DataFrame:
    """Count and share of all distinct orders per stored status value."""
    counts = (
        headers(t.order_headers, ["status"])
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    return with_share(counts, "order_count", "pct_of_total").orderBy(
        F.desc("order_count"), F.asc("status")
    )


def category_performance(t: ShopTables) -> DataFrame:
    """Orders, units, revenue, profit, margin and mean discount per line category.

    An order counts once in every category it touches; the category is
    the one recorded on the line, not the product's.
    """
    measures = ["line_total", "profit", "quantity", "discount_sum", "discount_n"]
    per_cat = line_key_totals(t, F.col("category"), "category", measures, ["category"])
    return per_cat.select(
        "category",
        "orders",
        F.col("quantity").cast("bigint").alias("units_sold"),
        round_half_up("line_total").alias("revenue"),
        round_half_up("profit").alias("profit"),
        percent_of("profit", "line_total").alias("margin_pct"),
        exact_ratio("discount_sum", "discount_n", places=1).alias("avg_discount_pct"),
    ).orderBy(F.desc("revenue"), F.asc("category"))


def _product_totals(t: ShopTables) -> DataFrame:
    """Delivered totals per product_id (null product ids left out).

    Lines are totalled per order and product before the header join and
    again per product after it, so a best-selling product is combined
    map-side instead of landing in one task.
    """
    measures = ["lines", "line_total", "profit", "quantity", "discount_sum", "discount_n"]
    totals = line_key_totals(t, F.col("product_id"), "product_id", measures, ["product_id"], count_orders=False)
    return totals.where(F.col("product_id").isNotNull()).select(
        "product_id",
        "lines",
        F.col("quantity").cast("bigint").alias("units"),
        F.col("line_total").alias("rev"),
        F.col("profit").alias("prof"),
        F.col("discount_sum").alias("dsum"),
        F.col("discount_n").alias("dn"),
    )


def best_sellers(t: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest rounded delivered revenue.

    Name and category come from the catalogue; lines whose product is
    unknown drop out.  Ties go to the smaller product_id, null revenue
    sorts last, and products sharing a name stay separate rows.  Returns
    product_id before the columns of :func:`top_products`.
    """
    per_product = _product_totals(t).join(
        t.products.select("product_id", "product_name", "category"), "product_id"
    )
    ranked = per_product.select(
        "product_id",
        "product_name",
        "category",
        F.col("units").alias("units_sold"),
        round_half_up("rev").alias("revenue"),
        round_half_up("prof").alias("profit"),
        exact_ratio("dsum", "dn", places=1).alias("avg_discount"),
    )
    return top_k(ranked, [F.desc_nulls_last("revenue"), F.asc("product_id")], n)


def top_products(t: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products without their ids (see :func:`best_sellers`)."""
    return best_sellers(t, n).drop("product_id")


def discount_impact(t: ShopTables) -> DataFrame:
    """Orders, revenue and margin per discount band of the lines."""
    per_band = line_key_totals(
        t, discount_band("discount_pct"), "discount_band", ["line_total", "profit"], ["discount_pct"]
    )
    return per_band.select(
        "discount_band",
        "orders",
        round_half_up("line_total").alias("revenue"),
        percent_of("profit", "line_total").alias("margin_pct"),
    ).orderBy(F.desc("margin_pct"), F.asc("discount_band"))


def _city_totals(t: ShopTables) -> DataFrame:
    orders = shop_order_grain(
        t, ["customer_id", "city"], measures=["line_total", "profit"]
    )
    return orders.groupBy("city").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("orders"),
        *_money_totals(),
    )


def city_performance(t: ShopTables) -> DataFrame:
    """Buyers, orders, revenue, profit and revenue per buyer per order city.

    The city is the one stored on the order header, as stored.
    """
    return _city_totals(t).select(
        "city",
        "customers",
        "orders",
        round_half_up("rev").alias("revenue"),
        round_half_up("prof").alias("profit"),
        exact_ratio("rev", "customers").alias("revenue_per_customer"),
    ).orderBy(F.desc("revenue"), F.asc("city"))


def channel_performance(t: ShopTables) -> DataFrame:
    """Orders, revenue, mean line value and margin per sales channel.

    avg_order_value is the mean line total, per line, as in monthly_trend.
    """
    orders = shop_order_grain(
        t, ["channel"], measures=["line_total", "line_total_n", "profit"]
    )
    per_channel = orders.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"), *_money_totals(), F.sum("line_total_n").alias("n")
    )
    return per_channel.select(
        "channel",
        "orders",
        round_half_up("rev").alias("revenue"),
        exact_ratio("rev", "n").alias("avg_order_value"),
        percent_of("prof", "rev").alias("margin_pct"),
    ).orderBy(F.desc("revenue"), F.asc("channel"))


def payment_mix_by_city(t: ShopTables) -> DataFrame:
    """Share of delivered orders per payment method within each order city.

    Lines are not read, so delivered orders without lines count.
    """
    counts = (
        delivered_headers(t.order_headers, ["city", "payment_method"])
        .groupBy("city", "payment_method")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return with_share(counts, "orders", "pct_in_city", by=["city"]).orderBy(
        F.asc("city"), F.desc("orders"), F.asc("payment_method")
    )


def category_revenue_share(t: ShopTables) -> DataFrame:
    """Each line category's delivered revenue and its share of the total."""
    rows = shop_order_grain(
        t, line_keys=["category"], measures=["line_total"]
    )
    per_cat = rows.groupBy("category").agg(F.sum("line_total").alias("rev"))
    return per_cat.select(
        "category",
        round_half_up("rev").alias("revenue"),
        percent_of(F.col("rev"), F.sum("rev").over(Window.partitionBy())).alias("pct_of_revenue"),
    ).orderBy(F.desc("revenue"), F.asc("category"))


def returns_by_category(t: ShopTables) -> DataFrame:
    """Return rate and returned value per line category, over every status."""
    rows = shop_order_grain(
        t,
        header_columns=["status"],
        line_keys=["category"],
        measures=["line_total"],
        status=None,
    )
    returned = F.col("status") == F.lit(model.RETURNED)
    per_cat = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(returned, F.lit(1))).alias("returned_orders"),
        F.sum(F.when(returned, F.col("line_total"))).alias("returned_rev"),
    )
    return per_cat.select(
        "category",
        "orders",
        "returned_orders",
        percent_of("returned_orders", "orders").alias("return_rate_pct"),
        F.coalesce(round_half_up("returned_rev"), F.lit(0.0)).alias("returned_value"),
    ).orderBy(F.desc("return_rate_pct"), F.asc("category"))


def quarterly_revenue_share(t: ShopTables) -> DataFrame:
    """Delivered revenue per calendar quarter and its share of that year."""
    orders = shop_order_grain(
        t, ["order_date"], measures=["line_total"]
    ).where(F.col("order_date").isNotNull())
    per_q = orders.groupBy(
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
    ).agg(F.sum("line_total").alias("rev"))
    return per_q.select(
        "year",
        "quarter",
        round_half_up("rev").alias("revenue"),
        percent_of(F.col("rev"), F.sum("rev").over(Window.partitionBy("year"))).alias(
            "pct_of_year"
        ),
    ).orderBy("year", "quarter")


def city_ranking(t: ShopTables) -> DataFrame:
    """Order cities ranked by buyers and by revenue (1 the largest, ties share)."""
    per_city = _city_totals(t)
    every = Window.partitionBy()
    return per_city.select(
        "city",
        "customers",
        round_half_up("rev").alias("revenue"),
        F.rank().over(every.orderBy(F.desc("customers"))).alias("customer_rank"),
        F.rank().over(every.orderBy(F.desc_nulls_last("rev"))).alias("revenue_rank"),
    ).orderBy("revenue_rank", "city")


def payment_mix_by_tier(t: ShopTables) -> DataFrame:
    """Share of each payment method among delivered orders per city tier,
    plus an ``All`` tier over every order.

    Cities match the tier table exactly as stored; other cities, padded
    or recased spellings and null are ``Unknown``.  Orders are counted per
    city first, so only those few rows meet the tiers.
    """
    per_city = (
        delivered_headers(t.order_headers, ["city", "payment_method"])
        .groupBy("city", "payment_method")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    tier = F.coalesce("tier", F.lit(model.UNKNOWN)).alias("tier")
    placed = per_city.join(t.city_tiers.select("city", "tier"), "city", "left")
    by_tier = placed.groupBy(tier, "payment_method").agg(F.sum("n").alias("orders"))
    overall = per_city.groupBy("payment_method").agg(F.sum("n").alias("orders"))
    rows = by_tier.unionByName(overall.select(F.lit("All").alias("tier"), "payment_method", "orders"))
    return with_share(rows, "orders", "pct_in_tier", by=["tier"]).orderBy(
        F.asc("tier"), F.desc("orders"), F.asc("payment_method")
    )


def revenue_cube(t: ShopTables) -> DataFrame:
    """Delivered revenue, profit and orders by month, order city and line
    category, with every roll-up level (month, city), (month) and ().

    grouping_level counts the rolled-up keys; a rolled-up key is null.
    The full level counts (order, category) rows; the roll-ups are taken
    from one row per order, so no level needs an exact distinct count.
    """
    rows = shop_order_grain(
        t,
        header_columns=["order_date", "city"],
        line_keys=["category"],
        measures=["line_total", "profit"],
    ).select("order_id", month_of("order_date").alias("month"), "city", "category", "line_total", "profit")
    totals = [
        F.count(F.lit(1)).alias("orders"),
        F.sum("line_total").alias("rev"),
        F.sum("profit").alias("prof"),
    ]
    full = rows.groupBy("month", "city", "category").agg(*totals).select(
        "month", "city", "category", F.lit(0).alias("grouping_level"), "orders", "rev", "prof"
    )
    per_order = rows.groupBy("order_id", "month", "city").agg(
        F.sum("line_total").alias("line_total"), F.sum("profit").alias("profit")
    )
    upper = per_order.rollup("month", "city").agg(
        (F.lit(1) + F.grouping("month") + F.grouping("city")).alias("grouping_level"), *totals
    ).select(
        "month", "city", F.lit(None).cast("string").alias("category"), "grouping_level", "orders", "rev", "prof"
    )
    return full.unionByName(upper).select(
        "month",
        "city",
        "category",
        F.col("grouping_level").cast("int").alias("grouping_level"),
        "orders",
        as_double("rev").alias("revenue"),
        as_double("prof").alias("profit"),
    )


def month_over_month_growth(t: ShopTables) -> DataFrame:
    """Revenue per month, the previous calendar month's revenue and growth."""
    orders = shop_order_grain(
        t, ["order_date"], measures=["line_total"]
    ).where(F.col("order_date").isNotNull())
    per_month = orders.groupBy(F.trunc("order_date", "month").alias("m")).agg(
        F.sum("line_total").alias("rev")
    )
    previous = per_month.select(
        F.add_months("m", 1).alias("m"), F.col("rev").alias("prev")
    )
    joined = per_month.join(previous, "m", "left")
    return joined.select(
        month_of("m").alias("month"),
        as_double("rev").alias("revenue"),
        as_double("prev").alias("prev_revenue"),
        percent_of(F.col("rev") - F.col("prev"), F.col("prev")).alias("growth_pct"),
    ).orderBy("month")


def top_products_per_category(t: ShopTables, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by delivered revenue in each
    catalogue category (null is its own category)."""
    per_product = _product_totals(t).join(
        t.products.select("product_id", "product_name", "category"), "product_id"
    )
    ranked = top_k_per_group(
        per_product,
        ["category"],
        [F.desc_nulls_last("rev"), F.asc("product_id")],
        k,
        salt_key=["product_id"],
    )
    return ranked.select(
        "category",
        F.col("rank").cast("int").alias("rank"),
        "product_id",
        "product_name",
        "units",
        as_double("rev").alias("revenue"),
    )


def product_return_rates(t: ShopTables) -> DataFrame:
    """How often each product's orders come back, over orders of every status."""
    rows = shop_order_grain(
        t,
        header_columns=["status"],
        line_keys=["product_id"],
        measures=["quantity"],
        status=None,
    ).where(F.col("product_id").isNotNull())
    returned = F.col("status") == F.lit(model.RETURNED)
    per_product = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(returned, F.lit(1))).alias("returned_orders"),
        F.sum(F.when(returned, F.col("quantity"))).alias("returned_units"),
    )
    names = t.products.select("product_id", "product_name")
    return per_product.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        "orders",
        "returned_orders",
        F.coalesce(F.col("returned_units").cast("bigint"), F.lit(0).cast("bigint")).alias(
            "returned_units"
        ),
        percent_of("returned_orders", "orders").alias("return_rate_pct"),
    )


def basket_size_distribution(t: ShopTables) -> DataFrame:
    """Delivered orders by number of lines (0 for none), with units and share."""
    per_order = order_grain(t.order_items, measures=["lines", "quantity"])
    orders = delivered_headers(t.order_headers).join(per_order, "order_id", "left")
    sizes = orders.groupBy(F.coalesce("lines", F.lit(0)).cast("int").alias("basket_lines")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units")
    )
    sizes = sizes.select(
        "basket_lines", "orders", F.coalesce(F.col("units").cast("bigint"), F.lit(0).cast("bigint")).alias("units")
    )
    return with_share(sizes, "orders", "pct_of_orders").orderBy("basket_lines")


def payment_method_trend(t: ShopTables) -> DataFrame:
    """Monthly share of each payment method among delivered orders."""
    orders = delivered_headers(t.order_headers, ["order_date", "payment_method"]).where(
        F.col("order_date").isNotNull()
    )
    counts = orders.groupBy(month_of("order_date").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return with_share(counts, "orders", "pct_in_month", by=["month"]).orderBy(
        F.asc("month"), F.desc("orders"), F.asc("payment_method")
    )


def order_value_distribution(t: ShopTables) -> DataFrame:
    """Delivered orders, revenue and share per order value band."""
    orders = shop_order_grain(
        t, measures=["line_total"]
    ).where(F.col("line_total").isNotNull())
    bands = orders.groupBy(order_value_band("line_total").alias("value_band")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("line_total").alias("rev")
    )
    bands = bands.select("value_band", "orders", as_double("rev").alias("revenue"))
    return with_share(bands, "orders", "pct_of_orders").orderBy("value_band")


def status_rates_by_channel_month(t: ShopTables) -> DataFrame:
    """Return and cancellation rates of all orders by month and channel."""
    orders = headers(t.order_headers, ["order_date", "channel", "status"]).where(
        F.col("order_date").isNotNull()
    )
    counts = orders.groupBy(month_of("order_date").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == F.lit(model.RETURNED), F.lit(1))).alias("returned"),
        F.count(F.when(F.col("status") == F.lit(model.CANCELLED), F.lit(1))).alias("cancelled"),
    )
    return counts.select(
        "month",
        "channel",
        "orders",
        percent_of("returned", "orders").alias("returned_pct"),
        percent_of("cancelled", "orders").alias("cancelled_pct"),
    ).orderBy("month", "channel")


def discount_band_by_category(t: ShopTables) -> DataFrame:
    """Orders, revenue and margin per (line category, discount band)."""
    rows = shop_order_grain(
        t,
        line_keys=["category", discount_band("discount_pct").alias("discount_band")],
        measures=["line_total", "profit"],
        extra_columns=["discount_pct"],
    )
    per_cell = rows.groupBy("category", "discount_band").agg(
        F.count(F.lit(1)).alias("orders"), *_money_totals()
    )
    return per_cell.select(
        "category",
        "discount_band",
        "orders",
        round_half_up("rev").alias("revenue"),
        percent_of("prof", "rev").alias("margin_pct"),
    ).orderBy("category", "discount_band")


def loss_making_products(t: ShopTables) -> DataFrame:
    """Products whose delivered lines lose money overall, worst first."""
    losing = _product_totals(t).where(F.col("prof") < 0)
    names = t.products.select("product_id", "product_name")
    return losing.join(names, "product_id", "left").select(
        "product_id",
        "product_name",
        "lines",
        "units",
        as_double("rev").alias("revenue"),
        as_double("prof").alias("profit"),
    ).orderBy(F.asc("profit"), F.asc("product_id"))


def price_realisation(t: ShopTables) -> DataFrame:
    """Share of list price each product realises on delivered lines."""
    rows = shop_order_grain(
        t,
        line_keys=["product_id"],
        measures=["line_total", "quantity"],
        line_filter=F.col("quantity").isNotNull() & F.col("line_total").isNotNull(),
    )
    per_product = rows.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("realised")
    )
    return per_product.join(t.products.select("product_id", "price"), "product_id").select(
        "product_id",
        as_double("price").alias("list_price"),
        F.col("units").cast("bigint").alias("units"),
        as_double(F.col("price") * F.col("units")).alias("list_value"),
        as_double("realised").alias("realised_value"),
        percent_of(F.col("realised"), F.col("price") * F.col("units")).alias("realised_pct"),
    )


def daily_revenue(t: ShopTables, days: int = 7) -> DataFrame:
    """Delivered revenue, orders and units per day with a trailing total over
    the day and the ``days - 1`` calendar days before it.

    Each day's revenue is sent to the days whose trailing total includes
    it and summed there, so the trailing total is an ordinary aggregate
    instead of one window running over every day in a single task; days
    without sales add nothing.
    """
    orders = shop_order_grain(
        t, ["order_date"], measures=["line_total", "quantity"]
    ).where(F.col("order_date").isNotNull())
    per_day = orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("rev"),
    )
    spread = per_day.select(
        "order_date", "rev", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    ).select(F.date_add("order_date", F.col("ahead")).alias("order_date"), "rev")
    trailing = spread.groupBy("order_date").agg(F.sum("rev").alias("rev_window"))
    return per_day.join(trailing, "order_date").select(
        "order_date",
        "orders",
        "units",
        as_double("rev").alias("revenue"),
        as_double("rev_window").alias("revenue_7d"),
    ).orderBy("order_date")


def abc_product_classes(t: ShopTables) -> DataFrame:
    """Products classed A, B or C by the share of delivered revenue of the
    products ranked ahead of them (below 0.80 is A, below 0.95 is B)."""
    rows = shop_order_grain(
        t,
        line_keys=["product_id"],
        measures=["line_total"],
        line_filter=F.col("product_id").isNotNull() & F.col("line_total").isNotNull(),
    )
    per_product = rows.groupBy("product_id").agg(F.sum("line_total").alias("rev"))
    ranked = running_total(per_product, [F.desc("rev"), F.asc("product_id")], "rev")
    before = F.when(
        F.col("grand_total") != 0,
        as_double(F.col("running") - F.col("rev")) / as_double("grand_total"),
    )
    return ranked.select(
        "product_id", as_double("rev").alias("revenue"), before.alias("share_before")
    ).withColumn(
        "abc_class",
        F.when(F.col("share_before") < 0.80, "A").when(F.col("share_before") < 0.95, "B").otherwise("C"),
    )


def revenue_change_drivers(
    t: ShopTables,
    base_from: str = "2023-07-01",
    base_to: str = "2023-09-30",
    new_from: str = "2023-10-01",
    new_to: str = "2023-12-31",
) -> DataFrame:
    """Why each line category's delivered revenue changed from one period to another.

    Per product sold in both periods, with q units, list price u and achieved
    price a per unit: volume_effect (q1 - q0) * a0, price_effect q1 * (u1 - u0)
    and discount_effect q1 * ((a1 - u1) - (a0 - u0)).  A product sold in one
    period only adds its revenue to range_effect, negative if it has gone.  The
    effects of a category add up to its change in revenue before they are
    rounded to 2 places.  Only lines with a price, a total and a positive
    quantity count; both ends of a period (order_date) are included.

    Lines are summed per order first, then per product, so neither a huge
    order nor a best-seller meets in one task.
    """
    priced = F.col("unit_price").isNotNull() & F.col("line_total").isNotNull() & (F.col("quantity") > 0)
    lines = distinct_lines(t.order_items.where(priced), ["category", "product_id", "quantity", "unit_price", "line_total"])
    per_order = lines.groupBy("order_id", "category", "product_id").agg(
        F.sum("quantity").alias("q"), F.sum(F.col("unit_price") * F.col("quantity")).alias("u"), F.sum("line_total").alias("a")
    )
    in_base = F.col("order_date").between(date_literal(base_from), date_literal(base_to))
    in_new = F.col("order_date").between(date_literal(new_from), date_literal(new_to))
    orders = delivered_headers(t.order_headers.where(in_base | in_new), ["order_date"])
    sums = [
        F.coalesce(F.sum(F.when(period, F.col(x))), F.lit(0)).cast("decimal(24,2)").alias(f"{x}{i}")
        for i, period in enumerate([in_base, in_new])
        for x in "qua"
    ]
    q0, u0, a0, q1, u1, a1 = (F.col(x) for x in ("q0", "u0", "a0", "q1", "u1", "a1"))
    # What q1 units would have brought at the prices of the base period, to 12 places or more.
    at_base = lambda amount: (amount * q1).cast("decimal(26,2)") / F.when(q0 > 0, q0).cast("decimal(11,0)")
    both = (q0 > 0) & (q1 > 0)
    effects = {
        "volume_effect": F.when(both, at_base(a0) - a0),
        "price_effect": F.when(both, u1 - at_base(u0)),
        "discount_effect": F.when(both, (a1 - u1) - at_base(a0 - u0)),
        "range_effect": F.when(~both, a1 - a0),
    }
    products = per_order.join(orders, "order_id").groupBy("category", "product_id").agg(*sums)
    products = products.select("category", "a0", "a1", *[F.coalesce(e, F.lit(0)).alias(name) for name, e in effects.items()])
    return (
        products.groupBy("category")
        .agg(
            round_half_up(F.sum("a0"), 2).alias("base_revenue"),
            round_half_up(F.sum("a1"), 2).alias("new_revenue"),
            *[round_half_up(F.sum(name), 2).alias(name) for name in effects],
        )
        .orderBy("category")
    )


def city_gap_drivers(t: ShopTables) -> DataFrame:
    """Why each city's delivered revenue lies above or below the average city's.

    The gap is split in steps, each of which brings in one more of the city's own
    numbers: its buyers (at the revenue per buyer of all cities), its orders,
    its units, the categories of those units, and at last the prices it gets.
    The effects add up to the gap before they are rounded to 2 places.

    An order belongs to the city of city_tiers that it names in any case, with
    or without white space around it; other orders are left out.  Only lines
    with a total and a positive quantity, of orders with a customer, count.
    Every city of city_tiers has a row.
    """
    label = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    sold = F.col("line_total").isNotNull() & (F.col("quantity") > 0)
    lines = distinct_lines(t.order_items.where(sold), ["category", "quantity", "line_total"])
    per_order = lines.groupBy("order_id", "category").agg(F.sum("quantity").alias("q"), F.sum("line_total").alias("a"))
    cities = t.city_tiers.select("city", label("city").alias("place")).distinct()
    heads = delivered_headers(t.order_headers.where("customer_id IS NOT NULL"), ["customer_id", "city"])
    heads = heads.select("order_id", "customer_id", label("city").alias("place")).join(cities, "place").drop("place")
    rows = per_order.join(heads, "order_id")

    amount, number = "decimal(24,2)", "decimal(11,0)"
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    # ``part`` of ``whole``'s units, each at the mean of ``value``; to 12 places or more.
    at_mean = lambda part, value, whole: F.coalesce(
        (part * value).cast("decimal(26,2)") / F.when(whole != 0, whole).cast(number), F.lit(0)
    )
    mixed = rows.groupBy("city", "category").agg(total("q", number).alias("q"), total("a", amount).alias("a"))
    of_category = Window.partitionBy("category")
    expected = at_mean(F.col("q"), F.sum("a").over(of_category).cast(amount), F.sum("q").over(of_category).cast(number))
    money = mixed.select("city", "q", "a", expected.alias("e")).groupBy("city").agg(
        total("q", number).alias("u"), total("a", amount).alias("r"), F.sum("e").alias("e")
    )
    people = rows.groupBy("order_id", "city", "customer_id").agg(F.lit(1)).groupBy("city").agg(
        F.count(F.lit(1)).alias("o"), F.count_distinct("customer_id").alias("b")
    )
    # One row for each city, so the totals over all of them are small work.
    table = cities.select("city").join(money, "city", "left").join(people, "city", "left")
    table = table.select("city", *[F.coalesce(c, F.lit(0)).cast(amount if c == "r" else number).alias(c) for c in "bour"], F.coalesce("e", F.lit(0)).alias("e"))
    every = Window.partitionBy()
    over_all = lambda c, kind: F.sum(c).over(every).cast(kind)
    revenue = over_all("r", amount)
    table = table.select(
        "city",
        "r",
        "e",
        at_mean(F.lit(1).cast(number), revenue, F.count(F.lit(1)).over(every)).alias("average"),
        *[at_mean(F.col(c), revenue, over_all(c, number)).alias(f"by_{c}") for c in "bou"],
    )
    # The quotients end after 12 places or more; rounding to 9 first restores exact halves.
    cents = lambda c: round_half_up(F.round(c, 9), 2)
    effects = {
        "gap": F.col("r") - F.col("average"),
        "buyers_effect": F.col("by_b") - F.col("average"),
        "frequency_effect": F.col("by_o") - F.col("by_b"),
        "basket_effect": F.col("by_u") - F.col("by_o"),
        "mix_effect": F.col("e") - F.col("by_u"),
        "price_effect": F.col("r") - F.col("e"),
    }
    return table.select("city", as_double("r").alias("revenue"), *[cents(c).alias(n) for n, c in effects.items()]).orderBy("city")


def discount_response(t: ShopTables) -> DataFrame:
    """Whether deeper discounts bring each line category enough extra units to pay for themselves.

    For every product and month, the log of its share of the category's units is
    compared with its mean discount.  The slope within products, in percent,
    is units_gain_pct: the extra units that one more point of discount brings.
    needed_gain_pct is the gain that would keep the profit as it is, and
    pays_off says whether the first reaches the second.  The gain is null if no
    product's discount ever changed, the need if a further point would leave
    no profit.  Only complete lines with a positive quantity count.
    """
    complete = F.col("quantity") > 0
    for column in ("product_id", "category", "unit_price", "discount_pct", "profit"):
        complete &= F.col(column).isNotNull()
    lines = distinct_lines(
        t.order_items.where(complete), ["product_id", "category", "quantity", "unit_price", "discount_pct", "profit"]
    )
    per_order = lines.groupBy("order_id", "category", "product_id").agg(
        F.sum("quantity").alias("q"),
        F.sum(F.col("discount_pct") * F.col("quantity")).alias("d"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("listed"),
        F.sum("profit").alias("profit"),
    )
    orders = delivered_headers(t.order_headers.where("order_date IS NOT NULL"), ["order_date"])
    months = per_order.join(orders, "order_id").groupBy("category", "product_id", month_of("order_date").alias("month")).agg(
        *[F.sum(c).alias(c) for c in ("q", "d", "listed", "profit")]
    )
    units = months.groupBy("category", "month").agg(F.sum("q").alias("all_q"))
    points = months.join(units, ["category", "month"]).select(
        "category",
        "product_id",
        (as_double("d") / as_double("q")).alias("x"),
        F.ln(as_double("q") / as_double("all_q")).alias("y"),
        "listed",
        "profit",
    )
    n, varies = F.count(F.lit(1)), F.min("x") < F.max("x")
    products = points.groupBy("category", "product_id").agg(
        n.alias("n"),
        F.when(varies, F.covar_pop("x", "y") * n).alias("xy"),
        F.when(varies, F.var_pop("x") * n).alias("xx"),
        F.sum("listed").alias("listed"),
        F.sum("profit").alias("profit"),
    )
    left = F.sum("profit") - F.sum("listed") / 100
    found = products.groupBy("category").agg(
        F.sum("n").alias("product_months"),
        (100 * F.sum("xy") / F.sum("xx")).alias("units_gain_pct"),
        F.when(left > 0, as_double(F.sum("listed")) / as_double(left)).alias("needed_gain_pct"),
    )
    return found.withColumn("pays_off", F.col("units_gain_pct") >= F.col("needed_gain_pct")).orderBy("category")
