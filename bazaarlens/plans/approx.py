"""Approximate reports: sketches where an exact answer costs a shuffle of
every distinct value, exact aggregates where those are already cheap.

* Distinct buyers per month use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, well inside a 5% bound.
* Order value percentiles use ``percentile_approx`` (a mergeable quantile
  sketch) with a rank error of at most 1/accuracy of the orders.
* Quintile RFM scores compare each buyer with approximate quintile
  boundaries instead of ranking every buyer globally.
* Heavy-hitter products are an exact ``groupBy`` combined map-side: the
  per-product totals are as cheap as any sketch and need no error budget.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.config import checkpointed
from bazaarlens.functions import as_double, date_literal, days_between, month_of
from bazaarlens.operators import shop_order_grain
from bazaarlens.sources import ShopTables

BUYER_RSD = 0.01
PERCENTILE_ACCURACY = 100_000
QUINTILE_ACCURACY = 100_000


def approx_monthly_buyers(t: ShopTables, rsd: float = BUYER_RSD) -> DataFrame:
    """Estimated distinct delivered buyers per month (dated orders, known buyers).

    Re-sent headers stay in: a sketch of distinct buyers ignores copies.
    """
    orders = t.order_headers.where(
        (F.col("status") == model.DELIVERED) & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return (
        orders.groupBy(month_of("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers"))
        .orderBy("month")
    )


def approx_order_value_percentiles(
    t: ShopTables, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Exact order count and approximate median, p90 and p99 order value per month."""
    orders = shop_order_grain(
        t, ["order_date"], measures=["line_total"]
    ).where(F.col("order_date").isNotNull() & F.col("line_total").isNotNull())
    q = F.percentile_approx(F.col("line_total"), [0.5, 0.9, 0.99], accuracy)
    per_month = orders.groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    return per_month.select(
        "month",
        "orders",
        as_double(F.col("q")[0]).alias("p50"),
        as_double(F.col("q")[1]).alias("p90"),
        as_double(F.col("q")[2]).alias("p99"),
    ).orderBy("month")


def approx_top_products(t: ShopTables, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all delivered units, with their units."""
    rows = shop_order_grain(
        t,
        line_keys=["product_id"],
        measures=["quantity"],
        line_filter=F.col("product_id").isNotNull() & F.col("quantity").isNotNull(),
    )
    per_product = rows.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = per_product.agg(F.sum("units")).scalar()
    return per_product.where(F.col("units") >= total * F.lit(share)).select(
        "product_id", F.col("units").cast("double").alias("est_units")
    )


def _quintile_score(x: Column, cuts: list) -> Column:
    score = F.lit(1)
    for cut in cuts:
        score = score + F.when(x >= F.lit(cut), 1).otherwise(0)
    return F.when(x.isNull(), F.lit(None)).otherwise(score)


def approx_quintile_rfm(
    t: ShopTables, as_of: str | dt.date = model.RFM_AS_OF, accuracy: int = QUINTILE_ACCURACY
) -> DataFrame:
    """RFM scores 1-5 from approximate buyer quintiles (5 is best).

    For a measure x over n buyers, the score is 5 - floor(5 b / n) with b
    the buyers strictly better; null is worst.  Equivalently a buyer gains
    a point for each k in 0.2, 0.4, 0.6, 0.8 where the share of buyers at
    or below them exceeds k, so each score needs only four boundary
    values, read from a quantile sketch of the non-null values.
    """
    orders = shop_order_grain(
        t, ["customer_id", "order_date"], measures=["line_total"]
    ).where(F.col("customer_id").isNotNull())
    buyers = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("line_total").alias("monetary"),
        F.max("order_date").alias("last_order_date"),
    )
    # Higher is better for all three after negating recency.
    buyers = buyers.select(
        "customer_id",
        (-days_between(date_literal(as_of), "last_order_date")).alias("r"),
        F.col("frequency").alias("f"),
        F.col("monetary").alias("m"),
    )
    buyers = checkpointed(buyers)
    counts = buyers.agg(
        F.count(F.lit(1)).alias("n"), F.count("r").alias("r"), F.count("f").alias("f"), F.count("m").alias("m")
    ).first()
    n = counts["n"]
    plans = {}
    for name in ("r", "f", "m"):
        nulls = n - counts[name]
        non_null = counts[name]
        levels, always = [], 0
        for k in (0.2, 0.4, 0.6, 0.8):
            # Share of non-null values that must lie at or below a value for
            # the share of all buyers at or below it to exceed k.
            level = (k * n - nulls) / non_null if non_null else 1.0
            if level < 0:
                always += 1
            elif level < 1:
                levels.append(min(level + 1e-9, 1.0))
        null_score = 5 - (5 * non_null) // n if n else 1
        plans[name] = (levels, always, null_score)
    # One pass over the buyers fetches every boundary (at most twelve values).
    wanted = {name: levels for name, (levels, _, _) in plans.items() if levels}
    bounds = {}
    if wanted:
        row = buyers.agg(
            *[F.percentile_approx(name, levels, accuracy).alias(name) for name, levels in wanted.items()]
        ).first()
        bounds = {name: [c for c in row[name] if c is not None] for name in wanted}
    scores = {}
    for name, (levels, always, null_score) in plans.items():
        cuts = bounds.get(name, [])
        scores[name] = F.coalesce(_quintile_score(F.col(name), cuts) + F.lit(always), F.lit(null_score))
    return buyers.select(
        "customer_id",
        scores["r"].cast("int").alias("r_score"),
        scores["f"].cast("int").alias("f_score"),
        scores["m"].cast("int").alias("m_score"),
    )
