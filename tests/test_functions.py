"""Boundary cases of the rule and rounding expressions."""

from __future__ import annotations

from decimal import Decimal as D
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.functions import (
    age_band,
    discount_band,
    exact_ratio,
    ladder_score,
    order_value_band,
    percent_of,
    round_half_up,
    segment_name,
)


def _eval(spark, values, expr, schema):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_discount_bands(spark):
    values = [D("0"), D("1"), D("10"), D("11"), D("20"), D("-1"), D("0.5"), D("10.5"), D("20.01"), None]
    got = _eval(spark, values, discount_band, "x decimal(5,2)")
    assert got == ["0% (No Discount)", "1-10%", "1-10%", "11-20%", "11-20%"] + ["20%+"] * 5


def test_recency_ladder(spark):
    values = [-1, 30, 31, 60, 61, 120, 121, 180, 181, None]
    got = _eval(spark, values, lambda c: ladder_score(c, model.RECENCY_CUTS, True), "x int")
    assert got == [5, 5, 4, 4, 3, 3, 2, 2, 1, 1]


def test_frequency_ladder(spark):
    got = _eval(spark, [1, 2, 3, 4, 5, 7, 8], lambda c: ladder_score(c, model.FREQUENCY_CUTS, False), "x int")
    assert got == [1, 2, 3, 3, 4, 4, 5]


def test_monetary_ladder_scores_rounded_spend(spark):
    spend = [D("4999.49"), D("4999.50"), D("9999"), D("10000"), D("19999"), D("20000"), D("49999"), D("50000"), None]
    got = _eval(
        spark, spend, lambda c: ladder_score(F.round(c, 0), model.MONETARY_CUTS, False), "x decimal(18,2)"
    )
    assert got == [1, 2, 2, 3, 3, 4, 4, 5, 1]


def test_segment_names(spark):
    got = _eval(spark, [3, 4, 5, 6, 7, 9, 10, 12, 13, 15], segment_name, "x int")
    assert got == ["Lost", "Lost", "At Risk", "At Risk", "Potential Loyalists", "Potential Loyalists",
                   "Loyal Customers", "Loyal Customers", "Champions", "Champions"]


def test_age_and_value_bands(spark):
    ages = _eval(spark, [None, 17, 18, 24, 25, 54, 55, 100, 101, -3], age_band, "x int")
    assert ages == ["Unknown", "Unknown", "18-24", "18-24", "25-34", "45-54", "55-100", "55-100", "Unknown", "Unknown"]
    values = [D("-5"), D("499.99"), D("500"), D("1999.99"), D("2000"), D("5000"), D("19999.99"), D("20000")]
    got = _eval(spark, values, order_value_band, "x decimal(18,2)")
    assert got == ["under 500", "under 500", "500-1999", "500-1999", "2000-4999", "5000-19999", "5000-19999", "20000+"]


def test_rounding_half_away_from_zero(spark):
    got = _eval(spark, [D("2.5"), D("-2.5"), D("0.49")], lambda c: round_half_up(c), "x decimal(18,2)")
    assert got == [3.0, -3.0, 0.0]


def test_zero_divisor_is_null(spark):
    df = spark.createDataFrame([(D("5"), D("0")), (D("5"), None), (None, D("1"))], "n decimal(18,2), d decimal(18,2)")
    assert [r[0] for r in df.select(percent_of("n", "d")).collect()] == [None, None, None]


def _exact(n: Fraction, d: Fraction, places: int, factor: int) -> float:
    q = Fraction(factor) * n / d * 10**places
    whole = int(abs(q) + Fraction(1, 2))
    return (whole if q >= 0 else -whole) / 10**places


cents = st.integers(min_value=-10**13, max_value=10**13)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(cents, cents.filter(lambda v: v != 0)), min_size=1, max_size=20),
       st.sampled_from([(0, 1), (1, 100), (1, 1)]))
def test_exact_ratio_matches_fractions(spark, pairs, rule):
    places, factor = rule
    rows = [(D(n) / 100, D(d) / 100) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(exact_ratio("n", "d", places, factor)).collect()]
    want = [_exact(Fraction(n, 100), Fraction(d, 100), places, factor) for n, d in pairs]
    assert got == pytest.approx(want, rel=0, abs=0)
