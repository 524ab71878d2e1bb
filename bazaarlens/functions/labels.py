"""Rule tables turned into ``CASE WHEN`` chains.

Each builder folds a small, ordered rule list into one expression, so the
labels are computed inside whole-stage code generation with no UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarlens import model


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_by_range(
    c: Column | str, bands: Sequence[tuple[str, float, float]], default: str
) -> Column:
    """Label by inclusive ``low <= value <= high`` ranges, first match wins.

    Values between ranges, outside them or null get ``default``.
    """
    value = _col(c)
    expr = None
    for label, low, high in bands:
        cond = value.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def band_by_floor(c: Column | str, floors: Sequence[tuple[float, str]], default: str) -> Column:
    """Label by the first ``value >= floor`` rule; lower values get ``default``."""
    value = _col(c)
    expr = None
    for floor, label in floors:
        cond = value >= floor
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def ladder_score(c: Column | str, cuts: Sequence[float], lower_is_better: bool) -> Column:
    """Score 5, 4, 3, 2 down a ladder of cuts, else 1 (null scores 1).

    With ``lower_is_better`` a value scores at a cut when ``value <= cut``,
    otherwise when ``value >= cut``.
    """
    value = _col(c)
    expr = None
    for score, cut in zip(range(len(cuts) + 1, 1, -1), cuts):
        cond = value <= cut if lower_is_better else value >= cut
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return (F.lit(1) if expr is None else expr.otherwise(F.lit(1))).cast("int")


def discount_band(c: Column | str = "discount_pct") -> Column:
    """The discount band of a line's ``discount_pct``."""
    return band_by_range(c, model.DISCOUNT_BANDS, model.DISCOUNT_DEFAULT)


def age_band(c: Column | str = "age") -> Column:
    """The customer age band; null and implausible ages are Unknown."""
    return band_by_range(c, model.AGE_BANDS, model.UNKNOWN)


def order_value_band(c: Column | str = "order_value") -> Column:
    """The order value band by inclusive lower bound."""
    return band_by_floor(c, model.ORDER_VALUE_BANDS, model.ORDER_VALUE_DEFAULT)


def segment_name(total_score: Column | str) -> Column:
    """RFM segment name from the total of the three scores."""
    return band_by_floor(total_score, model.SEGMENT_RULES, model.SEGMENT_DEFAULT)
