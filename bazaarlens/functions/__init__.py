"""Column expressions: exact rounding, calendar keys and rule-based labels."""

from bazaarlens.functions.dates import date_literal, days_between, month_of, utc_date
from bazaarlens.functions.labels import (
    age_band,
    band_by_floor,
    band_by_range,
    discount_band,
    ladder_score,
    order_value_band,
    segment_name,
)
from bazaarlens.functions.numeric import (
    as_double,
    exact_ratio,
    percent_of,
    round_half_up,
)

__all__ = [
    "age_band",
    "as_double",
    "band_by_floor",
    "band_by_range",
    "date_literal",
    "days_between",
    "discount_band",
    "exact_ratio",
    "ladder_score",
    "month_of",
    "order_value_band",
    "percent_of",
    "round_half_up",
    "segment_name",
    "utc_date",
]
