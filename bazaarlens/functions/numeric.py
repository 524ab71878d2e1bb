"""Exact money arithmetic as column expressions.

Money is summed as ``decimal`` so a total never depends on how rows were
partitioned.  Reports round half away from zero: ``round_half_up`` for a
plain decimal, and ``exact_ratio`` for a quotient, which is computed in
whole-number decimal arithmetic so a value such as 12.349999... is never
rounded twice on its way to one decimal place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = T.DecimalType(38, 0)
_CENTS = T.DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    """Cast to double, the type every report uses for money and rates."""
    return _col(c).cast(T.DoubleType())


def round_half_up(c: Column | str, places: int = 0) -> Column:
    """Round a decimal half away from zero and return it as a double."""
    return F.round(_col(c), places).cast(T.DoubleType())


def _whole_units(c: Column) -> Column:
    # Every input has at most two decimal places, so times 100 is a whole number.
    return (c.cast(_CENTS) * F.lit(100)).cast(_WHOLE)


def exact_ratio(num: Column | str, den: Column | str, places: int = 0, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``.

    ``num`` and ``den`` may be decimals with up to two places or integers.
    The result is null when either side is null or ``den`` is zero.  With
    n and d the inputs as whole numbers and m = factor * 10**places:

        q = (2*|n|*m + |d|) div (2*|d|), signed like n/d, then divided by 10**places.
    """
    n = _whole_units(_col(num))
    d = _whole_units(_col(den))
    a = F.abs(n) * F.lit(2 * factor * 10**places).cast(_WHOLE) + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(_WHOLE)
    safe_b = F.when(b == 0, F.lit(1).cast(_WHOLE)).otherwise(b)
    quotient = ((a - a % safe_b) / safe_b).cast(_WHOLE).cast(T.DoubleType())
    sign = F.signum(n) * F.signum(d)
    value = sign * quotient / F.lit(float(10**places))
    return F.when(d != 0, value)


def percent_of(part: Column | str, whole: Column | str, places: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero (null when whole is 0)."""
    return exact_ratio(part, whole, places=places, factor=100)
