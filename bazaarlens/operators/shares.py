"""Shares of a total over already-aggregated rows.

The windows here have no ordering and run after a ``groupBy``, so they
see one row per group (a handful of statuses, cities or segments), never
raw lines.  An unpartitioned window moves its rows to a single task,
which is only acceptable because of that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarlens.functions.numeric import percent_of


def total_over(measure: str | Column, by: Sequence[str] = ()) -> Column:
    """The sum of ``measure`` over the partition ``by`` (or all rows)."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return F.sum(m).over(Window.partitionBy(*by))


def with_share(
    df: DataFrame, measure: str, name: str, by: Sequence[str] = (), places: int = 1
) -> DataFrame:
    """Add ``name`` = 100 x measure / the partition's total, rounded half up."""
    return df.withColumn(name, percent_of(F.col(measure), total_over(measure, by), places))
