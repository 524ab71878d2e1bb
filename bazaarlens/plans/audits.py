"""Data quality audits that gate the loads.

Each audit is a few aggregates per table.  Where a child table is checked
against a parent, the child's keys are counted first (``groupBy(key)``,
combined map-side), so a key on a tenth of all lines is one row by the
time it is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens import model
from bazaarlens.operators import distinct_by_key
from bazaarlens.sources import ShopTables

AUDITED_TABLES = ("customers", "products", "order_headers", "order_items", "order_updates", "city_tiers")

# (child table, child column, parent table, parent column)
RELATIONSHIPS = (
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_updates", "order_id", "order_headers", "order_id"),
)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, exact distinct non-null values per column, and repeated rows.

    One scan of the table turns every row into (column, value) pairs, with
    values as text (one-to-one for every column type here, so distinct
    counts stay exact; instants as numbers, whatever the time zone).
    Grouping the pairs, combined map-side, gives each column's values with
    their counts; a second, small aggregate gives rows, nulls and distinct
    values per column.  Repeated rows are all rows less the distinct whole
    rows.
    """
    whole = df.distinct().agg(F.count(F.lit(1))).scalar()
    instants = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.unix_micros(c) if c in instants else F.col(c)).cast("string").alias("v"),
                )
                for c in df.columns
            ]
        )
    )
    values = (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.v")
        .groupBy("column_name", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = values.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("v").cast("bigint").alias("distinct_count"),
    )
    # Every column gets a row, also when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(per_column, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("null_count", zero).alias("null_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count"),
        (F.coalesce("row_count", zero) - whole).cast("bigint").alias("repeated_rows"),
    )


def data_quality_audit(t: ShopTables) -> DataFrame:
    """Column profile of every raw table, repeated rows included."""
    profiles = [profile_table(getattr(t, name), name) for name in AUDITED_TABLES]
    return reduce(DataFrame.unionByName, profiles)


def _key_counts(t: ShopTables, table: str, column: str) -> DataFrame:
    _, key = model.TABLES[table]
    rows = distinct_by_key(getattr(t, table).select(key, column), key)
    return rows.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))


def referential_integrity_audit(t: ShopTables) -> DataFrame:
    """Per relationship: distinct child rows with a key, orphans whose key
    has no parent, and child rows with a null key."""
    results = []
    for child, column, parent, parent_column in RELATIONSHIPS:
        counts = _key_counts(t, child, column)
        parents = getattr(t, parent).select(F.col(parent_column).alias("k")).distinct()
        parents = parents.withColumn("_found", F.lit(True))
        joined = counts.join(parents, "k", "left")
        has_key = F.col("k").isNotNull()
        results.append(
            joined.agg(
                F.coalesce(F.sum(F.when(has_key, F.col("n"))), F.lit(0)).alias("child_rows"),
                F.coalesce(
                    F.sum(F.when(has_key & F.col("_found").isNull(), F.col("n"))), F.lit(0)
                ).alias("orphan_rows"),
                F.coalesce(F.sum(F.when(~has_key, F.col("n"))), F.lit(0)).alias("null_keys"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.col("child_rows").cast("bigint"),
                F.col("orphan_rows").cast("bigint"),
                F.col("null_keys").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, results)


_CHECKED = T.DecimalType(38, 2)


def _line_checks() -> dict[str, tuple[Column, Column, Column]]:
    """Expected and stored value of each check, and whether they differ.

    A check with a null input is not made.
    """
    q = F.col("quantity")
    expected = {
        "line_total": (F.col("sale_price") * q).cast(_CHECKED),
        "profit": (F.col("line_total") - F.col("cost_price") * q).cast(_CHECKED),
    }
    return {
        name: (value, F.col(name), F.coalesce(value != F.col(name), F.lit(False)))
        for name, value in expected.items()
    }


def line_checks(order_items: DataFrame) -> DataFrame:
    """Every failed arithmetic check of a distinct line, in exact decimals.

    'line_total' fails when line_total differs from sale_price x quantity;
    'profit' fails when profit differs from line_total - cost_price x
    quantity.  Only failures are searched for re-sent copies.
    """
    found = [
        F.when(failed, F.struct(F.lit(name).alias("check_name"), value.alias("expected"), stored.alias("stored")))
        for name, (value, stored, failed) in _line_checks().items()
    ]
    exploded = order_items.select("item_id", "order_id", F.explode(F.array_compact(F.array(*found))).alias("c"))
    return exploded.select("item_id", "order_id", "c.check_name", "c.expected", "c.stored").distinct()


def line_arithmetic_check(t: ShopTables) -> DataFrame:
    """Order lines whose stored totals disagree with price, quantity and cost."""
    return line_checks(t.order_items)


def clean_lines(order_items: DataFrame) -> DataFrame:
    """Distinct lines that fail no check, for a table of trusted lines."""
    failed = reduce(Column.__or__, [failed for _, _, failed in _line_checks().values()])
    return distinct_by_key(order_items.where(~failed), "item_id")


def category_mismatch_audit(t: ShopTables) -> DataFrame:
    """Lines whose recorded category differs from the catalogue's, by pair."""
    lines = distinct_by_key(
        t.order_items.select("item_id", "product_id", "category", "line_total"), "item_id"
    ).where(F.col("category").isNotNull())
    per_product = lines.groupBy("product_id", F.col("category").alias("line_category")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("line_total").alias("total")
    )
    catalogue = t.products.select("product_id", F.col("category").alias("product_category"))
    mismatched = per_product.join(catalogue, "product_id").where(
        F.col("product_category").isNotNull() & (F.col("line_category") != F.col("product_category"))
    )
    return mismatched.groupBy("line_category", "product_category").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.sum("total").cast("double").alias("line_total"),
    )
