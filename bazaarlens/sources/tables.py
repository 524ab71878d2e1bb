"""Typed access to the shop tables.

Tables are read lazily, with their declared schema checked before any
row is touched.  Types are never inferred: Parquet carries its own
schema, which must match, and CSV is read with the declared schema and
``FAILFAST`` so a malformed value stops the job.
"""

from __future__ import annotations

import secrets
from functools import cached_property, reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens import model


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Return ``df`` reduced to the declared columns, or raise SchemaMismatch."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def _stand_in(kind: T.DataType) -> str:
    """SQL for a random value of type `kind` beyond all that a shop would store."""
    number = secrets.randbelow(10**9)
    if isinstance(kind, T.StringType):
        return f"'\U0010ffff{number}'"
    if isinstance(kind, T.DateType):
        return f"DATE_ADD(DATE'0001-01-01', {number % 300_000})"
    if isinstance(kind, T.TimestampType):
        return f"TIMESTAMP_MICROS({-62_000_000_000_000_000 + number})"
    largest = {T.DecimalType: 10 ** (getattr(kind, "precision", 0) - getattr(kind, "scale", 0)), T.IntegerType: 2**31}
    return f"CAST({number % 1000 + 1 - largest.get(type(kind), 2**63)} AS {kind.simpleString()})"


def check_every_file(spark: SparkSession, path: str, name: str) -> None:
    """Raise SchemaMismatch if any Parquet file of table ``name`` at ``path`` lacks a declared column or has another type for it.

    Spark fills a column that a file lacks with nulls, which look like real
    ones.  So each declared column gets a random value to be filled in
    instead, and any row that holds one comes from such a file.  The values
    lie outside the range of real ones, so the statistics in the footers rule
    out sound files without reading their rows.  Tasks do all of the
    reading, on any storage that Spark can open.  Files without rows pass.
    """
    declared, _ = model.TABLES[name]
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatch(f"{name}: its files disagree on the type of a column") from error
        raise
    check_schema(merged, declared, name)
    values = {f.name: _stand_in(f.dataType) for f in declared.fields}
    filled = T.StructType(
        [T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": values[f.name]}) for f in declared.fields]
    )
    absent = {column: F.col(column) == F.expr(value) for column, value in values.items()}
    found = spark.read.schema(filled).parquet(path).where(reduce(or_, absent.values()))
    row = found.select(*[F.coalesce(is_absent, F.lit(False)).alias(column) for column, is_absent in absent.items()]).first()
    if row:
        raise SchemaMismatch(f"{name}: a file lacks column {', '.join(c for c in values if row[c])}")


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


# (application, path, fingerprint, table) of Parquet inputs whose footers
# already matched the declared schema in this process.
_CHECKED: set[tuple] = set()


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Size, file count and modification time of ``path``: changes when its
    files are rewritten, added or removed."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (summary.getLength(), summary.getFileCount(), status.getModificationTime())


def read_table(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read one shop table from ``path`` and check it against its schema.

    Checking Parquet means reading its footers, which costs a small Spark
    job; once a version of the files has passed, later reads of the same
    version use the declared schema directly.
    """
    schema, _ = model.TABLES[name]
    if fmt == "parquet":
        key = (spark.sparkContext.applicationId, path, _fingerprint(spark, path), name)
        if key in _CHECKED:
            return spark.read.schema(schema).parquet(path)
        checked = check_schema(spark.read.parquet(path), schema, name)
        _CHECKED.add(key)
        return checked
    elif fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return check_schema(df, schema, name)


# Columns of the stored lines of delivered orders: the line and its order's attributes.
FACT_TABLE = "delivered_order_lines"
FACT_COLUMNS = [
    "item_id",
    "order_id",
    "customer_id",
    "order_date",
    "channel",
    "city",
    "payment_method",
    "product_id",
    "category",
    "quantity",
    "discount_pct",
    "line_total",
    "profit",
]
_SOURCE_TYPES = {
    f.name: f.dataType for f in [*model.ORDER_ITEMS_SCHEMA.fields, *model.ORDER_HEADERS_SCHEMA.fields]
}
FACT_SCHEMA = T.StructType([T.StructField(c, _SOURCE_TYPES[c]) for c in FACT_COLUMNS])


def read_delivered_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored lines of delivered orders, partitioned by order date."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


# A warehouse names the folder with its current tables, relative to its own (so empty for its own), in this file.
LIVE_FILE = "current_tables.txt"


def live_folder(spark: SparkSession, warehouse: str) -> str | None:
    """The folder that holds the current tables of ``warehouse``; None if it is no warehouse."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{warehouse.rstrip('/')}/{LIVE_FILE}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        part = bytes(stream.readAllBytes()).decode().strip()
    finally:
        stream.close()
    return "/".join([warehouse.rstrip("/"), *filter(None, [part])])


class ShopTables:
    """The shop tables under one folder, as raw (not yet deduplicated) DataFrames.

    Each attribute is read on first use, so a report touches only the
    tables it needs.  Tables can also be passed in directly, which is how
    tests and callers with their own loading feed the reports.
    """

    def __init__(
        self,
        spark: SparkSession | None = None,
        base: str | None = None,
        fmt: str = "parquet",
        **frames: DataFrame,
    ):
        self._spark = spark
        self._base = base
        self._fmt = fmt
        unknown = set(frames) - set(model.TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        for name, df in frames.items():
            self.__dict__[name] = df
        self.order_grain_base: DataFrame | None = None
        self.fact_lines: DataFrame | None = None

    def with_order_grain_base(self, base: DataFrame) -> "ShopTables":
        """A copy of these tables that serves order-grain totals from ``base``.

        ``base`` holds one row per delivered order with lines: order_id,
        header columns and line measures (see
        :func:`bazaarlens.operators.lines.shop_order_grain`).  Reports that
        need only those columns read it instead of the raw lines.
        """
        other = ShopTables(self._spark, self._base, self._fmt)
        for name in model.TABLES:
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        other.order_grain_base = base
        other.fact_lines = self.fact_lines
        return other

    def with_fact_lines(self, fact_lines: DataFrame) -> "ShopTables":
        """A copy of these tables whose reports read ``fact_lines``, the stored
        lines of delivered orders, instead of joining headers and lines."""
        other = self.with_order_grain_base(self.order_grain_base)
        other.fact_lines = fact_lines
        return other

    def _load(self, name: str) -> DataFrame:
        if self._spark is None or self._base is None:
            raise ValueError(f"table {name} was not given and there is no folder to read it from")
        return read_table(self._spark, table_path(self._base, name, self._fmt), name, self._fmt)

    @cached_property
    def customers(self) -> DataFrame:
        return self._load("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self._load("products")

    @cached_property
    def order_headers(self) -> DataFrame:
        return self._load("order_headers")

    @cached_property
    def order_items(self) -> DataFrame:
        return self._load("order_items")

    @cached_property
    def order_updates(self) -> DataFrame:
        return self._load("order_updates")

    @cached_property
    def city_tiers(self) -> DataFrame:
        return self._load("city_tiers")


def open_shop(spark: SparkSession, base: str, fmt: str = "parquet") -> ShopTables:
    """The shop tables stored as ``<base>/<table>.<fmt>``.

    If ``base`` is a warehouse (see :mod:`bazaarlens.sources.warehouse`), the
    reports also read its stored lines of delivered orders.
    """
    live = live_folder(spark, base) if fmt == "parquet" else None
    if live is None:
        return ShopTables(spark, base, fmt)
    return ShopTables(spark, live).with_fact_lines(read_delivered_order_lines(spark, table_path(live, FACT_TABLE)))
