"""The shop's warehouse: loaded tables, current orders and delivered lines in one folder.

A build replaces seven tables as one step.  It first writes all of them
beside the current ones, and only then makes them current by replacing one
small file that names the folder to read from.  A build that fails before
that point leaves the warehouse as it was.  Afterwards the tables are copied
over the former ones under their own names and the first copy is removed.  If
a build stops while copying, readers stay with the complete first copy, and
the next build finishes the job.  Where there are no former tables, the new
ones are moved to their names instead of copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.plans import orders
from bazaarlens.sources.loads import load_table, write_table
from bazaarlens.sources.tables import (
    FACT_TABLE,
    LIVE_FILE,
    check_every_file,
    live_folder,
    open_shop,
    read_delivered_order_lines,
    read_table,
    table_path,
)

LOADED_TABLES = ("customers", "products", "order_headers", "order_items")
WAREHOUSE_TABLES = (*LOADED_TABLES, "current_orders", "unknown_order_updates", FACT_TABLE)
STAGED = "next_tables"


def _file_system(spark: SparkSession, folder: str):
    """The Hadoop classes and the file system that hold ``folder``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    return hadoop, hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _make_current(spark: SparkSession, warehouse: str, part: str) -> None:
    """Let readers find the tables in ``<warehouse>/<part>`` from now on.

    The file is written under another name and renamed over the old one, so
    a reader sees either the old name or the new one.
    """
    hadoop, fs = _file_system(spark, warehouse)
    fresh, live = (hadoop.fs.Path(f"{warehouse}/{name}") for name in (f"{LIVE_FILE}.new", LIVE_FILE))
    stream = fs.create(fresh, True)
    stream.write(bytearray(part.encode()))
    stream.close()
    replace = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    replace[0] = hadoop.fs.Options.Rename.OVERWRITE
    context = hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(fresh), fs.makeQualified(live), replace)


def _stage(spark: SparkSession, source: str, staged: str, begun: list[str]) -> None:
    """Write all tables from the extracts in ``source``; the later ones come from the loaded ones.

    ``begun`` receives the path of each table before it is written.
    """

    def place(name: str) -> str:
        begun.append(table_path(staged, name))
        return begun[-1]

    for name in LOADED_TABLES:
        load_table(spark, table_path(source, name), name, place(name))
    loaded = open_shop(spark, staged)
    updates = read_table(spark, table_path(source, "order_updates"), "order_updates")
    current, unknown = orders.merge_order_status(loaded.order_headers, updates, repeated=False)
    write_table(current, place("current_orders"))
    write_table(unknown, place("unknown_order_updates"))
    orders.write_delivered_order_lines(loaded, place(FACT_TABLE), False)


def _publish(spark: SparkSession, warehouse: str) -> None:
    """Copy the staged tables over the former ones and read from there again."""
    for name in WAREHOUSE_TABLES:
        staged, target = table_path(f"{warehouse}/{STAGED}", name), table_path(warehouse, name)
        if name == FACT_TABLE:
            read_delivered_order_lines(spark, staged).write.mode("overwrite").partitionBy("order_date").parquet(target)
        else:
            write_table(spark.read.parquet(staged), target)
    _make_current(spark, warehouse, "")


def _is_new(spark: SparkSession, warehouse: str) -> bool:
    """Whether nothing stands where the tables of ``warehouse`` go."""
    hadoop, fs = _file_system(spark, warehouse)
    return not any(fs.exists(hadoop.fs.Path(table_path(warehouse, name))) for name in WAREHOUSE_TABLES)


def _move_in(spark: SparkSession, warehouse: str, written: list[str]) -> None:
    """Move the staged tables of a new warehouse to their own names and read from there.

    ``written`` follows each table to its new path, and is empty once all are in use.
    """
    hadoop, fs = _file_system(spark, warehouse)
    for at, path in enumerate(written):
        staged = hadoop.fs.Path(path)
        target = hadoop.fs.Path(f"{warehouse}/{staged.getName()}")
        if not fs.rename(staged, target):
            raise OSError(f"cannot move {path} to {target}")
        written[at] = target.toString()
    _make_current(spark, warehouse, "")
    written.clear()


def _remove(spark: SparkSession, written: list[str], staged: str) -> None:
    """Remove the tables that this run has written, and the folder ``staged`` that it made once it is empty."""
    hadoop, fs = _file_system(spark, staged)
    for path in written:
        fs.delete(hadoop.fs.Path(path), True)
    folder = hadoop.fs.Path(staged)
    if fs.exists(folder) and not fs.listStatus(folder):
        fs.delete(folder, False)


def build_warehouse(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Build or replace the warehouse in the folder ``warehouse`` from the extracts in ``source``.

    It holds customers, products, order_headers and order_items (checked,
    without repeated rows), current_orders (with their latest status),
    unknown_order_updates (changes that name no order) and
    delivered_order_lines, which the reports read.  Returns one row per table:
    table_name and row_count, as a later session reads them.

    Raises SchemaMismatch before anything is written if any file of an
    input lacks a declared column or has it in another type.  The same
    extracts give the same tables.  One build at a time may run on a folder.
    """
    warehouse = warehouse.rstrip("/")
    for name in (*LOADED_TABLES, "order_updates"):
        check_every_file(spark, table_path(source, name), name)
    if (live_folder(spark, warehouse) or warehouse) != warehouse:
        _publish(spark, warehouse)
    staged, begun = f"{warehouse}/{STAGED}", []
    try:
        _stage(spark, source, staged, begun)
        if _is_new(spark, warehouse):
            _move_in(spark, warehouse, begun)
        else:
            _make_current(spark, warehouse, STAGED)
            _publish(spark, warehouse)
    finally:
        if live_folder(spark, warehouse) != staged:
            _remove(spark, begun, staged)
    counts = [(name, spark.read.parquet(table_path(warehouse, name)).count()) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count long")
