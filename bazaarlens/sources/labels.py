"""One spelling for each city, category, status, channel and payment method."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens import model
from bazaarlens.config import checkpointed, job_folder
from bazaarlens.sources.loads import write_table
from bazaarlens.sources.tables import ShopTables, table_path

# Table -> column -> kind of label.  Columns of one kind share their spellings.
LABELS = {
    "customers": {"city": "city", "preferred_channel": "channel"},
    "products": {"category": "category"},
    "order_headers": {"city": "city", "status": "status", "channel": "channel", "payment_method": "payment_method"},
    "order_items": {"category": "category"},
    "order_updates": {"status": "status"},
}
WHITE_SPACE = " \t\n\r"


def _trimmed(label: Column) -> Column:
    return F.btrim(label, F.lit(WHITE_SPACE))


def label_spellings(t: ShopTables) -> DataFrame:
    """Every spelling of every label as stored, with its standard and the distinct rows that have it.

    Spellings that are equal without case and surrounding white space belong
    together.  Their standard is the most frequent text among them, without
    that white space; ties go to the first in code-point order.  A city's
    text in ``city_tiers`` goes before all others.  Nulls have no row.
    """
    counts = []
    for table, columns in LABELS.items():
        _, key = model.TABLES[table]
        rows = getattr(t, table).select(key, *columns).distinct()
        pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("spelling")) for column, kind in columns.items()])
        found = rows.select(F.explode(pairs).alias("label")).select("label.*").where(F.col("spelling").isNotNull())
        counts.append(found.groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("row_count")))
    spellings = reduce(DataFrame.unionAll, counts).groupBy("kind", "spelling").agg(F.sum("row_count").alias("row_count"))
    text = _trimmed(F.col("spelling"))
    spellings = checkpointed(spellings.withColumn("text", text).withColumn("same", F.lower(text)))
    listed = t.city_tiers.select(F.lit("city").alias("kind"), F.col("city").alias("text"), F.lit(0).alias("rank")).distinct()
    texts = spellings.groupBy("kind", "same", "text").agg(F.sum("row_count").alias("rows")).join(listed, ["kind", "text"], "left")
    first = F.min(F.struct(F.coalesce("rank", F.lit(1)).alias("rank"), (-F.col("rows")).alias("rows"), "text"))
    standards = texts.groupBy("kind", "same").agg(first.alias("first")).select("kind", "same", F.col("first.text").alias("standard"))
    return spellings.join(standards, ["kind", "same"]).select("kind", "spelling", "standard", "row_count")


def with_standard_labels(t: ShopTables, spellings: DataFrame) -> dict[str, DataFrame]:
    """The tables of LABELS with each label in its standard spelling and all else as stored.

    Only spellings that differ from their standard are looked up, so the
    usual ones, however frequent, find no partner and stay as they are.
    """
    changed = spellings.where("spelling != standard")
    found = {}
    for table, columns in LABELS.items():
        df = getattr(t, table)
        for column, kind in columns.items():
            new = changed.where(F.col("kind") == kind).select(F.col("spelling").alias(column), "standard")
            df = df.join(new, column, "left").withColumn(column, F.coalesce("standard", column)).drop("standard")
        found[table] = df.select(*model.TABLES[table][0].names)
    return found


def standardise_labels(t: ShopTables, target: str) -> DataFrame:
    """Write the tables with standard labels to ``<target>/<table>.parquet`` and return all spellings.

    Applied to its own output, it changes nothing.  The spellings are stored
    as a table, whose size Spark knows: few of them are sent to the rows, so
    that no table is shuffled by a label that most of its rows share.
    """
    found = label_spellings(t)
    stored = job_folder(found.sparkSession, "label_spellings")
    write_table(found, stored)
    spellings = found.sparkSession.read.parquet(stored)
    for table, df in with_standard_labels(t, spellings).items():
        write_table(df, table_path(target, table))
    return spellings
