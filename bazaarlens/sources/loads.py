"""Validated loads of the raw extracts into typed tables.

A load checks the declared schema before reading any row (so a mismatch
fails the job with nothing written), drops exact repeated rows and writes
the table.  Writing replaces earlier output at the target, so rerunning
a load gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.sources.tables import check_every_file, read_table


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Collapse exact repeated rows.  The aggregate combines copies
    map-side, so a large group of re-sent rows never reaches one task."""
    return df.dropDuplicates()


def write_table(df: DataFrame, target: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(target)
    elif fmt == "csv":
        # Spark's CSV writer trims values by default; keep them as stored.
        (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(target)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def load_table(
    spark: SparkSession,
    source: str,
    name: str,
    target: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Load table ``name`` from ``source`` into Parquet at ``target``.

    Returns the written table.  Raises SchemaMismatch, writing nothing,
    when a declared column is missing or has another type in any file.
    """
    if source_format == "parquet":
        check_every_file(spark, source, name)
    df = read_table(spark, source, name, source_format)
    write_table(dedupe_rows(df), target)
    return read_table(spark, target, name)
