"""Report plans: functions from the shop tables to a lazy DataFrame.

Many reports also ship a plain SQL statement (``sql/<report>.sql``) that
states the same result over the raw tables in standard SQL with DuckDB
date functions.  The tests run both and compare them row for row.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str:
    """The SQL statement that defines report ``name`` over the raw tables."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def reports_with_sql() -> list[str]:
    """Names of the reports that have a SQL statement."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
