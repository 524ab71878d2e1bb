"""Every report equals its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from bazaarlens import jobs
from bazaarlens.plans import report_sql, reports_with_sql
from compare import assert_same_rows, duckdb_rows
from table_folders import data_dir

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_sql(spark, name, dataset):
    folder = data_dir(dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, report_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
