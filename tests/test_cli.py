"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from bazaarlens.__main__ import job_names, main
from table_folders import data_dir


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == job_names()
    assert {"business_kpis", "rfm_segments", "cohort_retention"} <= set(job_names())
    # Every job states its purpose.
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_runs_a_job_into_csv(spark, scratch):
    out = os.path.join(scratch, "kpis")
    assert main(["business_kpis", data_dir("sf0.001"), "--out", out, "--format", "csv"]) == 0
    rows = spark.read.option("header", True).csv(out).collect()
    assert len(rows) == 1 and int(rows[0].total_orders) > 0
