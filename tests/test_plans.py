"""Plan checks: built-in expressions only, every window partitioned, one scan where promised."""

from __future__ import annotations

import re

import pytest

from table_checks import tables_dir
from ledgerflow.plans import catalog, orders, portfolio, receivables, staff

JOBS = [getattr(module, name) for module in (portfolio, receivables, orders, staff, catalog)
        for name in sorted(dir(module)) if name.endswith("_job")]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without a partition: their spec starts with a sort order or the frame."""
    found = []
    for line in plan.splitlines():
        if not re.search(r"\bWindow \[", line):
            continue
        for first in re.findall(r"windowspecdefinition\(([^,]*)", line):
            if first.startswith("specifiedwindowframe") or " ASC" in first or " DESC" in first:
                found.append(line)
    return found


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_and_no_unpartitioned_window(spark, job):
    plan = executed_plan(job(spark, tables_dir("sf0.001")))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
    assert not unpartitioned_windows(plan)


def test_labelled_report_reads_the_feed_once(spark):
    plan = executed_plan(receivables.debt_dynamics_job(spark, tables_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1


def test_weekly_report_pushes_dates_into_the_scan(spark):
    df = receivables.debt_dynamics_weekly_job(spark, tables_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [In(balance_date" in plan or "PushedFilters: [IsNotNull(balance_date), In(balance_date" in plan


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(executed_plan(df))
