"""Staff queries against their reference SQL, a sequential job-history simulation and invariants."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import as_bag, assert_same_rows, duck_query, tables_dir
from ledgerflow.plans import staff as st
from ledgerflow.plans import staff_sql as sql

ORACLE_CASES = [
    (st.reference_salary_floor_job, sql.REFERENCE_SALARY_FLOOR_SQL),
    (st.salary_indexation_job, sql.SALARY_INDEXATION_SQL),
    (st.salary_indexation_report_job, sql.SALARY_INDEXATION_REPORT_SQL),
    (st.indexation_cost_by_dept_job, sql.INDEXATION_COST_BY_DEPT_SQL),
    (st.job_change_lookup_job, sql.JOB_CHANGE_LOOKUP_SQL),
    (st.effective_job_changes_job, sql.EFFECTIVE_JOB_CHANGES_SQL),
    (st.employee_history_check_job, sql.EMPLOYEE_HISTORY_CHECK_SQL),
    (st.manager_chain_depth_job, sql.MANAGER_CHAIN_DEPTH_SQL),
    (st.manager_span_payroll_job, sql.MANAGER_SPAN_PAYROLL_SQL),
]

EMP_COLS = ", ".join(st.EMPLOYEE_COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, job, query, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), query, folder)


def simulate_history(folder):
    """Apply job changes one by one in seq order, as the rules describe."""
    _, emps = duck_query(f"SELECT {EMP_COLS} FROM employees", folder)
    _, changes = duck_query("SELECT seq, emp_id, new_job, change_date FROM job_changes ORDER BY seq", folder)
    current = defaultdict(list)
    for row in emps:
        if row[9] is None:
            current[row[0]].append(row)
    out = [r for r in emps if r[9] is not None or len(current[r[0]]) != 1]
    held = {e: list(rows[0]) for e, rows in current.items() if len(rows) == 1}
    for _, emp, new_job, day in changes:
        if emp not in held or held[emp][2] == new_job:
            continue
        closed = list(held[emp])
        closed[9] = day
        out.append(tuple(closed))
        held[emp][2], held[emp][8] = new_job, day
    out.extend(tuple(v) for v in held.values())
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_history_matches_sequential_simulation(spark, scale):
    folder = tables_dir(scale)
    want = simulate_history(folder)
    got = st.job_history_job(spark, folder)
    assert got.columns == st.EMPLOYEE_COLUMNS
    assert as_bag(tuple(r) for r in got.collect()) == as_bag(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_as_of_and_headcount_follow_the_history(spark, scale):
    folder = tables_dir(scale)
    hist = simulate_history(folder)
    d = st.DEFAULT_AS_OF
    want = Counter((r[0], r[1], r[2], r[7], r[8], r[9]) for r in hist
                   if r[8] <= d and (r[9] is None or r[9] > d))
    got = Counter(tuple(r) for r in st.job_as_of_job(spark, folder).collect())
    assert got == want
    heads = defaultdict(set)
    for y in range(2023, 2026):
        for m in range(1, 13):
            me = dt.date(y, m, calendar.monthrange(y, m)[1])
            for r in hist:
                if r[8] <= me and (r[9] is None or r[9] > me):
                    heads[(me, r[2])].add(r[0])
    want_heads = {k: len(v) for k, v in heads.items()}
    got_heads = {(r.month_end, r.job): r.headcount
                 for r in st.headcount_by_job_month_job(spark, folder).collect()}
    assert got_heads == want_heads


def _staff(spark, rows):
    # Staff rows made up for the test (names, jobs and salaries are invented).
    schema = ("emp_id bigint, name string, job string, manager_id bigint, hire_date date, "
              "salary decimal(18,2), commission decimal(18,2), dept_id int, date_start date, date_end date")
    d = dt.date(2020, 1, 1)
    return spark.createDataFrame(
        [(e, n, j, m, d, None if s is None else Decimal(s), None, 10, d, None) for e, n, j, m, s in rows],
        schema)


def test_indexation_hand_worked_and_rerun_changes_nothing(spark):
    emps = _staff(spark, [(1, "ANN", "PRESIDENT", None, "5000"), (2, "LEE", "CLERK", 1, "800"),
                          (3, "LEE", "ANALYST", 1, "3000"), (4, "KIM", "CLERK", 1, "1000"),
                          (5, "SAM", "CLERK", 1, None)])
    report = [tuple(r) for r in st.salary_indexation_report(emps).collect()]
    assert report == [(2, "LEE", Decimal("800.00"), Decimal("1000.00"))]
    once = st.salary_indexation(emps)
    assert {r.emp_id: r.salary for r in once.collect()}[3] == Decimal("3000.00")
    twice = st.salary_indexation(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert st.salary_indexation_report(once).count() == 0


def test_missing_reference_job_fails(spark):
    emps = _staff(spark, [(2, "LEE", "CLERK", None, "800")])
    with pytest.raises(st.NoReferenceSalary):
        st.salary_indexation(emps)


def test_job_history_hand_worked(spark):
    emps = _staff(spark, [(1, "A", "CLERK", None, "1"), (2, "B", "ASSISTANT", None, "1")])
    emps = emps.withColumn("date_start", F.when(F.col("emp_id") == 2, F.lit(dt.date(2021, 1, 1)))
                           .otherwise(F.col("date_start")))
    changes = spark.createDataFrame(
        [(1, 1, "ASSISTANT", dt.date(2024, 3, 1), dt.datetime(2024, 3, 1)),
         (2, 1, "ASSISTANT", dt.date(2024, 4, 1), dt.datetime(2024, 4, 1)),
         (3, 1, "MANAGER", dt.date(2024, 6, 1), dt.datetime(2024, 6, 1))],
        "seq bigint, emp_id bigint, new_job string, change_date date, recorded_at timestamp")
    got = sorted((r.emp_id, r.job, str(r.date_start), str(r.date_end))
                 for r in st.job_history(emps, changes).collect())
    assert got == [(1, "ASSISTANT", "2024-03-01", "2024-06-01"), (1, "CLERK", "2020-01-01", "2024-03-01"),
                   (1, "MANAGER", "2024-06-01", "None"), (2, "ASSISTANT", "2021-01-01", "None")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_history_keeps_one_current_row_per_employee(spark, scale):
    folder = tables_dir(scale)
    employees = st.read_table(spark, folder, "employees")
    before = {r.emp_id: r.n for r in st.current_rows(employees).groupBy("emp_id").count()
              .withColumnRenamed("count", "n").collect()}
    after = {r.emp_id: r.n for r in st.current_rows(st.job_history_job(spark, folder)).groupBy("emp_id")
             .count().withColumnRenamed("count", "n").collect()}
    assert after == before


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_curve_equals_a_count_of_stints(spark, scale):
    last, stints = dt.date(2025, 12, 31), defaultdict(list)
    for row in simulate_history(tables_dir(scale)):
        job, start, end = row[2], row[8], row[9]
        if start <= last and (end is None or end > start):
            until = min(end or last, last)
            stints[job].append((12 * (until.year - start.year) + until.month - start.month, end is not None and end <= last))
    want = {}
    for job, held in stints.items():
        share = 1.0
        for months in range(max(held)[0] + 1):
            at_risk, leavers = sum(n >= months for n, _ in held), held.count((months, True))
            share *= 1 - leavers / at_risk
            want[job, months] = (at_risk, leavers, pytest.approx(share))
    got = {(r.job, r.months_held): (r.at_risk, r.leavers, r.retained_share) for r in st.job_retention_curve_job(
        spark, tables_dir(scale)).collect()}
    assert got == want
