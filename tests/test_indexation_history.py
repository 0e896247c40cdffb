"""The indexation history against a month-by-month simulation that raises salaries row by row."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from table_checks import as_bag, tables_dir
from ledgerflow.plans.indexation_history import salary_indexation_history, salary_indexation_history_job
from ledgerflow.plans.staff import job_history
from ledgerflow.sources.tables import read_tables


def month_ends(first, last):
    year, month = first.year, first.month
    while (day := dt.date(year, month, calendar.monthrange(year, month)[1])) <= last:
        yield day
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)


def simulate(rows, last_day):
    """Raise salaries at each month end in turn; ``raised_to`` keeps what each employee was raised to."""
    raised_to, found = {}, []
    for day in month_ends(min((r.date_start for r in rows), default=dt.date.max), last_day) if rows else ():
        valid = [(r, None if r.salary is None else max(r.salary, raised_to.get(r.emp_id, r.salary))) for r in rows
                 if r.date_start <= day and (r.date_end is None or r.date_end > day)]
        holders = [(r.emp_id, salary) for r, salary in valid if r.job == "PRESIDENT"]
        lowest = min((emp_id for emp_id, _ in holders), default=None)
        salary = min((s for emp_id, s in holders if emp_id == lowest and s is not None), default=None)
        floor = None if salary is None else (salary / 5).quantize(Decimal("0.01"), ROUND_HALF_UP)
        raised = [(day, floor, r.emp_id, r.name, r.job, s) for r, s in valid
                  if floor is not None and s is not None and r.job not in (None, "PRESIDENT") and s < floor]
        found += raised or [(day, floor, None, None, None, None)]
        raised_to |= {row[2]: floor for row in raised}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_simulation(spark, scale):
    folder = tables_dir(scale)
    rows = job_history(*read_tables(spark, folder, "employees", "job_changes")).collect()
    got = salary_indexation_history_job(spark, folder)
    assert got.columns == ["month_end", "floor", "emp_id", "name", "job", "old_salary"]
    assert as_bag(map(tuple, got.collect())) == as_bag(simulate(rows, dt.date(2025, 12, 31)))


def test_a_raised_clerk_who_becomes_president_sets_the_next_floor(spark):
    def day(month, number=1):
        return dt.date(2024, month, number)

    rows = [(1, "A", "PRESIDENT", "10000", day(1), day(3)), (2, "B", "CLERK", "100", day(1), day(3)),
            (2, "B", "PRESIDENT", "100", day(3), day(6)), (3, "C", "CLERK", "150", day(2), None),
            (3, "C", "CLERK", None, day(2), None), (4, "D", "CLERK", "10", day(4), None), (4, "D", None, "10", day(4), None),
            (5, "E", "PRESIDENT", None, day(6), day(7)), (6, "F", "PRESIDENT", "90000", day(8), None),
            (6, "F", "PRESIDENT", "80000", day(8), None), (7, "G", "CLERK", "1", day(5, 2), day(5, 20))]
    rows = [(*row[:3], row[3] and Decimal(row[3]), *row[4:]) for row in rows]
    history = spark.createDataFrame(
        rows, "emp_id bigint, name string, job string, salary decimal(18,2), date_start date, date_end date")
    got = salary_indexation_history(history, last_day=day(9, 30)).collect()
    assert as_bag(map(tuple, got)) == as_bag(simulate(history.collect(), day(9, 30)))
    # B was raised to 2,000 as a clerk, so D is raised to a fifth of that.
    assert (dt.date(2024, 4, 30), Decimal("400.00"), 4, "D", "CLERK", Decimal("10.00")) in map(tuple, got)
    assert salary_indexation_history(history.where("false")).count() == 0
