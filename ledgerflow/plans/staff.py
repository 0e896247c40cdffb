"""Staff: salary indexation, job history with validity periods, and the management graph.

The staff table keeps versions: a row with NULL ``date_end`` is current, closed rows carry the
half-open period [date_start, date_end).

* Salary indexation raises every current salary below a fifth of the reference job's salary (the
  current row with that job and the lowest emp_id) to that floor, rounded to cents.  Rows are
  judged by their own values, so namesakes are never touched and a rerun changes nothing.
* Job history applies job change events in sequence order.  A change for an employee without
  exactly one current row is rejected; one that repeats the job held is skipped; every other change
  closes the version held and opens a new one on the change date.
* The management graph links current rows to their managers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import floor_of
from ledgerflow.operators.changes import changed_column_rows
from ledgerflow.operators.graph import ancestor_pairs, resolve_chains
from ledgerflow.operators.relational import lookup_exactly_one, materialize, written
from ledgerflow.schemas import MONEY, MONEY_SUM
from ledgerflow.sources.tables import read_table

DEFAULT_REFERENCE_JOB = "PRESIDENT"
FLOOR_DIVISOR = 5
DEFAULT_AS_OF = dt.date(2024, 6, 30)
HEADCOUNT_FIRST_MONTH = (2023, 1)
HEADCOUNT_LAST_MONTH = (2025, 12)
LAST_STINT_DAY = dt.date(2025, 12, 31)

EMPLOYEE_COLUMNS = ["emp_id", "name", "job", "manager_id", "hire_date", "salary", "commission",
                    "dept_id", "date_start", "date_end"]


class NoReferenceSalary(ValueError):
    """The reference job has no current row, or its salary is NULL."""


def current_rows(employees: DataFrame) -> DataFrame:
    return employees.where(F.col("date_end").isNull())


# ---------------------------------------------------------------- salary indexation


def reference_salary_floor(employees: DataFrame, job: str = DEFAULT_REFERENCE_JOB,
                           divisor: int = FLOOR_DIVISOR) -> DataFrame:
    """One row: the reference job, its row's emp_id and salary, and the floor derived from it.

    The lowest emp_id among current rows of the job is found by one global ``min_by`` aggregate
    (combined map-side).  Raises ``NoReferenceSalary`` when there is none or its salary is NULL.
    """
    ref = (current_rows(employees).where(F.col("job") == F.lit(job))
           .agg(F.min_by(F.struct("emp_id", "salary"), F.col("emp_id")).alias("r"))
           .select("r.emp_id", "r.salary").first())
    if ref is None or ref["emp_id"] is None:
        raise NoReferenceSalary(f"no current row holds the reference job {job!r}")
    if ref["salary"] is None:
        raise NoReferenceSalary(f"the reference row {ref['emp_id']} of job {job!r} has no salary")
    spark = employees.sparkSession
    one = spark.createDataFrame([(job, ref["emp_id"], ref["salary"])],
                                "job string, emp_id bigint, reference_salary decimal(18,2)")
    return one.withColumn("floor", floor_of(F.col("reference_salary"), divisor))


def _floor_value(employees: DataFrame, job: str, divisor: int):
    return reference_salary_floor(employees, job, divisor).first()["floor"]


def _raised(job: str, floor) -> F.Column:
    return (F.col("date_end").isNull() & F.col("job").isNotNull() & (F.col("job") != F.lit(job))
            & F.col("salary").isNotNull() & (F.col("salary") < F.lit(floor).cast(MONEY)))


def salary_indexation(employees: DataFrame, job: str = DEFAULT_REFERENCE_JOB,
                      divisor: int = FLOOR_DIVISOR) -> DataFrame:
    """The whole staff table with every raised current salary set to the floor."""
    floor = _floor_value(employees, job, divisor)
    return employees.withColumn(
        "salary", F.when(_raised(job, floor), F.lit(floor).cast(MONEY)).otherwise(F.col("salary"))
    ).select(*EMPLOYEE_COLUMNS)


def salary_indexation_report(employees: DataFrame, job: str = DEFAULT_REFERENCE_JOB,
                             divisor: int = FLOOR_DIVISOR) -> DataFrame:
    """Name, old and new salary of every row the indexation raises."""
    floor = _floor_value(employees, job, divisor)
    return employees.where(_raised(job, floor)).select(
        "emp_id", "name", F.col("salary").alias("old_salary"),
        F.lit(floor).cast(MONEY).alias("new_salary"))


def indexation_cost_by_dept(employees: DataFrame, job: str = DEFAULT_REFERENCE_JOB,
                            divisor: int = FLOOR_DIVISOR) -> DataFrame:
    """Per department: rows raised, payroll of those rows before and after, and the increase."""
    floor = _floor_value(employees, job, divisor)
    agg = employees.where(_raised(job, floor)).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("raised"), F.sum("salary").cast(MONEY_SUM).alias("old_total"))
    new_total = (F.col("raised") * F.lit(floor).cast(MONEY)).cast(MONEY_SUM)
    return agg.select("dept_id", F.col("raised").cast("long"), "old_total",
                      new_total.alias("new_total"),
                      (new_total - F.col("old_total")).cast(MONEY_SUM).alias("increase"))


# ---------------------------------------------------------------- job history


def job_change_lookup(employees: DataFrame, job_changes: DataFrame) -> DataFrame:
    """Each job change with its employee's number of current rows: found, missing or ambiguous."""
    out = lookup_exactly_one(job_changes.select("seq", "emp_id"), current_rows(employees),
                             ["emp_id"], count_col="current_rows")
    return out.select("seq", "emp_id", "current_rows", "status")


def _accepted_changes(employees: DataFrame, job_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted changes joined to their one current row's job, rejected changes with reason)."""
    looked = lookup_exactly_one(job_changes, current_rows(employees), ["emp_id"],
                                count_col="current_rows")
    accepted = looked.where(F.col("status") == "found").drop("current_rows", "status")
    rejected = looked.where(F.col("status") != "found").select(
        "seq", "emp_id", "new_job", "change_date", "recorded_at", F.col("status").alias("reason"))
    return accepted, rejected


def effective_job_changes(employees: DataFrame, job_changes: DataFrame) -> DataFrame:
    """Accepted changes that alter the job held, with the job held before (in seq order)."""
    accepted, _ = _accepted_changes(employees, job_changes)
    initial = current_rows(employees).join(accepted.select("emp_id").distinct(), "emp_id",
                                           "left_semi").select("emp_id", F.col("job").alias("new_job"))
    eff = changed_column_rows(accepted, ["emp_id"], "new_job", [F.col("seq")], initial=initial,
                              prev_col="old_job")
    return eff.select("seq", "emp_id", "old_job", "new_job", "change_date")


def job_change_rejects(employees: DataFrame, job_changes: DataFrame) -> DataFrame:
    """Changes for unknown (missing) or ambiguous employees, with the reason."""
    return _accepted_changes(employees, job_changes)[1]


def dated_job_changes(employees: DataFrame, job_changes: DataFrame) -> DataFrame:
    """The effective changes, with the date of the employee's next one and whether it is their ``first``."""
    w = Window.partitionBy("emp_id").orderBy("seq")
    return effective_job_changes(employees, job_changes).withColumns(
        {"next_date": F.lead("change_date").over(w), "first": F.row_number().over(w) == 1})


def job_history(employees: DataFrame, job_changes: DataFrame) -> DataFrame:
    """The staff table after applying job changes, each former job kept as a closed version.

    The effective changes feed three branches and are checkpointed once; the staff table itself is
    only scanned.
    """
    return history_after(employees, materialize(dated_job_changes(employees, job_changes)))


def history_after(employees: DataFrame, dated: DataFrame) -> DataFrame:
    """The staff table after ``dated_job_changes``."""
    cur = current_rows(employees)
    changed_cur = cur.join(dated.select("emp_id").distinct(), "emp_id", "left_semi")
    closed_original = changed_cur.join(
        dated.where("first").select("emp_id", F.col("change_date").alias("__close")), "emp_id"
    ).withColumn("date_end", F.col("__close")).select(*EMPLOYEE_COLUMNS)
    versions = changed_cur.drop("job", "date_start", "date_end").join(
        dated.select("emp_id", F.col("new_job").alias("job"), F.col("change_date").alias("date_start"),
                     F.col("next_date").alias("date_end")), "emp_id").select(*EMPLOYEE_COLUMNS)
    untouched = employees.join(
        changed_cur.select("emp_id").withColumn("__changed", F.lit(True)), "emp_id", "left"
    ).where(F.col("__changed").isNull() | F.col("date_end").isNotNull()).select(*EMPLOYEE_COLUMNS)
    return untouched.unionByName(closed_original).unionByName(versions)


def valid_on(history: DataFrame, d) -> DataFrame:
    """Versions valid on date ``d`` under half-open periods."""
    day = F.lit(d).cast("date")
    return history.where((F.col("date_start") <= day)
                         & (F.col("date_end").isNull() | (F.col("date_end") > day)))


def job_as_of(employees: DataFrame, job_changes: DataFrame, d=DEFAULT_AS_OF) -> DataFrame:
    """Each employee's job version valid on ``d``, from the job history."""
    return valid_on(job_history(employees, job_changes), d).select(
        "emp_id", "name", "job", "dept_id", "date_start", "date_end")


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def headcount_by_job_month(employees: DataFrame, job_changes: DataFrame,
                           first=HEADCOUNT_FIRST_MONTH, last=HEADCOUNT_LAST_MONTH) -> DataFrame:
    """Distinct employees per job at every month end of the range, from the job history.

    Each version is expanded into the month ends it covers (at most the months of the range), a
    narrow ``explode`` rather than a join against a calendar.
    """
    lo = first[0] * 12 + first[1] - 1
    hi = last[0] * 12 + last[1] - 1
    hist = job_history(employees, job_changes)
    start_k = F.greatest(_month_index(F.col("date_start")), F.lit(lo))
    end_k = F.least(F.coalesce(_month_index(F.col("date_end")) - 1, F.lit(hi)), F.lit(hi))
    months = hist.where(start_k <= end_k).select(
        "emp_id", "job", F.explode(F.sequence(start_k, end_k)).alias("k"))
    month_end = F.last_day(F.make_date((F.col("k") / 12).cast("int"), F.col("k") % 12 + 1, F.lit(1)))
    return months.select("emp_id", "job", month_end.alias("month_end")).groupBy("month_end", "job").agg(
        F.countDistinct("emp_id").alias("headcount"))


def job_retention_curve(history: DataFrame, last_day: dt.date = LAST_STINT_DAY) -> DataFrame:
    """For each job the share of its stints that last longer than each number of months.

    A stint is one version of a staff table with history, in its job as stored.  Those still running on
    ``last_day`` count up to that day, but never as leavers.  Of the stints at risk in a month some leave; the
    share that stays is multiplied month by month.  Stints are counted by job and length first, so all that
    follows has at most one row for each month of a job.
    """
    day = F.lit(last_day)
    stints = history.where((F.col("date_start") <= day) & (F.col("date_end").isNull() | (F.col("date_end") > F.col("date_start"))))
    months = _month_index(F.least(F.coalesce("date_end", day), day)) - _month_index(F.col("date_start"))
    counts = written(stints.groupBy("job", months.alias("months_held")).agg(
        F.count("*").alias("stints"), F.count_if(F.col("date_end") <= day).alias("leavers")))
    each = counts.groupBy("job").agg(F.max("months_held").alias("longest")).select(
        "job", F.explode(F.sequence(F.lit(0), F.col("longest"))).alias("months_held"), F.lit(0).alias("stints"), F.lit(0).alias("leavers"))
    job = Window.partitionBy("job")
    longer = job.orderBy(F.desc("months_held")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = job.orderBy("months_held").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.unionByName(each).groupBy("job", "months_held").agg(F.sum("stints").alias("stints"), F.sum("leavers").alias("leavers"))
            .withColumn("at_risk", F.sum("stints").over(longer))
            .select("job", F.col("months_held").cast("int"), "at_risk", "leavers",
                    F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far).alias("retained_share")))


def employee_history_check(employees: DataFrame) -> DataFrame:
    """Employees without exactly one current row, with reversed periods or overlapping versions.

    Overlaps are found without pairing rows: with non-empty periods sorted by start, a period
    overlaps another exactly when an earlier one ends after its start or the next one starts
    before its end.
    """
    end = F.coalesce(F.col("date_end"), F.lit(dt.date(9999, 12, 31)))
    nonempty = employees.where(F.col("date_end").isNull() | (F.col("date_end") > F.col("date_start")))
    w = Window.partitionBy("emp_id").orderBy("date_start", end)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = nonempty.select(
        "emp_id",
        ((F.max(end).over(before) > F.col("date_start"))
         | (F.lead("date_start").over(w) < end)).alias("overlaps"))
    overlaps = flagged.groupBy("emp_id").agg(F.count_if(F.col("overlaps")).alias("overlapping_rows"))
    counts = employees.groupBy("emp_id").agg(
        F.count_if(F.col("date_end").isNull()).alias("current_rows"),
        F.count_if(F.col("date_end") < F.col("date_start")).alias("reversed_rows"))
    out = counts.join(overlaps, "emp_id", "left").select(
        "emp_id", F.col("current_rows").cast("long"), F.col("reversed_rows").cast("long"),
        F.coalesce("overlapping_rows", F.lit(0)).cast("long").alias("overlapping_rows"))
    return out.where((F.col("current_rows") != 1) | (F.col("reversed_rows") > 0)
                     | (F.col("overlapping_rows") > 0))


# ---------------------------------------------------------------- management graph


def manager_chain_depth(employees: DataFrame) -> DataFrame:
    """Levels above every current employee and who is at the top, flagging broken and looping chains."""
    cur = current_rows(employees)
    per_emp = cur.groupBy("emp_id").agg(
        F.count_distinct(F.coalesce(F.col("manager_id").cast("string"), F.lit("<none>"))).alias("n_mgr"),
        F.first("manager_id", ignorenulls=False).alias("manager_id"))
    known = cur.select(F.col("emp_id").alias("manager_id")).distinct().withColumn("__known", F.lit(True))
    nodes = per_emp.join(known, "manager_id", "left")
    status = (F.when(F.col("n_mgr") > 1, "ambiguous")
              .when(F.col("manager_id").isNull(), "ok")
              .when(F.col("__known").isNull(), "broken"))
    nodes = nodes.select(
        F.col("emp_id").alias("node"),
        F.when(status.isNull(), F.col("manager_id")).alias("parent"),
        status.alias("status"),
        F.when(status == "ok", F.col("emp_id")).alias("top"),
        F.when(status.isin("ok", "broken"), F.lit(0)).alias("depth"))
    out = resolve_chains(nodes)
    return out.select(F.col("node").alias("emp_id"), "status", "depth", "top").withColumnRenamed(
        "top", "top_id")


def manager_span_payroll(employees: DataFrame) -> DataFrame:
    """Per manager id: distinct direct and indirect reports and their total current salary."""
    cur = current_rows(employees)
    edges = cur.where(F.col("manager_id").isNotNull()).select(
        F.col("emp_id").alias("node"), F.col("manager_id").alias("parent"))
    pairs = ancestor_pairs(edges)
    salary = cur.groupBy("emp_id").agg(F.sum("salary").alias("salary"))
    per_mgr = pairs.join(salary, pairs["node"] == salary["emp_id"], "left").groupBy("ancestor").agg(
        F.count_distinct("node").alias("reports"), F.sum("salary").cast(MONEY_SUM).alias("payroll"))
    managers = cur.where(F.col("manager_id").isNotNull()).select("manager_id").distinct()
    return managers.join(per_mgr, managers["manager_id"] == per_mgr["ancestor"], "left").select(
        "manager_id", F.coalesce("reports", F.lit(0)).cast("long").alias("reports"), "payroll")


# ---------------------------------------------------------------- job entry points


def _emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def _emp_changes(spark: SparkSession, tables_dir: str):
    return _emp(spark, tables_dir), read_table(spark, tables_dir, "job_changes")


def salary_indexation_job(spark, tables_dir):
    return salary_indexation(_emp(spark, tables_dir))


def salary_indexation_report_job(spark, tables_dir):
    return salary_indexation_report(_emp(spark, tables_dir))


def reference_salary_floor_job(spark, tables_dir):
    return reference_salary_floor(_emp(spark, tables_dir))


def indexation_cost_by_dept_job(spark, tables_dir):
    return indexation_cost_by_dept(_emp(spark, tables_dir))


def job_history_job(spark, tables_dir):
    return job_history(*_emp_changes(spark, tables_dir))


def effective_job_changes_job(spark, tables_dir):
    return effective_job_changes(*_emp_changes(spark, tables_dir))


def job_change_lookup_job(spark, tables_dir):
    return job_change_lookup(*_emp_changes(spark, tables_dir))


def job_as_of_job(spark, tables_dir):
    return job_as_of(*_emp_changes(spark, tables_dir))


def headcount_by_job_month_job(spark, tables_dir):
    return headcount_by_job_month(*_emp_changes(spark, tables_dir))


def job_retention_curve_job(spark, tables_dir):
    return job_retention_curve(job_history(*_emp_changes(spark, tables_dir)))


def employee_history_check_job(spark, tables_dir):
    return employee_history_check(_emp(spark, tables_dir))


def manager_chain_depth_job(spark, tables_dir):
    return manager_chain_depth(_emp(spark, tables_dir))


def manager_span_payroll_job(spark, tables_dir):
    return manager_span_payroll(_emp(spark, tables_dir))
