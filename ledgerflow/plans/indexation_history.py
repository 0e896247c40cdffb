"""The salary indexation as if it had run at every month end of the job history.

Raises last: whoever was raised to a floor keeps at least that salary, in any later job.  So a month's
floor can depend on earlier raises of the person who holds the reference job, and these on the floors
before.  Only holders of the reference job matter for this chain.  There is one a month, so their
history is small; the floors are worked out from it month by month.

With the floors known, the raises of all other people need no chain: whenever a salary lay below the
floor, its owner had that floor or a higher one from then on, raised or not.  The highest such floor of
the months before, a running maximum per employee, tells what was earned before the next raise.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators.relational import written
from ledgerflow.plans import staff
from ledgerflow.sources.tables import read_tables

LAST_DAY = dt.date(2025, 12, 31)


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def with_month_range(history: DataFrame, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Add the first and last month at whose end each version is valid; it is valid at none if they are reversed."""
    last = F.lit(last_day.year * 12 + last_day.month - 1)
    ends = F.least(F.coalesce(_month(F.col("date_end")) - 1, last), last)
    return history.withColumns({"first_month": _month(F.col("date_start")), "last_month": ends})


def _lowest_salaries(versions: DataFrame) -> DataFrame:
    """Each employee's lowest salary among the versions valid at each month end."""
    months = versions.select("emp_id", "salary", F.explode(F.sequence("first_month", "last_month")).alias("month"))
    return months.groupBy("month", "emp_id").agg(F.min("salary").alias("salary"))


def indexation_floors(versions: DataFrame, job: str, divisor: int, first: int, last: int) -> dict[int, Decimal | None]:
    """The floor of each month from ``first`` to ``last``; None where nobody holds the reference job or its salary is NULL.

    The rows collected are at most one holder for each month, and those holders' salaries in other jobs.
    """
    holders = _lowest_salaries(versions.where(F.col("job") == job)).groupBy("month").agg(
        F.min_by(F.struct("emp_id", "salary"), "emp_id").alias("holder")).select("month", "holder.*")
    references = {r["month"]: (r["emp_id"], r["salary"]) for r in holders.collect()}
    others = versions.where((F.col("job") != job) & F.col("emp_id").isin({emp_id for emp_id, _ in references.values()}))
    elsewhere = defaultdict(list)
    for r in _lowest_salaries(others.where(F.col("salary").isNotNull())).collect():
        elsewhere[r["month"]].append((r["emp_id"], r["salary"]))

    raised_to: dict[int, Decimal] = {}
    floors: dict[int, Decimal | None] = {}
    for month in range(first, last + 1):
        emp_id, salary = references.get(month, (None, None))
        floors[month] = floor = None if salary is None else (
            max(salary, raised_to.get(emp_id, salary)) / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for emp_id, salary in elsewhere[month] if floor is not None else ():
            if salary < floor:
                raised_to[emp_id] = max(floor, raised_to.get(emp_id, floor))
    return floors


def _raises(versions: DataFrame, floors: dict[int, Decimal | None]) -> DataFrame:
    """Every raise, with the salary before it.

    While the floor stays the same, a version can be raised only in its first month.  So each version meets the
    few stretches of months with one floor, not every month.
    """
    stretches = [(floor, [month for month, _ in same]) for floor, same in groupby(floors.items(), itemgetter(1))]
    steps = versions.sparkSession.createDataFrame(
        [(months[0], months[-1], floor) for floor, months in stretches if floor is not None],
        "from_month int, to_month int, floor decimal(18,2)")
    below = versions.join(F.broadcast(steps), (F.col("salary") < F.col("floor")) & (F.col("first_month") <= F.col("to_month"))
                          & (F.col("last_month") >= F.col("from_month")))
    earlier = Window.partitionBy("emp_id").orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    return (below.withColumn("month", F.greatest("first_month", "from_month"))
            .withColumn("raised_to", F.max("floor").over(earlier))
            .where(F.col("raised_to").isNull() | (F.col("raised_to") < F.col("floor")))
            .select("month", "floor", "emp_id", "name", "job", F.greatest("salary", "raised_to").alias("old_salary")))


def salary_indexation_history(history: DataFrame, job: str = staff.DEFAULT_REFERENCE_JOB,
                              divisor: int = staff.FLOOR_DIVISOR, last_day: dt.date = LAST_DAY) -> DataFrame:
    """The floor and the raised rows of every month end up to ``last_day``.

    ``history`` is a staff table with closed versions.  A month end that raises nobody has one row with its
    floor alone.
    """
    spark = history.sparkSession
    columns = ["month_end", "floor", "emp_id", "name", "job", "old_salary"]
    versions = written(with_month_range(history.select("emp_id", "name", "job", "salary", "date_start", "date_end"), last_day))
    first, versions = versions.agg(F.min("first_month")).first()[0], versions.where("first_month <= last_month")
    last = last_day.year * 12 + last_day.month - 1
    months = range(first, last + 1) if first is not None else range(0)
    floors = indexation_floors(versions, job, divisor, months[0], months[-1]) if months else {}
    calendar = spark.createDataFrame(list(floors.items()), "month int, floor decimal(18,2)").coalesce(1)

    raised = written(_raises(versions.where((F.col("job") != job) & F.col("salary").isNotNull()), floors))
    quiet = calendar.join(raised.select("month").distinct(), "month", "left_anti").select(
        "month", "floor", *[F.lit(None).cast(raised.schema[c].dataType).alias(c) for c in columns[2:]])
    return raised.unionByName(quiet).withColumn("month_end", _month_end(F.col("month"))).select(*columns)


def salary_indexation_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indexation history over the staff table after all job changes."""
    return salary_indexation_history(staff.job_history(*read_tables(spark, tables_dir, "employees", "job_changes")))
