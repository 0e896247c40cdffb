"""Date helpers: report slices, Fridays, date parsing and run instants.

A weekly report dated R compares debt on R with four earlier slices: W (seven days before R) and
M, Q, Y (the day before the first day of R's month, quarter and year).  Slice dates exist both as
Spark column expressions (for per-row work) and as plain Python dates (for parameters, where
they become literals that Catalyst can push into the Parquet scan).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The report's period codes in report order: report date, week, month, quarter and year slices.
SLICE_CODES = ("R", "W", "M", "Q", "Y")
# All labels the receivables feed may carry; X marks a row of no slice of the labelled report.
FEED_LABELS = ("R", "W", "M", "Q", "Y", "X")

MOSCOW_UTC_OFFSET_HOURS = 3
RUN_HOUR_MOSCOW = 1


def as_date(value) -> dt.date:
    """A date from a date, a timestamp, or text such as ``2025-12-31`` or ``31.12.2025``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    return dt.datetime.strptime(text, "%d.%m.%Y").date() if "." in text else dt.date.fromisoformat(text)


def slice_dates_of(report_date) -> dict[str, dt.date]:
    """The five slice dates of one report date, as Python dates."""
    r = as_date(report_date)
    month_start = r.replace(day=1)
    quarter_start = r.replace(month=3 * ((r.month - 1) // 3) + 1, day=1)
    year_start = r.replace(month=1, day=1)
    one = dt.timedelta(days=1)
    return {
        "R": r,
        "W": r - dt.timedelta(days=7),
        "M": month_start - one,
        "Q": quarter_start - one,
        "Y": year_start - one,
    }


def slice_date(report_date: Column, code: str) -> Column:
    """Column expression of one slice date of ``report_date``."""
    if code == "R":
        return report_date
    if code == "W":
        return F.date_sub(report_date, 7)
    unit = {"M": "month", "Q": "quarter", "Y": "year"}[code]
    return F.date_sub(F.trunc(report_date, unit), 1)


def slice_dates(report_date: Column) -> Column:
    """Array of five ``(period_type, slice_date)`` structs; use with ``inline`` to fan out."""
    return F.array(*[
        F.struct(F.lit(code).alias("period_type"), slice_date(report_date, code).alias("slice_date"))
        for code in SLICE_CODES
    ])


def fridays_between(start, end) -> list[dt.date]:
    """Every Friday F with start <= F <= end."""
    s, e = as_date(start), as_date(end)
    first = s + dt.timedelta(days=(4 - s.weekday()) % 7)
    out = []
    d = first
    while d <= e:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


def month_ends_between(start, end) -> list[dt.date]:
    """Every last day of a month m with start <= m <= end."""
    s, e = as_date(start), as_date(end)
    out = []
    y, m = s.year, s.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        last = nxt - dt.timedelta(days=1)
        if last > e:
            break
        if last >= s:
            out.append(last)
        y, m = nxt.year, nxt.month
    return out


def slice_calendar(spark: SparkSession, report_dates) -> DataFrame:
    """(report_date, period_type, slice_date) for each report date: five rows per report.

    Its size is five rows per requested report date, a bound set by the job's parameters, so it is
    safe to broadcast whatever the size of the data.
    """
    rows = [(r, code, d) for r in map(as_date, report_dates) for code, d in slice_dates_of(r).items()]
    schema = T.StructType([
        T.StructField("report_date", T.DateType(), False),
        T.StructField("period_type", T.StringType(), False),
        T.StructField("slice_date", T.DateType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def parse_date(col: Column) -> Column:
    """Parse a day.month.year string such as ``31.12.2025``."""
    return F.to_date(col, "dd.MM.yyyy")


def first_friday_on_or_after(d: Column) -> Column:
    return F.next_day(F.date_sub(d, 1), "Fri")


def moscow_run_instant(friday: Column) -> Column:
    """The UTC instant of the weekly run at 01:00 Moscow time on ``friday``."""
    seconds = (F.unix_date(friday).cast("long") * 86400
               + (RUN_HOUR_MOSCOW - MOSCOW_UTC_OFFSET_HOURS) * 3600)
    return F.timestamp_seconds(seconds)


def moscow_run_instant_of(friday) -> dt.datetime:
    """Python form of ``moscow_run_instant`` (naive UTC datetime)."""
    f = as_date(friday)
    return (dt.datetime(f.year, f.month, f.day)
            + dt.timedelta(hours=RUN_HOUR_MOSCOW - MOSCOW_UTC_OFFSET_HOURS))
