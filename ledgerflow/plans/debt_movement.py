"""Receivables over time: age, weekly movements and repayment of invoices, and companies behind debtors.

An invoice is one ``invoice_no`` of a debtor.  Its balance on a date is the debt of its last version
there, by load time, then by balance id; the feed keeps restated balances and copies beside it.

Each query reads the feed once.  Its first aggregation is keyed by invoice and combined map-side, so
a debtor with a large share of the feed spreads over all tasks; later ones work on its few results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, moscow_run_instant
from ledgerflow.operators.relational import time_then_id_key
from ledgerflow.plans.receivables import LABELLED_REPORT_DATE, SCHEDULE_END, schedule_fridays
from ledgerflow.schemas import MONEY_SUM
from ledgerflow.sources.tables import read_table

WEEK = 7  # days


def company_key(debtor: Column) -> Column:
    """Equal for all spellings of one company: outer spaces and letter case don't count."""
    return F.upper(F.trim(debtor))


def _money(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM)


def debtor_companies(balances: DataFrame) -> DataFrame:
    """Every debtor text with its company's most frequent spelling; ties go to the lowest text."""
    texts = balances.groupBy("debtor").agg(F.countDistinct("balance_id").alias("balances"))
    company = Window.partitionBy(company_key(F.col("debtor")))
    return texts.select(
        "debtor",
        F.first("debtor").over(company.orderBy(F.col("balances").desc(), "debtor")).alias("company"),
        "balances", F.count(F.lit(1)).over(company).alias("spellings"))


def debt_aging_buckets(balances: DataFrame, report_date=LABELLED_REPORT_DATE) -> DataFrame:
    """Each debtor's debt on the report date by the days since each invoice first appeared."""
    day = F.lit(as_date(report_date))
    today = F.col("balance_date") == day
    invoices = balances.groupBy("debtor", "invoice_no").agg(
        F.datediff(day, F.min("balance_date")).alias("age"),
        F.sum(F.when(today, F.col("debt"))).alias("debt"), F.max(today).alias("reported"))
    age = F.when(F.col("invoice_no").isNotNull(), F.col("age"))
    parts = {"total_debt": F.lit(True), "age_0_30": age <= 30, "age_31_90": age.between(31, 90),
             "age_91_180": age.between(91, 180), "age_over_180": age > 180, "no_invoice": age.isNull()}
    sums = [F.sum(F.when(part, F.col("debt"))).cast(MONEY_SUM).alias(name) for name, part in parts.items()]
    return invoices.where("reported").groupBy("debtor").agg(*sums).select(
        "debtor", day.alias("report_date"), *parts)


def debt_roll_forward(balances: DataFrame, end=SCHEDULE_END) -> DataFrame:
    """Split each debtor's change from one weekly report to the next by what its invoices did.

    ``opening`` plus the six parts is ``closing``.  ``repeats`` is what copies and superseded versions
    add to the reported totals.
    """
    reports = schedule_fridays(end)
    dates = [reports[0] - dt.timedelta(WEEK), *reports] if reports else []
    rows = balances.where(F.col("balance_date").isin(dates)).groupBy(
        "debtor", "invoice_no", "balance_date", "balance_id").agg(
        F.sum("debt").alias("reported"), F.min("debt").alias("debt"), F.min("loaded_at").alias("loaded_at"))
    latest = F.max_by("debt", time_then_id_key("loaded_at", "balance_id"))
    daily = rows.groupBy("debtor", "invoice_no", "balance_date").agg(
        F.sum("reported").alias("reported"),
        F.when(F.col("invoice_no").isNull(), F.sum("debt")).otherwise(latest).alias("balance"))

    # Every date closes its own week and opens the next.
    sides = F.array(F.struct(F.col("balance_date").alias("report_date"), F.lit(True).alias("closes")),
                    F.struct(F.date_add("balance_date", WEEK).alias("report_date"), F.lit(False).alias("closes")))
    sided = daily.select("*", F.inline(sides)).where(F.col("report_date").isin(reports))
    closes = F.col("closes")

    def side(condition: Column, name: str) -> Column:
        return _money(F.sum(F.when(condition, F.col(name))))

    weekly = sided.groupBy("debtor", "report_date", "invoice_no").agg(
        side(~closes, "reported").alias("opening"), side(closes, "reported").alias("closing"),
        (side(closes, "balance") - side(~closes, "balance")).alias("moved"),
        F.max(closes).alias("now"), F.max(~closes).alias("before"))
    named, both, moved = F.col("invoice_no").isNotNull(), F.col("now") & F.col("before"), F.col("moved")
    parts = {"appeared": named & ~F.col("before"), "gone": named & ~F.col("now"),
             "grown": named & both & (moved > 0), "reduced": named & both & (moved < 0), "no_invoice": ~named}
    summed = weekly.groupBy("debtor", "report_date").agg(
        _money(F.sum("opening")).alias("opening"), _money(F.sum("closing")).alias("closing"),
        _money(F.sum("moved")).alias("moved"),
        *[_money(F.sum(F.when(part, moved))).alias(name) for name, part in parts.items()])
    repeats = (F.col("closing") - F.col("opening") - F.col("moved")).cast(MONEY_SUM)
    return summed.select("debtor", "report_date", "opening", *parts, repeats.alias("repeats"), "closing")


def debt_repayment_curve(balances: DataFrame, end=SCHEDULE_END) -> DataFrame:
    """The debt still open at each later month end, for invoices grouped by the month they appeared."""
    latest = F.max_by("debt", time_then_id_key("loaded_at", "balance_id"))
    daily = balances.where(F.col("invoice_no").isNotNull()).groupBy(
        company_key(F.col("debtor")).alias("company"), "invoice_no", "balance_date").agg(
        _money(latest).alias("balance"))
    # An invoice has one balance a month end, so its list is as short as the feed's history.
    month_end = F.when(F.col("balance_date") == F.last_day("balance_date"), F.struct("balance_date", "balance"))
    invoices = daily.groupBy("company", "invoice_no").agg(
        F.trunc(F.min("balance_date"), "month").alias("cohort_month"),
        F.min_by("balance", "balance_date").alias("original"), F.collect_list(month_end).alias("month_ends"))

    # The entry without a date carries the invoice's original debt.
    first = F.array(F.struct(F.lit(None).cast("date").alias("balance_date"), F.col("original").alias("balance")))
    totals = invoices.select("cohort_month", F.inline(F.concat(first, "month_ends"))).groupBy(
        "cohort_month", "balance_date").agg(F.count(F.lit(1)).alias("invoices"), _money(F.sum("balance")).alias("debt"))
    original = F.col("balance_date").isNull()
    cohorts = totals.groupBy("cohort_month").agg(
        F.max(F.when(original, F.col("invoices"))).alias("invoices"),
        F.max(F.when(original, F.col("debt"))).alias("original_debt"),
        F.map_from_entries(F.collect_list(F.when(~original, F.struct("balance_date", "debt")))).alias("remaining"))
    last_month = F.trunc(F.lit(as_date(end)), "month")
    months = F.sequence("cohort_month", last_month, F.expr("interval 1 month"))
    curve = cohorts.where(F.col("cohort_month") <= last_month).select(
        "*", F.posexplode(months).alias("months_since", "month"))
    remaining = _money(F.try_element_at("remaining", F.last_day("month")))
    share = remaining.cast("double") / F.nullif(F.col("original_debt").cast("double"), F.lit(0.0))
    return curve.select("cohort_month", "months_since", "invoices", "original_debt",
                        remaining.alias("remaining_debt"), share.alias("remaining_share"))


def debt_report_development(balances: DataFrame, last=LABELLED_REPORT_DATE) -> DataFrame:
    """Every Friday's total debt as known at each weekly run from its own to that of ``last``.

    The feed is summed once by balance date and by the first run that knew the row; all that follows works
    on at most one row for each pair of weeks.
    """
    fridays = schedule_fridays(last)
    first, weeks = F.lit(fridays[0]), len(fridays)
    since_first = F.unix_micros("loaded_at") - F.unix_micros(moscow_run_instant(first))
    own = F.floor(F.datediff("balance_date", first) / WEEK)
    arrived = balances.where(F.col("balance_date").isin(fridays)).groupBy(
        own.alias("report"), F.greatest(own, F.floor(since_first / F.lit(WEEK * 86_400_000_000)) + 1).alias("run")).agg(
        F.count("*").alias("rows"), F.sum("debt").cast(MONEY_SUM).alias("debt"))
    finals = arrived.groupBy("report").agg(F.sum("debt").cast(MONEY_SUM).alias("final_debt"))
    runs = balances.sparkSession.range(weeks).select(
        F.col("id").alias("report"), F.explode(F.sequence("id", F.lit(weeks - 1))).alias("run"))
    so_far = Window.partitionBy("report").orderBy("run")
    known = runs.join(arrived, ["report", "run"], "left").join(finals, "report", "left").select(
        F.date_add(first, (F.col("report") * WEEK).cast("int")).alias("report_date"),
        F.date_add(first, (F.col("run") * WEEK).cast("int")).alias("run_date"),
        (F.col("run") - F.col("report")).cast("int").alias("weeks_after"),
        F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("rows_known"),
        F.sum("debt").over(so_far).cast(MONEY_SUM).alias("known_debt"), "final_debt")
    share = F.col("known_debt").cast("double") / F.nullif(F.col("final_debt").cast("double"), F.lit(0.0))
    return known.withColumn("known_share", share)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "debt_balances")


def debtor_companies_job(spark, tables_dir):
    return debtor_companies(_feed(spark, tables_dir))


def debt_aging_buckets_job(spark, tables_dir):
    return debt_aging_buckets(_feed(spark, tables_dir))


def debt_roll_forward_job(spark, tables_dir):
    return debt_roll_forward(_feed(spark, tables_dir))


def debt_repayment_curve_job(spark, tables_dir):
    return debt_repayment_curve(_feed(spark, tables_dir))


def debt_report_development_job(spark, tables_dir):
    return debt_report_development(_feed(spark, tables_dir))
