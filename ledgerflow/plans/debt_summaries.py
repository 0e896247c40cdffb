"""Debtor counts and debt quantiles of any period, from one stored summary per balance date.

A summary holds the day's row counts and two sketches of fixed size: one estimates the number of distinct
debtors, the other the rank of any debt.  Sketches of several days merge into that of all of them, with each
debtor counted once.  So a period costs one row for each of its days, whatever the feed's size, and a new or
restated day needs only its own summary anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.relational import written
from ledgerflow.schemas import MONEY
from ledgerflow.sources.sinks import replace_table_partitions
from ledgerflow.sources.tables import read_table

DEBTOR_BITS = 14  # 2^14 registers: a standard error below 1 %
DEBT_ITEMS = 2000  # ranks are off by about 0.2 % at most
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PERIODS = ("month", "quarter", "year")


def debt_day_summaries(balances: DataFrame) -> DataFrame:
    """One row per balance date: ``rows``, ``n`` (rows with a debt) and the sketches ``debtors`` and ``debts``.

    Debts are held in cents, so that a quantile is a debt of the feed to the cent.
    """
    cents = (F.col("debt") * 100).cast("long")
    return balances.groupBy("balance_date").agg(
        F.count("*").alias("rows"), F.count("debt").alias("n"), F.hll_sketch_agg("debtor", DEBTOR_BITS).alias("debtors"),
        F.kll_sketch_agg_bigint(cents, DEBT_ITEMS).alias("debts"))


def store_debt_day_summaries(balances: DataFrame, target: str, dates: Sequence[dt.date] | None = None) -> None:
    """Write the summaries to ``target``, partitioned by year; ``dates`` limits them to whole years that hold one."""
    if dates is not None:
        balances = balances.where(F.year("balance_date").isin(sorted({day.year for day in dates})))
        years = debt_day_summaries(balances).withColumn("year", F.year("balance_date"))
        years.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(target)
    else:
        replace_table_partitions(debt_day_summaries(balances).withColumn("year", F.year("balance_date")), target, ["year"])


def merged_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Counts, estimated debtors and debt quantiles of all days with the same ``keys``."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("debtors")).alias("debtors_est"),
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("debts", DEBT_ITEMS).alias("debts"))
    quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("debts", F.lit(rank)) / F.lit(100).cast("decimal(3,0)"))
                 .cast(MONEY).alias(name) for name, rank in QUANTILES.items()]
    return merged.select(*keys, "rows", "debtors_est", "n", *quantiles)


def debts_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with the figures of all balance dates from ``first`` to ``last``."""
    return merged_summaries(summaries.where(F.col("balance_date").between(F.lit(first), F.lit(last))))


def debt_period_stats_approx(summaries: DataFrame) -> DataFrame:
    """The figures of every month, quarter and year that has a balance date."""
    periods = F.array(*[F.struct(F.lit(period).alias("period"), F.trunc("balance_date", period).alias("period_start"))
                        for period in PERIODS])
    return merged_summaries(summaries.select("*", F.inline(periods)), "period", "period_start")


def debt_period_stats_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the summaries of the whole feed and combine them by period."""
    return debt_period_stats_approx(written(debt_day_summaries(read_table(spark, tables_dir, "debt_balances"))))
