"""Merged summaries against exact counts and ranks."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from table_checks import duck_query, tables_dir
from ledgerflow.plans import debt_summaries as ds
from ledgerflow.sources.tables import read_table


def close_enough(row, debtors, debts):
    """Estimates within 5 % of the debtors, and ranks within 1 % of all debts."""
    assert abs(row.debtors_est - len(debtors)) <= max(1, 0.05 * len(debtors))
    assert row.n == len(debts)
    for name, rank in ds.QUANTILES.items():
        if not debts:
            assert row[name] is None
            continue
        first, last, want = bisect_left(debts, row[name]) + 1, bisect_right(debts, row[name]), math.ceil(rank * len(debts))
        slack = max(1, 0.01 * len(debts))
        assert last >= first and first - slack <= want <= last + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_are_close_to_exact_figures(spark, scale):
    _, rows = duck_query("SELECT balance_date, debtor, debt FROM debt_balances", tables_dir(scale))
    exact = defaultdict(list)
    for day, debtor, debt in rows:
        for period, month in (("month", day.month), ("quarter", (day.month - 1) // 3 * 3 + 1), ("year", 1)):
            exact[period, dt.date(day.year, month, 1)].append((debtor, debt))
    got = ds.debt_period_stats_approx_job(spark, tables_dir(scale))
    assert got.columns == ["period", "period_start", "rows", "debtors_est", "n", "p50", "p90", "p99"]
    got = {(r.period, r.period_start): r for r in got.collect()}
    assert {key: r.rows for key, r in got.items()} == {key: len(held) for key, held in exact.items()}
    for key, held in exact.items():
        close_enough(got[key], {debtor for debtor, _ in held}, sorted(debt for _, debt in held if debt is not None))


def test_stored_summaries_answer_a_range_and_take_a_new_day(spark, scratch):
    balances = read_table(spark, tables_dir("sf0.001"), "debt_balances")
    days = sorted(r[0] for r in balances.select("balance_date").distinct().collect())
    ds.store_debt_day_summaries(balances.where(balances.balance_date < days[-1]), f"{scratch}/summaries")
    ds.store_debt_day_summaries(balances, f"{scratch}/summaries", [days[-1]])
    first, last = days[len(days) // 3], days[-1]
    row = ds.debts_between(spark.read.parquet(f"{scratch}/summaries"), first, last).first()
    held = balances.where(balances.balance_date.between(first, last)).collect()
    assert row.rows == len(held)
    close_enough(row, {r.debtor for r in held}, sorted(r.debt for r in held if r.debt is not None))
