"""Receivables queries against their reference SQL, plus checks of the approximate queries."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck_query, tables_dir
from ledgerflow.functions.dates import fridays_between, slice_dates_of
from ledgerflow.plans import receivables as rv
from ledgerflow.plans import receivables_sql as sql

ORACLE_CASES = [
    (rv.debt_dynamics_job, sql.DEBT_DYNAMICS_SQL),
    (rv.debt_dynamics_weekly_job, sql.DEBT_DYNAMICS_WEEKLY_SQL),
    (rv.debt_report_backfill_job, sql.DEBT_REPORT_BACKFILL_SQL),
    (rv.debt_dynamics_as_of_run_job, sql.DEBT_DYNAMICS_AS_OF_RUN_SQL),
    (rv.debt_dynamics_totals_job, sql.DEBT_DYNAMICS_TOTALS_SQL),
    (rv.top_debtor_movers_job, sql.TOP_DEBTOR_MOVERS_SQL),
    (rv.debt_report_revisions_job, sql.DEBT_REPORT_REVISIONS_SQL),
    (rv.debtor_period_pivot_job, sql.DEBTOR_PERIOD_PIVOT_SQL),
    (rv.debt_balances_clean_job, sql.DEBT_BALANCES_CLEAN_SQL),
    (rv.debt_label_rejects_job, sql.DEBT_LABEL_REJECTS_SQL),
    (rv.debt_by_debtor_date_job, sql.DEBT_BY_DEBTOR_DATE_SQL),
    (rv.slice_coverage_job, sql.SLICE_COVERAGE_SQL),
    (rv.late_balance_rows_job, sql.LATE_BALANCE_ROWS_SQL),
    (rv.debt_balance_restatements_job, sql.DEBT_BALANCE_RESTATEMENTS_SQL),
    (rv.period_label_mismatches_job, sql.PERIOD_LABEL_MISMATCHES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, job, query, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), query, folder)


def test_slice_dates_hand_worked():
    got = slice_dates_of(dt.date(2024, 5, 17))
    assert [str(got[c]) for c in "RWMQY"] == ["2024-05-17", "2024-05-10", "2024-04-30",
                                              "2024-03-31", "2023-12-31"]
    got = slice_dates_of(dt.date(2024, 3, 31))
    assert [str(got[c]) for c in "RWMQY"] == ["2024-03-31", "2024-03-24", "2024-02-29",
                                              "2023-12-31", "2023-12-31"]
    assert fridays_between("2025-12-05", "2025-12-26")[0] == dt.date(2025, 12, 5)
    assert len(fridays_between("2025-12-06", "2025-12-26")) == 3


def _feed(spark, rows):
    # Feed rows made up for the test: every row dated on the labelled Friday.
    schema = ("balance_id bigint, debtor string, invoice_no string, balance_date date, "
              "period_type string, debt decimal(18,2), loaded_at timestamp")
    ts = dt.datetime(2025, 12, 1)
    return spark.createDataFrame(
        [(i, d, None, dt.date(2025, 12, 26), p, None if v is None else Decimal(v), ts)
         for i, (d, p, v) in enumerate(rows)], schema)


def test_labelled_dynamics_hand_worked(spark):
    feed = _feed(spark, [("A", "R", "100"), ("A", "R", "50"), ("A", "W", "120"), ("A", "Y", "200"),
                         ("B", "M", "30"), ("C", "X", "9")])
    got = {(r.debtor, r.period_type): (r.debt_now, r.debt_then, r.debt_change)
           for r in rv.debt_dynamics(feed).collect()}
    D = Decimal
    assert got == {("A", "R"): (D("150.00"), None, None), ("A", "W"): (D("150.00"), D("120.00"), D("30.00")),
                   ("A", "M"): (D("150.00"), None, None), ("A", "Q"): (D("150.00"), None, None),
                   ("A", "Y"): (D("150.00"), D("200.00"), D("-50.00")), ("B", "M"): (None, D("30.00"), None)}


def test_dated_report_equals_labelled_report_on_its_date(spark):
    """On the feed's labelled Friday, rows chosen by label or by date agree where labels are right."""
    feed = rv.read_table(spark, tables_dir("sf0.01"), "debt_balances")
    right = feed.where(
        (feed.period_type == "X") | feed.period_type.isin(list("RWMQY"))).join(
        rv.period_label_mismatches(feed).select("balance_id"), "balance_id", "left_anti")
    dated = rv.debt_dynamics_weekly(right.where(right.period_type != "X"),
                                    fridays=[rv.LABELLED_REPORT_DATE])
    labelled = rv.debt_dynamics(right)
    assert sorted(map(tuple, dated.collect())) == sorted(map(tuple, labelled.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_debtor_count_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    _, exact = duck_query("SELECT balance_date, count(*), count(DISTINCT debtor) FROM debt_balances "
                          "GROUP BY 1", folder)
    want = {d: (n, k) for d, n, k in exact}
    got = {r.balance_date: (r.rows, r.debtors_est) for r in rv.debtor_count_approx_job(spark, folder).collect()}
    assert set(got) == set(want)
    for d, (n, k) in want.items():
        assert got[d][0] == n
        assert abs(got[d][1] - k) <= round(0.05 * k)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, scale):
    folder = tables_dir(scale)
    _, rows = duck_query("SELECT balance_date, list(debt ORDER BY debt) FROM debt_balances "
                         "WHERE debt IS NOT NULL GROUP BY 1", folder)
    values = {d: v for d, v in rows}
    got = rv.debt_quantiles_approx_job(spark, folder).collect()
    assert {r.balance_date for r in got} == set(values)
    for r in got:
        vals = values[r.balance_date]
        n = len(vals)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    folder = tables_dir(scale)
    _, rows = duck_query("SELECT debtor, count(*) FROM debt_balances GROUP BY 1", folder)
    total = sum(n for _, n in rows)
    exact = dict(rows)
    got = {r.debtor: r.rows_est for r in rv.debt_heavy_hitters_approx_job(spark, folder).collect()}
    for d, n in exact.items():
        if n > 0.01 * total:
            assert d in got
        if n <= 0.009 * total:
            assert d not in got
    for d, est in got.items():
        assert abs(est - exact[d]) <= 0.001 * total


FORECAST_SCHEMA = ("balance_id bigint, debtor string, invoice_no string, balance_date date, "
                   "period_type string, debt decimal(18,2), loaded_at timestamp")


def test_trend_forecast_follows_steady_series(spark):
    # Debtors and balances made up for the test: a steady rise, a flat series, a single point,
    # a rise seen every other week and a rise with one spike.
    fridays = fridays_between("2025-01-03", "2025-03-28")
    loaded = dt.datetime(2025, 1, 1)
    rows = []
    for i, f in enumerate(fridays):
        rows.append((i, "LINEAR", "A", f, "X", Decimal(1000 + 25 * i), loaded))
        rows.append((100 + i, "FLAT", "B", f, "X", Decimal("500.00"), loaded))
        if i % 2 == 0:
            rows.append((200 + i, "GAPS", "D", f, "X", Decimal(300 + 10 * i), loaded))
        spike = 90000 if i == len(fridays) - 3 else 0
        rows.append((300 + i, "SPIKE", "E", f, "X", Decimal(2000 + 5 * i + spike), loaded))
    # A month-end that is not a Friday must not count.
    rows.append((999, "LINEAR", "A", dt.date(2025, 1, 31), "X", Decimal("1.00"), loaded))
    rows.append((1000, "SINGLE", "C", fridays[-1], "X", Decimal("7.00"), loaded))
    out = {r.debtor: r for r in rv.debt_trend_forecast(spark.createDataFrame(rows, FORECAST_SCHEMA)).collect()}
    n = len(fridays)
    assert out["LINEAR"].forecast_date == fridays[-1] + dt.timedelta(days=7)
    assert out["LINEAR"].recent_change == 25.0
    assert out["LINEAR"].forecast_debt == Decimal(1000 + 25 * (n - 1)) + Decimal("12.50")
    assert out["LINEAR"].weeks == n
    assert out["FLAT"].forecast_debt == Decimal("500.00")
    assert out["SINGLE"].forecast_debt == Decimal("7.00")
    assert out["SINGLE"].recent_change is None
    # Seen every other week: each change of 20 spans two weeks.
    last_gap = max(i for i in range(n) if i % 2 == 0)
    assert out["GAPS"].recent_change == 10.0
    assert out["GAPS"].last_report_date == fridays[last_gap]
    assert out["GAPS"].forecast_debt == Decimal(300 + 10 * last_gap + 5)
    # The spike moves two changes; the median keeps the steady one.
    assert out["SPIKE"].recent_change == 5.0
    assert out["SPIKE"].forecast_debt == Decimal(2000 + 5 * (n - 1)) + Decimal("2.50")


def _forecast_by_hand(rows, decay=rv.TREND_DECAY, damping=rv.TREND_DAMPING):
    """Plain-Python forecast: last Friday total plus the damped median of weighted weekly changes."""
    totals: dict = {}
    for _, debtor, _, day, _, debt, _ in rows:
        if day.weekday() != 4:
            continue
        key = (debtor, day)
        if debt is not None:
            totals[key] = (totals.get(key) or Decimal(0)) + debt
        else:
            totals.setdefault(key, None)
    series: dict = {}
    for (debtor, day), total in totals.items():
        if total is not None:
            series.setdefault(debtor, []).append((day, total))
    out = {}
    for debtor, pts in series.items():
        pts.sort(reverse=True)
        changes = sorted((float(a[1] - b[1]) * 7 / (a[0] - b[0]).days,
                          math.ceil(1e6 * decay ** ((pts[0][0] - a[0]).days / 7))) for a, b in zip(pts, pts[1:]))
        total, drift = sum(weight for _, weight in changes), 0.0
        # The median of a list that repeats each change as often as it weighs.
        for place in {(total - 1) // 2, total // 2} if changes else ():
            seen = itertools.accumulate(weight for _, weight in changes)
            value = next(change for (change, _), end in zip(changes, seen) if place < end)
            drift += value / (1 if total % 2 else 2)
        out[debtor] = round(float(pts[0][1]) + damping * drift, 2)
    return out


def test_trend_forecast_equals_plain_python(spark):
    # Random debtors and balances made up for the test, with copies, NULL debts, missing Fridays,
    # other weekdays and debtor names that differ only by case or a trailing space.
    import random
    rng = random.Random(7)
    fridays = fridays_between("2024-06-07", "2025-06-27")
    names = ["acme", "Acme", "acme ", "beta", "gamma", "delta", "e"]
    rows = []
    bid = 0
    for name in names:
        level = rng.randint(0, 10000)
        for f in fridays:
            if rng.random() < 0.25:
                continue
            level += rng.randint(-500, 700)
            for _ in range(rng.choice([1, 1, 2])):
                debt = None if rng.random() < 0.1 else Decimal(level) / 100
                rows.append((bid, name, "I", f, "X", debt, dt.datetime(2025, 1, 1)))
                bid += 1
            if rng.random() < 0.2:
                rows.append((bid, name, "I", f - dt.timedelta(days=1), "X", Decimal(1), dt.datetime(2025, 1, 1)))
                bid += 1
    got = {r.debtor: float(r.forecast_debt)
           for r in rv.debt_trend_forecast(spark.createDataFrame(rows, FORECAST_SCHEMA)).collect()}
    want = _forecast_by_hand(rows)
    assert got.keys() == want.keys()
    for debtor, value in want.items():
        assert got[debtor] == pytest.approx(value, abs=0.011), debtor


def test_trend_forecast_held_out_accuracy(spark):
    # Forecast each of the feed's last eight Fridays from the Fridays before it.  Summed over them,
    # the error must stay within a few percent of a plain last-value forecast and well below a
    # straight line through all history.
    from pyspark.sql import functions as F
    balances = rv.read_table(spark, tables_dir("sf0.01"), "debt_balances").cache()
    fridays = balances.where(F.dayofweek("balance_date") == 6)
    held_out = sorted(r[0] for r in fridays.select("balance_date").distinct().collect())[-8:]
    x, y = F.unix_date("balance_date") / 7.0, F.col("debt").cast("double")
    totals = {"trend": 0.0, "naive": 0.0, "line": 0.0}
    for day in held_out:
        train = balances.where(F.col("balance_date") < F.lit(day))
        actual = rv.daily_debt(fridays.where(F.col("balance_date") == F.lit(day))).where(
            F.col("debt").isNotNull()).select("debtor", F.col("debt").alias("actual"))
        line = rv.daily_debt(train.where(F.dayofweek("balance_date") == 6)).where(
            F.col("debt").isNotNull()).groupBy("debtor").agg(
            F.regr_slope(y, x).alias("s"), F.regr_intercept(y, x).alias("i"),
            F.max_by(y, "balance_date").alias("l"))
        x_day = (day - dt.date(1970, 1, 1)).days / 7.0
        line = line.select("debtor", F.coalesce(F.col("i") + F.col("s") * x_day, F.col("l")).alias("line"))
        err = rv.debt_trend_forecast(train, day).join(actual, "debtor").join(line, "debtor").agg(
            F.sum(F.abs(F.col("forecast_debt") - F.col("actual"))).cast("double").alias("trend"),
            F.sum(F.abs(F.col("last_debt") - F.col("actual"))).cast("double").alias("naive"),
            F.sum(F.abs(F.col("line") - F.col("actual"))).alias("line")).first()
        for k in totals:
            totals[k] += err[k]
    assert totals["naive"] > 0
    assert totals["trend"] <= 1.05 * totals["naive"]
    assert totals["trend"] < 0.5 * totals["line"]


def test_weekly_reports_are_not_shuffled(spark):
    """Only daily totals are: a report has many rows for each of them."""
    day = dt.date(2025, 12, 26)
    rows = spark.createDataFrame([("a", day, None), ("b", day - dt.timedelta(7), 5)], "debtor string, balance_date date, debt int")
    report = rv.debt_report_backfill(rows.withColumn("debt", F.col("debt").cast("decimal(18,2)")))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "report_date" in line]
    got = {(r.debtor, r.period_type, r.debt_now, r.debt_then) for r in report.where(F.col("report_date") == day).collect()}
    assert got == {("a", code, None, None) for code in "RWMQY"} | {("b", "W", None, 5)}
