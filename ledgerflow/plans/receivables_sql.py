"""Reference SQL (DuckDB dialect) for the receivables queries, used by the test-suite as an oracle."""

_CALENDAR = """
fridays AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) AS g(d)
    WHERE dayofweek(d) = 5
), cal AS (
    SELECT report_date, 'R' AS period_type, report_date AS slice_date FROM fridays
    UNION ALL SELECT report_date, 'W', CAST(report_date - INTERVAL 7 DAY AS DATE) FROM fridays
    UNION ALL SELECT report_date, 'M', CAST(date_trunc('month', report_date) - INTERVAL 1 DAY AS DATE) FROM fridays
    UNION ALL SELECT report_date, 'Q', CAST(date_trunc('quarter', report_date) - INTERVAL 1 DAY AS DATE) FROM fridays
    UNION ALL SELECT report_date, 'Y', CAST(date_trunc('year', report_date) - INTERVAL 1 DAY AS DATE) FROM fridays
)"""

_WEEKLY = """
WITH """ + _CALENDAR + """, src AS (
    SELECT * FROM debt_balances {row_filter}
), daily AS (
    SELECT debtor, balance_date, sum(debt) AS debt FROM src GROUP BY debtor, balance_date
), now_side AS (
    SELECT d.debtor, c.report_date, c.period_type, c.slice_date, d.debt AS debt_now
    FROM daily d JOIN cal c ON d.balance_date = c.report_date
), then_side AS (
    SELECT d.debtor, c.report_date, c.period_type, c.slice_date, d.debt AS debt_then
    FROM daily d JOIN cal c ON d.balance_date = c.slice_date WHERE c.period_type <> 'R'
), report AS (
    SELECT coalesce(n.debtor, t.debtor) AS debtor, coalesce(n.report_date, t.report_date) AS report_date,
           coalesce(n.slice_date, t.slice_date) AS slice_date, coalesce(n.period_type, t.period_type) AS period_type,
           CAST(n.debt_now AS DECIMAL(28,2)) AS debt_now, CAST(t.debt_then AS DECIMAL(28,2)) AS debt_then,
           CAST(n.debt_now - t.debt_then AS DECIMAL(28,2)) AS debt_change
    FROM now_side n FULL OUTER JOIN then_side t
      ON n.debtor = t.debtor AND n.report_date = t.report_date AND n.period_type = t.period_type
)"""


def weekly_report_sql(start: str, end: str, row_filter: str = "") -> str:
    """The dated weekly report for Fridays in [start, end] as a CTE named ``report``."""
    return _WEEKLY.format(start=start, end=end, row_filter=row_filter)


DEBT_DYNAMICS_WEEKLY_SQL = weekly_report_sql("2025-12-05", "2025-12-26") + """
SELECT debtor, report_date, slice_date, period_type, debt_now, debt_then, debt_change FROM report
"""

DEBT_REPORT_BACKFILL_SQL = weekly_report_sql("2022-12-30", "2025-12-31") + """
SELECT debtor, report_date, slice_date, period_type, debt_now, debt_then, debt_change FROM report
"""

DEBT_DYNAMICS_AS_OF_RUN_SQL = weekly_report_sql(
    "2025-12-26", "2025-12-26",
    "WHERE loaded_at < TIMESTAMPTZ '2025-12-25 22:00:00+00'") + """
SELECT debtor, report_date, slice_date, period_type, debt_now, debt_then, debt_change FROM report
"""

DEBT_DYNAMICS_TOTALS_SQL = weekly_report_sql("2025-12-05", "2025-12-26") + """
SELECT report_date, period_type, slice_date, count(*) AS debtors,
       CAST(sum(debt_now) AS DECIMAL(38,2)) AS total_now, CAST(sum(debt_then) AS DECIMAL(38,2)) AS total_then,
       CAST(sum(debt_change) AS DECIMAL(38,2)) AS total_change,
       count(*) FILTER (WHERE debt_change > 0) AS rising, count(*) FILTER (WHERE debt_change < 0) AS falling
FROM report GROUP BY report_date, period_type, slice_date
"""

TOP_DEBTOR_MOVERS_SQL = weekly_report_sql("2025-12-26", "2025-12-26") + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period_type ORDER BY debt_change DESC, debtor ASC) AS up_rank,
              row_number() OVER (PARTITION BY period_type ORDER BY debt_change ASC, debtor ASC) AS down_rank
    FROM report WHERE period_type <> 'R' AND debt_change IS NOT NULL
)
SELECT period_type, 'up' AS direction, CAST(up_rank AS INTEGER) AS rank, debtor, debt_now, debt_then, debt_change
FROM ranked WHERE up_rank <= 10
UNION ALL
SELECT period_type, 'down', CAST(down_rank AS INTEGER), debtor, debt_now, debt_then, debt_change
FROM ranked WHERE down_rank <= 10
"""

DEBT_DYNAMICS_SQL = """
WITH a AS (
    SELECT debtor,
           sum(debt) FILTER (WHERE period_type = 'R') AS r_sum, sum(debt) FILTER (WHERE period_type = 'W') AS w_sum,
           sum(debt) FILTER (WHERE period_type = 'M') AS m_sum, sum(debt) FILTER (WHERE period_type = 'Q') AS q_sum,
           sum(debt) FILTER (WHERE period_type = 'Y') AS y_sum,
           bool_or(period_type = 'R') AS r_has, bool_or(period_type = 'W') AS w_has,
           bool_or(period_type = 'M') AS m_has, bool_or(period_type = 'Q') AS q_has,
           bool_or(period_type = 'Y') AS y_has
    FROM debt_balances WHERE period_type IN ('R', 'W', 'M', 'Q', 'Y') GROUP BY debtor
), s(period_type, slice_date) AS (
    VALUES ('R', DATE '2025-12-26'), ('W', DATE '2025-12-19'), ('M', DATE '2025-11-30'),
           ('Q', DATE '2025-09-30'), ('Y', DATE '2024-12-31')
), x AS (
    SELECT a.debtor, s.period_type, s.slice_date, a.r_sum AS now_v,
           CASE s.period_type WHEN 'W' THEN w_sum WHEN 'M' THEN m_sum WHEN 'Q' THEN q_sum WHEN 'Y' THEN y_sum END AS then_v,
           r_has OR CASE s.period_type WHEN 'R' THEN r_has WHEN 'W' THEN w_has WHEN 'M' THEN m_has
                                       WHEN 'Q' THEN q_has WHEN 'Y' THEN y_has END AS present
    FROM a CROSS JOIN s
)
SELECT debtor, DATE '2025-12-26' AS report_date, slice_date, period_type,
       CAST(now_v AS DECIMAL(28,2)) AS debt_now, CAST(then_v AS DECIMAL(28,2)) AS debt_then,
       CAST(now_v - then_v AS DECIMAL(28,2)) AS debt_change
FROM x WHERE present
"""

DEBTOR_PERIOD_PIVOT_SQL = """
SELECT debtor,
       CAST(sum(debt) FILTER (WHERE period_type = 'R') AS DECIMAL(28,2)) AS r_debt,
       CAST(sum(debt) FILTER (WHERE period_type = 'W') AS DECIMAL(28,2)) AS w_debt,
       CAST(sum(debt) FILTER (WHERE period_type = 'M') AS DECIMAL(28,2)) AS m_debt,
       CAST(sum(debt) FILTER (WHERE period_type = 'Q') AS DECIMAL(28,2)) AS q_debt,
       CAST(sum(debt) FILTER (WHERE period_type = 'Y') AS DECIMAL(28,2)) AS y_debt
FROM debt_balances WHERE period_type IN ('R', 'W', 'M', 'Q', 'Y') GROUP BY debtor
"""

DEBT_BALANCES_CLEAN_SQL = """
SELECT DISTINCT balance_id, debtor, invoice_no, balance_date, period_type, debt, loaded_at
FROM debt_balances WHERE period_type IS NULL OR period_type IN ('R', 'W', 'M', 'Q', 'Y', 'X')
"""

DEBT_LABEL_REJECTS_SQL = """
SELECT DISTINCT balance_id, debtor, balance_date, period_type, 'bad_label' AS reason
FROM debt_balances WHERE period_type IS NOT NULL AND period_type NOT IN ('R', 'W', 'M', 'Q', 'Y', 'X')
"""

DEBT_BY_DEBTOR_DATE_SQL = """
SELECT debtor, balance_date, CAST(sum(debt) AS DECIMAL(28,2)) AS total_debt, count(*) AS rows
FROM debt_balances GROUP BY debtor, balance_date
"""

SLICE_COVERAGE_SQL = "WITH " + _CALENDAR.format(start="2022-12-30", end="2025-12-26") + """
, per_date AS (
    SELECT balance_date, count(*) AS rows, count(DISTINCT debtor) AS debtors FROM debt_balances GROUP BY balance_date
)
SELECT c.report_date, c.period_type, c.slice_date, coalesce(p.rows, 0) AS rows, coalesce(p.debtors, 0) AS debtors
FROM cal c LEFT JOIN per_date p ON p.balance_date = c.slice_date
"""

LATE_BALANCE_ROWS_SQL = """
WITH r AS (
    SELECT DISTINCT balance_id, debtor, balance_date, loaded_at,
           CAST(balance_date + CAST((5 - dayofweek(balance_date) + 7) % 7 AS INTEGER) AS TIMESTAMP)
               - INTERVAL 2 HOUR AS run_at
    FROM debt_balances
)
SELECT balance_id, debtor, balance_date, run_at, loaded_at FROM r
WHERE loaded_at > CAST(strftime(run_at, '%Y-%m-%d %H:%M:%S') || '+00' AS TIMESTAMPTZ)
"""

DEBT_BALANCE_RESTATEMENTS_SQL = """
WITH v AS (
    SELECT DISTINCT balance_id, debtor, invoice_no, balance_date, loaded_at, debt
    FROM debt_balances WHERE invoice_no IS NOT NULL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY debtor, invoice_no, balance_date ORDER BY loaded_at, balance_id) AS k,
              count(*) OVER (PARTITION BY debtor, invoice_no, balance_date) AS versions
    FROM v
)
SELECT f.debtor, f.invoice_no, f.balance_date, f.versions, f.loaded_at AS first_loaded_at,
       l.loaded_at AS last_loaded_at, f.debt AS first_debt, l.debt AS last_debt
FROM o f JOIN o l ON f.debtor = l.debtor AND f.invoice_no = l.invoice_no AND f.balance_date = l.balance_date
WHERE f.k = 1 AND l.k = l.versions AND f.versions > 1
"""

PERIOD_LABEL_MISMATCHES_SQL = """
WITH e AS (
    SELECT DISTINCT balance_id, debtor, balance_date, period_type,
           CASE balance_date WHEN DATE '2025-12-26' THEN 'R' WHEN DATE '2025-12-19' THEN 'W'
                             WHEN DATE '2025-11-30' THEN 'M' WHEN DATE '2025-09-30' THEN 'Q'
                             WHEN DATE '2024-12-31' THEN 'Y' ELSE 'X' END AS expected
    FROM debt_balances
)
SELECT * FROM e WHERE period_type IS DISTINCT FROM expected
"""

DEBT_REPORT_REVISIONS_SQL = """
WITH run AS (""" + weekly_report_sql(
    "2025-12-26", "2025-12-26", "WHERE loaded_at < TIMESTAMPTZ '2025-12-25 22:00:00+00'") + """
    SELECT * FROM report
), final AS (""" + weekly_report_sql("2025-12-26", "2025-12-26") + """
    SELECT * FROM report
)
SELECT coalesce(r.debtor, f.debtor) AS debtor, coalesce(r.period_type, f.period_type) AS period_type,
       r.debt_now AS run_now, r.debt_then AS run_then, f.debt_now AS final_now, f.debt_then AS final_then
FROM run r FULL OUTER JOIN final f ON r.debtor = f.debtor AND r.period_type = f.period_type
WHERE r.debtor IS NULL OR f.debtor IS NULL
   OR r.debt_now IS DISTINCT FROM f.debt_now OR r.debt_then IS DISTINCT FROM f.debt_then
   OR r.debt_change IS DISTINCT FROM f.debt_change
"""
