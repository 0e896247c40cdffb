"""Reference SQL (DuckDB dialect) for invoice ages, weekly movements, repayment and companies."""

DEBTOR_COMPANIES_SQL = """
WITH t AS (
    SELECT debtor, upper(trim(debtor, ' ')) AS k, count(DISTINCT balance_id) AS balances
    FROM debt_balances GROUP BY debtor
)
SELECT t.debtor, (SELECT o.debtor FROM t o WHERE o.k = t.k ORDER BY o.balances DESC, o.debtor LIMIT 1) AS company,
       t.balances, (SELECT count(*) FROM t o WHERE o.k = t.k) AS spellings
FROM t
"""

DEBT_AGING_BUCKETS_SQL = """
WITH firsts AS (
    SELECT debtor, invoice_no, min(balance_date) AS since FROM debt_balances WHERE invoice_no IS NOT NULL GROUP BY ALL
), r AS (
    SELECT b.debtor, b.debt, DATE '2025-12-26' - f.since AS age
    FROM debt_balances b LEFT JOIN firsts f ON f.debtor = b.debtor AND f.invoice_no = b.invoice_no
    WHERE b.balance_date = DATE '2025-12-26'
)
SELECT debtor, DATE '2025-12-26' AS report_date, CAST(sum(debt) AS DECIMAL(28,2)) AS total_debt,
       CAST(sum(debt) FILTER (WHERE age <= 30) AS DECIMAL(28,2)) AS age_0_30,
       CAST(sum(debt) FILTER (WHERE age BETWEEN 31 AND 90) AS DECIMAL(28,2)) AS age_31_90,
       CAST(sum(debt) FILTER (WHERE age BETWEEN 91 AND 180) AS DECIMAL(28,2)) AS age_91_180,
       CAST(sum(debt) FILTER (WHERE age > 180) AS DECIMAL(28,2)) AS age_over_180,
       CAST(sum(debt) FILTER (WHERE age IS NULL) AS DECIMAL(28,2)) AS no_invoice
FROM r GROUP BY debtor
"""

DEBT_ROLL_FORWARD_SQL = """
WITH fridays AS (
    SELECT CAST(d AS DATE) AS f FROM generate_series(DATE '2022-12-30', DATE '2025-12-31', INTERVAL 7 DAY) AS g(d)
), totals AS (
    SELECT debtor, balance_date, coalesce(sum(debt), 0) AS debt FROM debt_balances GROUP BY ALL
), report AS (
    SELECT debtor, f AS report_date, coalesce(sum(debt) FILTER (WHERE balance_date < f), 0) AS opening,
           coalesce(sum(debt) FILTER (WHERE balance_date = f), 0) AS closing
    FROM totals JOIN fridays ON balance_date IN (f, f - 7) GROUP BY ALL
), once AS (
    SELECT DISTINCT balance_id, debtor, invoice_no, balance_date, debt, loaded_at FROM debt_balances
), balance AS (
    SELECT debtor, invoice_no, balance_date, coalesce(debt, 0) AS debt FROM once WHERE invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY debtor, invoice_no, balance_date
                               ORDER BY loaded_at DESC, balance_id DESC) = 1
), pairs AS (
    SELECT debtor, f, invoice_no, max(debt) FILTER (WHERE balance_date = f) AS now,
           max(debt) FILTER (WHERE balance_date < f) AS before
    FROM balance JOIN fridays ON balance_date IN (f, f - 7) GROUP BY ALL
), moves AS (
    SELECT debtor, f, coalesce(sum(now) FILTER (WHERE before IS NULL), 0) AS appeared,
           coalesce(-sum(before) FILTER (WHERE now IS NULL), 0) AS gone,
           coalesce(sum(now - before) FILTER (WHERE now > before), 0) AS grown,
           coalesce(sum(now - before) FILTER (WHERE now < before), 0) AS reduced
    FROM pairs GROUP BY ALL
), bare AS (
    SELECT debtor, f, sum(CASE WHEN balance_date = f THEN debt ELSE -debt END) AS no_invoice
    FROM once JOIN fridays ON balance_date IN (f, f - 7) WHERE invoice_no IS NULL GROUP BY ALL
), parts AS (
    SELECT r.*, coalesce(appeared, 0) AS appeared, coalesce(gone, 0) AS gone, coalesce(grown, 0) AS grown,
           coalesce(reduced, 0) AS reduced, coalesce(no_invoice, 0) AS no_invoice
    FROM report r LEFT JOIN moves m ON m.debtor = r.debtor AND m.f = r.report_date
                  LEFT JOIN bare b ON b.debtor = r.debtor AND b.f = r.report_date
)
SELECT debtor, report_date, opening, appeared, gone, grown, reduced, no_invoice,
       closing - opening - appeared - gone - grown - reduced - no_invoice AS repeats, closing
FROM parts
"""

DEBT_REPAYMENT_CURVE_SQL = """
WITH balance AS (
    SELECT upper(trim(debtor, ' ')) AS company, invoice_no, balance_date, coalesce(debt, 0) AS debt
    FROM debt_balances WHERE invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, invoice_no, balance_date
                               ORDER BY loaded_at DESC, balance_id DESC) = 1
), started AS (
    SELECT *, CAST(date_trunc('month', min(balance_date) OVER w) AS DATE) AS cohort_month,
           balance_date = min(balance_date) OVER w AS original
    FROM balance WINDOW w AS (PARTITION BY company, invoice_no)
), cohorts AS (
    SELECT cohort_month, count(*) AS invoices, CAST(sum(debt) AS DECIMAL(28,2)) AS original_debt
    FROM started WHERE original GROUP BY cohort_month
), months AS (
    SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '2000-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS g(m)
), curve AS (
    SELECT c.*, m, CAST(coalesce((SELECT sum(debt) FROM started s WHERE s.cohort_month = c.cohort_month
                                  AND s.balance_date = last_day(m)), 0) AS DECIMAL(28,2)) AS remaining_debt
    FROM cohorts c JOIN months ON m >= cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, invoices, original_debt,
       remaining_debt, CAST(remaining_debt AS DOUBLE) / nullif(CAST(original_debt AS DOUBLE), 0) AS remaining_share
FROM curve
"""

DEBT_REPORT_DEVELOPMENT_SQL = """
WITH fridays AS (
    SELECT CAST(d AS DATE) AS d FROM range(DATE '2022-12-30', DATE '2025-12-27', INTERVAL 7 DAY) t(d)
), pairs AS (
    SELECT r.d AS report_date, u.d AS run_date FROM fridays r JOIN fridays u ON u.d >= r.d
), loads AS (
    SELECT balance_date, loaded_at, count(*) AS n, sum(debt) AS debt FROM debt_balances GROUP BY ALL
), known AS (
    SELECT p.report_date, p.run_date, coalesce(sum(n) FILTER (WHERE before_run), 0) AS rows_known,
           sum(debt) FILTER (WHERE before_run) AS known_debt, sum(debt) AS final_debt
    FROM (SELECT p.*, l.n, l.debt, epoch(l.loaded_at) < epoch(CAST(p.run_date AS TIMESTAMP)) - 7200 AS before_run
          FROM pairs p LEFT JOIN loads l ON l.balance_date = p.report_date) p
    GROUP BY ALL
)
SELECT report_date, run_date, CAST((run_date - report_date) / 7 AS INTEGER) AS weeks_after,
       CAST(rows_known AS BIGINT) AS rows_known, CAST(known_debt AS DECIMAL(28,2)) AS known_debt,
       CAST(final_debt AS DECIMAL(28,2)) AS final_debt,
       CAST(known_debt AS DOUBLE) / nullif(CAST(final_debt AS DOUBLE), 0) AS known_share
FROM known
"""
