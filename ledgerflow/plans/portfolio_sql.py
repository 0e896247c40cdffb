"""Reference SQL (DuckDB dialect) for the portfolio queries, used by the test-suite as an oracle.

Shares are computed in integer cents to stay exact in DuckDB, whose decimal division returns a
double: with n = amount and m = total in cents, the share in hundredths of a percent rounded half
away from zero is sign(n) * sign(m) * ((20000 * |n| + |m|) // (2 * |m|)).
"""

_SHARES = """
WITH p AS (
    SELECT client_id, branch_id, report_date, kpi, amount
    FROM client_kpi
    WHERE kpi IN ({kpis}) AND amount IS NOT NULL AND amount <> 0 {date_filter}
), t AS (
    SELECT report_date, kpi, branch_id, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(28,2)) AS total
    FROM p GROUP BY report_date, kpi, branch_id
), c AS (
    SELECT p.*, t.total, t.n_rows,
           CAST(p.amount * 100 AS HUGEINT) AS n, CAST(t.total * 100 AS HUGEINT) AS m
    FROM p JOIN t USING (report_date, kpi, branch_id)
), s AS (
    SELECT *, CASE WHEN m <> 0 THEN CAST(CAST(sign(n) * sign(m) * ((20000 * abs(n) + abs(m)) // (2 * abs(m)))
                                    AS DECIMAL(18,2)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS share_pct
    FROM c
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY report_date, kpi, branch_id
                                      ORDER BY share_pct DESC NULLS LAST, amount DESC, client_id ASC) AS INTEGER) AS rank
    FROM s
)
"""

_ALL_KPIS = "'ACT_OST', 'PSV_OST', 'OD_OST', 'ZAP_OST'"

TOP_CLIENT_SHARE_SQL = _SHARES.format(
    kpis="'ACT_OST'", date_filter="AND report_date = DATE '2025-12-31'") + """
SELECT r.report_date, r.client_id, n.client_name, r.branch_id, b.branch_name, r.kpi, r.amount,
       r.share_pct, r.rank
FROM r
JOIN branches b ON b.branch_id = r.branch_id AND b.date_end >= DATE '2024-01-01'
JOIN client_names n ON n.client_id = r.client_id
WHERE r.rank <= 10
"""

TOP_CLIENT_SHARE_ALL_SQL = _SHARES.format(kpis=_ALL_KPIS, date_filter="") + """
SELECT r.report_date, r.client_id, n.client_name, r.branch_id, b.branch_name, r.kpi, r.amount,
       r.share_pct, r.rank
FROM r
JOIN branches b ON b.branch_id = r.branch_id AND b.date_end >= DATE '2024-01-01'
JOIN client_names n ON n.client_id = r.client_id
WHERE r.rank <= 10
"""

CLIENT_PORTFOLIO_SHARE_SQL = _SHARES.format(
    kpis="'ACT_OST'", date_filter="AND report_date = DATE '2025-12-31'") + """
SELECT client_id, branch_id, amount, total AS branch_total, share_pct, rank FROM r
"""

BRANCH_CONCENTRATION_SQL = _SHARES.format(kpis=_ALL_KPIS, date_filter="") + """
SELECT report_date, kpi, branch_id, max(n_rows) AS rows, max(total) AS total,
       CASE WHEN max(total) <> 0 THEN CAST(sum(share_pct) FILTER (WHERE rank <= 10) AS DECIMAL(28,2)) END
           AS top_ten_share_pct
FROM r GROUP BY report_date, kpi, branch_id
"""

CLIENT_KPI_REJECTS_SQL = """
SELECT k.client_id, k.branch_id, k.report_date, k.kpi, k.amount,
       CASE WHEN k.kpi IS NULL OR k.kpi NOT IN ('ACT_OST', 'PSV_OST', 'OD_OST', 'ZAP_OST') THEN 'bad_kpi'
            WHEN k.amount IS NULL THEN 'no_amount'
            WHEN NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = k.branch_id) THEN 'unknown_branch'
       END AS reason
FROM client_kpi k
WHERE k.kpi IS NULL OR k.kpi NOT IN ('ACT_OST', 'PSV_OST', 'OD_OST', 'ZAP_OST') OR k.amount IS NULL
   OR NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = k.branch_id)
"""

LIVE_BRANCHES_SQL = """
SELECT branch_id, branch_name, date_end FROM branches WHERE date_end >= DATE '2024-01-01'
"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'branches' AS source, CAST(branch_id AS BIGINT) AS id, count(*) AS rows
FROM branches WHERE date_end >= DATE '2024-01-01' GROUP BY branch_id HAVING count(*) > 1
UNION ALL
SELECT 'client_names' AS source, client_id AS id, count(*) AS rows
FROM client_names GROUP BY client_id HAVING count(*) > 1
"""

TOP_CLIENT_TURNOVER_SQL = _SHARES.format(kpis=_ALL_KPIS, date_filter="") + """
, d AS (
    SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS prev_date
    FROM (SELECT DISTINCT report_date FROM client_kpi WHERE report_date = last_day(report_date))
), top AS (
    SELECT DISTINCT kpi, branch_id, report_date, client_id FROM r WHERE rank <= 10 AND share_pct IS NOT NULL
), cur AS (
    SELECT t.kpi, t.branch_id, d.report_date, t.client_id
    FROM top t JOIN d ON t.report_date = d.report_date WHERE d.prev_date IS NOT NULL
), prev AS (
    SELECT t.kpi, t.branch_id, d.report_date, t.client_id
    FROM top t JOIN d ON t.report_date = d.prev_date
)
SELECT kpi, branch_id, report_date, client_id, 'entered' AS movement FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
UNION ALL
SELECT kpi, branch_id, report_date, client_id, 'left' AS movement FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur)
"""

BRANCH_KPI_MONTHLY_TOTALS_SQL = """
SELECT branch_id, kpi, report_date, count(*) AS postings, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
       count(DISTINCT client_id) AS clients
FROM client_kpi
WHERE kpi IN ('ACT_OST', 'PSV_OST', 'OD_OST', 'ZAP_OST') AND report_date = last_day(report_date)
GROUP BY branch_id, kpi, report_date
"""
