"""Reference SQL (DuckDB dialect) for the queries of ``portfolio_history``."""

CLIENT_KPI_BRANCH_AS_OF_SQL = """
WITH k AS (SELECT *, row_number() OVER () AS n FROM client_kpi), b AS (
    SELECT n, branch_name, date_end, row_number() OVER (PARTITION BY n ORDER BY date_end, branch_name) AS place
    FROM k JOIN branches USING (branch_id) WHERE date_end >= report_date
)
SELECT client_id, branch_id, report_date, kpi, amount, branch_name, date_end AS branch_date_end
FROM k LEFT JOIN b ON k.n = b.n AND place = 1
"""

BRANCH_PORTFOLIO_BRIDGE_SQL = """
WITH d AS (
    SELECT report_date, lag(report_date) OVER (ORDER BY report_date) AS earlier
    FROM (SELECT DISTINCT report_date FROM client_kpi WHERE report_date = last_day(report_date))
), s AS (
    SELECT kpi, branch_id, client_id, report_date, sum(amount) AS balance FROM client_kpi
    WHERE kpi IN ('ACT_OST', 'PSV_OST', 'OD_OST', 'ZAP_OST') AND amount <> 0 GROUP BY ALL
), o AS (
    SELECT s.* REPLACE (d.report_date AS report_date) FROM s JOIN d ON s.report_date = d.earlier
), c AS (
    SELECT s.* FROM s JOIN d USING (report_date) WHERE earlier IS NOT NULL
), m AS (
    SELECT kpi, branch_id, client_id, report_date, o.balance AS opening, c.balance AS closing,
           coalesce(c.balance, 0) - coalesce(o.balance, 0) AS change,
           EXISTS (SELECT 1 FROM o p WHERE p.kpi = c.kpi AND p.client_id = c.client_id AND p.report_date = c.report_date) AS before,
           EXISTS (SELECT 1 FROM c p WHERE p.kpi = o.kpi AND p.client_id = o.client_id AND p.report_date = o.report_date) AS after
    FROM o FULL JOIN c USING (kpi, branch_id, client_id, report_date)
)
SELECT kpi, branch_id, report_date, CAST(coalesce(sum(opening), 0) AS DECIMAL(28,2)) AS opening,
       CAST(coalesce(sum(change) FILTER (opening IS NULL AND NOT before), 0) AS DECIMAL(28,2)) AS gained,
       CAST(coalesce(sum(change) FILTER (opening IS NULL AND before), 0) AS DECIMAL(28,2)) AS moved_in,
       CAST(coalesce(sum(change) FILTER (opening IS NOT NULL AND closing IS NOT NULL AND change > 0), 0) AS DECIMAL(28,2)) AS grown,
       CAST(coalesce(sum(change) FILTER (opening IS NOT NULL AND closing IS NOT NULL AND change <= 0), 0) AS DECIMAL(28,2)) AS reduced,
       CAST(coalesce(sum(change) FILTER (closing IS NULL AND after), 0) AS DECIMAL(28,2)) AS moved_out,
       CAST(coalesce(sum(change) FILTER (closing IS NULL AND NOT after), 0) AS DECIMAL(28,2)) AS lost,
       CAST(coalesce(sum(closing), 0) AS DECIMAL(28,2)) AS closing
FROM m GROUP BY kpi, branch_id, report_date
"""
