"""Reference SQL (DuckDB dialect) for the staff queries, used by the test-suite as an oracle.

The floor is computed in integer cents: salary / 5 rounded half up to cents is
(2 * cents + 5) // 10 cents for a non-negative salary.
"""

_REFERENCE = """
ref AS (
    SELECT emp_id, salary FROM employees WHERE date_end IS NULL AND job = 'PRESIDENT'
    ORDER BY emp_id LIMIT 1
), fl AS (
    SELECT emp_id, salary,
           CAST(CAST((CAST(salary * 100 AS BIGINT) * 2 + 5) // 10 AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2))
                AS DECIMAL(18,2)) AS floor
    FROM ref
), raised AS (
    SELECT e.*, fl.floor FROM employees e, fl
    WHERE e.date_end IS NULL AND e.job IS NOT NULL AND e.job <> 'PRESIDENT'
      AND e.salary IS NOT NULL AND e.salary < fl.floor
)"""

REFERENCE_SALARY_FLOOR_SQL = "WITH " + _REFERENCE + """
SELECT 'PRESIDENT' AS job, emp_id, salary AS reference_salary, floor FROM fl
"""

SALARY_INDEXATION_SQL = "WITH " + _REFERENCE + """
SELECT e.emp_id, e.name, e.job, e.manager_id, e.hire_date,
       CASE WHEN e.date_end IS NULL AND e.job IS NOT NULL AND e.job <> 'PRESIDENT'
                 AND e.salary IS NOT NULL AND e.salary < fl.floor THEN fl.floor ELSE e.salary END AS salary,
       e.commission, e.dept_id, e.date_start, e.date_end
FROM employees e, fl
"""

SALARY_INDEXATION_REPORT_SQL = "WITH " + _REFERENCE + """
SELECT emp_id, name, salary AS old_salary, floor AS new_salary FROM raised
"""

INDEXATION_COST_BY_DEPT_SQL = "WITH " + _REFERENCE + """
SELECT dept_id, count(*) AS raised, CAST(sum(salary) AS DECIMAL(28,2)) AS old_total,
       CAST(count(*) * max(floor) AS DECIMAL(28,2)) AS new_total,
       CAST(count(*) * max(floor) - sum(salary) AS DECIMAL(28,2)) AS increase
FROM raised GROUP BY dept_id
"""

JOB_CHANGE_LOOKUP_SQL = """
SELECT c.seq, c.emp_id, count(e.emp_id) AS current_rows,
       CASE count(e.emp_id) WHEN 1 THEN 'found' WHEN 0 THEN 'missing' ELSE 'ambiguous' END AS status
FROM job_changes c LEFT JOIN employees e ON e.emp_id = c.emp_id AND e.date_end IS NULL
GROUP BY c.seq, c.emp_id
"""

EFFECTIVE_JOB_CHANGES_SQL = """
WITH cur AS (
    SELECT emp_id, count(*) AS n, min(job) AS job FROM employees WHERE date_end IS NULL GROUP BY emp_id
), acc AS (
    SELECT c.*, cur.job AS init_job FROM job_changes c JOIN cur ON cur.emp_id = c.emp_id WHERE cur.n = 1
), h AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN init_job ELSE lag(new_job) OVER w END AS old_job
    FROM acc WINDOW w AS (PARTITION BY emp_id ORDER BY seq)
)
SELECT seq, emp_id, old_job, new_job, change_date FROM h WHERE old_job IS DISTINCT FROM new_job
"""

EMPLOYEE_HISTORY_CHECK_SQL = """
WITH e AS (
    SELECT row_number() OVER () AS rid, *, coalesce(date_end, DATE '9999-12-31') AS e_end FROM employees
), ov AS (
    SELECT a.emp_id, count(*) AS n FROM e a
    WHERE a.date_start < a.e_end AND EXISTS (
        SELECT 1 FROM e b WHERE b.emp_id = a.emp_id AND b.rid <> a.rid AND b.date_start < b.e_end
          AND b.date_start < a.e_end AND a.date_start < b.e_end)
    GROUP BY a.emp_id
), c AS (
    SELECT emp_id, count(*) FILTER (WHERE date_end IS NULL) AS current_rows,
           count(*) FILTER (WHERE date_end < date_start) AS reversed_rows
    FROM employees GROUP BY emp_id
)
SELECT c.emp_id, c.current_rows, c.reversed_rows, coalesce(ov.n, 0) AS overlapping_rows
FROM c LEFT JOIN ov ON ov.emp_id = c.emp_id
WHERE c.current_rows <> 1 OR c.reversed_rows > 0 OR coalesce(ov.n, 0) > 0
"""

MANAGER_CHAIN_DEPTH_SQL = """
WITH RECURSIVE nodes AS (
    SELECT emp_id, count(DISTINCT coalesce(CAST(manager_id AS VARCHAR), '<none>')) AS n_mgr,
           min(manager_id) AS mgr
    FROM employees WHERE date_end IS NULL GROUP BY emp_id
), walk(start, node, depth, path) AS (
    SELECT emp_id, emp_id, 0, [emp_id] FROM nodes
    UNION ALL
    SELECT w.start, n.mgr, w.depth + 1, list_append(w.path, n.mgr)
    FROM walk w JOIN nodes n ON n.emp_id = w.node
    WHERE n.n_mgr = 1 AND n.mgr IS NOT NULL AND NOT list_contains(w.path, n.mgr)
      AND EXISTS (SELECT 1 FROM nodes m WHERE m.emp_id = n.mgr)
), last AS (
    SELECT * FROM walk w WHERE depth = (SELECT max(depth) FROM walk v WHERE v.start = w.start)
)
SELECT l.start AS emp_id,
       CASE WHEN n.n_mgr > 1 THEN 'ambiguous' WHEN n.mgr IS NULL THEN 'ok'
            WHEN NOT EXISTS (SELECT 1 FROM nodes m WHERE m.emp_id = n.mgr) THEN 'broken'
            ELSE 'loop' END AS status,
       CASE WHEN n.n_mgr = 1 AND (n.mgr IS NULL OR NOT EXISTS (SELECT 1 FROM nodes m WHERE m.emp_id = n.mgr))
            THEN CAST(l.depth AS INTEGER) END AS depth,
       CASE WHEN n.n_mgr = 1 AND n.mgr IS NULL THEN l.node END AS top_id
FROM last l JOIN nodes n ON n.emp_id = l.node
"""

MANAGER_SPAN_PAYROLL_SQL = """
WITH RECURSIVE cur AS (
    SELECT * FROM employees WHERE date_end IS NULL
), edges AS (
    SELECT DISTINCT emp_id AS node, manager_id AS parent FROM cur WHERE manager_id IS NOT NULL
), reach(node, anc) AS (
    SELECT node, parent FROM edges
    UNION
    SELECT r.node, e.parent FROM reach r JOIN edges e ON e.node = r.anc
), pairs AS (
    SELECT DISTINCT node, anc FROM reach WHERE node <> anc
), sal AS (
    SELECT emp_id, sum(salary) AS salary FROM cur GROUP BY emp_id
), agg AS (
    SELECT p.anc, count(DISTINCT p.node) AS reports, CAST(sum(s.salary) AS DECIMAL(28,2)) AS payroll
    FROM pairs p LEFT JOIN sal s ON s.emp_id = p.node GROUP BY p.anc
)
SELECT m.manager_id, coalesce(a.reports, 0) AS reports, a.payroll
FROM (SELECT DISTINCT manager_id FROM cur WHERE manager_id IS NOT NULL) m
LEFT JOIN agg a ON a.anc = m.manager_id
"""
