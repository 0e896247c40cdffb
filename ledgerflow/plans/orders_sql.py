"""Reference SQL (DuckDB dialect) for the order queries, used by the test-suite as an oracle.

Line amounts are computed as ``(100 - discount_pct) * price * qty * 0.01`` in decimals, which is
exact in DuckDB (its decimal division would return a double).
"""

_AMOUNT = "CAST(CAST(100 - h.discount_pct AS DECIMAL(7,2)) * {p}.price * {p}.qty * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,8))"

ORDER_LINE_PRICING_SQL = """
SELECT l.line_id, l.order_id, l.price, l.qty, h.discount_pct, """ + _AMOUNT.format(p="l") + """ AS line_amount
FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
"""

ORDER_LINE_ORPHANS_SQL = """
SELECT l.line_id, l.order_id, l.price, l.qty, 'no_header' AS reason
FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)
"""

_SUMS = """
sums AS (
    SELECT l.order_id, CAST(sum(""" + _AMOUNT.format(p="l") + """) AS DECIMAL(38,8)) AS amount
    FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id GROUP BY l.order_id
)"""

ORDER_AMOUNTS_RECOMPUTED_SQL = "WITH " + _SUMS + """
SELECT h.order_id, s.amount FROM order_headers h LEFT JOIN sums s ON s.order_id = h.order_id
"""

ORDER_TOTALS_RECONCILIATION_SQL = "WITH " + _SUMS + """
SELECT h.order_id, h.amount AS stored_amount, s.amount AS recomputed_amount
FROM order_headers h LEFT JOIN sums s ON s.order_id = h.order_id
WHERE h.amount IS DISTINCT FROM s.amount
"""

DISCOUNT_IMPACT_BY_ORDER_SQL = """
WITH x AS (
    SELECT l.order_id, CAST(l.price * l.qty AS DECIMAL(38,4)) AS gross, """ + _AMOUNT.format(p="l") + """ AS net
    FROM order_lines l JOIN order_headers h ON h.order_id = l.order_id
)
SELECT order_id, count(*) AS lines, CAST(sum(gross) AS DECIMAL(38,4)) AS gross,
       CAST(sum(net) AS DECIMAL(38,8)) AS net, CAST(sum(gross) - sum(net) AS DECIMAL(38,8)) AS discount
FROM x GROUP BY order_id
"""

_CLASSIFIED = """
ch AS (
    SELECT DISTINCT seq, op, line_id, order_id, price, qty, changed_at FROM line_changes
), pre AS (
    SELECT ch.*,
           CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op'
                WHEN op IN ('I', 'U') AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = ch.order_id)
                    THEN 'unknown_order' END AS pre_reason
    FROM ch
), classified AS (
    SELECT p.*,
           coalesce(pre_reason,
                    CASE WHEN op IN ('U', 'D')
                          AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.line_id = p.line_id)
                          AND NOT EXISTS (SELECT 1 FROM pre i WHERE i.line_id = p.line_id AND i.op = 'I'
                                          AND i.pre_reason IS NULL AND i.seq < p.seq)
                         THEN 'unknown_line' END) AS reason
    FROM pre p
), accepted AS (
    SELECT * FROM classified WHERE reason IS NULL
), latest AS (
    SELECT * FROM accepted a WHERE seq = (SELECT max(seq) FROM accepted b WHERE b.line_id = a.line_id)
), new_lines AS (
    SELECT line_id, order_id, price, qty FROM order_lines l
    WHERE NOT EXISTS (SELECT 1 FROM latest x WHERE x.line_id = l.line_id)
    UNION ALL
    SELECT line_id, order_id, price, qty FROM latest WHERE op <> 'D'
), touched AS (
    SELECT order_id FROM accepted
    UNION
    SELECT l.order_id FROM order_lines l WHERE l.line_id IN (SELECT line_id FROM accepted)
)"""

LINE_CHANGES_REJECTS_SQL = "WITH " + _CLASSIFIED + """
SELECT seq, op, line_id, order_id, reason FROM classified WHERE reason IS NOT NULL
"""

LINE_CHANGES_COMPACTED_SQL = "WITH " + _CLASSIFIED + """
SELECT line_id, seq, op, order_id, price, qty FROM latest
"""

ORDER_LINES_CURRENT_SQL = "WITH " + _CLASSIFIED + """
SELECT n.line_id, n.order_id, n.price, n.qty, """ + _AMOUNT.format(p="n") + """ AS line_amount
FROM new_lines n LEFT JOIN order_headers h ON h.order_id = n.order_id
"""

TOUCHED_ORDERS_SQL = "WITH " + _CLASSIFIED + """
SELECT DISTINCT t.order_id FROM touched t JOIN order_headers h ON h.order_id = t.order_id
"""

ORDER_TOTALS_REFRESH_SQL = "WITH " + _CLASSIFIED + """
, new_sums AS (
    SELECT n.order_id, CAST(sum(""" + _AMOUNT.format(p="n") + """) AS DECIMAL(38,8)) AS amount
    FROM new_lines n JOIN order_headers h ON h.order_id = n.order_id GROUP BY n.order_id
)
SELECT h.order_id, h.order_date, h.discount_pct,
       CASE WHEN h.order_id IN (SELECT order_id FROM touched WHERE order_id IS NOT NULL) THEN s.amount
            ELSE h.amount END AS amount
FROM order_headers h LEFT JOIN new_sums s ON s.order_id = h.order_id
"""

CHANGE_AUDIT_COUNTS_SQL = "WITH " + _CLASSIFIED + """
SELECT count(*) FILTER (WHERE b.line_id IS NULL) AS rows_inserted,
       count(*) FILTER (WHERE b.line_id IS NOT NULL AND a.line_id IS NOT NULL AND
                        (b.order_id IS DISTINCT FROM a.order_id OR b.price IS DISTINCT FROM a.price
                         OR b.qty IS DISTINCT FROM a.qty)) AS rows_updated,
       count(*) FILTER (WHERE a.line_id IS NULL) AS rows_deleted
FROM order_lines b FULL OUTER JOIN new_lines a ON a.line_id = b.line_id
"""

ORDER_CHANGE_ACTIVITY_SQL = "WITH " + _CLASSIFIED + """
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_day, order_id,
       count(*) FILTER (WHERE op = 'I') AS inserts, count(*) FILTER (WHERE op = 'U') AS updates,
       count(*) FILTER (WHERE op = 'D') AS deletes
FROM accepted WHERE order_id IN (SELECT order_id FROM order_headers)
GROUP BY 1, 2
"""

ORDER_LINE_MOVES_SQL = "WITH " + _CLASSIFIED + """
, steps AS (
    SELECT a.*, l.order_id AS initial_order,
           lag(a.op) OVER (PARTITION BY a.line_id ORDER BY a.seq) AS prev_op,
           lag(a.order_id) OVER (PARTITION BY a.line_id ORDER BY a.seq) AS prev_order,
           row_number() OVER (PARTITION BY a.line_id ORDER BY a.seq) AS n
    FROM accepted a LEFT JOIN order_lines l ON l.line_id = a.line_id
), held AS (
    SELECT *, CASE WHEN n = 1 THEN initial_order WHEN prev_op = 'D' THEN NULL ELSE prev_order END AS from_order_id
    FROM steps
)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS change_day, seq, line_id, op, from_order_id,
       order_id AS to_order_id
FROM held WHERE op IN ('I', 'U') AND from_order_id <> order_id
"""
