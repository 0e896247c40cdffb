"""Order queries against their reference SQL, a hand-worked case and a day-by-day simulation."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from table_checks import assert_same_rows, duck_query, tables_dir
from ledgerflow.plans import orders as od
from ledgerflow.plans import orders_sql as sql
from ledgerflow.schemas import INPUT_SCHEMAS

ORACLE_CASES = [
    (od.order_line_pricing_job, sql.ORDER_LINE_PRICING_SQL),
    (od.order_line_orphans_job, sql.ORDER_LINE_ORPHANS_SQL),
    (od.order_amounts_recomputed_job, sql.ORDER_AMOUNTS_RECOMPUTED_SQL),
    (od.order_totals_reconciliation_job, sql.ORDER_TOTALS_RECONCILIATION_SQL),
    (od.discount_impact_by_order_job, sql.DISCOUNT_IMPACT_BY_ORDER_SQL),
    (od.line_changes_rejects_job, sql.LINE_CHANGES_REJECTS_SQL),
    (od.line_changes_compacted_job, sql.LINE_CHANGES_COMPACTED_SQL),
    (od.order_lines_current_job, sql.ORDER_LINES_CURRENT_SQL),
    (od.touched_orders_job, sql.TOUCHED_ORDERS_SQL),
    (od.order_totals_refresh_job, sql.ORDER_TOTALS_REFRESH_SQL),
    (od.order_change_activity_job, sql.ORDER_CHANGE_ACTIVITY_SQL),
    (od.order_line_moves_job, sql.ORDER_LINE_MOVES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_reference_sql(spark, job, query, scale):
    folder = tables_dir(scale)
    assert_same_rows(job(spark, folder), query, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_audit_counts(spark, scale):
    folder = tables_dir(scale)
    row = od.change_audit_job(spark, folder).collect()
    assert len(row) == 1 and row[0].table_name == "order_lines" and row[0].error_code is None
    _, want = duck_query(sql.CHANGE_AUDIT_COUNTS_SQL, folder)
    assert (row[0].rows_inserted, row[0].rows_updated, row[0].rows_deleted) == want[0]


def _frames(spark):
    # Orders, lines and changes made up for the test.
    D = Decimal
    headers = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), D("10"), D("225")), (2, dt.date(2024, 1, 1), D("0"), D("30")),
         (3, dt.date(2024, 1, 1), None, None), (4, dt.date(2024, 1, 1), D("20"), None)],
        "order_id bigint, order_date date, discount_pct decimal(5,2), amount decimal(38,8)")
    lines = spark.createDataFrame(
        [(10, 1, D("100"), D("2")), (11, 1, D("50"), D("1")), (20, 2, D("10"), D("3")),
         (30, 3, D("10"), D("1"))],
        "line_id bigint, order_id bigint, price decimal(18,2), qty decimal(9,2)")
    ts = dt.datetime(2024, 2, 1, 12)
    changes = spark.createDataFrame(
        [(1, "D", 20, 2, D("10"), D("3"), ts), (2, "U", 11, 4, D("50"), D("1"), ts),
         (2, "U", 11, 4, D("50"), D("1"), ts)],
        "seq bigint, op string, line_id bigint, order_id bigint, price decimal(18,2), "
        "qty decimal(9,2), changed_at timestamp")
    return headers, lines, changes


def test_hand_worked_refresh_and_audit(spark):
    headers, lines, changes = _frames(spark)
    got = {r.order_id: r.amount for r in od.order_totals_refresh(headers, lines, changes).collect()}
    assert got == {1: Decimal("180"), 2: None, 3: None, 4: Decimal("40")}
    audit = od.change_audit(lines, headers, changes).collect()[0]
    assert (audit.rows_inserted, audit.rows_updated, audit.rows_deleted) == (0, 1, 1)


def test_incremental_refresh_equals_full_recompute_when_all_touched(spark):
    folder = tables_dir("sf0.01")
    h, l_, c = od._tables(spark, folder)
    refreshed = od.order_totals_refresh(h, l_, c)
    lines_after = od.apply_line_changes(
        l_, od.line_changes_compacted(c, l_, h))
    full = od.order_amounts_recomputed(h, lines_after)
    touched = od.touched_orders(c, l_, h)
    a = refreshed.join(touched, "order_id", "left_semi").select("order_id", "amount")
    b = full.join(touched, "order_id", "left_semi").select("order_id", "amount")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _amount(price, qty, disc):
    if price is None or qty is None or disc is None:
        return None
    return price * qty * (Decimal(100) - disc) / Decimal(100)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amount_history_matches_day_by_day_simulation(spark, scale):
    folder = tables_dir(scale)
    _, accepted = duck_query("WITH " + sql._CLASSIFIED[1:] + """
        SELECT seq, line_id, op, order_id, price, qty,
               CAST(timezone('UTC', changed_at) AS DATE) AS day FROM accepted ORDER BY seq""", folder)
    _, lines = duck_query("SELECT line_id, order_id, price, qty FROM order_lines", folder)
    _, headers = duck_query("SELECT order_id, discount_pct FROM order_headers", folder)
    disc = dict(headers)
    state = {lid: (None, (oid, p, q)) for lid, oid, p, q in lines}
    by_day = defaultdict(list)
    for seq, lid, op, oid, p, q, day in accepted:
        by_day[day].append((seq, lid, op, oid, p, q))
    want = {}
    for day in sorted(by_day):
        prev = dict(state)
        touched = set()
        for seq, lid, op, oid, p, q in by_day[day]:
            touched.add(oid)
            if lid in prev and prev[lid][1] is not None:
                touched.add(prev[lid][1][0])
            cur = state.get(lid)
            if cur is None or cur[0] is None or cur[0] < seq:
                state[lid] = (seq, None if op == "D" else (oid, p, q))
        sums = defaultdict(list)
        for _, img in state.values():
            if img is not None and img[0] in touched:
                sums[img[0]].append(_amount(img[1], img[2], disc.get(img[0])))
        for o in touched:
            if o in disc:
                vals = [v for v in sums.get(o, []) if v is not None]
                want[(day, o)] = sum(vals) if vals else None
    got = {(r.change_day, r.order_id): r.amount
           for r in od.order_amount_history_job(spark, folder).collect()}
    assert got == want


def test_line_moves_hand_worked(spark):
    # Orders, lines and changes made up for the test.
    D = Decimal
    headers = spark.createDataFrame(
        [(o, dt.date(2024, 1, 1), D("0"), None) for o in (1, 2, 3)],
        "order_id bigint, order_date date, discount_pct decimal(5,2), amount decimal(38,8)")
    lines = spark.createDataFrame(
        [(10, 1, D("1"), D("1")), (11, 1, D("1"), D("1")), (12, 2, D("1"), D("1"))],
        "line_id bigint, order_id bigint, price decimal(18,2), qty decimal(9,2)")
    day1, day2 = dt.datetime(2024, 2, 1, 23, 30), dt.datetime(2024, 2, 2, 0, 30)
    changes = spark.createDataFrame(
        [(1, "U", 10, 2, D("1"), D("1"), day1),    # 10 moves 1 -> 2
         (2, "U", 10, 2, D("5"), D("1"), day1),    # price only: no move
         (3, "U", 10, 1, D("5"), D("1"), day2),    # 10 moves back 2 -> 1
         (3, "U", 10, 1, D("5"), D("1"), day2),    # a copy counts once
         (4, "D", 11, 1, D("1"), D("1"), day1),    # 11 deleted ...
         (5, "I", 11, 3, D("1"), D("1"), day2),    # ... and inserted on 3: no line to move
         (6, "U", 12, 9, D("1"), D("1"), day1),    # unknown order: rejected
         (7, "I", 13, 3, D("1"), D("1"), day1),    # a new line: nothing left
         (8, "U", 13, 2, D("1"), D("1"), day2),    # the new line moves 3 -> 2
         (9, "I", 12, 3, D("1"), D("1"), day2)],   # insert over a live line moves it 2 -> 3
        "seq bigint, op string, line_id bigint, order_id bigint, price decimal(18,2), "
        "qty decimal(9,2), changed_at timestamp")
    got = sorted(tuple(r) for r in od.order_line_moves(headers, lines, changes).collect())
    assert got == [
        (dt.date(2024, 2, 1), 1, 10, "U", 1, 2),
        (dt.date(2024, 2, 2), 3, 10, "U", 2, 1),
        (dt.date(2024, 2, 2), 8, 13, "U", 3, 2),
        (dt.date(2024, 2, 2), 9, 12, "I", 2, 3),
    ]


def test_a_line_with_very_many_changes_is_judged_without_a_window(spark):
    """Made-up feed: one line has nearly all changes and is first inserted by the tenth."""
    feed = spark.range(3000).selectExpr(
        "id AS seq", "IF(id = 10, 'I', 'U') AS op", "7L AS line_id", "1L AS order_id", "CAST(id AS DECIMAL(18,2)) AS price",
        "CAST(1 AS DECIMAL(9,2)) AS qty", "TIMESTAMP '2025-01-01 00:00:00' AS changed_at")
    other = feed.limit(1).selectExpr("5000L AS seq", "'D' AS op", "8L AS line_id", "order_id", "price", "qty", "changed_at")
    lines = spark.createDataFrame([(8, 1, None, None)], INPUT_SCHEMAS["order_lines"])
    headers = spark.createDataFrame([(1, None, None, None)], INPUT_SCHEMAS["order_headers"])
    judged = od.classify_changes(feed.unionByName(feed).unionByName(other), lines, headers)
    assert "Window" not in judged._jdf.queryExecution().toString()
    assert sorted((r.seq, r.reason) for r in judged.where("reason IS NOT NULL").collect()) == [(i, "unknown_line") for i in range(10)]
    assert [tuple(r)[:3] for r in od.line_changes_compacted(feed.unionByName(other), lines, headers).orderBy("line_id").collect()] == [
        (7, 2999, "U"), (8, 5000, "D")]
