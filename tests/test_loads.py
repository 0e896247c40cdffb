"""Load jobs: partition replacement, atomic publication, quarantines and audit rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from table_checks import tables_dir
from ledgerflow.__main__ import main
from ledgerflow.plans import loads, orders, portfolio, receivables, staff
from ledgerflow.sources.sinks import read_published
from ledgerflow.sources.tables import read_table


def test_debt_report_replaces_its_date_even_when_empty(spark, scratch):
    balances = read_table(spark, tables_dir("sf0.001"), "debt_balances")
    target, audit = f"{scratch}/report", f"{scratch}/audit"
    first = loads.load_debt_report(spark, balances, target, audit)
    again = loads.load_debt_report(spark, balances, target, audit)
    assert again == {"rows_inserted": first["rows_inserted"], "rows_deleted": first["rows_inserted"]}
    assert spark.read.parquet(target).count() == first["rows_inserted"]
    empty = balances.where("false")
    assert loads.load_debt_report(spark, empty, target, audit)["rows_inserted"] == 0
    assert spark.read.parquet(target).count() == 0
    rows = spark.read.parquet(audit).orderBy("rows_deleted").collect()
    assert len(rows) == 3 and all(r.error_code is None for r in rows)


def test_weekly_report_and_backfill_rerun_replace(spark, scratch):
    balances = read_table(spark, tables_dir("sf0.001"), "debt_balances")
    target = f"{scratch}/weekly"
    loads.load_debt_report_weekly(spark, balances, target, f"{scratch}/audit")
    loads.load_debt_report_weekly(spark, balances, target, f"{scratch}/audit")
    assert spark.read.parquet(target).count() == receivables.debt_dynamics_weekly(balances).count()
    loads.backfill_debt_report(balances, f"{scratch}/backfill")
    loads.backfill_debt_report(balances, f"{scratch}/backfill")
    assert spark.read.parquet(f"{scratch}/backfill").count() == \
        receivables.debt_report_backfill(balances).count()
    loads.backfill_debt_report(balances.where("false"), f"{scratch}/backfill")
    assert spark.read.schema("debtor string, report_date date").parquet(f"{scratch}/backfill").count() == 0


def test_top_clients_failure_keeps_previous_table_and_audits(spark, scratch):
    folder = tables_dir("sf0.001")
    kpi, branches, names = (read_table(spark, folder, t) for t in ("client_kpi", "branches", "client_names"))
    root, audit = f"{scratch}/tables", f"{scratch}/audit"
    n = loads.publish_top_clients(spark, kpi, branches, names, root, audit)
    assert read_published(spark, root, "top_clients").count() == n
    # Made-up postings for the test: two rows of one branch that cancel out to a zero total.
    zero = spark.createDataFrame(
        [(1, 1, dt.date(2025, 12, 31), "ACT_OST", Decimal("10")),
         (2, 1, dt.date(2025, 12, 31), "ACT_OST", Decimal("-10"))],
        "client_id bigint, branch_id int, report_date date, kpi string, amount decimal(18,2)")
    with pytest.raises(portfolio.ZeroBranchTotal):
        loads.publish_top_clients(spark, zero, branches, names, root, audit)
    assert read_published(spark, root, "top_clients").count() == n
    rows = spark.read.parquet(audit).collect()
    assert sorted(r.error_code is None for r in rows) == [False, True]
    with pytest.raises(ValueError):
        loads.publish_top_clients(spark, kpi, branches, names, root, audit, kpi="act_ost")
    refused = spark.read.parquet(audit).where("error_code = 'ValueError'").collect()
    assert len(refused) == 1 and "act_ost" in refused[0].error_text


def test_salary_indexation_publishes_both_and_rerun_raises_nobody(spark, scratch):
    employees = read_table(spark, tables_dir("sf0.01"), "employees")
    root, audit = f"{scratch}/tables", f"{scratch}/audit"
    n = loads.publish_salary_indexation(spark, employees, root, audit)
    assert n > 0
    indexed = read_published(spark, root, "employees")
    assert read_published(spark, root, "salary_report").count() == n
    assert loads.publish_salary_indexation(spark, indexed, root, audit) == 0
    assert read_published(spark, root, "salary_report").count() == n
    no_reference = employees.where("job is null or job <> 'PRESIDENT'")
    with pytest.raises(staff.NoReferenceSalary):
        loads.publish_salary_indexation(spark, no_reference, root, audit)


def test_order_refresh_job_history_and_ingest_write_their_tables(spark, scratch):
    folder = tables_dir("odd")
    h, l_, c = (read_table(spark, folder, t) for t in ("order_headers", "order_lines", "line_changes"))
    root, audit = f"{scratch}/tables", f"{scratch}/audit"
    loads.refresh_order_totals(spark, h, l_, c, root, audit)
    assert read_published(spark, root, "order_headers").count() == h.count()
    assert read_published(spark, root, "line_changes_rejects").count() > 0
    e, j = (read_table(spark, folder, t) for t in ("employees", "job_changes"))
    loads.apply_job_changes(spark, e, j, root, audit)
    assert read_published(spark, root, "job_change_rejects").count() > 0
    stats = loads.ingest_debt_balances(spark, f"{folder}/debt_balances.parquet", root, audit)
    assert stats["read"] == read_table(spark, folder, "debt_balances").count()
    assert stats["kept"] + stats["collapsed"] + stats["rejected"] == stats["read"]
    loads.ingest_debt_balances(spark, f"{folder}/debt_balances.parquet", root, audit)
    assert read_published(spark, root, "debt_label_rejects").count() == stats["rejected"] > 0
    tables = {r.table_name for r in spark.read.parquet(audit).collect()}
    assert tables == {"order_lines", "order_headers", "employees", "debt_balances_clean"}


def test_line_pricing_and_kpi_quarantines(spark, scratch):
    folder = tables_dir("odd")
    h, l_ = (read_table(spark, folder, t) for t in ("order_headers", "order_lines"))
    n = loads.price_order_lines(spark, l_, h, f"{scratch}/tables", f"{scratch}/audit")
    orphans = read_published(spark, f"{scratch}/tables", "order_line_orphans").count()
    assert n + orphans == l_.count()
    kpi, branches = read_table(spark, folder, "client_kpi"), read_table(spark, folder, "branches")
    k = loads.quarantine_client_kpi(spark, kpi, branches, f"{scratch}/kpi_rejects")
    assert k == read_published(spark, f"{scratch}/kpi_rejects", "client_kpi_rejects").count() > 0


def test_requested_loads_log_every_request(spark, scratch):
    folder = tables_dir("sf0.001")
    requests = [*loads.DEFAULT_REQUESTS, ("debt_report", "soon", None)]
    log = loads.requested_report_loads(spark, folder, scratch, requests).orderBy("request_no").collect()
    assert [r.status for r in log] == ["loaded", "loaded", "failed", "loaded", "failed"]
    assert log[0].rows_inserted == log[3].rows_inserted == log[3].rows_deleted > 0 == log[0].rows_deleted
    assert log[2].report_date == dt.date(2025, 12, 31) and "act_ost" in log[2].error_text
    assert log[4].report_date is None and log[4].error_text
    assert read_published(spark, scratch, "top_clients").count() == log[1].rows_inserted > 0
    assert spark.read.parquet(f"{scratch}/audit").count() == len(requests)


def test_command_line_loads_a_report_for_a_date(spark, scratch):
    args = ["--tables", tables_dir("sf0.001"), "--root", scratch]
    for date in ("26.12.2025", "2025-12-26"):
        assert main(["load", "debt_report", "--date", date, *args]) == 0
    dates = spark.read.parquet(f"{scratch}/debt_report").select("report_date").distinct().collect()
    assert [r.report_date for r in dates] == [dt.date(2025, 12, 26)]


RUN_TABLES = ["employees", "job_changes", "order_headers", "order_lines", "line_changes", "debt_balances", "client_kpi",
              "branches", "client_names"]


def test_all_loads_log_the_rows_that_their_queries_give(spark, scratch):
    t = {name: read_table(spark, tables_dir("odd"), name) for name in RUN_TABLES}
    log = {r.load: tuple(r)[2:] for r in loads.back_office_run(spark, t, scratch).collect()}
    changes = staff.effective_job_changes(t["employees"], t["job_changes"])
    raised = staff.salary_indexation_report(staff.job_history(t["employees"], t["job_changes"])).count()
    feed = t["order_lines"], t["order_headers"], t["line_changes"]
    lines = orders.change_counts(t["order_lines"], orders.order_lines_current(*feed)).first()
    touched = orders.touched_orders(t["line_changes"], t["order_lines"], t["order_headers"]).count()
    assert changes.count() > 0 and sum(lines) > 0 and touched > 0
    assert log == {
        "job_history": ("loaded", changes.count(), changes.select("emp_id").distinct().count(), 0, None),
        "salary_indexation": ("loaded", 0, raised, 0, None), "salary_report": ("loaded", raised, 0, 0, None),
        "order_lines": ("loaded", *lines, None), "order_totals": ("loaded", 0, touched, 0, None),
        "debt_report": ("loaded", receivables.debt_dynamics(t["debt_balances"]).count(), 0, 0, None),
        "top_clients": ("loaded", portfolio.top_client_share(t["client_kpi"], t["branches"], t["client_names"]).count(), 0, 0, None)}
    audited = orders.change_audit(t["order_lines"], t["order_headers"], t["line_changes"]).first()
    assert (audited.rows_inserted, audited.rows_updated, audited.rows_deleted) == tuple(lines)


def test_a_failed_load_stops_no_other(spark, scratch):
    t = {name: read_table(spark, tables_dir("sf0.001"), name) for name in RUN_TABLES}
    t["employees"] = t["employees"].where("job is null or job <> 'PRESIDENT'")
    t["job_changes"] = t["job_changes"].where("false")
    t["line_changes"] = t["line_changes"].where("false")
    log = loads.back_office_run(spark, t, scratch).orderBy("step").collect()
    assert [r.status for r in log] == ["loaded", "failed", "failed", "loaded", "loaded", "loaded", "loaded"]
    assert [tuple(r)[3:6] for r in log[:5]] == [(0, 0, 0)] * 5 and log[1].error_text
    audit = spark.read.parquet(f"{scratch}/audit")
    assert audit.count() == 7 and audit.where("error_code is not null").count() == 2
